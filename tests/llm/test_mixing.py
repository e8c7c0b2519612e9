"""Tests that fitted sampling rates produce the target mixture, or the closest feasible one."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.llm import queries
from panelrisk.llm.mixing import (
    MixtureConfig,
    fit_rates,
    mix_corpus,
    compute_mixing_rates,
)
from panelrisk.llm.sampling import stratified_sample
from panelrisk.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ids, prose

LABELLED_SCHEMA = "doc_id long, text string, domain string"


def fitted(spark, token_counts, posteriors, target_shares, **options) -> np.ndarray:
    rows = list(
        zip(range(len(token_counts)), token_counts.tolist(), posteriors.tolist())
    )
    memberships = create_small_dataframe(
        spark, rows, "id long, mass long, chances array<double>"
    ).coalesce(1)
    mixture = MixtureConfig({"any": 1}, tolerance=1e-4, **options)
    rates = fit_rates(memberships, target_shares, mixture).orderBy("id")
    return np.array([row.rate for row in rates.collect()])


def test_sampled_language_shares_match_target_weights(spark, medium_book):
    docs = queries.read_table(spark, medium_book, "documents")
    rows = queries.domain_mixing(spark, medium_book).join(docs, "doc_id").toPandas()
    assert (rows.domain == rows.lang).mean() > 0.98 and (rows.rate >= 0).all()
    assert list(rows.n_tokens) == [len(text.split()) for text in rows.text]
    probs = np.array(
        [[entry["chance"] for entry in posteriors] for posteriors in rows.posteriors]
    )
    target_shares = [
        weight for _, weight in sorted(queries.LANGUAGE_MIX.weights.items())
    ]
    expected_shares = (rows.rate * rows.n_tokens) @ probs / rows.n_tokens.sum()
    assert expected_shares == pytest.approx(target_shares, abs=1e-4)
    sampled_shares = (rows.n_copies * rows.n_tokens).groupby(
        rows.lang
    ).sum() / rows.n_tokens.sum()
    assert list(sampled_shares) == pytest.approx(target_shares, abs=0.05)


def test_soft_memberships_reach_target_without_negative_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.3] * 3, 200)
    rates = fitted(spark, token_counts, posteriors, [0.75, 0.2, 0.05])
    assert rates * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [0.75, 0.2, 0.05], abs=1e-3
    )
    residuals = (
        np.array([0.75, 0.2, 0.05]) * token_counts.sum() - token_counts @ posteriors
    )
    unconstrained = 1 + posteriors @ np.linalg.solve(
        posteriors.T * token_counts @ posteriors, residuals
    )
    assert unconstrained.min() < 0 <= rates.min() < 1e-3


def test_infeasible_target_gets_least_squares_rates(spark):
    token_counts = np.array([1000, 1000])
    posteriors = np.array([[0.9, 0.1], [0.1, 0.9]])
    assert fitted(spark, token_counts, posteriors, [1.0, 0.0]) == pytest.approx(
        [1.8 / 0.82, 0], abs=0.01
    )
    assert list(fitted(spark, token_counts, posteriors, [1.0, 0.0], max_rate=1.5)) == [
        1.5,
        0,
    ]


def test_infeasible_target_totals_match_exhaustive_search_over_supports(spark):
    rng = np.random.default_rng(1)
    target_shares = np.array([0.85, 0.15, 0.0])
    token_counts = rng.integers(50, 500, 8)
    posteriors = rng.dirichlet([1.0] * 3, 8)
    domain_tokens = token_counts[:, None] * posteriors
    scale = 1 / np.sqrt(token_counts @ posteriors)
    candidates = []
    for support in (
        list(subset) for size in (1, 2, 3) for subset in combinations(range(8), size)
    ):
        rates = np.linalg.lstsq(
            (domain_tokens[support] * scale).T,
            target_shares * token_counts.sum() * scale,
        )[0]
        candidates += [rates @ domain_tokens[support] / token_counts.sum()] * bool(
            rates.min() >= 0
        )
    best = min(
        candidates, key=lambda totals: np.linalg.norm((totals - target_shares) * scale)
    )
    actual = (
        fitted(spark, token_counts, posteriors, target_shares.tolist())
        @ domain_tokens
        / token_counts.sum()
    )
    assert (
        actual == pytest.approx(best, abs=2e-3)
        and abs(best - target_shares).max() > 0.02
    )


def test_excludes_domains_without_target_weight(spark, medium_book):
    docs = queries.read_table(spark, medium_book, "documents")
    mixture = MixtureConfig({"en": 1, "de": 1}, tolerance=1e-3)
    rates = compute_mixing_rates(docs, queries.language_labels(docs), mixture)
    rows = rates.join(docs, "doc_id").toPandas()
    sampled_shares = (rows.n_copies * rows.n_tokens).groupby(
        rows.lang
    ).sum() / rows.n_tokens.sum()
    assert sampled_shares["es"] + sampled_shares["fr"] < 0.01 and sampled_shares[
        "de"
    ] == pytest.approx(0.5, abs=0.05)
    assert rows.gap.max() < 0.001 and rows.converged.all()


def test_breaks_ties_by_domain_name_and_reports_gap(spark):
    labelled = create_small_dataframe(
        spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA
    )
    row = compute_mixing_rates(
        documents(spark, [(1, "same")]), labelled, MixtureConfig({"a": 1, "b": 3})
    ).first()
    assert (row.domain, row.gap, dict(row.posteriors)) == (
        "a",
        0.25,
        {"a": 0.5, "b": 0.5},
    )


def test_rates_are_defined_for_edge_case_rows_and_domains_without_examples(spark):
    foreign_rows = [
        (doc_id, prose(80, doc_id, ["qy", "xz", "jj"])) for doc_id in range(10)
    ]
    examples = [(*row, "foreign") for row in foreign_rows] + [
        (None, prose(3000, 1), "home")
    ]
    labelled = create_small_dataframe(
        spark, [*examples, (50, None, "mute"), (51, "x", None)], LABELLED_SCHEMA
    )
    docs = documents(spark, [*foreign_rows, *EDGE_CASE_ROWS])
    mixture = MixtureConfig({"home": 3, "foreign": 1, "mute": 5}, size=0.5)

    rows = compute_mixing_rates(docs, labelled, mixture).collect()
    assert ids(rows) == ids([*foreign_rows, *EDGE_CASE_ROWS])
    blank_results = [
        (row.n_tokens, row.rate) for row in rows if row.doc_id in (9001, 9002, 9003)
    ]
    assert blank_results == [(0, 0)] * 3
    foreign_tokens = sum(
        row.rate * row.n_tokens * dict(row.posteriors)["foreign"] for row in rows
    )
    assert foreign_tokens / sum(row.n_tokens for row in rows) == pytest.approx(
        0.5 / 4, abs=1e-3
    )
    mixed = mix_corpus(docs, labelled, mixture)
    assert mixed.columns == [*docs.columns, "domain", "rate", "copy_no"]
    assert mixed.count() == sum(row.n_copies for row in rows)

    unlabelled = compute_mixing_rates(
        docs, labelled.where(F.lit(False)), mixture
    ).where("n_tokens > 0")
    assert unlabelled.select("domain", "rate").distinct().collect() == [(None, 0.5)]


def test_domain_with_single_non_blank_example_keeps_its_weight(spark):
    home_text = prose(80, 1)
    foreign_text = prose(80, 2, ["qy", "xz", "jj"])
    examples = [(doc_id, home_text, "home") for doc_id in range(2000)]
    examples += [(doc_id, " ", "foreign") for doc_id in range(2000, 3000)]
    labelled = create_small_dataframe(
        spark, [*examples, (3000, foreign_text, "foreign")], LABELLED_SCHEMA
    )
    mixture = MixtureConfig({"home": 1, "foreign": 3}, max_examples=10)

    rows = compute_mixing_rates(
        documents(spark, [(0, home_text), (1, foreign_text)]), labelled, mixture
    ).collect()
    assert {row.doc_id: row.domain for row in rows} == {0: "home", 1: "foreign"}
    foreign_tokens = sum(
        row.rate * row.n_tokens * dict(row.posteriors)["foreign"] for row in rows
    )
    assert foreign_tokens / 160 == pytest.approx(0.75, abs=1e-3)


def test_stratified_sample_reallocates_unused_quota_to_large_domains(spark):
    sizes = {"few": 4, "many": 900, "most": 2000}
    examples = [
        (doc_id, "word", domain)
        for domain, size in sizes.items()
        for doc_id in range(size)
    ]
    sample = stratified_sample(
        create_small_dataframe(spark, examples * 2, LABELLED_SCHEMA), "domain", 50
    )
    assert dict(sample.groupBy("domain").count().collect()) == {
        "few": 4,
        "many": 23,
        "most": 23,
    }
