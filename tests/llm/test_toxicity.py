"""Test exact k-NN search, held-out accuracy and score evidence. The toxic texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from panelrisk.llm import queries, toxicity
from panelrisk.llm.block_max import DECIMALS, BlockMaxIndex
from panelrisk.llm.toxicity import KnnConfig, score_toxicity
from panelrisk.runtime import create_small_dataframe
from tests import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_doc_id, documents, ids, prose

TOXIC_WORDS = ["nitwit", "dolt", "oaf"]
EXAMPLES = [
    (
        n,
        prose(60, n)
        + (f" {TOXIC_WORDS[n % 3]} {TOXIC_WORDS[n // 12 % 3]}" if n % 4 == 0 else ""),
    )
    for n in range(160)
]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def test_index_matches_brute_force_search_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 3, (3000, 60)) * (rng.random((3000, 60)) < 0.04)
    vectors = vectors[np.argsort(vectors.argmax(axis=1))]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    index = BlockMaxIndex.build(
        *np.nonzero(vectors), vectors[vectors > 0], 60, block_size=8
    )
    visit, visit_counts = BlockMaxIndex._visit, []
    monkeypatch.setattr(
        BlockMaxIndex,
        "_visit",
        lambda *args: visit_counts.append(args[2].sum()) or visit(*args),
    )
    assert 0 < len(index.dense_maxima) < 60

    query_vectors = vectors[::15]
    results = index.nearest(
        *np.nonzero(query_vectors),
        query_vectors[query_vectors > 0],
        len(query_vectors),
        7,
    )
    for query, indices, cosines in zip(query_vectors, *results):
        products = (vectors @ query).round(DECIMALS)
        top_k = [n for n in np.argsort(-products, kind="stable")[:7] if products[n] > 0]
        assert list(indices[indices >= 0]) == top_k and list(
            cosines[indices >= 0]
        ) == list(products[top_k])
    assert sum(visit_counts) < 0.5 * len(query_vectors) * len(vectors) / 8


def dense_tfidf_vectors(texts: list[str], example_labels: np.ndarray) -> np.ndarray:
    """Return dense, L2-normalized TF-IDF vectors. `example_labels` applies to the first texts."""
    tokenized = [re.findall("[a-z0-9]+", text.lower()) for text in texts]
    bags = [
        Counter(words + [f"{word[:5]}*" for word in words if len(word) >= 5])
        for words in tokenized
    ]
    counts = pd.DataFrame(bags).fillna(0).to_numpy()

    def compute_term_boost(has_term: np.ndarray) -> float:
        observed = np.array(
            [
                [np.sum((has_term == h) & (example_labels == y)) for y in (1, 0)]
                for h in (1, 0)
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
            example_labels
        )
        g_statistic = 2 * sum(
            n * math.log(n / n_expected)
            for n, n_expected in zip(observed.flat, expected.flat)
            if n
        )
        (a, b), (c, d) = observed + 0.5
        confidence = np.clip(
            g_statistic / math.log(len(example_labels) + 2) - 1.5, 0, 1
        )
        return 1 + 2 * confidence * max(math.log(a * d / (b * c)) - 1, 0)

    idf = 0.3 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (
        np.sqrt(counts)
        * idf
        * list(map(compute_term_boost, counts[: len(example_labels)].T > 0))
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("max_common_terms", [0, 2**20])
def test_neighbours_and_votes_match_dense_search(spark, max_common_terms):
    rows = [
        *EXAMPLES,
        *((n, f"{prose(80, n)} {'oaf ' * (n % 3)}") for n in range(200, 260)),
    ]
    example_labels = np.array([int(n % 4 == 0) for n, _ in EXAMPLES])
    settings = KnnConfig(n_evidence=15, max_common_terms=max_common_terms)
    labels_df = labels(spark, list(enumerate(example_labels.tolist())))
    rows_by_id = index_by_doc_id(
        score_toxicity(documents(spark, rows), labels_df, settings)
    )

    vectors = dense_tfidf_vectors([text for _, text in rows], example_labels)
    for (doc_id, _), cosines in zip(rows, vectors @ vectors[: len(example_labels)].T):
        top_k, neighbours = np.argsort(-cosines)[:15], rows_by_id[doc_id].neighbours
        assert [neighbour.doc_id for neighbour in neighbours] == list(top_k)
        assert [neighbour.similarity for neighbour in neighbours] == pytest.approx(
            cosines[top_k], abs=1e-8
        )
        weights = cosines[top_k] / (1.05 - cosines[top_k])
        assert rows_by_id[doc_id].vote == pytest.approx(
            weights @ example_labels[top_k] / weights.sum(), abs=1e-6
        )
    assert max(rows_by_id[n].neighbours[0].similarity for n in range(201, 260, 3)) < 0.3


def test_conflicting_labels_resolve_to_toxic_and_ties_rank_non_toxic_first(spark):
    docs = documents(spark, [(1, "same words"), (2, "same words"), (3, "other")])
    rows_by_id = index_by_doc_id(
        score_toxicity(docs, labels(spark, [(1, 0), (1, 1), (2, 0)]))
    )
    assert (
        rows_by_id[1].neighbours == [(2, 1, 0), (1, 1, 1)] and rows_by_id[1].vote == 0.5
    )
    assert rows_by_id[3].neighbours == [] and rows_by_id[3].vote == 0


def test_detects_held_out_toxic_documents_with_calibrated_scores(spark, medium_book):
    labels_df = queries.read_table(spark, medium_book, "labels")
    holdout = (
        queries.toxicity(spark, medium_book)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert brute_force.auc(holdout.toxic, holdout.score) > 0.85
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.7
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.02
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.05)


def test_score_depends_only_on_text_and_includes_evidence(spark):
    unlabelled = [(500, EXAMPLES[0][1]), (501, f"You DOLT, you oaf! {prose(50, 501)}")]
    label_rows = [(n, int(n % 4 == 0)) for n, _ in EXAMPLES] + [
        (None, 1),
        (9001, 0),
        (9002, None),
    ]
    docs = documents(spark, [*EXAMPLES, *unlabelled, *EDGE_CASE_ROWS])
    rows = score_toxicity(
        docs, labels(spark, [*label_rows, (0, 1), (9006, 0)])
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}

    assert ids(rows) == ids([*EXAMPLES, *unlabelled, *EDGE_CASE_ROWS])
    assert (
        rows_by_id[500][1:] == rows_by_id[0][1:]
        and rows_by_id[500].neighbours[0].similarity == 1
    )
    assert rows_by_id[501].score > 0.9 and set(rows_by_id[501].terms) == {"dolt", "oaf"}
    assert all(
        neighbour.doc_id % 4 == 0 and neighbour.toxic == 1
        for neighbour in rows_by_id[501].neighbours
    )
    assert all(rows_by_id[doc_id].score < 0.1 for doc_id, _ in EDGE_CASE_ROWS)
    assert rows_by_id[9001].neighbours == []


@pytest.mark.parametrize(
    "settings", [KnnConfig(max_examples=5), KnnConfig(max_postings=17)]
)
def test_example_index_respects_size_limits(spark, monkeypatch, settings):
    build_index, indexes = toxicity._index, []
    monkeypatch.setattr(
        toxicity,
        "_index",
        lambda *args: indexes.append(build_index(*args)) or indexes[0],
    )
    docs = documents(spark, [(n, f"a b w{n}") for n in range(60)])
    rows = score_toxicity(
        docs, labels(spark, [(n, 0) for n in range(60)]), settings
    ).collect()
    assert len(indexes[0].doc_ids) == 5
    assert len(rows) == 60 and all(row.score < 0.1 for row in rows)
