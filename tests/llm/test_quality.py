"""Tests that the label model recovers known accuracies and the classifier matches unseen labels."""

import base64
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from panelrisk.llm import queries
from panelrisk.llm.label_model import LabellingFunction, LabelModel
from panelrisk.llm.quality import QualityClassifier
from panelrisk.llm.sampling import bounded_sample
from panelrisk.runtime import create_small_dataframe
from tests.books import configured
from tests.llm.corpora import EDGE_CASE_ROWS, RUSSIAN_TEXT, documents, ids, prose


@pytest.fixture(scope="module")
def classifier(spark, medium_book):
    return QualityClassifier.fit(queries.read_table(spark, medium_book, "documents"))


def test_estimates_accuracies_from_agreement_alone(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.5]
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, 1, -1) * true_labels[:, None]
    votes *= rng.random(votes.shape) < 0.8
    votes_df = create_small_dataframe(
        spark, list(zip(true_labels, votes)), "truth long, votes array<long>"
    )
    labelling_functions = [
        LabellingFunction(str(n), f"votes[{n}] < 0", f"votes[{n}] > 0")
        for n in range(5)
    ]

    model = LabelModel.fit(votes_df, labelling_functions)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    n_correct = votes_df.where(
        (model.posterior() > 0.5) == (votes_df.truth == 1)
    ).count()
    assert n_correct > ((votes.sum(axis=1) >= 0) == (true_labels == 1)).sum()


def test_posteriors_match_reference_expectation_maximisation(spark):
    rng = random.Random(0)
    biases = [rng.choice([(6, 3, 1), (1, 4, 5), (1, 4, 5)]) for _ in range(200)]
    votes = [rng.choices(range(3), bias, k=4) for bias in biases]
    posteriors, priors = [0.1 if 0 in row_votes else 1.0 for row_votes in votes], [
        (1, 1, 0.1),
        (0.1, 1, 1),
    ]

    def compute_joint_likelihoods(weights: list[float], prior: tuple) -> list[float]:
        vote_counts = [list(prior) for _ in range(4)]
        for row_votes, weight in zip(votes, weights):
            for counts, vote in zip(vote_counts, row_votes):
                counts[vote] += weight
        likelihoods = (
            math.prod(c[vote] / sum(c) for c, vote in zip(vote_counts, row_votes))
            for row_votes in votes
        )
        return [(sum(weights) + 1) * likelihood for likelihood in likelihoods]

    for _ in range(500):
        joint_bad, joint_good = map(
            compute_joint_likelihoods, ([1 - p for p in posteriors], posteriors), priors
        )
        posteriors = [good / (good + bad) for bad, good in zip(joint_bad, joint_good)]

    votes_df = create_small_dataframe(
        spark, list(enumerate(votes)), "n long, votes array<long>"
    )
    labelling_functions = [
        LabellingFunction(str(n), f"votes[{n}] = 0", f"votes[{n}] = 2")
        for n in range(4)
    ]
    actual = (
        votes_df.sort("n")
        .select(LabelModel.fit(votes_df, labelling_functions).posterior())
        .collect()
    )
    assert [p for (p,) in actual] == pytest.approx(posteriors, abs=1e-6)


def test_keeps_prose_in_non_latin_script(spark, classifier):
    assert classifier.classify(documents(spark, [(1, RUSSIAN_TEXT)])).first().keep


def test_classifier_agrees_with_manual_labels(spark, medium_book, classifier):
    docs, labels = (
        queries.read_table(spark, medium_book, t) for t in ("documents", "labels")
    )
    rows = classifier.classify(docs).join(labels, "doc_id").toPandas()
    assert rows.keep[rows.quality == 1].mean() > 0.99
    assert rows.keep[rows.quality == 0].mean() < 0.05


def test_filters_unseen_junk_and_scores_edge_case_rows(spark, classifier):
    # These texts are synthetic and deliberately corrupted.
    words = prose(200, 1).split()
    junk = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        "buy " * 200,
    ]
    junk += ["$#@%" * 5000, base64.b64encode(random.Random(0).randbytes(9000)).decode()]
    docs = documents(spark, [*enumerate(junk), *EDGE_CASE_ROWS])
    rows = classifier.classify(docs).collect()
    assert ids(rows) == ids([*enumerate(junk), *EDGE_CASE_ROWS])
    assert {row.score for row in rows if row.doc_id in (9001, 9002, 9003)} == {0}
    retained_ids = ids(row for row in rows if row.keep)
    assert {9004, 9006, 9007, None} <= set(retained_ids) and not set(retained_ids) & {
        9005,
        *range(len(junk)),
    }
    filtered = classifier.keep(docs)
    assert filtered.columns == docs.columns and ids(filtered.collect()) == retained_ids


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [(n, prose(1 + n * n % 300, n)) for n in range(400)])
    assert QualityClassifier.fit(docs).keep(docs).count() == 400


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    docs = spark.range(3000).selectExpr("if(id < 1000, 7, id) AS doc_id", "'x' AS text")
    first_ids, second_ids = (
        ids(bounded_sample(docs.repartition(n), 50).collect()) for n in (2, 5)
    )
    assert first_ids == second_ids and len(set(first_ids)) == 50
    assert bounded_sample(docs, 5000).count() == 2001


def test_training_task_count_depends_on_sample_size_not_shuffle_partitions(
    spark, small_book, monkeypatch
):
    original_fit = LogisticRegression.fit
    partition_counts = []

    def fit_spy(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    docs = queries.read_table(spark, small_book, "documents")
    with configured(spark, "spark.sql.shuffle.partitions", "16"):
        QualityClassifier.fit(docs, max_examples=16_000)
    assert partition_counts == [2]
