"""Tests that the language model is normalised, uses context and does not train on held-out text."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelrisk.llm import lm_classes, lm_tail, queries
from panelrisk.llm.bilinear import SoftmaxTrees
from panelrisk.llm.language_model import LanguageModel
from panelrisk.llm.lm_tail import Shard
from panelrisk.llm.lm_vocabulary import END_CLASS, TrainingConfig, Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_doc_id, documents, ids

# Use few classes so that most word vectors are stored in the tail shards.
SMALL_CONFIG = TrainingConfig(
    min_count=3, n_classes=20, n_tail_classes=5, batch_tokens=256, n_syncs=2
)


def make_counting_text(seed: int) -> str:
    """Generate numbered words in mostly ascending order, with occasional rare words."""
    rng = random.Random(seed)
    words = []
    word_index = 0
    for _ in range(100):
        word_index = (word_index + 1) % 25 if rng.random() < 0.9 else rng.randrange(25)
        words.append(
            f"w{word_index}" if rng.random() < 0.97 else f"rare{rng.randrange(300)}"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(spark, [(n, make_counting_text(n)) for n in range(400)]), SMALL_CONFIG
    )


def reference_softmax(
    trees: SoftmaxTrees, target_vectors: np.ndarray, leaves: range, masses, context
) -> np.ndarray:
    """Return the hierarchical softmax probability of each of the `leaves` of one tree."""
    paths = trees.paths[:, leaves]
    probs = np.ones(len(leaves))
    for nodes, parents in zip(paths, [*paths[1:], np.zeros(len(leaves), int)]):
        weights = masses * np.exp(target_vectors[nodes].astype(float) @ context)
        probs *= (
            np.bincount(nodes, weights)[nodes] / np.bincount(parents, weights)[parents]
        )
    assert probs.sum() == pytest.approx(1)
    return probs


@pytest.mark.parametrize("n_classes", [20, 100])
def test_scores_match_full_softmax_at_every_token(spark, n_classes):
    docs = documents(spark, [(n, make_counting_text(n)) for n in range(400)])
    model = LanguageModel.fit(docs, replace(SMALL_CONFIG, n_classes=n_classes))
    counts = dict(model.vocabulary.counts.collect())
    classes = model.vocabulary.classes
    network = model.network
    n_fitted_classes = len(classes.masses)
    n_shards = model.tail.n_shards
    class_vectors = np.split(network.vectors[network.tree.n_nodes :], 2)
    rows = sorted(model.tail.table.toArrow().to_pylist(), key=lambda row: row["shard"])
    shards = [Shard(row, n_shards, network, SMALL_CONFIG) for row in rows]
    assert all(shard.vectors[-shard.n_leaves :].any() for shard in shards)

    def get_class_id(token: str) -> int:
        return int(classes.of(pa.array([token]))[0]) if token else END_CLASS

    def locate_leaf(token: str) -> tuple[Shard, range, int]:
        tree_index, shard_index = divmod(
            get_class_id(token) - classes.first_tail, n_shards
        )
        shard = shards[shard_index]
        leaves = range(shard.trees.starts[tree_index], shard.trees.ends[tree_index])
        has_own_leaf = counts.get(token, 0) >= SMALL_CONFIG.min_count
        leaf = (
            shard.leaves[shard.words.index(token).as_py()]
            if has_own_leaf
            else leaves[-1]
        )
        return shard, leaves, leaf

    class_masses = np.bincount(
        list(map(get_class_id, counts)),
        [n + 1 for n in counts.values()],
        n_fitted_classes,
    )
    class_masses[classes.first_tail :] += 1
    leaf_masses = {shard: np.zeros(shard.n_leaves) for shard in shards}
    for shard in shards:
        leaf_masses[shard][shard.trees.ends - 1] = 1
        for token in shard.words.to_pylist():
            leaf_masses[shard][locate_leaf(token)[2]] += counts[token] + 1

    def token_probability(token: str, *previous_tokens: str) -> float:
        context = class_context = sum(
            vectors[get_class_id(word)]
            for vectors, word in zip(class_vectors, previous_tokens)
        )
        for distance, word in enumerate(previous_tokens):
            if get_class_id(word) >= classes.first_tail:
                shard, _, leaf = locate_leaf(word)
                word_vectors = np.split(shard.vectors[shard.trees.n_nodes :], 2)
                context = context + word_vectors[distance][leaf]
                break
        class_probs = reference_softmax(
            network.tree,
            network.vectors,
            range(n_fitted_classes),
            class_masses,
            context,
        )
        if get_class_id(token) < classes.first_tail:
            return class_probs[get_class_id(token)]
        shard, leaves, leaf = locate_leaf(token)
        shard_masses = leaf_masses[shard]
        leaf_probs = reference_softmax(
            shard.trees, shard.vectors, leaves, shard_masses[leaves], class_context
        )
        prob_given_leaf = (counts.get(token, 0) + 1) / shard_masses[leaf]
        return (
            class_probs[get_class_id(token)]
            * leaf_probs[leaves.index(leaf)]
            * prob_given_leaf
        )

    def log_probability(text: str) -> float:
        tokens = ["", "", *text.lower().split(), ""]
        return sum(
            map(math.log10, map(token_probability, tokens[2:], tokens[1:], tokens))
        )

    texts = [
        make_counting_text(1000),
        "",
        "W1",
        "w1 never-seen rare7 w2",
        make_counting_text(1001),
    ]
    scored = index_by_doc_id(
        model.score(documents(spark, list(enumerate(texts))).coalesce(1))
    )
    expected = list(map(log_probability, texts))
    assert [scored[n].score for n in range(len(texts))] == pytest.approx(
        expected, rel=1e-5
    )


def test_word_order_affects_network_score_but_not_unigram_score(spark, model):
    words = make_counting_text(2000).split()
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    scored = index_by_doc_id(
        model.score(documents(spark, [(0, " ".join(words)), (1, shuffled)]))
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert (
        scored[0].score > 0.6 * scored[0].base_score
        and scored[1].score < scored[1].base_score
    )


@pytest.mark.parametrize(
    "n_classes", [TrainingConfig.n_classes, 5000], ids=["head", "shards"]
)
def test_distinguishes_lowest_ranked_words_in_large_vocabulary(spark, n_classes):
    bigrams = [f"a{n:04} b{n:04}" for n in range(9000)] * 12
    docs = documents(spark, list(enumerate(bigrams)))
    fitted_model = LanguageModel.fit(
        docs, TrainingConfig(n_classes=n_classes, n_syncs=1, n_epochs=3)
    )
    matched = [f"a{n} b{n}" for n in range(8500, 9000)]
    mismatched = [f"a{n} b{17_499 - n}" for n in range(8500, 9000)]
    scored = index_by_doc_id(
        fitted_model.score(documents(spark, list(enumerate(matched + mismatched))))
    )
    assert (
        np.mean([scored[n].score > scored[500 + n].score + 1e-3 for n in range(500)])
        > 0.9
    )


def test_context_includes_word_two_positions_back(spark):
    trigrams = [f"a{n:03} and b{n:03}" for n in range(400)] * 40
    docs = documents(spark, list(enumerate(trigrams)))
    fitted_model = LanguageModel.fit(
        docs, TrainingConfig(batch_tokens=256, n_syncs=1, n_epochs=3)
    )
    matched = [f"a{n} and b{n}" for n in range(300, 400)]
    mismatched = [f"a{699 - n} and b{n}" for n in range(300, 400)]
    scored = index_by_doc_id(
        fitted_model.score(documents(spark, list(enumerate(matched + mismatched))))
    )
    gains = np.array([scored[n].score - scored[100 + n].score for n in range(100)])
    assert (gains > 0).mean() > 0.9 and gains.mean() > 0.1


def test_tail_table_grows_with_vocabulary_but_broadcast_network_does_not(spark):
    def measure_model_sizes(n_words: int) -> tuple[int, int]:
        rows = [
            (n, f"often{n} " * SMALL_CONFIG.min_count + f"once{n}")
            for n in range(n_words)
        ]
        model = LanguageModel.fit(documents(spark, rows), SMALL_CONFIG)
        (n_bytes,) = model.tail.table.selectExpr("sum(length(vectors))").first()
        return model.network.stored.nbytes, round(
            n_bytes / (3 * 2 * SMALL_CONFIG.dimension), -3
        )

    assert [measure_model_sizes(1000), measure_model_sizes(10_000)] == [
        (2880, 1000),
        (2880, 10_000),
    ]


def test_two_stage_replica_averaging_matches_single_stage(spark, monkeypatch):
    docs = documents(spark, [(n, make_counting_text(n)) for n in range(60)])
    single_stage = LanguageModel.fit(docs, TrainingConfig(n_syncs=1)).network.vectors
    monkeypatch.setattr(lm_classes, "_COPIES_PER_MEAN", 2)
    two_stage = LanguageModel.fit(docs, TrainingConfig(n_syncs=1)).network.vectors
    assert np.allclose(two_stage, single_stage, atol=1e-3)


def test_frequent_long_token_is_stored_as_one_short_head_entry(spark):
    rows = [(n, f"{'-' * 8000} w{n}") for n in range(50)] + [(50, "-" * 8001)]
    vocabulary = Vocabulary.count(documents(spark, rows), SMALL_CONFIG)
    assert list(map(len, vocabulary.classes.head.to_pylist())) == [65]
    assert vocabulary.n_distinct == 53


def test_scoring_spreads_skewed_tail_word_across_tasks(spark, model, monkeypatch):
    skewed_docs = spark.range(0, 60, 1, 12).selectExpr(
        "id AS doc_id", "repeat('rare7 ', 100) AS text"
    )
    expected = model.score(skewed_docs).first().score
    monkeypatch.setattr(lm_tail, "TOKENS_PER_TASK", 500)
    assert [row.score for row in model.score(skewed_docs).collect()] == pytest.approx(
        [expected] * 60
    )
    sums = model.tail.sums(model.vocabulary.encode(skewed_docs, F.lit(False)))
    assert sums.select(F.spark_partition_id()).distinct().count() > 2


def test_edge_case_rows_get_finite_scores(spark, model):
    rows = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert ids(rows) == ids(EDGE_CASE_ROWS) and all(
        -math.inf < row.score < 0 for row in rows
    )
    assert {row[1:3] for row in rows if row.doc_id in (9001, 9002, 9003)} == {(1, 1)}


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = LanguageModel.fit(docs.limit(0), SMALL_CONFIG).score(docs)
    assert scored.select("n_known", "base_score", "score").distinct().collect() == [
        (0, 0, 0)
    ]


def test_network_outperforms_unigram_model_on_held_out_documents(spark, medium_book):
    rows = queries.lm_scoring(spark, medium_book).where("held_out").toPandas()
    assert (rows.score > rows.base_score).mean() > 0.9
    assert (rows.score - rows.base_score).sum() / rows.n_tokens.sum() > 0.05
