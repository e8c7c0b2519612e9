"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from panelrisk.llm.components import connected_components
from panelrisk.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from panelrisk.llm.minhash import Banding
from panelrisk.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ids, prose


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def corpus() -> list[tuple]:
    """Build a loose cluster, a chain with disjoint ends, duplicates and a pair at the threshold."""
    chain_words = prose(400, 1).split()
    distinct_words = [f"w{i}" for i in range(14)]
    texts = [apply_random_edits(prose(150, 0), seed % 5, seed) for seed in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose(60, 2)} {prose(40, seed)}" for seed in range(100, 120)]
    texts += [
        " ".join(distinct_words),
        " ".join(distinct_words[:12]),
        "Two words",
        "two  WORDS",
        "two words more",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


ROWS = corpus()


def grams(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


@pytest.fixture(scope="module")
def links():
    shingles = [grams(text) for _, text in ROWS]
    pairs = combinations(range(len(ROWS)), 2)
    overlaps = {(i, j): len(shingles[i] & shingles[j]) for i, j in pairs}
    jaccard = {
        (i, j): n / (len(shingles[i]) + len(shingles[j]) - n)
        for (i, j), n in overlaps.items()
    }
    return {pair: score for pair, score in jaccard.items() if score >= 0.8}


@pytest.fixture(scope="module")
def classes(links):
    clusters = [{row_index} for row_index in range(len(ROWS))]
    for i, j in links:
        merged = clusters[i] | clusters[j]
        for member in merged:
            clusters[member] = merged
    return clusters


def min_doc_id(row_indices) -> int | None:
    return min(
        (ROWS[i][0] for i in row_indices if ROWS[i][0] is not None), default=None
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_texts=7),
        SimilarityConfig(block_texts=7, shard_blocks=20),
    ],
)
def test_clusters_and_link_counts_are_independent_of_tiling(
    spark, links, classes, similarity
):
    degrees = Counter(node for pair in links for node in pair)
    duplicate_counts = Counter(
        node for pair, score in links.items() if score == 1 for node in pair
    )
    actual = cluster_near_duplicates(documents(spark, ROWS), similarity).collect()
    assert 0.8 in links.values() and Counter(map(tuple, actual)) == Counter(
        (
            doc_id,
            min_doc_id(classes[i]),
            len(classes[i]),
            degrees[i],
            duplicate_counts[i],
        )
        for i, (doc_id, _) in enumerate(ROWS)
    )


def test_similar_pairs_link_representatives_of_distinct_shingle_sets(spark, links):
    def get_representative_id(i: int) -> int:
        duplicates = (
            node
            for pair, score in links.items()
            if i in pair and score == 1
            for node in pair
        )
        return min_doc_id({i, *duplicates})

    expected = {
        (*sorted(map(get_representative_id, pair)), score)
        for pair, score in links.items()
        if score < 1
    }
    assert sorted(find_similar_pairs(documents(spark, ROWS)).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_texts=7)]
)
def test_keeps_one_full_row_per_cluster(spark, classes, similarity):
    docs = documents(spark, ROWS)
    deduplicated = drop_near_duplicates(docs, similarity)
    assert deduplicated.columns == docs.columns
    assert ids(deduplicated.collect()) == ids(
        [min_doc_id(cluster)] for cluster in set(map(frozenset, classes))
    )


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark,
):
    n, base_text = 60_000, prose(120, 1)
    near_duplicates = spark.range(n).selectExpr(
        "id AS doc_id", f"concat('{base_text} visit', id) AS text"
    )
    edited_rows = [
        (-1, apply_random_edits(base_text, 2, 1)),
        (-2, apply_random_edits(base_text, 6, 2)),
    ]
    actual = cluster_near_duplicates(
        near_duplicates.union(
            create_small_dataframe(spark, edited_rows, "doc_id long, text string")
        )
    )
    assert sorted(actual.groupBy("class_id", "n_links").count().collect()) == [
        (-2, 0, 1),
        (-1, n, n + 1),
    ]


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(100, 400)]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "node long, root long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 128)
    assert banding == Banding(24, 5) and banding.recall(0.8) >= 0.9999 > Banding(
        23, 5
    ).recall(0.8)
    assert Banding(128 // 6, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)
