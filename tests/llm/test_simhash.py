"""Test SimHash fingerprints and connected components against brute-force references."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from panelrisk.llm import queries, simhash
from panelrisk.llm.bit_slices import (
    to_bit_planes,
    find_pairs_within_radius,
    find_lanes_within_radius,
)
from panelrisk.llm.simhash import (
    SimHashConfig,
    drop_simhash_duplicates,
    compute_fingerprints,
    hamming_components,
    simhash_components,
)
from panelrisk.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ids, prose, read_table_rows

LONG_TEXT = prose(4000, 0)
ROWS = [(n, f"{LONG_TEXT} {prose(3 * n, n)}") for n in range(25)] + [
    (30, "One"),
    (31, "one  TWO"),
    (32, "one\ttwo\n"),
    (33, "a b c d"),
    (34, "É b c"),
    (35, "é b c"),
    *EDGE_CASE_ROWS,
]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int = 2) -> np.ndarray:
    """Return the reachability matrix of fingerprints linked within Hamming distance `radius`."""
    values = np.array(fingerprints, np.uint64)
    reachable = np.bitwise_count(values[:, None] ^ values) <= radius
    while (
        (expanded := reachable.astype(np.float32) @ reachable.astype(np.float32) > 0)
        != reachable
    ).any():
        reachable = expanded
    return reachable


def reference_rows(rows: list[tuple]) -> Counter:
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    expected = Counter()
    for row, fingerprint, reachable in zip(
        rows, fingerprints, reference_components(fingerprints)
    ):
        member_ids = (
            rows[n][0] for n in np.flatnonzero(reachable) if rows[n][0] is not None
        )
        expected[
            row[0],
            f"{fingerprint:016x}",
            min(member_ids, default=None),
            reachable.sum(),
        ] += 1
    return expected


def make_clustered_fingerprints(n_values: int) -> np.ndarray:
    """Generate distinct fingerprints, mostly by flipping a few bits of an earlier one."""
    rng = np.random.default_rng(0)
    values = [0, 2**64 - 1, *rng.integers(0, 2**64, 4, np.uint64).tolist()]
    while len(values) < n_values:
        bits_to_flip = rng.choice(64, rng.integers(1, 5), replace=False).tolist()
        values.append(
            values[rng.integers(len(values))] ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(values, np.uint64))


def test_fingerprints_match_reference_when_shingles_are_batched(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 1000)
    texts = [text or "" for _, text in ROWS]
    assert compute_fingerprints(pa.array(texts)).tolist() == list(
        map(plain_fingerprint, texts)
    )


def test_shingle_hash_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("é b c"))).first()[0]
    assert compute_fingerprints(pa.array(["é B\nc"])).view(np.int64)[0] == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_pair_search_matches_popcount(radius):
    values = np.sort(
        np.r_[make_clustered_fingerprints(700), make_clustered_fingerprints(20)]
    )
    ends = np.repeat([1, 64, 129, len(values)], [1, 63, 65, len(values) - 129])
    actual = [
        pair
        for pairs in find_pairs_within_radius(values, ends, radius)
        for pair in zip(*pairs)
    ]
    pairs_within_radius = zip(
        *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius)
    )
    assert actual == [(i, j) for i, j in pairs_within_radius if i < j < ends[i]] != []


def test_block_scan_exits_early_when_all_lanes_exceed_radius():
    rng = np.random.default_rng(0)
    values, query_values = (rng.integers(0, 2**64, n, np.uint64) for n in (640, 10))
    truncated_planes = to_bit_planes(values)[:32]
    lanes = np.full(10, 2**64 - 1, np.uint64)
    assert (
        len(
            find_lanes_within_radius(
                truncated_planes, query_values, np.arange(10), lanes, 2
            )[0]
        )
        == 0
    )


@pytest.mark.parametrize(
    "settings", [SimHashConfig(max_bucket=24), SimHashConfig(radius=3, key_parts=1)]
)
def test_splitting_oversized_buckets_preserves_components(spark, settings):
    values = make_clustered_fingerprints(600)
    signed = values.view(np.int64)
    nodes = create_small_dataframe(
        spark, [(value,) for value in signed.tolist()], "node long"
    )
    roots = [
        signed[reachable].min()
        for reachable in reference_components(values, settings.radius)
    ]
    expected = {node: root for node, root in zip(signed, roots) if root < node}
    assert dict(hamming_components(nodes, settings).collect()) == expected
    bucket_sizes = (
        simhash._assign_buckets(nodes, settings).groupBy("mask", "key").count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= settings.max_bucket


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    docs = documents(spark, ROWS)
    expected = reference_rows(ROWS)
    assert Counter(map(tuple, simhash_components(docs).collect())) == expected
    assert (
        len(
            {fingerprint for _, fingerprint, component, _ in expected if component == 0}
        )
        > 1
    )
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert ids(deduplicated_df.collect()) == ids(
        row for row in expected if row[0] == row[2]
    )


def test_simhash_dedup_matches_reference_on_full_table(spark, medium_book):
    actual = queries.simhash_dedup(spark, medium_book).collect()
    assert Counter(map(tuple, actual)) == reference_rows(read_table_rows(medium_book))
