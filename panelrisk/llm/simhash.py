"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

1. Documents with the same fingerprint collapse into one node, so duplicates add no further work.
2. The bits are split into blocks. Fingerprints within the Hamming radius differ in at most `radius`
   blocks, so they share a bucket keyed on some combination of the others (Manku et al., 2007).
3. Oversized buckets are split recursively on their unmasked bits. This preserves every edge and
   always terminates, since few unmasked bits allow only a few distinct fingerprints.
4. Buckets are searched with the bit-sliced comparison in `bit_slices.py`. Each task emits only a
   spanning forest of its edges, so the full set of pairs is never materialized as rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelrisk.functions.literals import constant
from panelrisk.llm.batches import map_texts, concat_ranges
from panelrisk.llm.bit_slices import BITS, find_pairs_within_radius
from panelrisk.llm.components import connected_components, find_local_roots
from panelrisk.llm.joins import lookup, select_one_row_per_key, with_group_totals
from panelrisk.llm.text import row_key
from panelrisk.llm.words import Words
from panelrisk.runtime import materialize

_EDGES_SCHEMA = "node long, root long"
_EDGES_PER_TASK = 2**20
_SHINGLES_AT_ONCE = 2**17
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. `key_parts` and `max_bucket` do not affect results."""

    shingle_words: int = 3
    seed: int = 42
    radius: int = 2
    key_parts: int = (
        2  # higher values give smaller buckets but replicate each fingerprint more
    )
    max_bucket: int = 2**16

    def __post_init__(self):
        if min(self.shingle_words, self.key_parts, self.radius + 1) < 1:
            raise ValueError(
                "a shingle needs a word, a key a part, and the radius 0 bits or more"
            )
        if self.max_bucket < 2 ** (self.radius + self.key_parts):
            raise ValueError("buckets this small cannot be split at this radius")

    def finer_masks(self, mask: int) -> list[int]:
        """Return the bucket key masks that extend `mask`.

        Any pair within the radius that matches on `mask` also matches on at least one of them.
        """
        free_bits = [
            1 << n if n < BITS - 1 else -1 << n
            for n in range(BITS)
            if not mask >> n & 1
        ]
        n_blocks = self.radius + self.key_parts
        blocks = [sum(free_bits[offset::n_blocks]) for offset in range(n_blocks)]
        return [
            mask | sum(key_blocks)
            for key_blocks in combinations(blocks, self.key_parts)
        ]


def simhash_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Fingerprint documents and group those within the Hamming radius into connected components.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. All shingles are used, without
    truncation, and a text shorter than the shingle size forms a single shingle. Null, empty or
    blank texts get fingerprint 0, which is matched like any other. Each bit is a strict majority
    vote over the shingles' XXH64 hashes, so ties give 0. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output.

    Returns `doc_id`, `fingerprint` as 16 hexadecimal digits, `component_id` (the component's
    smallest id; null only if all its ids are null) and `component_size`.
    """
    fingerprints = _fingerprint_docs(docs, config)
    return lookup(
        fingerprints, _find_components(fingerprints, config), "node", "draw"
    ).selectExpr(
        "row_key.doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per SimHash component, identified by its `component_id`, with all columns."""
    fingerprints = _fingerprint_docs(docs, config)
    canonical_keys = (
        _find_components(fingerprints, config)
        .selectExpr("keeper AS row_key")
        .distinct()
    )
    row_counts = fingerprints.groupBy("row_key").agg(F.count("*").alias("repeats"))
    return select_one_row_per_key(
        docs, row_counts.join(canonical_keys, "row_key", "left_semi")
    )


def hamming_components(
    nodes: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each non-root fingerprint to its root, the smallest fingerprint in its component.

    `nodes` should be materialized, with distinct fingerprints in `node`.
    """

    def build_spanning_forests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values, ends in _iter_complete_buckets(batches):
            roots = indices = np.arange(len(values))
            for left, right in find_pairs_within_radius(
                values.view(np.uint64), ends, config.radius
            ):
                roots = find_local_roots(len(values), roots[left], roots[right])[roots]
            is_child = roots < indices
            yield pa.record_batch(
                {"node": values[is_child], "root": values[roots[is_child]]}
            )

    bucketed = _assign_buckets(nodes, config).repartition("mask", "key")
    bucketed = bucketed.sortWithinPartitions("mask", "key", "node")
    forests = materialize(bucketed.mapInArrow(build_spanning_forests, _EDGES_SCHEMA))
    # The same edge appears under several keys. Merging forests first avoids most global iterations.
    n_tasks = max(math.ceil(forests.count() / _EDGES_PER_TASK), 1)
    return connected_components(
        forests.repartition(n_tasks).mapInArrow(_merge_forests, _EDGES_SCHEMA)
    )


def compute_fingerprints(
    texts: pa.Array, config: SimHashConfig = SimHashConfig()
) -> np.ndarray:
    """Compute the unsigned SimHash fingerprint of each text."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    shingle_size = config.shingle_words
    strings = words.strings().cast(pa.binary())
    n_words = words.counts()
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    text_indices = np.arange(len(texts)).repeat(n_shingles)

    bit_counts = np.zeros((len(texts), 8, 8))
    for start in range(0, len(shingle_starts), _SHINGLES_AT_ONCE):
        chunk = text_indices[start : start + _SHINGLES_AT_ONCE]
        lengths = np.minimum(n_words[chunk], shingle_size)
        tokens = strings.take(
            concat_ranges(shingle_starts[start : start + len(chunk)], lengths)
        )
        token_lists = pa.ListArray.from_arrays(
            np.r_[0, lengths.cumsum()].astype(np.int32), tokens
        )
        shingles = pc.binary_join(token_lists, b" ").to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(config.seed)), "<u8", len(chunk)
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                256 * chunk + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, BITS) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _fingerprint_docs(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [compute_fingerprints(texts, config).view(np.int64)]

    fingerprints = map_texts(docs, [row_key()], fingerprint_batch, "node long")
    return materialize(fingerprints.withColumn("draw", F.monotonically_increasing_id()))


def _find_components(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint with its component's canonical row key (`keeper`) and size."""
    min_key = F.expr("min(struct(row_key.doc_id IS NULL, row_key)).row_key")
    nodes = fingerprints.groupBy("node").agg(
        min_key.alias("row_key"), F.count("*").alias("n_rows")
    )
    nodes = materialize(nodes)
    components = nodes.join(hamming_components(nodes, config), "node", "left")
    components = components.withColumn("root", F.coalesce("root", "node"))
    aggs = min_key.alias("keeper"), F.sum("n_rows").alias("component_size")
    return with_group_totals(components, "root", "node", *aggs).drop(
        "root", "row_key", "n_rows"
    )


def _assign_buckets(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign each `node` to several (`mask`, `key`) buckets of at most `max_bucket` nodes each."""
    pending, masks = nodes.selectExpr("0L AS mask", "0L AS key", "node"), [0]
    assigned = pending.limit(0)
    while True:
        masks_by_parent = {mask: config.finer_masks(mask) for mask in masks}
        child_masks = constant(masks_by_parent, "map<string, array<bigint>>")[
            F.col("mask").cast("string")
        ]
        bucketed = pending.select(F.explode(child_masks).alias("mask"), "node")
        bucketed = bucketed.selectExpr("mask", "node & mask AS key", "node")
        sizes = bucketed.groupBy("mask", "key").count()
        oversized = materialize(
            sizes.filter(F.col("count") > config.max_bucket).drop("count")
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            return assigned.union(bucketed)
        bucket = F.struct("mask", "key").alias("bucket")
        to_split = lookup(
            bucketed.select("*", bucket), oversized.select(bucket), "bucket", "node"
        )
        pending = materialize(to_split.drop("bucket"))
        assigned = assigned.union(bucketed.join(pending, bucketed.columns, "left_anti"))


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches on bucket boundaries, dropping single-node buckets.

    Yields the nodes and the end offset of each node's bucket.
    """

    def drop_singletons(
        values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        retained_sizes = sizes[sizes > 1]
        return values[(sizes > 1).repeat(sizes)], retained_sizes.cumsum().repeat(
            retained_sizes
        )

    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.c_[buffer, [column.to_numpy() for column in batch.columns]]
        starts = np.r_[
            0, np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        ]
        yield drop_singletons(buffer[2, : starts[-1]], np.diff(starts))
        buffer = buffer[:, starts[-1] :]
    yield drop_singletons(buffer[2], np.array([buffer.shape[1]]))


def _merge_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "root": roots[roots < nodes]}
        )
