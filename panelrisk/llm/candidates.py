"""Candidate generation for a MinHash join, partitioned into at most two bounded blocks per task.

Nodes that share an LSH bucket are candidates. Neighbouring nodes are packed into blocks, and two
blocks that share a bucket form a tile. Each candidate pair therefore belongs to exactly one tile,
most texts are shuffled only once, and a hot bucket is spread over many tiles.

For a large group of near-identical texts, the number of tiles would be quadratic in the group size.
To avoid this, members are first compared with the group's consensus n-gram set. Those close enough
to guarantee that any two of them match form a core, and tiles within a core are skipped.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelrisk.llm.joins import lookup, with_group_totals, join_verdicts
from panelrisk.llm.minhash import (
    SimilarityConfig,
    hash_ngram_sets,
    count_intersections,
    set_key,
)
from panelrisk.llm.text import whole_text
from panelrisk.runtime import materialize


@dataclass(frozen=True)
class Candidates:
    """Nodes in at least one candidate pair, with their `buckets`, `block`, `core` and texts."""

    placed: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def among(
        cls, nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
    ) -> "Candidates":
        """Shuffle `nodes` by band hash and fetch the texts of those that share a bucket."""
        collisions = with_group_totals(
            nodes.select(
                "node", "n_grams", "n_rows", F.explode("bands").alias("bucket")
            ),
            "bucket",
            "node",
            F.min("node").alias("leader"),
            F.count("*").alias("n_nodes"),
            having="n_nodes > 1",
        )
        with_leaders = collisions.groupBy("node", "n_grams", "n_rows").agg(
            F.min("leader").alias("leader"), F.collect_set("bucket").alias("buckets")
        )
        assignments = _assign_blocks(
            with_leaders.withColumn("core", F.expr("binary(NULL)")), similarity
        )

        candidate_nodes = nodes.select("node", "row_key", "n_rows").join(
            assignments, "node", "left_semi"
        )
        doc_texts = docs.select("doc_id", whole_text().alias("text"))
        joined, node_info = join_verdicts(doc_texts, candidate_nodes, "inner")
        texts = joined.select(
            "doc_id",
            "text",
            node_info.node.alias("node"),
            node_info.n_rows.alias("n_rows"),
        )
        return cls(assignments, materialize(texts.distinct()), similarity)

    def with_cores(self) -> "Candidates":
        """Find the cores of groups too large for one tile and assign them to separate blocks."""
        large_groups = self.placed.filter("load > 2")
        similarity = self.similarity
        if large_groups.isEmpty():
            return self
        members = large_groups.select("node", "leader", "piece", "n_pieces").join(
            self.texts, "node"
        )

        def compute_consensus(block: pa.Table) -> pa.Table:
            ngrams, counts = np.unique(
                np.concatenate(_build_ngram_sets(block, similarity)), return_counts=True
            )
            majority_ngrams = pa.array([ngrams[2 * counts > len(block)].tobytes()])
            return block.select(["leader", "n_pieces"])[:1].append_column(
                "grams", majority_ngrams
            )

        def find_core_members(block: pa.Table, centres: pa.Table) -> pa.Table:
            centre = np.frombuffer(centres["grams"][0].as_py(), np.uint64)
            in_core = [
                _is_near_centre(ngrams, centre, similarity)
                for ngrams in _build_ngram_sets(block, similarity)
            ]
            cores = pa.array([set_key(centre)] * sum(in_core), pa.binary())
            return pa.table({"node": block["node"].filter(in_core), "core": cores})

        # Results are exact for any centre, so it is enough to compute it from one block per group.
        centres = members.filter("piece = 0").groupBy("leader")
        centres = centres.applyInArrow(
            compute_consensus, "leader long, n_pieces long, grams binary"
        )
        centres = centres.withColumn(
            "piece", F.expr("explode(sequence(0, n_pieces - 1))")
        )
        cogrouped = members.groupBy("leader", "piece").cogroup(
            centres.groupBy("leader", "piece")
        )
        cores = cogrouped.applyInArrow(find_core_members, "node long, core binary")

        nodes_with_cores = self.placed.drop("core").join(cores, "node", "left")
        leader = F.expr("IF(core IS NULL, leader, xxhash64(core))")
        return replace(
            self,
            placed=_assign_blocks(
                nodes_with_cores.withColumn("leader", leader), similarity
            ),
        )

    def core_links(self) -> DataFrame:
        """Return each core node with its core's minimum node as `root` and its in-core `n_links`."""
        members = self.placed.filter("core IS NOT NULL").select(
            "node", "core", "n_rows"
        )
        aggregates = F.min("node").alias("root"), F.sum("n_rows").alias("n_core_rows")
        with_totals = with_group_totals(members, "core", "node", *aggregates)
        return with_totals.selectExpr("node", "root", "n_core_rows - n_rows AS n_links")

    def tiles(self) -> GroupedData:
        """Group the texts by the block pairs in which they have a candidate to verify.

        Each bucket's block list is sharded to keep list sizes bounded for hot buckets.
        """
        members = self.placed.selectExpr(
            "node", "block", "core", "explode(buckets) AS bucket"
        )
        n_shards = 1 + self.placed.count() // self.similarity.shard_blocks
        partner_blocks = _collect_bucket_blocks(members, n_shards).selectExpr(
            "struct(bucket, core) AS seat",
            "shard",
            "filter(met, other -> (other.core = core) IS NOT TRUE).block AS blocks",
        )
        keyed_members = members.withColumn("seat", F.struct("bucket", "core"))
        routes = lookup(
            keyed_members, partner_blocks.filter("size(blocks) > 0"), "seat", "node"
        )
        routes = routes.groupBy("node", "block", "shard").agg(
            F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("partners"),
            F.collect_set("bucket").alias("buckets"),
        )
        replicated = self.texts.join(routes, "node").withColumn(
            "partner", F.explode("partners")
        )
        tile_keys = {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
        }
        return (
            replicated.withColumns(tile_keys)
            .drop("shard", "partners", "partner")
            .groupBy("low", "high")
        )


def verify_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return row indices and Jaccard scores of a tile's candidate pairs that meet the threshold."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    is_candidate = (
        count_intersections(list(tile["buckets"].to_numpy()), left, right) > 0
    )
    if low[0] == high[0]:
        is_candidate = np.triu(is_candidate, 1)
    ngram_sets = _build_ngram_sets(tile, similarity)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    n_shared = count_intersections(ngram_sets, left, right)
    jaccard = n_shared / (sizes[left, None] + sizes[right] - n_shared)
    left_idx, right_idx = np.nonzero(is_candidate & (jaccard >= similarity.threshold))
    return left[left_idx], right[right_idx], jaccard[left_idx, right_idx]


def _collect_bucket_blocks(members: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per (bucket, core, shard), with the bucket's blocks in that shard as `met`."""
    bucket_blocks = members.groupBy(
        "bucket", F.pmod("block", F.lit(n_shards)).alias("shard")
    ).agg(F.expr("collect_set(struct(core, block)) AS met"))
    if (
        n_shards == 1
    ):  # a single shard already lists all of the bucket's cores, so skip the join
        return bucket_blocks.withColumn(
            "core", F.expr("explode(array_distinct(met.core))")
        )
    return lookup(
        bucket_blocks, members.select("bucket", "core").distinct(), "bucket", "shard"
    )


def _assign_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a `block` per `leader`, hash-partitioning groups with too many nodes or n-grams.

    Groups well below the limits are split by the square root of their size to balance task runtimes.
    """
    load = F.greatest(
        F.count("*") / similarity.block_texts, F.sum("n_grams") / similarity.block_grams
    )
    n_splits = F.greatest(F.ceil(load), F.floor(F.sqrt(F.count("*")) / 4))
    materialized = materialize(
        nodes.select("node", "n_grams", "n_rows", "leader", "core", "buckets")
    )
    aggregates = (
        load.alias("load"),
        n_splits.alias("n_pieces"),
        F.min("node").alias("least"),
    )
    with_totals = with_group_totals(materialized, "leader", "node", *aggregates)
    # Offset by the minimum node's hash so that `piece` 0 is never empty.
    split_id = F.expr("pmod(bigint(hash(node)) - hash(least), n_pieces)")
    return materialize(
        with_totals.withColumns(
            {"piece": split_id, "block": F.xxhash64("leader", split_id)}
        )
    )


def _build_ngram_sets(
    table: pa.Table, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return (
        hash_ngram_sets(table["text"].combine_chunks(), similarity.gram_words)
        if len(table)
        else []
    )


def _is_near_centre(
    ngrams: np.ndarray, centre: np.ndarray, similarity: SimilarityConfig
) -> bool:
    """Check that `ngrams` differs from `centre` by under half the total allowed for a matching pair.

    Two sets that together miss m of the centre's n-grams and add e others have a Jaccard similarity
    of at least (len(centre) - m) / (len(centre) + e).
    """
    n_shared = len(np.intersect1d(ngrams, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_extra = len(ngrams) - n_shared
    threshold = similarity.threshold
    return 2 * (n_missing + threshold * n_extra) < (1 - threshold) * len(centre)
