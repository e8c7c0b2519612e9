"""Batched insertion of conversations into a prefix trie, using z-fast tries that fit in one task.

A path is a run of consecutive turns from one conversation, and a branch is the set of paths that
start at the same node. In each round, every branch inserts a random batch of bounded size. Its
other paths are sharded across as many tasks as needed and find their exit points from the batch by
fat binary search. Their unmatched suffixes form smaller branches, since a prefix shared by many
paths is almost certainly in the batch. The number of rounds is therefore logarithmic, with the
number of paths per batch as the base, regardless of skew.

A node's id is a 128-bit hash of its prefix: the XOR of its turn hashes, each salted with its depth.
This can be computed incrementally, so no task needs a whole conversation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.hashing import uniform
from panelrisk.llm.batches import map_sorted_groups
from panelrisk.llm.joins import with_group_totals
from panelrisk.llm.z_fast import ZFastTrie
from panelrisk.runtime import materialize

# A run of nodes starting at `depth` below the node `parent`, with the word count of each turn.
_RUN_COLUMNS = ["depth", "parent", "nodes", "words"]
_PATH_COLUMNS = [*_RUN_COLUMNS, "conv_id", "goes_on"]
_OUTCOMES_SCHEMA = """kind string, branch binary, depth long, parent binary, nodes array<binary>,
    words array<bigint>, conv_id long, goes_on boolean, saved long, opens boolean, is_tip boolean"""


@dataclass(frozen=True)
class BatchingConfig:
    """Turns per path, per batch and per shard of non-batch paths. These do not affect results."""

    path_turns: int = 256
    batch_turns: int = 2**14
    shard_turns: int = 2**18

    def __post_init__(self):
        if min(self.path_turns, self.batch_turns, self.shard_turns) < 1:
            raise ValueError("a path, a batch and a shard each need a turn")


@dataclass(frozen=True)
class CompactedTrie:
    """The compacted `edges` of every `branch`, and the conversations' `visits` to each branch.

    A visit enters its branch at `depth` and exits at `node`. `goes_on` is true if the conversation
    continues from there. `saved` is the word count of the turns that were already in the branch,
    and `opens` is true if there were none. `is_tip` is true if the visit created a leaf of the
    branch.
    """

    edges: DataFrame
    visits: DataFrame

    @classmethod
    def build(cls, turns: DataFrame, config: BatchingConfig) -> "CompactedTrie":
        """Insert all conversations, materializing each round so executor loss reruns only one."""
        paths = materialize(_build_paths(turns, config.path_turns))
        rounds = []
        for round_no in count():
            rounds.append(materialize(_insert_batches(paths, config, round_no)))
            paths = rounds[-1].filter("kind = 'rest'").select(_PATH_COLUMNS)
            if not paths.count():
                break
        outcomes = reduce(DataFrame.union, rounds)
        visits = outcomes.filter("kind = 'visit'").withColumn("node", F.col("nodes")[0])
        edges = outcomes.filter("kind = 'edge'").select("branch", *_RUN_COLUMNS)
        return cls(edges, visits.drop("kind", "parent", "nodes", "words"))


def _build_paths(turns: DataFrame, path_turns: int) -> DataFrame:
    def node_id_sql(high: str, low: str) -> str:
        return f"unhex(concat(lpad(hex({high}), 16, '0'), lpad(hex({low}), 16, '0')))"

    path_window = (
        "OVER (PARTITION BY conv_id, path ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    hashed = turns.withColumn("path", F.expr(f"depth div {path_turns}")).selectExpr(
        "*",
        f"bit_xor(xxhash64(1, bigint(depth), digest)) {path_window} AS high",
        f"bit_xor(xxhash64(2, bigint(depth), digest)) {path_window} AS low",
    )
    grouped = hashed.groupBy("conv_id", "path").agg(
        F.expr("sort_array(collect_list(struct(depth, high, low, n_words))) AS turns"),
        *(F.expr(f"max_by({half}, depth) AS own_{half}") for half in ("high", "low")),
    )
    conv_window = "PARTITION BY conv_id ORDER BY path"
    chained = grouped.selectExpr(
        "*",
        f"own_high ^ bit_xor(own_high) OVER ({conv_window} ROWS UNBOUNDED PRECEDING) AS high",
        f"own_low ^ bit_xor(own_low) OVER ({conv_window} ROWS UNBOUNDED PRECEDING) AS low",
        f"lead(path) OVER ({conv_window}) IS NOT NULL AS goes_on",
    )
    return chained.selectExpr(
        "bigint(turns[0].depth) AS depth",
        f"{node_id_sql('high', 'low')} AS parent",
        f"transform(turns, turn -> {node_id_sql('high ^ turn.high', 'low ^ turn.low')}) AS nodes",
        "turns.n_words AS words",
        "bigint(conv_id) AS conv_id",
        "goes_on",
    )


def _insert_batches(
    paths: DataFrame, config: BatchingConfig, round_no: int
) -> DataFrame:
    with_draws = paths.withColumns(
        {
            "branch": F.col("nodes")[0],
            "draw": uniform("conv_id", "depth", F.lit(round_no)),
        }
    )
    totals = F.sum(F.size("nodes")).alias("n_turns"), F.min("draw").alias("least_draw")
    with_totals = with_group_totals(with_draws, "branch", "conv_id", *totals)
    in_batch = f"draw = least_draw OR draw * n_turns < {config.batch_turns}"
    n_shards = f"((n_turns - 1) div {config.shard_turns} + 1)"
    shards = f"""IF({in_batch}, sequence(0, {n_shards} - 1),
                    array(pmod(xxhash64(conv_id), {n_shards})))"""
    sharded = with_totals.selectExpr(
        "branch",
        f"explode({shards}) AS shard",
        f"{in_batch} AS in_batch",
        *_PATH_COLUMNS,
    )
    order = [F.desc("in_batch"), "conv_id"]
    return map_sorted_groups(
        sharded, ["branch", "shard"], order, _insert_and_search, _OUTCOMES_SCHEMA
    )


def _insert_and_search(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Build the batch's trie in each shard and look up other paths. Only shard 0 emits the trie."""
    (branch, shard), trie = key, ZFastTrie()

    def slice_path(path: list, start: int, end: int | None = None) -> tuple:
        depth, parent, nodes, word_counts, *_ = path
        slice_parent = nodes[start - 1] if start else parent
        return (
            branch,
            depth + start,
            slice_parent,
            nodes[start:end],
            word_counts[start:end],
        )

    def build_visit(
        path: list, n_shared: int, n_consumed: int, is_tip: bool = False
    ) -> tuple:
        depth, _, nodes, word_counts, conv_id, continues = path
        location = branch, depth, None, [nodes[n_consumed - 1]], None
        continues = continues or n_consumed < len(nodes)
        return (
            "visit",
            *location,
            conv_id,
            continues,
            sum(word_counts[:n_shared]),
            not n_shared,
            is_tip,
        )

    for in_batch, group in groupby(rows, lambda row: row[0]):
        paths = ((path, path[2]) for _, *path in group)
        if not in_batch:
            for path, nodes in paths:
                _, n_shared = trie.exit(nodes)
                yield build_visit(path, n_shared, n_shared)
                if n_shared < len(nodes):
                    yield "rest", *slice_path(path, n_shared), *path[
                        4:
                    ], None, None, None
            continue
        batch = [(path, nodes, trie.insert(nodes, path)) for path, nodes in paths]
        if shard == 0:
            edges = [
                slice_path(node.payload, node.top, node.bottom)
                for node in trie.by_name.values()
            ]
            yield from (("edge", *edge, *[None] * 5) for edge in edges)
            parent_ids = {parent for _, _, parent, _, _ in edges}
            for path, nodes, n_shared in batch:
                is_tip = n_shared < len(nodes) and nodes[-1] not in parent_ids
                yield build_visit(path, n_shared, len(nodes), is_tip)
