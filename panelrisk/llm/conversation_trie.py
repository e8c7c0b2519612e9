"""A conversation trie for finding shared prefixes and the tokens saved by deduplicating them.

`trie_batches.py` builds the compacted trie as many small branches. This module aggregates the
visits to each node, along with their conversations' contributions from deeper branches. Each branch
can then independently expand its edges into one row per turn and compute its subtree totals.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import map_sorted_groups
from panelrisk.llm.joins import ROW_BYTES, lookup
from panelrisk.llm.trie_batches import BatchingConfig, CompactedTrie
from panelrisk.operators.ranking import with_row_number
from panelrisk.runtime import choose_join_strategy, materialize

_IDS_PER_CHUNK = 4096


class _Totals(NamedTuple):
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def with_child(self, child: "_Totals") -> "_Totals":
        ids = (
            conv_id for conv_id in (self.conv_id, child.conv_id) if conv_id is not None
        )
        return _Totals(
            min(ids, default=None),
            self.n_convs + child.n_convs,
            self.n_children + 1,
            self.n_leaves + child.n_leaves,
            self.saved_tokens + child.saved_tokens,
        )

    def with_own_turn(self, n_words: int) -> "_Totals":
        saved_tokens = self.saved_tokens + (self.n_convs - 1) * n_words
        return _Totals(*self[:3], self.n_leaves or 1, saved_tokens)


def number_turns(conversations: DataFrame) -> DataFrame:
    """Number and hash the turns in `conversations` (`conv_id`, `turn`, `role`, `text`) for a trie.

    A null role or text is treated as empty, and texts are never truncated. Turns are ordered by
    `turn`, nulls first, with ties broken by role and then text. A duplicate row counts as another
    turn. Rows with a null `conv_id` form one conversation. Other columns are ignored, and empty
    input produces empty output.

    Returns `conv_id`, a 1-based `depth`, a 128-bit `digest` of role and text, and `n_words`. Each
    conversation also has a root row at depth 0. Only the texts of tied turns are shuffled.
    """
    turn_key = F.struct("conv_id", "turn").alias("slot")
    tied_keys = materialize(conversations.groupBy(turn_key).count().filter("count > 1"))
    tied_keys = tied_keys.hint(
        choose_join_strategy(conversations.sparkSession, ROW_BYTES * tied_keys.count())
    )
    filled_cols = (
        F.expr(f"coalesce(string({name}), '') AS {name}") for name in ("role", "text")
    )
    hashed = (
        conversations.select(turn_key, *filled_cols)
        .join(tied_keys, "slot", "left")
        .selectExpr(
            "slot.*",
            "IF(count > 1, struct(role, text), NULL) AS tie",
            "unhex(left(sha2(concat(string(length(role)), ':', role, text), 256), 32)) AS digest",
            r"bigint(regexp_count(text, '[^\\x20\\x09-\\x0D]+')) AS n_words",
        )
    )
    numbered = with_row_number(materialize(hashed), ["turn", "tie"], ["conv_id"])
    depth_expr = "explode(IF(position = 1, array(0L, 1L), array(position))) AS depth"
    return numbered.selectExpr("*", depth_expr).selectExpr(
        "conv_id",
        "depth",
        "IF(depth > 0, digest, NULL) AS digest",
        "IF(depth > 0, n_words, 0) AS n_words",
    )


@dataclass(frozen=True)
class ConversationTrie:
    """A trie with one node per distinct conversation prefix.

    A node's members are the conversations that start with its prefix. `nodes` holds the `node` id,
    the `parent` id (null for the root), `depth`, the smallest member `conv_id`, the parent's
    smallest member `parent_conv_id`, `n_convs` and `n_children`. Two more columns aggregate over
    the subtree, including the node itself: `n_leaves` counts leaf nodes, and `saved_tokens` sums
    each turn's word count times `n_convs - 1`. `endings` holds the last `node` of each `conv_id`.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def of(
        cls, turns: DataFrame, batching: BatchingConfig = BatchingConfig()
    ) -> "ConversationTrie":
        """Build the trie from the output of `number_turns`.

        Conversations may be of any length, including just a root row, and duplicates are counted
        separately. A conversation with a null id counts as a member, but is only the smallest
        member if it is the only one. Empty input produces no nodes.
        """
        compacted = CompactedTrie.build(turns, batching)
        rows = compacted.edges.unionByName(
            _aggregate_exits(compacted.visits), allowMissingColumns=True
        )
        totals_ddl = ", ".join(f"{name} long" for name in _Totals._fields)
        schema = f"""node binary, parent binary, depth long, parent_conv_id long, {totals_ddl},
            is_top boolean, has_branches boolean"""
        order = [F.desc_nulls_first("depth")]
        nodes = materialize(
            map_sorted_groups(rows, ["branch"], order, _expand_branch, schema)
        )

        parents = nodes.filter("has_branches")
        parents = parents.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        branch_roots = lookup(
            nodes.filter("is_top").drop("parent_conv_id"), parents, "parent", "node"
        )
        nodes = (
            nodes.filter("NOT is_top")
            .unionByName(branch_roots)
            .drop("is_top", "has_branches")
        )
        return cls(
            nodes, compacted.visits.filter("NOT goes_on").select("conv_id", "node")
        )

    def with_ending_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, a hash of the conversation ids ending at each node.

        The ids are sorted ascending and comma-separated, excluding nulls. Hashing is sequential,
        so the ids are concatenated into chunks in parallel, and each node's chunks are then
        streamed through its hash in order.
        """

        def hash_id_chunks(key: tuple, chunks: Iterator[tuple]) -> list[tuple]:
            hasher = hashlib.sha256()
            for index, (_, joined_ids) in enumerate(chunks):
                hasher.update(f"{',' if index else ''}{joined_ids}".encode())
            return [(*key, hasher.hexdigest())]

        chunk_id = F.expr(f"conv_id div {_IDS_PER_CHUNK} AS piece")
        chunks = self.endings.filter("conv_id IS NOT NULL").groupBy("node", chunk_id)
        ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
        chunks = chunks.agg(F.array_join(ids, ",").alias("listed"))
        digests = map_sorted_groups(
            chunks, ["node"], ["piece"], hash_id_chunks, "node binary, ends string"
        )
        digest_col = F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
        return self.nodes.join(digests, "node", "left").select(
            *self.nodes.columns, digest_col
        )


def _aggregate_exits(visits: DataFrame) -> DataFrame:
    """Aggregate each visit's contribution to the totals of the node where it exits its branch."""
    internal_nodes = (
        visits.filter("goes_on").selectExpr("node", "true AS passed").distinct()
    )
    leaf_candidates = visits.filter("is_tip").join(internal_nodes, "node", "left")
    flagged = visits.filter("NOT is_tip").unionByName(
        leaf_candidates, allowMissingColumns=True
    )
    window_spec = "PARTITION BY conv_id ORDER BY depth DESC"
    over_deeper_visits = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    contributions = flagged.selectExpr(
        "branch",
        "node",
        "conv_id",
        f"int(lag(opens) OVER ({window_spec})) AS n_children",
        f"count_if(is_tip AND passed IS NULL) {over_deeper_visits} AS n_leaves",
        f"sum(saved) {over_deeper_visits} AS saved_tokens",
    )
    sum_aggs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _Totals._fields[2:]
    )
    member_aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    return contributions.groupBy("branch", "node").agg(*member_aggs, *sum_aggs)


def _expand_branch(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the nodes of one branch. `rows` must list its exits, then its edges deepest first."""
    totals = {}
    expanded_nodes = []
    branch_parents = set()
    empty_totals = _Totals()
    for depth, parent, nodes, word_counts, exit_node, *exit_totals in rows:
        if depth is None:
            totals[exit_node] = _Totals(*exit_totals)
            if totals[exit_node].n_children:
                branch_parents.add(exit_node)
            continue
        for offset in reversed(range(len(nodes))):
            node = nodes[offset]
            node_parent = nodes[offset - 1] if offset else parent
            totals[node] = totals[node].with_own_turn(word_counts[offset])
            totals[node_parent] = totals.get(node_parent, empty_totals).with_child(
                totals[node]
            )
            expanded_nodes.append(
                (node, node_parent if depth + offset else None, depth + offset)
            )
    for node, parent, depth in expanded_nodes:
        is_branch_root = node == key[0]
        parent_conv_id = None if is_branch_root else totals[parent].conv_id
        flags = is_branch_root and depth > 0, node in branch_parents
        yield node, parent, depth, parent_conv_id, *totals[node], *flags
