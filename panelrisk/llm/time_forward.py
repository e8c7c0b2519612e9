"""Merkle trees built with time-forward processing (Chiang et al., 1995; Arge, 2003).

Nodes are labelled in post-order and communicate only through a priority queue of messages keyed by
the recipient's label. A sweep in ascending label order delivers the child digests to each node. A
sweep in descending label order delivers the parent's proof to each node.

Spark's sorted shuffle serves as the external-memory part of the queue. Each task merges its
partition with a heap of the messages sent during the sweep, which holds only a few per level. To
sweep in parallel, the trees are split into tiers of a few levels and each tier into blocks, whose
roots are the leaves of the next tier.
"""

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import map_sorted_groups
from panelrisk.runtime import materialize

SELF = "*"  # placeholder for the node itself among its siblings in a proof step
_LEVELS = 64  # label = _LEVELS * (end of the node's leaf span) + level


@dataclass(frozen=True)
class TreeShape:
    """Children per parent and levels per tier. `tier_levels` does not affect any digest."""

    fan_out: int = 2
    tier_levels: int = 12

    def __post_init__(self):
        if self.fan_out < 2 or self.tier_levels < 1 or self.block_leaves > 2**48:
            raise ValueError(
                "a parent needs two children, and a block from 2 to 2**48 leaves"
            )

    @property
    def block_leaves(self) -> int:
        """The number of leaves in a full block."""
        return self.fan_out**self.tier_levels

    def parent(self, label: int) -> int:
        """Return the label of a node's parent."""
        end, level = divmod(label, _LEVELS)
        span = self.fan_out ** (level + 1)
        return (end + -end % span) * _LEVELS + level + 1

    def children(self, label: int) -> range:
        """Return a node's child labels from left to right. Trailing children may not exist."""
        step = self.fan_out ** (label % _LEVELS - 1) * _LEVELS
        return range(label - 1 - (self.fan_out - 1) * step, label, step)

    def is_top(self, label: int, n_leaves: int) -> bool:
        """Check if a node is the root of its block, given its tree's `n_leaves` in this tier."""
        return self.fan_out ** (label % _LEVELS) >= min(n_leaves, self.block_leaves)


class MessageQueue:
    """Merges `(label, content)` messages from a sorted stream and `send` by ascending label."""

    def __init__(self, sorted_messages: Iterable[tuple]):
        self._stored = iter(sorted_messages)
        self._heap = []
        self._n_sent = 0

    def send(self, label: int, content) -> None:
        """Enqueue a message for a label that has not been visited yet."""
        self._n_sent += 1
        heapq.heappush(self._heap, (label, self._n_sent, content))

    def __iter__(self) -> Iterator[tuple[int, list]]:
        """Yield each label with its messages: stored ones first, then sent ones in send order."""
        heap, stored = self._heap, next(self._stored, None)
        while stored or heap:
            label = min(message[0] for message in (stored, *heap[:1]) if message)
            inbox = []
            while stored and stored[0] == label:
                inbox.append(stored[1])
                stored = next(self._stored, None)
            while heap and heap[0][0] == label:
                inbox.append(heapq.heappop(heap)[2])
            yield label, inbox


@dataclass(frozen=True)
class HashForest:
    """All nodes of a set of Merkle trees, as one materialized DataFrame per tier."""

    shape: TreeShape
    tiers: list[DataFrame]

    @classmethod
    def build(
        cls, leaves: DataFrame, max_leaves: int, shape: TreeShape
    ) -> "HashForest":
        """Build bottom-up from `leaves`: `tree`, 0-based `position`, `n_leaves`, `digest`, `item`.

        Each tree must have at most `max_leaves` leaves.
        """
        tiers = [materialize(_sweep_up(leaves, shape))]
        while shape.block_leaves ** len(tiers) < max_leaves:
            block_roots = (
                tiers[-1]
                .filter("is_top")
                .selectExpr(
                    "tree",
                    "block AS position",
                    f"(n_leaves - 1) div {shape.block_leaves} + 1 AS n_leaves",
                    "digest",
                    "item",
                )
            )
            tiers.append(materialize(_sweep_up(block_roots, shape)))
        return cls(shape, tiers)

    def roots(self) -> DataFrame:
        """Return the root `digest` of each `tree`."""
        return self.tiers[-1].filter("is_top").select("tree", "digest")

    def proofs(self, root_proofs: DataFrame) -> DataFrame:
        """Build inclusion proofs top-down from each `tree`'s root `proof` and `note`.

        Returns each leaf's `tree`, `position`, `item`, `digest` and `proof`, plus its tree's
        `note`. A proof lists its steps from the leaf upwards, each followed by a space. A step
        concatenates a parent's child digests, with SELF in place of the child on the leaf's path.
        """
        messages = root_proofs.withColumn("position", F.lit(0).cast("long"))
        for tier in reversed(self.tiers):
            messages = _sweep_down(tier, messages, self.shape)
        return messages


def _sweep_up(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    def compute_digests(key: tuple, messages: Iterator[tuple]) -> Iterator[tuple]:
        queue = MessageQueue((label, content) for label, *content in messages)
        for label, inbox in queue:
            if label % _LEVELS:
                digest = hashlib.sha256("".join(inbox).encode()).hexdigest()
                item, children = None, inbox
            else:
                (digest, item), children = inbox[0], []
            if not (is_block_root := shape.is_top(label, n_leaves=key[-1])):
                queue.send(shape.parent(label), digest)
            yield key[0], item, *key[1:], label, is_block_root, digest, children

    messages = leaves.selectExpr(
        "tree",
        f"position div {shape.block_leaves} AS block",
        "n_leaves",
        f"(position % {shape.block_leaves} + 1) * {_LEVELS} AS label",
        "digest",
        "item",
    )
    schema = """block long, n_leaves long, label long, is_top boolean, digest string,
        children array<string>"""
    return _sweep(
        messages, ["tree", "block", "n_leaves"], F.asc("label"), compute_digests, schema
    )


def _sweep_down(
    tier: DataFrame, parent_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    def build_proofs(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        (tree, block), (*_, root_proof, note) = key, next(rows)
        queue = MessageQueue((-label, node[:3]) for label, *node in rows)
        for neg_label, ((digest, item, children), *parent_messages) in queue:
            proof = parent_messages[0] if parent_messages else root_proof
            if not children:
                position = block * shape.block_leaves + -neg_label // _LEVELS - 1
                yield tree, item, position, digest, proof, note
                continue
            for i, child in enumerate(shape.children(-neg_label)[: len(children)]):
                step = "".join([*children[:i], SELF, *children[i + 1 :]])
                queue.send(-child, f"{step} {proof}")

    nodes = tier.select("tree", "block", "label", "digest", "item", "children")
    block_proofs = parent_proofs.selectExpr(
        "tree", "position AS block", "proof", "note"
    )
    rows = nodes.unionByName(block_proofs, allowMissingColumns=True)
    schema = "position long, digest string, proof string, note string"
    return _sweep(
        rows, ["tree", "block"], F.desc_nulls_first("label"), build_proofs, schema
    )


def _sweep(
    df: DataFrame,
    block_keys: list[str],
    order: Column,
    visit: Callable,
    extra_schema: str,
):
    """Apply `visit` to each block. It must yield `tree`, `item` and the `extra_schema` columns."""
    dtypes = dict(df.dtypes)
    schema = f"tree {dtypes['tree']}, item {dtypes['item']}, {extra_schema}"
    return map_sorted_groups(df, block_keys, [order], visit, schema)
