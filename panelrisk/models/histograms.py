"""Train multiple trees at once on blocks of binned rows, with one Spark job per tree level.

Tasks build histograms from their blocks, a shuffle aggregates them by tree, and the driver selects
splits from the result, whose size is independent of the row count. Only the smaller child of each
split is computed directly; its sibling is derived by histogram subtraction (Ke et al., 2017).

A histogram holds the row count of each bin, followed by the statistics the objective needs. All
sums are exact, so the trees do not depend on partitioning or row order.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrisk.models.bins import BYTE_VALUES, Bins
from panelrisk.models.blocks import Block, make_rng
from panelrisk.runtime import release_shuffles

ROOT = 1  # Node n has left child 2n and right child 2n + 1
_SUMS_SCHEMA = "tree long, sums binary"
_PARTITIONS_PER_SUM = 6
_MIN_GAIN = 1e-12  # Relative to the node's score; smaller gains are rounding error


class TreeSplit(NamedTuple):
    """A split that sends rows left if their bin for `slot` is in `left_bins`."""

    slot: int
    left_bins: tuple[int, ...]
    gain: float


@dataclass
class Tree:
    """The splits of a tree's internal nodes and the summed statistics of every node."""

    cuts: dict[int, TreeSplit] = field(default_factory=dict)
    sums: dict[int, np.ndarray] = field(default_factory=dict)


class Router:
    """Routes packed rows through decision trees."""

    def __init__(self, bins: Bins, packed: np.ndarray):
        self.bins = bins
        self.packed = packed
        self._unpacked = {}

    def goes_left(self, split: TreeSplit) -> np.ndarray:
        """Return a boolean mask over all rows, true where `split` would send the row left."""
        if split.slot not in self._unpacked:
            self._unpacked[split.slot] = self.bins.unpack(self.packed, split.slot)
        row_bins = self._unpacked[split.slot]
        if self.bins.arities[split.slot]:
            return np.logical_or.reduce([row_bins == code for code in split.left_bins])
        return row_bins <= split.left_bins[-1]

    def rows_at(
        self,
        splits: dict[int, TreeSplit],
        nodes: Sequence[int],
        sample_mask: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the sampled row indices for each of `nodes`, which must be at the same depth."""
        masks = {ROOT: sample_mask}
        for height in reversed(range(nodes[0].bit_length() - 1)):
            parent_masks, masks = masks, {}
            for node in {node >> height for node in nodes}:
                goes_left = self.goes_left(splits[node // 2])
                masks[node] = parent_masks[node // 2] & (
                    ~goes_left if node % 2 else goes_left
                )
        return [np.flatnonzero(masks[node]) for node in nodes]

    def leaves(self, splits: dict[int, TreeSplit]) -> np.ndarray:
        """Return the leaf node ID of each row."""
        dtype = np.min_scalar_type(2 * max(splits, default=0) + 1).type
        leaf_ids = {}
        for node in sorted(splits, reverse=True):
            left, right = (
                leaf_ids.pop(child, dtype(child)) for child in (2 * node, 2 * node + 1)
            )
            leaf_ids[node] = right ^ (
                self.goes_left(splits[node]).view(np.uint8) * (left ^ right)
            )
        return leaf_ids[ROOT] if splits else np.full(self.packed.shape[1], ROOT)

    def histograms(
        self, groups: Sequence[np.ndarray], weights: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Count rows and sum `weights` per group of row indices, shaped (group, statistic, bin)."""
        row_indices = np.concatenate(groups)
        n_cells = len(groups) * BYTE_VALUES
        offsets = np.repeat(np.arange(0, n_cells, BYTE_VALUES), list(map(len, groups)))
        stat_weights = [None, *(weight.take(row_indices) for weight in weights)]
        sums = np.empty((len(stat_weights) * len(groups), sum(self.bins.sizes)))
        cell_indices = np.empty_like(offsets)
        for values, (bin_indices, membership) in zip(self.packed, self.bins.members):
            np.add(offsets, values.take(row_indices, mode="clip"), out=cell_indices)
            byte_sums = np.array(
                [np.bincount(cell_indices, w, n_cells) for w in stat_weights], float
            )
            sums[:, bin_indices] = byte_sums.reshape(-1, BYTE_VALUES) @ membership
        return sums.reshape(len(stat_weights), len(groups), -1).swapaxes(0, 1)


HistogramFn = Callable[[int, dict[int, TreeSplit], Sequence[int]], np.ndarray]


class Objective(Protocol):
    """The training objective of a tree ensemble."""

    def counter(self, bins: Bins, block: Block) -> HistogramFn:
        """Return a function mapping a tree ID, its splits and same-depth nodes to histograms."""

    def worth(self, sums: np.ndarray) -> np.ndarray:
        """Score a leaf from its summed statistics along axis 1. Splits maximise this score."""

    def rank(self, sums: np.ndarray) -> np.ndarray:
        """Return the sort key that orders a categorical slot's bins before splitting."""


@dataclass(frozen=True)
class TreeBuilder:
    """Grows trees up to `depth` levels, sampling a `column_share` fraction of the slots per node."""

    bins: Bins
    objective: Objective
    depth: int
    min_leaf_rows: int
    column_share: float
    seed: int

    def grow(self, blocks: DataFrame, tree_ids: Sequence[int]) -> list[Tree]:
        """Fit one tree per ID in `tree_ids`, excluding holdout blocks."""
        train_blocks = blocks.filter("NOT set_aside")
        trees = {tree_id: Tree() for tree_id in tree_ids}
        n_tasks = min(
            math.ceil(blocks.rdd.getNumPartitions() / _PARTITIONS_PER_SUM), len(trees)
        )
        pending_nodes = {tree_id: [ROOT] for tree_id in trees}
        histograms = {}
        for _ in range(self.depth):
            parents = histograms
            histograms = self._count(train_blocks, n_tasks, trees, pending_nodes)
            for tree_id, node in list(histograms) if parents else ():
                histograms[tree_id, node ^ 1] = (
                    parents.pop((tree_id, node // 2)) - histograms[tree_id, node]
                )
            pending_nodes = {}
            for (tree_id, node), total, split, left in self._best_cuts(histograms):
                tree = trees[tree_id]
                tree.sums[node] = total
                if split:
                    tree.cuts[node] = split
                    tree.sums |= {2 * node: left, 2 * node + 1: total - left}
                    if max(left[0], total[0] - left[0]) >= 2 * self.min_leaf_rows:
                        pending_nodes.setdefault(tree_id, []).append(
                            2 * node + int(2 * left[0] > total[0])
                        )
            if not pending_nodes:
                break
        return list(trees.values())

    def _count(
        self,
        blocks: DataFrame,
        n_tasks: int,
        trees: dict[int, Tree],
        pending_nodes: dict[int, list[int]],
    ) -> dict[tuple[int, int], np.ndarray]:
        """Aggregate the histograms of each tree's `pending_nodes` across all blocks."""
        bins = Bins(self.bins.edges, self.bins.arities)
        objective = self.objective
        splits = {tree_id: trees[tree_id].cuts for tree_id in pending_nodes}

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.read(batches):
                histogram_fn = objective.counter(bins, block)
                for tree_id, nodes in pending_nodes.items():
                    yield _to_record_batch(
                        tree_id, histogram_fn(tree_id, splits[tree_id], nodes)
                    )

        partials_df = blocks.mapInArrow(build_histograms, _SUMS_SCHEMA).repartition(
            n_tasks, "tree"
        )
        totals_df = partials_df.mapInArrow(_sum_histograms, _SUMS_SCHEMA)
        tree_sums = {
            row["tree"]: np.frombuffer(row["sums"])
            for row in totals_df.toArrow().to_pylist()
        }
        release_shuffles(totals_df)
        return {
            (tree_id, node): sums
            for tree_id, nodes in pending_nodes.items()
            for node, sums in zip(
                nodes, tree_sums[tree_id].reshape(len(nodes), -1, sum(bins.sizes))
            )
        }

    def _best_cuts(
        self, node_histograms: dict[tuple[int, int], np.ndarray]
    ) -> Iterator[tuple[tuple[int, int], np.ndarray, TreeSplit | None, np.ndarray]]:
        """Return each node's key, total sums, best split (None if no gain) and left-child sums."""
        n_slots = len(self.bins.sizes)
        node_indices = np.arange(len(node_histograms))
        permutations = [
            make_rng(self.seed, *key).permutation(n_slots) for key in node_histograms
        ]
        is_candidate = np.array(permutations) < math.ceil(self.column_share * n_slots)
        histograms = np.array(list(node_histograms.values()))
        totals = histograms[:, :, self.bins.spans[0]].sum(axis=2, keepdims=True)
        parent_scores = self.objective.worth(totals)
        best_gains = _MIN_GAIN * np.abs(parent_scores[:, 0])
        left_sums = np.zeros(totals.shape[:2])
        splits = [None] * len(node_histograms)
        for slot, span in enumerate(self.bins.spans):
            sums = histograms[:, :, span]
            order = np.broadcast_to(np.arange(sums.shape[2]), sums[:, 0].shape)
            if self.bins.arities[slot]:
                sort_keys = np.where(sums[:, 0] > 0, self.objective.rank(sums), np.inf)
                order = sort_keys.argsort(kind="stable")
                sums = np.take_along_axis(sums, order[:, None], axis=2)
            left = sums.cumsum(axis=2)
            right = totals - left
            gains = (
                self.objective.worth(left) + self.objective.worth(right) - parent_scores
            )
            gains[np.minimum(left[:, 0], right[:, 0]) < self.min_leaf_rows] = -np.inf
            split_indices = gains.argmax(axis=1)
            for i in np.flatnonzero(
                is_candidate[:, slot]
                & (gains[node_indices, split_indices] > best_gains)
            ):
                best_gains[i], left_sums[i] = (
                    gains[i, split_indices[i]],
                    left[i, :, split_indices[i]],
                )
                splits[i] = TreeSplit(
                    slot,
                    tuple(order[i, : split_indices[i] + 1].tolist()),
                    float(best_gains[i]),
                )
        return zip(node_histograms, totals[:, :, 0], splits, left_sums)


def _sum_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for tree_id, sums in zip(batch["tree"].to_pylist(), batch["sums"]):
            totals[tree_id] = totals.get(tree_id, 0) + np.frombuffer(sums.as_buffer())
    return (_to_record_batch(tree_id, sums) for tree_id, sums in totals.items())


def _to_record_batch(tree_id: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"tree": [tree_id], "sums": [sums.tobytes()]})
