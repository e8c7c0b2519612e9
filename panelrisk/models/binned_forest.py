"""Multiclass random forest training for large training sets that are binned once up front."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrisk.models.bins import Bins
from panelrisk.models.blocks import Block, random_from_hashes
from panelrisk.models.histograms import (
    HistogramFn,
    TreeSplit,
    TreeBuilder,
    Router,
    Tree,
)

_LEVEL_BYTES = (
    64 * 2**20
)  # Memory budget for one level of histograms across a batch of trees


@dataclass(frozen=True)
class EntropyCriterion:
    """Entropy split criterion with a bootstrap sample per tree. Histograms hold class counts."""

    n_classes: int
    seed: int

    def counter(self, bins: Bins, block: Block) -> HistogramFn:
        """Return a histogram function that draws a Poisson(1) bootstrap sample for each tree."""
        router = Router(bins, block.packed)
        poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
        inverse_cdf = np.searchsorted(poisson_cdf, np.arange(2**16) / 2**16).astype(
            np.uint8
        )

        def build_histograms(
            tree_id: int, splits: dict[int, TreeSplit], nodes: Sequence[int]
        ) -> np.ndarray:
            sample_counts = inverse_cdf.take(
                random_from_hashes(block.hashes, self.seed, tree_id) >> 16
            )
            groups = {}
            for node_index, rows in enumerate(
                router.rows_at(splits, nodes, sample_counts > 0)
            ):
                labels = block.labels.take(rows)
                for label in np.flatnonzero(np.bincount(labels)):
                    groups[node_index, 1 + label] = rows[labels == label]
            sums = np.zeros((len(nodes), 1 + self.n_classes, sum(bins.sizes)))
            if groups:
                resampled = [
                    rows.repeat(sample_counts.take(rows)) for rows in groups.values()
                ]
                sums[*zip(*groups)] = router.histograms(resampled)[:, 0]
                sums[:, 0] = sums.sum(axis=1)
            return sums

        return build_histograms

    def worth(self, sums: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the rows under their empirical class distribution."""
        terms = sums * np.log(np.maximum(sums, 1))
        return terms[:, 1:].sum(axis=1) - terms[:, 0]

    def rank(self, sums: np.ndarray) -> np.ndarray:
        """Return the sort key: entropy, or if binary a class proportion, which gives the best split."""
        return (sums[:, 1] if self.n_classes == 2 else -self.worth(sums)) / sums[
            :, 0
        ].clip(1)


def grow_trees(builder: TreeBuilder, blocks: DataFrame, tree_ids: range) -> list[Tree]:
    """Grow the given trees in batches, using as few passes as the memory budget allows."""
    n_nodes = math.ceil(2**builder.depth / 4)
    tree_bytes = (
        8 * n_nodes * (1 + builder.objective.n_classes) * sum(builder.bins.sizes)
    )
    batches = batched(tree_ids, max(_LEVEL_BYTES // tree_bytes, 1))
    return [tree for batch in batches for tree in builder.grow(blocks, batch)]


def sum_squared_errors(
    blocks: DataFrame, bins: Bins, forest: Sequence[Tree], n_eval_trees: int
) -> tuple[float, float]:
    """Return the SSE of the first `n_eval_trees` trees vs. the forest, and the forest vs. labels."""
    trees = []
    for tree in forest:
        sums = np.array(list(tree.sums.values()))
        probs = np.zeros((max(tree.sums) + 1, sums.shape[1] - 1))
        probs[list(tree.sums)] = sums[:, 1:] / sums[:, :1].clip(1)
        trees.append((tree.cuts, probs.T))

    def compute_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.read(batches):
            router, spread, loss = Router(bins, block.packed), 0.0, 0.0
            leaves = [router.leaves(splits) for splits, _ in trees]
            for label, probs_by_tree in enumerate(zip(*(probs for _, probs in trees))):
                preds = np.array(
                    [
                        node_probs.take(leaf_ids)
                        for node_probs, leaf_ids in zip(probs_by_tree, leaves)
                    ]
                )
                mean = preds.mean(axis=0)
                spread += np.square(preds[:n_eval_trees] - mean).sum()
                loss += np.square(mean - (block.labels == label)).sum()
            yield pa.record_batch({"spread": [spread], "loss": [loss]})

    return tuple(
        blocks.mapInArrow(compute_errors, "spread double, loss double")
        .groupBy()
        .sum()
        .first()
    )
