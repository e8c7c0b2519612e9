"""Histogram-based gradient boosting for large training sets that are binned once up front."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelrisk.models.bins import Bins
from panelrisk.models.blocks import BLOCKS_SCHEMA, Block, random_from_hashes
from panelrisk.models.histograms import (
    ROOT,
    HistogramFn,
    TreeSplit,
    TreeBuilder,
    Router,
    Tree,
)
from panelrisk.models.recipe import (
    HARD_EXAMPLE_THRESHOLD,
    MAX_DELTA_STEP,
    EnsembleParams,
)
from panelrisk.runtime import RollingTable

_BOOSTED_BLOCKS_SCHEMA = (
    f"{BLOCKS_SCHEMA}, margins binary, n_judged long, losses array<double>"
)


@dataclass(frozen=True)
class NewtonSteps:
    """Binned equivalent of `boosting.newton_steps`. Histograms sum Hessians, then gradients.

    Both are quantized to integer multiples of `unit` so that their sums are exact.
    """

    recipe: EnsembleParams
    seed: int
    base_margin: float
    unit: float

    def counter(self, bins: Bins, block: Block) -> HistogramFn:
        """Sample the forest's rows by error; return a histogram function that subsamples per tree."""
        params, labels, packed, hashes = (
            self.recipe,
            block.labels,
            block.packed,
            block.hashes,
        )
        margins = _get_margins(block, self.base_margin) + math.log(
            params.positive_weight
        )
        prob = (1 + np.tanh(margins / 2)) / 2
        weight = np.where(labels == 1, params.positive_weight, 1.0)
        if params.easy_share < 1:
            sample_rate = np.clip(
                np.abs(labels - prob) / HARD_EXAMPLE_THRESHOLD, params.easy_share, 1
            )
            rows = np.flatnonzero(
                random_from_hashes(hashes, self.seed) < sample_rate * 2**32
            )
            labels, prob, weight = (
                labels[rows],
                prob[rows],
                weight[rows] / sample_rate[rows],
            )
            packed, hashes = packed.take(rows, axis=1), hashes[rows]
        gradient = labels - prob
        hessian = np.maximum(prob * (1 - prob), np.abs(gradient) / MAX_DELTA_STEP)
        hessian = np.maximum(np.ceil(weight * hessian / self.unit), 1) * self.unit
        weights = hessian, np.trunc(weight * gradient / self.unit) * self.unit
        router, cached_totals = Router(bins, packed), []

        def build_histograms(
            tree_id: int, splits: dict[int, TreeSplit], nodes: Sequence[int]
        ) -> np.ndarray:
            is_sampled = random_from_hashes(hashes, self.seed, tree_id) < round(
                params.row_share * 2**32
            )
            if splits or params.row_share <= 0.5:
                return router.histograms(
                    router.rows_at(splits, nodes, is_sampled), weights
                )
            # The root holds most rows, so it is cheaper to subtract unsampled rows from the totals.
            if not cached_totals:
                cached_totals.append(
                    router.histograms([np.arange(len(labels))], weights)
                )
            return cached_totals[0] - router.histograms(
                [np.flatnonzero(~is_sampled)], weights
            )

        return build_histograms

    def worth(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction from a full Newton step."""
        return sums[:, 2] * self.rank(sums)

    def rank(self, sums: np.ndarray) -> np.ndarray:
        """Return the Newton step: the gradient sum divided by the Hessian sum."""
        return sums[:, 2] / np.maximum(sums[:, 1], self.unit)


def binned_forests(
    blocks: DataFrame,
    bins: Bins,
    n_rows: int,
    base_margin: float,
    at_most: int,
    recipe: EnsembleParams,
) -> Iterator[tuple[list[Tree], list[float]]]:
    """Yield forests of up to `at_most` trees, each with the validation loss after every tree."""
    unit = math.ulp(2 * n_rows * max(recipe.positive_weight, 1.0))
    tree_params = recipe.depth, recipe.min_leaf_rows, recipe.column_share
    losses, n_rounds = [], 0
    with RollingTable(blocks) as table:
        while n_trees := min(
            recipe.forest_size(at_most), recipe.last_round(losses) - n_rounds
        ):
            objective = NewtonSteps(
                recipe, recipe.forest_seed(n_rounds), base_margin, unit
            )
            forest = TreeBuilder(bins, objective, *tree_params, objective.seed).grow(
                table.rows, range(n_trees)
            )
            n_rounds += n_trees
            needs_update = recipe.patience or n_rounds < recipe.max_rounds
            forest_losses = (
                _advance(table, bins, objective, forest) if needs_update else []
            )
            losses += forest_losses
            yield forest, forest_losses


def _advance(
    table: RollingTable, bins: Bins, objective: NewtonSteps, forest: Sequence[Tree]
) -> list[float]:
    """Add the forest's predictions to the stored margins; return validation loss after each tree."""
    trees, base_margin = [], objective.base_margin
    for tree in forest:
        node_values = np.zeros(max(tree.sums) + 1)
        node_values[list(tree.sums)] = objective.rank(
            np.array(list(tree.sums.values()))
        )
        trees.append((tree.cuts, objective.recipe.learning_rate * node_values))

    def update_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.read(batches):
            router = Router(bins, block.packed)
            margins = _get_margins(block, base_margin).copy()
            losses = np.zeros(len(trees))
            signs = 1.0 - 2 * block.labels
            for tree_id, (splits, node_values) in enumerate(trees):
                margins += node_values.take(router.leaves(splits), mode="clip")
                if block.set_aside:
                    losses[tree_id] = np.log1p(np.exp(signs * margins)).sum()
            n_validation = pa.array([len(margins) * block.set_aside])
            updated_block = replace(block, margins=margins)
            yield updated_block.as_batch(
                n_judged=n_validation, losses=pa.array([losses])
            )

    # Decimal sums are order-independent, so a no-op tree ties exactly with the previous loss.
    loss_sums = {
        f"after_{n + 1}": F.expr(f"double(sum(CAST(losses[{n}] AS decimal(28, 12))))")
        for n in range(len(trees))
    }
    mean_losses = (
        F.try_divide(total, F.sum("n_judged")).alias(name)
        for name, total in loss_sums.items()
    )
    observation = Observation()
    table.store(
        table.rows.mapInArrow(update_margins, _BOOSTED_BLOCKS_SCHEMA).observe(
            observation, *mean_losses
        )
    )
    return [loss for loss in map(observation.get.get, loss_sums) if loss is not None]


def _get_margins(block: Block, base_margin: float) -> np.ndarray:
    return (
        np.full(len(block.labels), base_margin)
        if block.margins is None
        else block.margins
    )
