"""Hyperparameters and early stopping for gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass

MAX_DELTA_STEP = (
    4.0  # in log-odds; Newton steps overshoot when a probability is far too low
)
HARD_EXAMPLE_THRESHOLD = (
    0.25  # rows with an absolute error this large are sampled for every forest
)


@dataclass(frozen=True)
class EnsembleParams:
    """Boosting hyperparameters. Each round adds one tree; `patience=None` disables early stopping.

    Each forest samples at least `easy_share` of the well-predicted rows, and each of its trees
    subsamples `row_share` of the forest's rows. If trees of the full `depth` overfit from the
    start, training is retried with `shallow_depth`, when set.
    """

    max_rounds: int
    learning_rate: float
    min_leaf_rows: int
    patience: int | None
    seed: int
    depth: int = 5
    shallow_depth: int | None = None
    row_share: float = 0.8
    column_share: float = 0.7
    positive_weight: float = 1.0
    easy_share: float = 1.0

    def last_round(self, losses: Sequence[float]) -> int:
        """Return the round at which training stops if the loss does not improve further."""
        if self.patience is None:
            return self.max_rounds
        return min(find_best_round(losses) + self.patience, self.max_rounds)

    def forest_size(self, max_trees: int) -> int:
        """Return how many trees to train at once: about 1 / learning rate, up to `max_trees`."""
        return min(max_trees, max(round(1 / self.learning_rate), 1))

    def forest_seed(self, n_rounds: int) -> int:
        """Return the random seed for the forest trained after `n_rounds` rounds."""
        return self.seed * 1_000_003 + 7919 * n_rounds


def find_best_round(losses: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the lowest loss."""
    return 1 + min(range(len(losses)), key=losses.__getitem__, default=0)
