"""Combine noisy labelling functions without ground truth, using expectation-maximisation (EM).

Implements the model of Dawid and Skene (1979): given a row's true class, each labeller rejects,
abstains or accepts with its own probabilities, independently of the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.runtime import collect_bounded

REJECT, ABSTAIN, ACCEPT = range(3)
MAX_PATTERNS = 3**12

# Pseudo-counts of the three votes on bad and good rows. Labellers are assumed better than random.
_PRIOR_VOTES = np.array([[1.0, 1.0, 0.1], [0.1, 1.0, 1.0]])


@dataclass(frozen=True)
class LabellingFunction:
    """A labelling heuristic defined by two SQL conditions. It abstains when neither is true."""

    name: str
    rejects: str = "false"
    accepts: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to `REJECT`, `ABSTAIN` or `ACCEPT`."""
        reject_case = F.when(F.expr(self.rejects), REJECT)
        return reject_case.when(F.expr(self.accepts), ACCEPT).otherwise(ABSTAIN)


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and the vote probabilities `chances[labeller, is_good, vote]`."""

    labellers: tuple[LabellingFunction, ...]
    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, labellers: Sequence[LabellingFunction], max_steps: int = 500
    ) -> "LabelModel":
        """Fit on all rows of `df`. Spark counts each vote pattern, which is all that EM needs."""
        patterns = df.groupBy(
            F.array(*(labeller.vote() for labeller in labellers))
        ).count()
        pattern_rows = sorted(
            collect_bounded(patterns, MAX_PATTERNS, "the table of vote patterns")
        )
        votes = np.array([votes for votes, _ in pattern_rows], int).reshape(
            -1, len(labellers)
        )
        counts = np.array([count for _, count in pattern_rows], float)
        one_hot = np.eye(3)[votes]

        p_good = np.where((votes == REJECT).any(axis=1), 0.1, 1.0)
        for _ in range(max_steps):
            weights = np.array([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("cp,plv->lcv", weights, one_hot) + _PRIOR_VOTES
            prior = (weights[1].sum() + 1) / (counts.sum() + 2)
            model = cls(
                tuple(labellers), prior, vote_counts / vote_counts.sum(2, keepdims=True)
            )
            log_odds = model._prior_log_odds() + np.einsum(
                "plv,lv->p", one_hot, model._evidence()
            )
            prev_p_good = p_good
            p_good = 1 / (1 + np.exp(-log_odds))
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self) -> Column:
        """Return the posterior probability that a row is good, given all its votes."""
        terms = (
            F.array(*map(F.lit, log_ratios.tolist()))[labeller.vote()]
            for labeller, log_ratios in zip(self.labellers, self._evidence())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self._prior_log_odds()))))

    def accuracies(self) -> dict[str, float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        p_correct = joint[:, 0, REJECT] + joint[:, 1, ACCEPT]
        coverage = joint[:, :, [REJECT, ACCEPT]].sum(axis=(1, 2))
        return {
            lf.name: float(accuracy)
            for lf, accuracy in zip(self.labellers, p_correct / coverage)
        }

    def _prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def _evidence(self) -> np.ndarray:
        return np.log(self.chances[:, 1] / self.chances[:, 0])
