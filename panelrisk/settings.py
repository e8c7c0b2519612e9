"""Date and policy settings for a loan book.

An input folder can override any setting in `settings.json`, for example
`{"calendar": {"labelled_end": "2025-09"}, "routing": {"escalate_above": 0.8}}`.
"""

import re
from dataclasses import dataclass, fields, replace

from panelrisk.functions.dates import MonthRange, shift_month


@dataclass(frozen=True)
class Calendar:
    """Training, validation and scoring splits by month and loan. All bounds are inclusive."""

    train_end: str = "2024-06"
    labelled_end: str = "2025-06"
    observed_end: str = "2025-12"  # labels reflect events up to this month
    cohort_month: str = "2024-07"  # start month for projections
    train_percent: int = 70  # percentage of loans eligible for training

    def __post_init__(self) -> None:
        for month in (
            self.train_end,
            self.labelled_end,
            self.observed_end,
            self.cohort_month,
        ):
            if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
                raise ValueError(f"{month!r} is not a month of the form YYYY-MM")
        if not self.train_end < self.labelled_end <= self.observed_end:
            raise ValueError(
                "the calendar needs train_end < labelled_end <= observed_end"
            )

    def labelled_until(self, month: str) -> "Calendar":
        """Return a calendar labelled through `month`, with the last 12 months for validation.

        The calendar is returned unchanged if its labels already end at `month`.
        """
        if month == self.labelled_end:
            return self
        end_months = {
            "labelled_end": month,
            "observed_end": max(month, self.observed_end),
        }
        start = shift_month(month, -11)
        return replace(
            self, train_end=shift_month(start, -1), cohort_month=start, **end_months
        )

    @property
    def train_months(self) -> MonthRange:
        """The months eligible for training."""
        return MonthRange(last=self.train_end)

    @property
    def validation_months(self) -> MonthRange:
        """The labelled months after the training period."""
        return MonthRange(shift_month(self.train_end, 1), self.labelled_end)

    @property
    def labelled_months(self) -> MonthRange:
        """The training and validation months combined."""
        return MonthRange(last=self.labelled_end)

    @property
    def scoring_months(self) -> MonthRange:
        """The months that have no labels yet."""
        return MonthRange(first=shift_month(self.labelled_end, 1))


@dataclass(frozen=True)
class TrustPenalties:
    """Penalties per defect type, subtracted from a record's initial trust score of 1."""

    rule_point: float = 0.12
    balance_conflict: float = 0.25
    status_conflict: float = 0.15
    rate_conflict: float = 0.10
    stale_month: float = 0.025
    max_stale_months: float = 6.0


@dataclass(frozen=True)
class FusionWeights:
    """Weights of the three signals in the anomaly score."""

    rules: float = 0.45
    outlier: float = 0.15
    exception: float = 0.40
    saturating_hits: int = (
        5  # the rule signal saturates at this many violations and conflicts
    )


@dataclass(frozen=True)
class RoutingThresholds:
    """Thresholds for manual review and escalation. All comparisons are strict."""

    escalate_above: float = 0.7
    review_above: float = 0.4
    review_trust_below: float = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Early stopping and partitioning for tree ensembles. Ensemble size depends on the data."""

    max_risk_trees: int = 800
    max_exception_trees: int = 500
    max_permutation_trees: int = 150
    max_forest_trees: int = 512
    patience: int = (
        50  # stop boosting after this many trees without a better holdout loss
    )
    trees_at_once: int = (
        25  # maximum trees per batch; with 1, boosting is fully sequential
    )
    forest_tolerance: float = (
        0.005  # stop when an infinite forest would gain less than this
    )
    rows_per_partition: int = (
        50_000  # for small training sets; large ones use larger partitions
    )
    seed: int = 42
    bin_once_from_rows: int = 200_000  # smaller training sets use Spark ML's forests


@dataclass(frozen=True)
class IntervalConfig:
    """Settings for estimating the error margin around the champion model's probabilities."""

    # With two or more folds, each loan's errors are computed with an out-of-fold calibrator.
    cross_fit_folds: int = 0

    def __post_init__(self) -> None:
        if self.cross_fit_folds != 0 and not 2 <= self.cross_fit_folds <= 100:
            raise ValueError(
                "cross-fitting takes from 2 to 100 folds, and 0 turns it off"
            )


@dataclass(frozen=True)
class DraftingConfig:
    """Hosted LLM settings for drafting notes. Without a `url`, notes use a fixed template."""

    url: str = ""
    model: str = ""
    max_tokens: int | None = (
        None  # defaults to the model's limit; truncated drafts are rejected
    )
    n_tasks: int = 8  # number of tasks sending requests concurrently
    notes_per_task: int = (
        250  # approximate cap on requests repeated after a task failure
    )


@dataclass(frozen=True)
class Settings:
    """All settings for one loan book."""

    calendar: Calendar = Calendar()
    trust: TrustPenalties = TrustPenalties()
    fusion: FusionWeights = FusionWeights()
    routing: RoutingThresholds = RoutingThresholds()
    training: TrainingConfig = TrainingConfig()
    intervals: IntervalConfig = IntervalConfig()
    drafting: DraftingConfig = DraftingConfig()

    @classmethod
    def from_dict(cls, overrides: dict) -> "Settings":
        """Return the defaults with `overrides` applied. Unknown keys raise an error."""
        sections = {section.name: section.type for section in fields(cls)}
        if unknown := sorted(set(overrides) - set(sections)):
            raise ValueError(
                f"unknown settings {unknown}; expected some of {sorted(sections)}"
            )
        return cls(
            **{name: sections[name](**values) for name, values in overrides.items()}
        )
