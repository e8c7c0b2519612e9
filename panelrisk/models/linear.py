"""Linear models represented as lists of terms and scored with Spark SQL expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelrisk.domain import PROBABILITY_COLUMNS, STATES
from panelrisk.functions.literals import double, text
from panelrisk.functions.numeric import sigmoid
from panelrisk.models.encoding import (
    VECTOR,
    ClassCounts,
    Scaler,
    as_vector,
    build_training_set,
)
from panelrisk.operators.features import FEATURES
from panelrisk.runtime import collect_bounded
from panelrisk.settings import TrainingConfig

MAX_TERMS = 100_000

# Input features of the logistic regression baseline.
LINEAR_INPUTS = (
    "interest_rate",
    "loan_age_months",
    "balance_ratio",
    "days_past_due",
    "status_ord",
    "n_delinq_last_12m",
    "rate_spread_vs_month",
    "trust_score",
)


@dataclass(frozen=True)
class Term:
    """A coefficient applied to either a `category` indicator or a standardised numeric feature."""

    feature: str
    weight: float
    center: float = 0.0
    spread: float = 1.0
    category: str = ""

    def __post_init__(self) -> None:
        if self.feature not in FEATURES:
            raise ValueError(f"{self.feature!r} is not a model feature")


@dataclass(frozen=True)
class LinearModel:
    """Models log-odds as an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, weights_df: DataFrame, name: str) -> "LinearModel":
        """Load the single-outcome model `name` from a `model_weights` table."""
        return cls.from_rows(_collect_terms(weights_df, name))

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> "LinearModel":
        """Build a model from rows of a `model_weights` table."""
        terms = [
            Term(row.feature, row.weight, row.center, row.spread, row.category)
            for row in sorted(rows, key=lambda row: (row.feature, row.category))
            if row.feature != "intercept"
        ]
        return cls(
            sum(row.weight for row in rows if row.feature == "intercept"), tuple(terms)
        )

    @classmethod
    def constant(cls, counts: ClassCounts) -> "LinearModel":
        """Build a model that predicts the smoothed base rate, as a fallback for degenerate targets."""
        odds = (counts.positives + 0.5) / (counts.negatives + 0.5)
        return cls(
            math.log(odds), tuple(Term(feature, 0.0) for feature in LINEAR_INPUTS)
        )

    @property
    def features(self) -> list[str]:
        """The distinct features used by the model's terms."""
        return list(dict.fromkeys(term.feature for term in self.terms))

    def by_size(self) -> list[Term]:
        """Return the terms sorted by descending absolute weight, breaking ties by name."""
        return sorted(
            self.terms,
            key=lambda term: (-abs(term.weight), term.feature, term.category),
        )

    def margin(self) -> str:
        """Return the SQL expression for the log-odds."""
        return " + ".join([double(self.intercept), *map(self._worth, self.features)])

    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Add the predicted probability as the column `output`."""
        return df.withColumn(output, sigmoid(F.expr(self.margin())))

    def explain(self, df: DataFrame, background: DataFrame | None = None) -> DataFrame:
        """Add `base_margin` and per-feature `contributions`, relative to the `background` mean.

        Without `background`, the baseline is the model's centring values (the training means).
        """
        exprs = [self._worth(feature) for feature in self.features]
        means = [0.0] * len(exprs)
        if background is not None:
            means = background.selectExpr(
                *(f"coalesce(avg({expr}), 0D)" for expr in exprs)
            ).first()
        contributions = ", ".join(
            f"{expr} - {double(mean)}" for expr, mean in zip(exprs, means)
        )
        return df.selectExpr(
            "*",
            f"{double(self.intercept + sum(means))} AS base_margin",
            f"array({contributions}) AS contributions",
        )

    def _worth(self, feature: str) -> str:
        """Return SQL summing a feature's terms. Nulls and unknown categories contribute 0."""
        terms = [term for term in self.terms if term.feature == feature]
        exprs = [
            f"{double(term.weight)} * ({feature} - {double(term.center)}) / {double(term.spread)}"
            for term in terms
            if not term.category
        ]
        if map_entries := [
            f"{text(t.category)}, {double(t.weight)}" for t in terms if t.category
        ]:
            exprs.append(f"map({', '.join(map_entries)})[{feature}]")
        return f"coalesce({' + '.join(exprs)}, 0D)"


@dataclass(frozen=True)
class SoftmaxHazards:
    """Predicts next month's state probabilities as a softmax over one linear model per state."""

    outcomes: tuple[LinearModel, ...]

    @classmethod
    def from_table(cls, weights_df: DataFrame, name: str) -> "SoftmaxHazards":
        """Load the six-outcome model `name` from a `model_weights` table."""
        rows = _collect_terms(weights_df, name)
        rows_by_state = (
            [row for row in rows if row.outcome == state] for state in STATES
        )
        return cls(tuple(map(LinearModel.from_rows, rows_by_state)))

    def state_chances(self, df: DataFrame) -> DataFrame:
        """Add PROBABILITY_COLUMNS, subtracting the maximum margin first to avoid overflow."""
        margins = [f"_margin_{state}" for state in STATES]
        odds = [f"_odds_{state}" for state in STATES]
        max_margin = f"greatest({', '.join(margins)})"
        return (
            df.selectExpr(
                "*", *(f"{o.margin()} AS {m}" for o, m in zip(self.outcomes, margins))
            )
            .selectExpr(
                "*", *(f"exp({m} - {max_margin}) AS {o}" for m, o in zip(margins, odds))
            )
            .selectExpr(
                "*",
                *(
                    f"{o} / ({' + '.join(odds)}) AS {p}"
                    for o, p in zip(odds, PROBABILITY_COLUMNS)
                ),
            )
            .drop(*margins, *odds)
        )


def fit_logistic(
    train: DataFrame, counts: ClassCounts, config: TrainingConfig = TrainingConfig()
) -> tuple[LinearModel, Scaler]:
    """Fit the class-balanced logistic regression baseline. `label` must contain both classes.

    Minimises the weighted sum of log losses plus half the sum of squared coefficients, on
    standardised inputs. Spark averages the losses instead, so the L2 penalty is set to 1/n.
    """
    scaler = Scaler.fit(train, LINEAR_INPUTS)
    z_scores = [f"coalesce({scaler.z_score(name)}, 0D)" for name in LINEAR_INPUTS]
    n = counts.total
    encoded_df = build_training_set(
        train,
        n,
        config,
        as_vector(z_scores).alias(VECTOR),
        "label",
        F.expr(
            f"{n}D / 2 / IF(label = 1, {counts.positives}L, {counts.negatives}L) AS weight"
        ),
    )
    model = LogisticRegression(
        featuresCol=VECTOR,
        weightCol="weight",
        regParam=1 / n,
        standardization=False,
        maxIter=200,
    ).fit(encoded_df)
    terms = (
        Term(
            name,
            float(weight),
            scaler.means[name] or 0.0,
            scaler.deviations[name] or 1.0,
        )
        for name, weight in zip(LINEAR_INPUTS, model.coefficients.toArray())
    )
    return LinearModel(model.intercept, tuple(terms)), scaler


def _collect_terms(weights_df: DataFrame, name: str) -> list[Row]:
    rows = collect_bounded(
        weights_df.filter(F.col("model_name") == name), MAX_TERMS, f"model {name}"
    )
    if not rows:
        raise LookupError(f"model_weights holds no model named {name}")
    return rows
