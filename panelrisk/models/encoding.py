"""Encode feature columns as Spark ML vectors, using only statistics from the training data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.literals import double
from panelrisk.models.categories import Categories
from panelrisk.operators.features import FEATURES, TEXT_FEATURES
from panelrisk.runtime import materialize
from panelrisk.settings import TrainingConfig

SLOTS, VECTOR = "_slots", "_vector"

# Below this cardinality, a multiclass tree evaluates every subset of categories for every row.
_MIN_DECLARED_CODES = 8

# Training partitions are added in multiples of 12, which divide evenly across most clusters.
_PARTITIONS_PER_WAVE = 12
_FULL_PARTITION_ROWS = 400_000


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation per feature; None for an all-null feature."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute statistics for `features`. Constant ones get a standard deviation of exactly 0."""
        stats = train.selectExpr(
            *(
                f"""IF(min({name}) = max({name}), array(double(min({name})), 0D),
                       array(avg({name}), stddev_pop({name}))) AS {name}"""
                for name in features
            )
        ).first()
        return cls(
            *({name: stats[name][index] for name in features} for index in (0, 1))
        )

    def z_score(self, feature: str) -> str:
        """Return SQL that standardises the feature. A constant feature is only centred."""
        if self.means[feature] is None:
            return "double(NULL)"
        scale = self.deviations[feature] or 1.0
        return f"({feature} - {double(self.means[feature])}) / {double(scale)}"


@dataclass(frozen=True)
class TreeEncoder:
    """Encodes all FEATURES as the non-null numeric vector slots that Spark's trees require.

    Each numeric feature has one slot, with nulls imputed by the training mean. Features with nulls
    in training are `flagged` with a missing indicator slot, so trees can tell nulls from real values.
    Categorical features are encoded by `Categories`, which `for_classes` fits for each model.
    """

    fills: dict[str, float]
    flagged: list[str]
    categories: Categories | None = None

    @classmethod
    def fit(cls, train: DataFrame) -> "TreeEncoder":
        """Fit the imputation means and missing indicators shared by all models. Uses no labels."""
        numeric_features = [name for name in FEATURES if name not in TEXT_FEATURES]
        agg_exprs = (
            f"struct(coalesce(avg({n}), 0D), count({n}) < count(*))"
            for n in numeric_features
        )
        stats = dict(zip(numeric_features, train.selectExpr(*agg_exprs).first()))
        fills = {name: mean for name, (mean, _) in stats.items()}
        return cls(fills, [name for name, (_, has_nulls) in stats.items() if has_nulls])

    def for_classes(
        self, train: DataFrame, class_index: Column, n_classes: int
    ) -> "TreeEncoder":
        """Return a copy with one model's per-class target encodings, fitted on `train`."""
        return replace(
            self,
            categories=Categories.fit(train, TEXT_FEATURES, class_index, n_classes),
        )

    @property
    def features(self) -> list[str]:
        """The input feature names."""
        return list(FEATURES)

    @property
    def owners(self) -> list[str]:
        """The source feature of each slot."""
        return [name for name, _ in self._layout()]

    @property
    def arities(self) -> list[int]:
        """The number of categories in each slot; 0 for a continuous slot."""
        return [arity for _, arity in self._layout()]

    def with_slots(self, rows: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add the SLOTS array. When training, pass the `fold` to exclude to avoid target leakage."""
        numeric_exprs = [
            f"coalesce({name}, {double(fill)})" for name, fill in self.fills.items()
        ]
        numeric_exprs += [f"double({name} IS NULL)" for name in self.flagged]
        slots = F.expr(f"array({', '.join(numeric_exprs)})")
        if not self.categories:
            return rows.withColumn(SLOTS, slots)
        return self.categories.attach(rows, SLOTS, fold).withColumn(
            SLOTS, F.concat(slots, SLOTS)
        )

    def slot_reader(self) -> Callable[[pa.RecordBatch | pa.Table], np.ndarray]:
        """Return an executor-side equivalent of `with_slots` for Arrow batches.

        Batches must contain the features and `fold`, and the categories must be inlined.
        """
        fills, flagged = self.fills, self.flagged
        lookups = {
            name: self.categories.as_arrays(name) for name in self.categories.n_values
        }

        def encode_batch(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
            slots = [
                batch[n].cast(pa.float64(), safe=False).fill_null(fills[n])
                for n in fills
            ]
            slots += [batch[name].is_null() for name in flagged]
            for name, (values, encodings) in lookups.items():
                indices = pc.index_in(batch[name].cast(pa.string()), values).fill_null(
                    len(values)
                )
                slots.append(encodings[np.array(indices), np.array(batch["fold"])].T)
            return np.vstack(list(map(np.asarray, slots))).T

        return encode_batch

    def encode(self, rows: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add the VECTOR column, with metadata marking missing indicators and digits as nominal."""
        attributes = {"numeric": [], "nominal": []}
        layout = self._layout()
        for index, (_, arity) in enumerate(layout):
            nominal_attrs = (
                {"num_vals": max(arity, _MIN_DECLARED_CODES)} if arity else {}
            )
            attributes["nominal" if arity else "numeric"].append(
                {"idx": index, **nominal_attrs}
            )
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(layout)}}
        vector = array_to_vector(SLOTS).alias(VECTOR, metadata=metadata)
        return self.with_slots(rows, fold).select("*", vector).drop(SLOTS)

    def save(self, folder: str) -> dict:
        """Return serializable metadata for a model whose artifacts are stored in `folder`."""
        return vars(self) | {
            "categories": self.categories and self.categories.save(folder)
        }

    @classmethod
    def load(cls, spark: SparkSession, saved: dict, folder: str) -> "TreeEncoder":
        """Restore an encoder from the metadata returned by `save`."""
        categories = saved["categories"] and Categories.load(
            spark, saved["categories"], folder
        )
        return cls(**saved | {"categories": categories})

    def _layout(self) -> list[tuple[str, int]]:
        """Return (feature, arity) for each slot. Continuous slots have arity 0."""
        categorical_features = self.categories.n_values if self.categories else ()
        return [
            *((name, 0) for name in self.fills),
            *((name, 2) for name in self.flagged),
            *(
                (name, arity)
                for name in categorical_features
                for arity in self.categories.arities(name)
            ),
        ]


def as_vector(slots: Sequence[str]) -> Column:
    """Assemble non-null SQL expressions into an ML vector."""
    return array_to_vector(F.expr(f"array({', '.join(slots)})"))


def build_training_set(
    rows: DataFrame, n_rows: int, config: TrainingConfig, *columns: Column | str
) -> DataFrame:
    """Materialize `columns` of the `n_rows` loan-months in `rows` for iterative training.

    Spark ML sampling depends on partitioning and row order. Both are determined by the keys alone
    here, so a rerun fits the same model however the input was partitioned or ordered.
    """
    return materialize(repartition_for_training(rows, n_rows, config).select(*columns))


def build_encoded_training_set(
    rows: DataFrame,
    n_rows: int,
    config: TrainingConfig,
    encoder: TreeEncoder,
    fold: Column,
    *columns: Column | str,
) -> DataFrame:
    """Build a training set of VECTOR and `columns`, encoding last to avoid shuffling wide vectors.

    Categories too numerous to inline need a join, so in that case repartitioning must come last.
    """
    if isinstance(encoder.categories.entries, dict):
        encoded_df = encoder.encode(
            repartition_for_training(rows, n_rows, config), fold
        )
        return materialize(encoded_df.select(VECTOR, *columns))
    return build_training_set(
        encoder.encode(rows, fold), n_rows, config, VECTOR, *columns
    )


def repartition_for_training(
    rows: DataFrame, n_rows: int, config: TrainingConfig
) -> DataFrame:
    """Repartition `rows` by key and sort within partitions for deterministic training."""
    return rows.repartition(
        n_partitions(n_rows, config), *KEY_COLUMNS
    ).sortWithinPartitions(KEY_COLUMNS)


def n_partitions(n_rows: int, config: TrainingConfig) -> int:
    """Return the training partition count. Beyond 12, more are added only once these are full.

    At each tree level, a forest shuffles the histograms of all nodes from every partition.
    These take megabytes regardless of how few rows the partition contains.
    """
    n_waves = math.ceil(n_rows / (_PARTITIONS_PER_WAVE * _FULL_PARTITION_ROWS))
    return min(
        math.ceil(n_rows / config.rows_per_partition), n_waves * _PARTITIONS_PER_WAVE
    )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the positive (1) and negative (0) labels."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassCounts":
        """Count the positives and negatives in the `label` column."""
        return cls(
            *rows.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
        )

    @property
    def total(self) -> int:
        """The number of rows."""
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.positives > 0 and self.negatives > 0
