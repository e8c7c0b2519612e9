"""Categorical feature encoding that works the same way at any cardinality.

Each category gets an ordinal code, split into hexadecimal digits. Trees split on subsets of digits,
so they can isolate any category without searching so many subsets that one fits by chance. Each
category is also target encoded with its per-class rates, so one split can group similar categories.

Training rows get out-of-fold rates, computed only from other loans. Otherwise a rare category would
leak the row's own label and the trees would overfit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.literals import constant
from panelrisk.operators.profiling import melt
from panelrisk.operators.ranking import top_k
from panelrisk.operators.skew import HotKeys
from panelrisk.runtime import materialize

N_FOLDS = 5
ALL_FOLDS = N_FOLDS  # Index of the full-data rates, stored after the out-of-fold rates
PRIOR_ROWS = (
    200  # Pseudo-count for smoothing towards the overall rates, roughly a few loans
)
BASE = 16
MAX_INLINE_VALUES = 2000


def loan_fold() -> Column:
    """Assign each row to a fold by hashing its loan ID."""
    return F.expr(f"int(pmod(xxhash64(loan_id, 'fold'), {N_FOLDS}))")


@dataclass(frozen=True)
class Categories:
    """Encodings for every category, including null: code digits followed by class rates.

    Unseen categories get code 0 and the `overall` rates. Up to MAX_INLINE_VALUES `entries` are
    inlined as literals. Larger sets are joined from a lookup table, with the same result.
    """

    n_values: dict[str, int]
    overall: list[float]
    entries: dict[str, dict[str, list[list[float]]]] | DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        class_index: Column,
        n_classes: int,
    ) -> "Categories":
        """Fit rates for classes below `n_classes`. Other classes count only in the denominator."""
        # Categories rarely change between a loan's months, so aggregate before unpivoting.
        grouped = train.groupBy(
            loan_fold().alias("fold"), class_index.alias("class_no"), *features
        )
        melted_df = melt(
            grouped.count(), ["fold", "class_no", "count"], features, "string"
        )
        counts = melted_df.groupBy("column_name", _key("value"), "fold", "class_no")
        counts = counts.agg(F.sum("count").alias("count"))
        is_counted = f"cell.fold != left_out AND (k = {n_classes} OR cell.class_no = k)"
        fold_counts_sql = f"""transform(sequence(0, {ALL_FOLDS}), left_out ->
            transform(sequence(0, {n_classes}), k ->
                aggregate(cells, 0L, (n, cell) -> n + IF({is_counted}, cell.count, 0))))"""
        counts_list = F.collect_list(F.struct("fold", "class_no", "count")).alias(
            "cells"
        )
        stats_df = counts.groupBy("column_name", "_key").agg(counts_list)
        stats_df = materialize(
            stats_df.selectExpr("column_name", "_key", f"{fold_counts_sql} AS tallies")
        )

        sums_sql = ", ".join(
            f"sum(tallies[{ALL_FOLDS}][{k}])" for k in range(n_classes + 1)
        )
        totals = (
            stats_df.groupBy("column_name")
            .agg(F.count("*"), F.expr(f"array({sums_sql})"))
            .collect()
        )
        n_values = dict.fromkeys(features, 0) | {name: n for name, n, _ in totals}
        *class_counts, n_rows = totals[0][-1] if totals else [0] * (n_classes + 1)
        overall_rates = [n / max(n_rows, 1) for n in class_counts]

        ranked_df = top_k(stats_df, ["_key"], max(n_values.values()), ["column_name"])
        entries_df = ranked_df.select(
            "column_name", "_key", _entry(n_values, overall_rates).alias("_entry")
        )
        if sum(n_values.values()) > MAX_INLINE_VALUES:
            return cls(n_values, overall_rates, materialize(entries_df))
        inline_entries = {name: {} for name in features}
        for name, key, entry in sorted(entries_df.collect()):
            inline_entries[name][key] = entry
        return cls(n_values, overall_rates, inline_entries)

    def arities(self, feature: str) -> list[int]:
        """Return the arity of each of the feature's slots: a digit's cardinality, or 0 for a rate."""
        n = self.n_values[feature]
        digit_arities = [
            min(n // BASE**power + 1, BASE) for power in range(_count_hex_digits(n))
        ]
        return digit_arities + [0] * len(self.overall)

    def attach(
        self, rows: DataFrame, output: str, fold: Column | None = None
    ) -> DataFrame:
        """Add all feature encodings as one array column. Rates exclude `fold`, if given."""
        encodings, input_columns = [], rows.columns
        for name, n_values in self.n_values.items():
            if not isinstance(self.entries, dict):
                lookup_df = self.entries.filter(F.col("column_name") == name)
                lookup_df = lookup_df.selectExpr("_key", f"_entry AS _entry_of_{name}")
                rows = rows.withColumn("_key", _key(name))
                rows = HotKeys.find(rows, ["_key"]).join(
                    rows, lookup_df, ["_key"], "left", ["loan_id"]
                )
                encoding = F.col(f"_entry_of_{name}")[
                    ALL_FOLDS if fold is None else fold
                ]
            elif fold is None:
                entries = {
                    key: entry[ALL_FOLDS] for key, entry in self.entries[name].items()
                }
                encoding = constant(entries, "map<string, array<double>>")[_key(name)]
            else:
                encoding = constant(
                    self.entries[name], "map<string, array<array<double>>>"
                )
                encoding = encoding[_key(name)][fold]
            default_encoding = [0.0] * _count_hex_digits(n_values) + self.overall
            encodings.append(
                F.coalesce(encoding, constant(default_encoding, "array<double>"))
            )
        return rows.select(*input_columns, F.concat(*encodings).alias(output))

    def as_arrays(self, feature: str) -> tuple[pa.Array, np.ndarray]:
        """Return the inlined categories and per-fold encodings, with the unseen encoding last."""
        entries = self.entries[feature]
        default_encoding = [0.0] * _count_hex_digits(
            self.n_values[feature]
        ) + self.overall
        categories = pa.array(
            [key[1:] if key else None for key in entries], pa.string()
        )
        return categories, np.array(
            [*entries.values(), [default_encoding] * (ALL_FOLDS + 1)]
        )

    def save(self, folder: str) -> dict:
        """Return serializable metadata, writing the lookup table to `folder` if there is one."""
        if isinstance(self.entries, dict):
            return vars(self)
        self.entries.write.parquet(f"{folder}/categories")
        return vars(self) | {"entries": None}

    @classmethod
    def load(cls, spark: SparkSession, saved: dict, folder: str) -> "Categories":
        """Load the encodings persisted by `save`."""
        if saved["entries"] is None:
            saved = saved | {"entries": spark.read.parquet(f"{folder}/categories")}
        return cls(**saved)


def _key(column: str) -> Column:
    """Build a null-safe lookup key from `column`."""
    return F.expr(f"coalesce(concat('=', {column}), '')").alias("_key")


def _count_hex_digits(n_values: int) -> int:
    return len(f"{n_values:x}")


def _entry(n_values: dict[str, int], overall_rates: list[float]) -> Column:
    """Build a category's out-of-fold and then full-data encodings from `position` and `tallies`."""
    divisors = {
        name: [BASE**power for power in range(_count_hex_digits(n))]
        for name, n in n_values.items()
    }
    feature_divisors = constant(divisors, "map<string, array<bigint>>")[
        F.col("column_name")
    ]
    digits = F.transform(
        feature_divisors,
        lambda divisor: F.floor(F.col("position") / divisor) % float(BASE),
    )

    def encode_fold(counts: Column) -> Column:
        def smooth_rate(prior: Column, k: Column) -> Column:
            return F.round(
                (counts[k] + PRIOR_ROWS * prior)
                / (counts[len(overall_rates)] + PRIOR_ROWS),
                7,
            )

        return F.concat(
            digits, F.transform(constant(overall_rates, "array<double>"), smooth_rate)
        )

    return F.transform("tallies", encode_fold)
