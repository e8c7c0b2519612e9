"""Data profiling: column statistics, frequent values, missing values and correlations.

Each function scans its input a fixed number of times, regardless of the number of columns.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelrisk.functions.dates import to_month_index, format_month_index
from panelrisk.functions.evaluation import evaluate_once
from panelrisk.functions.literals import texts
from panelrisk.functions.numeric import percent, round_for_ranking
from panelrisk.operators.quantiles import quantile
from panelrisk.operators.ranking import with_running_totals, top_k
from panelrisk.runtime import run_concurrently, materialize

PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_SKETCH_SIZE = (
    2000  # approximate quantiles have a rank error of at most about 0.1%
)
DISTINCT_SKETCH_BITS = 14  # approximate distinct counts have a standard error under 1%

_RUNNING_TOTAL_EXPRS = {
    "n": "IF(value IS NULL, 0, count)",
    "mass": "coalesce(value * count, 0D)",
}


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def melt(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], dtype: str
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `column_name`, and `value` cast to `dtype`."""
    values = [F.expr(f"{dtype}({name})").alias(name) for name in columns]
    return df.unpivot(list(id_cols), values, "column_name", "value")


@dataclass(frozen=True)
class ValueCounts:
    """The `count` of each `value` per `column_name` and `group`, including nulls.

    `numbers` covers the numeric columns, with running totals in value order, and `others` covers
    the rest. Either is None if there are no such columns.
    """

    group: str
    numbers: DataFrame | None
    others: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, group_col: str, persist: bool = False) -> "ValueCounts":
        """Count values in all columns except `group_col`. `persist` materialises them for reuse."""
        numeric_cols = [name for name in numeric_columns(df) if name != group_col]
        other_cols = [
            name for name in df.columns if name not in (group_col, *numeric_cols)
        ]
        keys = [group_col, "column_name"]

        def count_values(columns: list[str], dtype: str) -> DataFrame | None:
            if not columns:
                return None
            counts = (
                melt(df, [group_col], columns, dtype).groupBy(*keys, "value").count()
            )
            if dtype == "double":
                counts = with_running_totals(
                    counts, ["value"], _RUNNING_TOTAL_EXPRS, keys
                )
            return materialize(counts) if persist else counts

        results = run_concurrently(
            lambda: count_values(numeric_cols, "double"),
            lambda: count_values(other_cols, "string"),
        )
        return cls(group_col, *results)


def profile(df: DataFrame, group_col: str) -> DataFrame:
    """Compute exact null rates, distinct counts, quantiles and moments per column and group."""
    return profile_from_counts(ValueCounts.of(df, group_col))


def profile_from_counts(counts: ValueCounts) -> DataFrame:
    """Compute `profile` from precomputed value counts."""
    keys = [counts.group, "column_name"]
    common_aggs = [
        F.expr("sum(count) AS n"),
        percent("sum(IF(value IS NULL, count, 0))", "sum(count)").alias("missing_pct"),
        F.expr("count(value) AS n_unique"),
    ]

    profiles = []
    if counts.numbers is not None:
        sum_of_squares = "sum(count * pow(value - try_divide(mass_total, n_total), 2))"
        profiles.append(
            counts.numbers.groupBy(keys).agg(
                F.lit(True).alias("is_numeric"),
                *common_aggs,
                F.expr("min(value) AS min_value"),
                *(F.expr(f"{quantile(p)} AS p{p:02d}") for p in PERCENTILES),
                F.expr("max(value) AS max_value"),
                F.expr("try_divide(sum(value * count), max(n_total)) AS mean_value"),
                F.expr(
                    f"sqrt(try_divide({sum_of_squares}, max(n_total) - 1)) AS std_value"
                ),
                percent("sum(IF(value < 0, count, 0))", "sum(count)").alias(
                    "pct_negative"
                ),
            )
        )
    if counts.others is not None:
        by_column = counts.others.groupBy(keys)
        profiles.append(by_column.agg(F.lit(False).alias("is_numeric"), *common_aggs))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), profiles)


def approximate_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Profile every column per group using fixed-size sketches, to avoid shuffling raw values.

    Row counts, null counts, minimum and maximum are exact.
    """
    numeric_cols = numeric_columns(df)
    fractions = ", ".join(f"{p / 100}D" for p in PERCENTILES)

    def build_stats_sql(name: str) -> str:
        numeric_stats = "NULL AS min_value, NULL AS max_value, CAST(NULL AS array<double>) AS quantiles"
        if name in numeric_cols:
            sketch = f"kll_sketch_agg_double(double({name}), {QUANTILE_SKETCH_SIZE})"
            numeric_stats = f"""double(min({name})) AS min_value, double(max({name})) AS max_value,
                IF(count({name}) > 0, kll_sketch_get_quantile_double({sketch}, array({fractions})),
                   NULL) AS quantiles"""
        return f"""struct(
            '{name}' AS column_name, count(*) - count({name}) AS n_missing,
            hll_sketch_estimate(hll_sketch_agg(_hashes.{name}, {DISTINCT_SKETCH_BITS})) AS n_unique,
            {numeric_stats})"""

    # Hash before aggregating to use codegen; inside the aggregate, hashing would be interpreted.
    hashes = ", ".join(
        f"IF({c} IS NULL, NULL, xxhash64({c})) AS {c}" for c in df.columns
    )
    hashed_df = df.withColumn("_hashes", evaluate_once(F.expr(f"struct({hashes})")))
    stats_df = hashed_df.groupBy(group_col).agg(
        F.count("*").alias("n"),
        F.expr(f"array({', '.join(map(build_stats_sql, df.columns))}) AS columns"),
    )
    return stats_df.selectExpr(group_col, "n", "inline(columns)").selectExpr(
        group_col,
        "column_name",
        "n",
        "n_missing",
        "least(n_unique, n - n_missing) AS n_unique",
        "min_value",
        *(f"quantiles[{index}] AS p{p:02d}" for index, p in enumerate(PERCENTILES)),
        "max_value",
    )


def top_values(df: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """Return the `k` most frequent values per group for each string column except `group_col`."""
    columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != group_col
    ]
    values = melt(df, [group_col], columns, "string").filter("value IS NOT NULL")
    counts = values.groupBy(group_col, "column_name", "value").count()
    return top_k(
        counts, [F.desc("count"), "value"], k, [group_col, "column_name"]
    ).selectExpr(
        group_col, "column_name", "position", "value AS top_value", "count AS n_rows"
    )


def missingness(
    df: DataFrame, segment_cols: list[str], columns: Sequence[str]
) -> DataFrame:
    """Count nulls per value of each segment column, for the `columns` that contain any nulls."""
    segment_counts = df.groupBy(segment_cols).agg(
        F.count("*").alias("n_rows"),
        F.expr(
            "map({}) AS filled".format(", ".join(f"'{c}', count({c})" for c in columns))
        ),
    )
    null_counts = (
        segment_counts.unpivot(
            ["n_rows", "filled"], segment_cols, "segment", "segment_value"
        )
        .selectExpr("*", "explode(filled) AS (column_name, n_filled)")
        .groupBy("segment", "segment_value", "column_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_filled) AS n_missing"),
        )
    )
    total_missing = F.sum("n_missing").over(
        Window.partitionBy("segment", "column_name")
    )
    return (
        null_counts.withColumn("_anywhere", total_missing)
        .filter("_anywhere > 0 AND segment_value IS NOT NULL")
        .drop("_anywhere")
        .withColumn("missing_pct", percent("n_missing", "n_rows"))
    )


def value_distribution(
    panel: DataFrame, group_col: str, fields: Sequence[str]
) -> DataFrame:
    """Compute row counts, loan counts and month ranges per group, overall and by field value."""
    df = panel.withColumns(
        {"all": F.lit("all"), "month_no": to_month_index("reporting_month")}
    )
    values = melt(df, [group_col, "loan_id", "month_no"], ["all", *fields], "string")
    distribution = (
        values.filter("value IS NOT NULL")
        .groupBy(group_col, "column_name", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("loan_id").alias("n_loans"),
            F.min("month_no").alias("first_no"),
            F.max("month_no").alias("last_no"),
        )
    )
    field_total = f"sum(n_rows) OVER (PARTITION BY {group_col}, column_name)"
    return distribution.select(
        group_col,
        F.col("column_name").alias("field"),
        F.col("value").alias("field_value"),
        "n_rows",
        "n_loans",
        percent("n_rows", field_total).alias("pct_rows"),
        format_month_index("first_no").alias("first_month"),
        format_month_index("last_no").alias("last_month"),
    )


def top_correlations(df: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` pairs of numeric columns with the largest absolute Pearson correlation.

    Each pair uses the rows where both values are present, and is dropped if either is constant on
    them. Tasks compute partial sums for all pairs with matrix products, which Spark then merges.
    """
    numeric_cols = numeric_columns(df)
    # Centre the columns first, because sums of squares lose precision far from zero.
    means = df.select(*(F.avg(name) for name in numeric_cols)).first()
    centres = np.array([float(mean or 0) for mean in means])
    partial_stats = df.selectExpr(
        *(f"double({name})" for name in numeric_cols)
    ).mapInArrow(
        lambda batches: _compute_pairwise_stats(batches, centres),
        "a long, b long, n long, x double, y double, xx double, yy double, xy double,"
        " x_min double, x_max double, y_min double, y_max double",
    )
    pair_stats = partial_stats.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in ("n", "x", "y", "xx", "yy", "xy")),
        F.expr("min(x_min) < max(x_max) AND min(y_min) < max(y_max) AS both_vary"),
    )
    correlation = (
        "try_divide(xy - x * y / n, sqrt(xx - x * x / n) * sqrt(yy - y * y / n))"
    )
    return (
        pair_stats.filter("both_vary")
        .selectExpr(
            f"array({texts(numeric_cols)})[a] AS feature_a",
            f"array({texts(numeric_cols)})[b] AS feature_b",
            "n AS n_rows",
            f"least(abs({correlation}), 1D) AS abs_corr",
        )
        .orderBy(round_for_ranking(F.col("abs_corr")).desc(), "feature_a", "feature_b")
        .limit(k)
    )


def _compute_pairwise_stats(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch sums and min/max for each column pair, over rows where both are present."""
    a, b = np.triu_indices(len(centres), k=1)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        present = ~np.isnan(values)
        centred = np.where(present, values - centres[:, None], 0.0)
        mask = present.astype(float)
        # Entry [i, j] of each matrix aggregates column i over the rows where column j is present.
        sums = centred @ mask.T
        sums_of_squares = centred**2 @ mask.T
        mins = np.array(
            [
                np.fmin.reduce(values, 1, where=valid, initial=np.inf)
                for valid in present
            ]
        ).T
        maxs = np.array(
            [
                np.fmax.reduce(values, 1, where=valid, initial=-np.inf)
                for valid in present
            ]
        ).T
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": (mask @ mask.T)[a, b].astype(np.int64),
                "x": sums[a, b],
                "y": sums[b, a],
                "xx": sums_of_squares[a, b],
                "yy": sums_of_squares[b, a],
                "xy": (centred @ centred.T)[a, b],
                "x_min": mins[a, b],
                "x_max": maxs[a, b],
                "y_min": mins[b, a],
                "y_max": maxs[b, a],
            }
        )
