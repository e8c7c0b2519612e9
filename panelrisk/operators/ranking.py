"""Exact ranks and running totals for groups of any size.

A plain window would sort each group in a single task. Instead, rows are range-partitioned by the
sort order, a window runs within each partition, and offsets from the other partitions are added
afterwards. Only the first and last group of a partition can cross its boundaries, so the offset
table has at most two rows per shuffle partition and is safe to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.literals import constant
from panelrisk.runtime import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]

MAX_ROWS_IN_ONE_TASK = 10_000
_BUCKETS_PER_PARTITION = 4
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_running_totals(
    rows: DataFrame,
    order: SortOrder,
    amounts: dict[str, str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add `NAME_upto` and `NAME_total` for each NAME and non-null SQL expression in `amounts`.

    `NAME_upto` is the cumulative sum within the group, including the current row, and
    `NAME_total` is the group total. `order` should have no ties within a group.
    """
    ranges = _RangePartitions(rows, [*groups, *order])
    window = Window.partitionBy("_range", *groups).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, amount in amounts.items():
        sums[f"{name}_upto"] = F.expr(f"sum({amount})").over(running_window)
        sums[f"{name}_total"] = F.expr(f"sum({amount})").over(full_window)
    partial_sums = ranges.with_others(
        ranges.rows.withColumns(sums), groups, amounts, "_others"
    )
    return partial_sums.selectExpr(
        *rows.columns,
        *(f"{name} + coalesce(_others.{name}, 0) AS {name}" for name in sums),
    )


def with_row_number(
    rows: DataFrame, order: SortOrder, groups: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group."""
    numbered = with_running_totals(rows, order, {"position": "1"}, groups)
    return numbered.withColumnRenamed("position_upto", "position").drop(
        "position_total"
    )


def with_percentile_rank(
    rows: DataFrame, value: str, key: Sequence[str], output: str
) -> DataFrame:
    """Add the percentile rank of numeric `value`: ascending rank (ties averaged) / row count.

    Values are bucketed by approximate quantiles and ranked with a window within each bucket.
    Values on a bucket boundary, which include all very frequent values, are ranked from counts
    alone and their rows are distributed by `key`, so the data is shuffled only once. `value` is
    scanned twice before the shuffle and must not be null.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_buckets = _BUCKETS_PER_PARTITION * n_partitions
    numeric_df = rows.withColumn("_value", F.expr(f"double({value}) + 0D"))
    quantiles = numeric_df.approxQuantile(
        "_value", [k / n_buckets for k in range(n_buckets)], 1 / n_buckets
    )
    boundaries = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketed = Bucketizer(
        splits=boundaries, inputCol="_value", outputCol="_span"
    ).transform(numeric_df)
    bucketed = bucketed.withColumn("_span", F.expr("int(_span)"))
    lower_bound = constant(boundaries, "array<double>")[F.col("_span")]
    bucketed = bucketed.withColumn("_above_cut", F.col("_value") != lower_bound)

    # At most two rows per boundary, so the unpartitioned window and the broadcast are bounded.
    bucket_order = "ORDER BY _span, _above_cut"
    bucket_sizes = (
        bucketed.groupBy("_span", "_above_cut")
        .agg(F.count("*").alias("_size"))
        .selectExpr(
            "*",
            f"coalesce(sum(_size) OVER ({bucket_order} {_PRECEDING_FRAME}), 0) AS _below",
            f"sum(_size) OVER ({bucket_order} {_UNBOUNDED_FRAME}) AS _n",
        )
    )
    hash_partition_sql = f"pmod(xxhash64({', '.join(key)}), {n_partitions})"
    assigned = bucketed.withColumn(
        "_part", F.expr(f"int(IF(_above_cut, _span, {hash_partition_sql}))")
    )
    window_sql = "PARTITION BY _part, _span, _above_cut ORDER BY _value"
    local_rank_sql = f"(rank() OVER ({window_sql}) + count(*) OVER ({window_sql})) / 2"
    return (
        assigned.repartitionById(n_partitions, "_part")
        .withColumn("_rank", F.expr(local_rank_sql))
        .join(F.broadcast(bucket_sizes), ["_span", "_above_cut"])
        .selectExpr(
            *rows.columns,
            f"(_below + IF(_above_cut, _rank, (_size + 1) / 2)) / _n AS {output}",
        )
    )


def top_k(
    rows: DataFrame, order: SortOrder, k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number as `position`.

    Each task limits its rows to `k` per group before the shuffle. With groups, Spark does this
    for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    If `k` is too large for one task, rows are numbered using range partitioning instead.
    """
    if k > MAX_ROWS_IN_ONE_TASK:
        numbered = with_row_number(rows, order, groups).filter(f"position <= {k}")
        return numbered.withColumn("position", F.expr("int(position)"))
    if not groups:
        rows = rows.orderBy(*order).limit(k)
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    numbered = rows.withColumn("position", position)
    return numbered.filter(f"position <= {k}") if groups else numbered


def top_loans(
    rows: DataFrame, order_by: Column, k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the top-ranked row of each of the top `k` loans, breaking ties by loan, then month."""
    top_per_loan = top_k(rows, [order_by, "reporting_month"], 1, [*groups, "loan_id"])
    return top_k(top_per_loan.drop("position"), [order_by, "loan_id"], k, groups)


class _RangePartitions:
    """Rows range-partitioned by a sort order, with the partition ID in `_range`."""

    def __init__(self, rows: DataFrame, order: SortOrder):
        # Spark samples to pick range boundaries. Materialize so all consumers see the same ones.
        partitioned = rows.repartitionByRange(*order).withColumn(
            "_range", F.spark_partition_id()
        )
        self._stored = materialize(partitioned)
        self._count = self._stored.rdd.getNumPartitions()
        self.rows = self._stored.repartitionById(max(self._count, 1), "_range")

    def with_others(
        self,
        rows: DataFrame,
        groups: Sequence[str],
        amounts: dict[str, str],
        output: str,
    ) -> DataFrame:
        """Add each group's sums from other partitions to `rows`, which derive from `self.rows`.

        The `output` struct holds `NAME_upto` for preceding partitions and `NAME_total` for all
        other partitions. It is null for groups contained in a single partition.
        """
        subtotals = self._stored.groupBy("_range", *groups).agg(
            *(
                F.expr(f"sum({amount}) AS {name}_own")
                for name, amount in amounts.items()
            )
        )
        window_sql = (
            f"PARTITION BY {', '.join(groups)}" if groups else ""
        ) + " ORDER BY _range"
        offsets_sql = ", ".join(
            f"""coalesce(sum({name}_own) OVER ({window_sql} {_PRECEDING_FRAME}), 0) AS {name}_upto,
                sum({name}_own) OVER ({window_sql} {_UNBOUNDED_FRAME}) - {name}_own AS {name}_total"""
            for name in amounts
        )
        join_key = F.struct("_range", *groups).alias("_part")
        offsets = subtotals.select(
            join_key,
            F.expr(f"struct({offsets_sql}) AS {output}"),
            F.expr(f"count(*) OVER ({window_sql} {_UNBOUNDED_FRAME}) AS _n_parts"),
        )
        # With one partition no group crosses a boundary; a false filter lets Spark drop the join.
        spanning_offsets = offsets.filter(
            "_n_parts > 1" if self._count > 1 else "false"
        )
        joined = rows.select("*", join_key).join(
            F.broadcast(spanning_offsets), "_part", "left"
        )
        return joined.drop("_part", "_n_parts")
