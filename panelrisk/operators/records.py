"""Deduplication of the raw panel to one record per loan-month.

`first_rows` shuffles the panel once, by loan, leaving at most one row per loan and calendar month.
History windows, `join_partitioned_by_loan` and `get_latest_records` then reuse that partitioning
without shuffling the panel again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.dates import MAX_MONTHS
from panelrisk.operators.sieve import key_hash, sift
from panelrisk.operators.skew import HotKeys, find_hot_loans
from panelrisk.runtime import collect_bounded, materialize


def first_rows(panel: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Keep the earliest record per loan-month, with the original record count as `n_copies`.

    Duplicates of hot loans are counted and dropped map-side, before the shuffle.
    """
    hot = hot or find_hot_loans(panel)
    arrival_window = Window.partitionBy(KEY_COLUMNS).orderBy("record_id")
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = panel
    n_copies = F.count("*").over(full_window)
    if hot.hashes:
        # Safe to broadcast: one row per hot loan (at most MAX_HOT_KEYS) and calendar month.
        hot_months = (
            panel.filter(hot.is_hot)
            .groupBy(KEY_COLUMNS)
            .agg(F.min("record_id").alias("_first"), F.count("*").alias("_copies"))
        )
        rows = panel.join(F.broadcast(hot_months), KEY_COLUMNS, "left")
        rows = rows.filter("_first IS NULL OR _first = record_id")
        n_copies = F.coalesce("_copies", n_copies)
    return (
        rows.repartition("loan_id")
        .withColumns(
            {"_arrival": F.row_number().over(arrival_window), "n_copies": n_copies}
        )
        .filter("_arrival = 1")
        .selectExpr(*panel.columns, "n_copies")
    )


def deduplicate_by_hash(panel: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Deduplicate like `first_rows`, but shuffle only a key hash for most records.

    Records with a unique loan-month stay in their input partition. Use this when downstream
    steps do not need the data partitioned by loan.
    """
    duplicate_hashes = panel.groupBy(key_hash(KEY_COLUMNS)).count().filter("count > 1")
    candidates, unique_rows = sift(
        panel, KEY_COLUMNS, materialize(duplicate_hashes.select("hash"))
    )
    deduplicated = first_rows(candidates, hot or find_hot_loans(panel))
    return deduplicated.union(unique_rows.selectExpr("*", "1L AS n_copies"))


def find_duplicate_loan_months(panel: DataFrame) -> DataFrame:
    """Return the loan-months that occur more than once, with their `n_copies`."""
    return (
        panel.groupBy(KEY_COLUMNS)
        .agg(F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )


def join_loan_months(
    panel: DataFrame, monthly: DataFrame, how: str, hot: HotKeys | None = None
) -> DataFrame:
    """Join raw panel records to a table with few rows per loan-month, salting hot loans."""
    return (hot or find_hot_loans(panel)).join(
        panel, monthly, KEY_COLUMNS, how, spread_by=["record_id"]
    )


def collect_months(rows: DataFrame) -> list[str]:
    """Collect the distinct reporting months in `rows`, for pruning the scan of a larger table."""
    months = collect_bounded(
        rows.select("reporting_month").distinct(), MAX_MONTHS, "the calendar"
    )
    return [month for (month,) in months]


def filter_by_loan_months(
    panel: DataFrame, keys: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Filter the panel to the distinct loan-months in `keys`. Other months are not scanned."""
    pruned = panel.filter(F.col("reporting_month").isin(collect_months(keys)))
    return join_loan_months(pruned, keys, "left_semi", hot)


def with_copies(panel: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add `n_copies`, the loan-month's record count, to every panel record."""
    joined = join_loan_months(panel, find_duplicate_loan_months(panel), "left", hot)
    return joined.withColumn("n_copies", F.expr("coalesce(n_copies, 1)"))


def join_partitioned_by_loan(
    rows: DataFrame, monthly: DataFrame, how: str = "left"
) -> DataFrame:
    """Left- or inner-join two tables with one row per loan-month, preserving partitioning by loan.

    Joining on both key columns would reshuffle the wide side. Instead, `monthly` is aggregated into
    one map per loan, bounded by the number of calendar months, and joined on `loan_id` alone.
    """
    value_columns = [name for name in monthly.columns if name not in KEY_COLUMNS]
    entry = F.struct("reporting_month", F.struct(*value_columns))
    by_loan = monthly.groupBy("loan_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_months")
    )
    joined = rows.join(by_loan, "loan_id", how)
    joined = joined.withColumn("_month", F.expr("_months[reporting_month]"))
    if how == "inner":
        joined = joined.filter("_month IS NOT NULL")
    return joined.selectExpr(*rows.columns, "_month.*")


def get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest record for each loan. Expects one row per loan-month."""
    latest_month = F.expr("max(reporting_month) OVER (PARTITION BY loan_id)")
    return (
        rows.withColumn("_last", latest_month)
        .filter("reporting_month = _last")
        .drop("_last")
    )
