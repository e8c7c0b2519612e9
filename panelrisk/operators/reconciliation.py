"""Reconciliation of the panel against a second source, the servicer updates.

Every update is compared with every panel record for the same loan-month. Loan-months with few
updates use a join. For those with many, a join could produce billions of pairs, so the same
metrics are computed from the sorted balances without generating any pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.literals import double
from panelrisk.operators.ranking import with_running_totals
from panelrisk.operators.records import join_loan_months
from panelrisk.operators.skew import NO_HOT_LOANS, HotKeys, find_hot_loans
from panelrisk.runtime import choose_join_strategy, materialize

BALANCE_TOLERANCE = 0.02  # as a fraction of the panel balance
RATE_TOLERANCE = 0.10  # in percentage points, against the rate at origination
MAX_JOINED_UPDATES = 32
CONFLICT_COLUMNS = ["balance_conflict", "status_conflict", "rate_conflict"]

_REPORTED_COLUMNS = ["reported_balance", "reported_status", "reported_interest_rate"]
_RATE_CONFLICT = (
    f"(abs(reported_interest_rate - note_rate) > {double(RATE_TOLERANCE)}) IS TRUE"
)
_HALF_ULP = (
    2.0**-59
)  # of the balance tolerance: a difference this much larger still rounds to it


@dataclass(frozen=True)
class SecondSource:
    """Servicer updates joined with each loan's origination rate, ready for comparison.

    `many` holds the updates for loan-months exceeding MAX_JOINED_UPDATES, if any, and `few` holds
    the rest. `strategy` is the join hint chosen from the measured size of the updates.
    """

    few: DataFrame
    many: DataFrame | None
    strategy: str

    @classmethod
    def prepare(cls, updates: DataFrame, loans: DataFrame) -> "SecondSource":
        """Measure the updates, choose a join strategy and split out skewed loan-months."""
        rates = loans.selectExpr("loan_id", "interest_rate AS note_rate")
        valid_updates = updates.selectExpr(
            "loan_id",
            "update_month AS reporting_month",
            *_REPORTED_COLUMNS,
            "1L AS n_sent",
        ).filter("loan_id IS NOT NULL AND reporting_month IS NOT NULL")
        row_bytes = "64 + octet_length(concat_ws('', loan_id, reporting_month, reported_status))"
        sizes = valid_updates.groupBy(KEY_COLUMNS).agg(
            F.expr("count(*) AS n"), F.expr(f"sum({row_bytes}) AS n_bytes")
        )
        max_updates, n_bytes = sizes.selectExpr(
            "coalesce(max(n), 0)", "coalesce(sum(n_bytes), 0)"
        ).first()
        strategy = choose_join_strategy(updates.sparkSession, n_bytes)
        if max_updates <= MAX_JOINED_UPDATES:
            return cls(valid_updates.join(rates, "loan_id", "left"), None, strategy)

        skewed_keys = sizes.filter(f"n > {MAX_JOINED_UPDATES}").select(KEY_COLUMNS)
        skewed_keys = materialize(skewed_keys.join(rates, "loan_id", "left"))
        valid_updates = materialize(
            valid_updates.groupBy(*KEY_COLUMNS, *_REPORTED_COLUMNS).agg(
                F.expr("count(*) AS n_sent")
            )
        )
        hot = find_hot_loans(valid_updates)
        regular_updates = hot.join(
            valid_updates,
            skewed_keys,
            KEY_COLUMNS,
            "left_anti",
            spread_by=_REPORTED_COLUMNS,
        )
        skewed_updates = hot.join(
            valid_updates,
            skewed_keys,
            KEY_COLUMNS,
            "inner",
            spread_by=_REPORTED_COLUMNS,
        )
        return cls(
            regular_updates.join(rates, "loan_id", "left"), skewed_updates, strategy
        )

    def reconcile(self, panel: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Return one row per loan-month that has both a panel record and an update.

        `n_updates` counts the comparisons and `n_conflicts` those with any mismatch.
        CONFLICT_COLUMNS flag the conflict types, and `max_balance_rel_diff` is the largest relative
        balance difference. A null status always conflicts; a null numeric value never does.
        """
        return (
            self.compare(panel, hot).groupBy(KEY_COLUMNS).agg(*comparison_aggregates())
        )

    def compare(self, panel: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Return the comparison rows that `reconcile` aggregates.

        Callers can apply `comparison_aggregates` in their own aggregation to share its shuffle.
        """
        hot = hot or find_hot_loans(panel)
        records = panel.select(
            "record_id", *KEY_COLUMNS, "current_balance", "current_status"
        )
        # Without the join hint, Spark might broadcast this narrow projection of the panel instead.
        keys_to_salt = NO_HOT_LOANS if self.strategy == "broadcast" else hot
        pairs = join_loan_months(
            records, self.few.hint(self.strategy), "inner", keys_to_salt
        )
        comparisons = _compare_pairs(pairs)
        if self.many is None:
            return comparisons
        return comparisons.unionByName(_compare_by_counting(records, self.many, hot))


def comparison_aggregates() -> list[Column]:
    """Return the aggregate expressions that combine a loan-month's comparisons."""
    return [
        *(F.sum(name).alias(name) for name in ("n_updates", "n_conflicts")),
        *(F.bool_or(flag).alias(flag) for flag in CONFLICT_COLUMNS),
        F.max("max_balance_rel_diff").alias("max_balance_rel_diff"),
    ]


def _balance_diff_sql(reported_col: str) -> str:
    return f"abs({reported_col} - current_balance) / greatest(abs(current_balance), 1D)"


def _exceeds_tolerance_sql(diff_sql: str) -> str:
    return f"({diff_sql} > {double(BALANCE_TOLERANCE)}) IS TRUE"


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compare record-update pairs, where each record has at most MAX_JOINED_UPDATES updates."""
    comparisons = pairs.selectExpr(
        *KEY_COLUMNS,
        "n_sent",
        f"{_balance_diff_sql('reported_balance')} AS gap",
        f"{_exceeds_tolerance_sql(_balance_diff_sql('reported_balance'))} AS balance_conflict",
        "(reported_status = current_status) IS NOT TRUE AS status_conflict",
        f"{_RATE_CONFLICT} AS rate_conflict",
    )
    return comparisons.selectExpr(
        *KEY_COLUMNS,
        "n_sent AS n_updates",
        f"IF({' OR '.join(CONFLICT_COLUMNS)}, n_sent, 0) AS n_conflicts",
        *CONFLICT_COLUMNS,
        "gap AS max_balance_rel_diff",
    )


def _compare_by_counting(
    records: DataFrame, updates: DataFrame, hot: HotKeys
) -> DataFrame:
    """Reconcile loan-months with any number of updates and records in near-linear time.

    The conflict flags and the largest balance difference need only the min and max reported values.
    """
    update_stats = updates.groupBy(KEY_COLUMNS).agg(
        F.expr("sum(n_sent) AS n_sent"),
        F.expr("min(reported_balance) AS lowest"),
        F.expr("max(reported_balance) AS highest"),
        F.expr(
            """IF(count(reported_status) = count(*) AND min(reported_status) = max(reported_status),
                  min(reported_status), NULL) AS only_status"""
        ),
        F.expr(f"bool_or({_RATE_CONFLICT}) AS rate_conflict"),
    )
    matched = materialize(join_loan_months(records, update_stats, "inner", hot))
    totals = matched.groupBy(KEY_COLUMNS).agg(
        F.expr("sum(n_sent) AS n_updates"),
        F.expr(
            "bool_or((only_status = current_status) IS NOT TRUE) AS status_conflict"
        ),
        F.expr("bool_or(rate_conflict) AS rate_conflict"),
        F.expr(
            f"max(greatest({_balance_diff_sql('lowest')}, {_balance_diff_sql('highest')})) AS max_balance_rel_diff"
        ),
    )
    return totals.join(
        _count_agreements(matched, updates), KEY_COLUMNS, "left"
    ).selectExpr(
        *KEY_COLUMNS,
        "n_updates",
        "n_updates - coalesce(n_agreements, 0) AS n_conflicts",
        f"{_exceeds_tolerance_sql('max_balance_rel_diff')} AS balance_conflict",
        "status_conflict",
        "rate_conflict",
        "max_balance_rel_diff",
    )


def _count_agreements(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the conflict-free record-update pairs per loan-month using a sweep line.

    Within a status, a record agrees with the updates whose balance falls in its tolerance
    interval. With updates and interval endpoints sorted together, the match count is the running
    update count at the upper endpoint minus that at the lower. Rounding can put an endpoint on
    either side of the tolerance, so each is tested and sorted before or after updates equal to it.
    """
    points = updates.filter(f"reported_status IS NOT NULL AND NOT {_RATE_CONFLICT}")
    points = points.groupBy(
        *KEY_COLUMNS,
        F.expr("reported_status AS status"),
        F.expr("reported_balance AS balance"),
    ).agg(F.sum("n_sent").alias("n_sent"))

    tolerance_sql = f"{double(BALANCE_TOLERANCE)} * greatest(abs(current_balance), 1D)"
    endpoint_sql = (
        f"current_balance + side * {tolerance_sql} + side * {double(_HALF_ULP)}"
    )
    endpoints = (
        records.filter("current_status IS NOT NULL")
        .groupBy(*KEY_COLUMNS, F.expr("current_status AS status"), "current_balance")
        .agg(F.count("*").alias("n_copies"))
        .withColumn("side", F.expr("explode(array(-1, 1))"))
        .withColumn(
            "balance", F.expr(f"coalesce({endpoint_sql}, side * double('inf'))")
        )
        .withColumn(
            "tie",
            F.expr(
                f"IF({_exceeds_tolerance_sql(_balance_diff_sql('balance'))}, -side, side)"
            ),
        )
        .drop("current_balance")
    )

    events = points.unionByName(endpoints, allowMissingColumns=True)
    running_counts = with_running_totals(
        events.fillna(0, ["n_sent", "n_copies", "side", "tie"]),
        order=["balance", "tie"],
        amounts={
            "stated": "IF(balance IS NULL, 0, n_sent)",
            "unstated": "IF(balance IS NULL, n_sent, 0)",
        },
        groups=[*KEY_COLUMNS, "status"],
    )
    agreements_sql = "n_copies * (side * stated_upto + IF(side = 1, unstated_total, 0))"
    return running_counts.groupBy(KEY_COLUMNS).agg(
        F.expr(f"sum({agreements_sql}) AS n_agreements")
    )
