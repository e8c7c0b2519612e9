"""Streaming queries over panel records: running rule violation counts and current loan status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.domain import DELINQUENT_STATES, KEY_COLUMNS
from panelrisk.functions.literals import texts
from panelrisk.functions.numeric import percent
from panelrisk.operators.records import collect_months
from panelrisk.operators.rules import (
    RULES,
    Rule,
    count_incremental_violations,
    count_violations_by_loan_month,
)
from panelrisk.runtime import choose_join_strategy, materialize
from panelrisk.sources.outputs import OutputFolder
from panelrisk.streaming.sinks import start
from panelrisk.streaming.tables import StreamTable, latest, total

_LOAN_STATE_COLUMNS = [
    "reporting_month",
    "record_id",
    "current_status",
    "days_past_due",
    "current_balance",
]
_KEY_BYTES = 64  # Estimated size of one loan ID in a hash table


def rule_counts(output: OutputFolder) -> DataFrame:
    """Return the running violation counts per month and rule maintained by `monitor_rules`."""
    counts_df = _counts_table(output).read()
    return counts_df.withColumn("violation_pct", percent("violations", "n_records"))


def monitor_rules(
    records_df: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Sequence[Rule] = RULES,
) -> StreamingQuery:
    """Validate incoming records against `rules` and maintain violation counts per month and rule.

    A duplicate makes the original record a violation too, however old it is. Record counts per
    loan-month are therefore stored as well, and each batch looks them up for the months it affects.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = output.table_path("loan_month_copies")
        copies_table = StreamTable(
            output.spark, path, ["reporting_month", "loan_id"], total
        )
        if copies_table.has(batch_id):
            return
        batch_counts_df = materialize(count_violations_by_loan_month(batch_df, rules))
        counts_df = batch_counts_df.withColumn("n_earlier", F.lit(0))
        if copies_table.has(0):
            prior_df = copies_table.read().filter(
                F.col("reporting_month").isin(collect_months(batch_counts_df))
            )
            prior_df = prior_df.join(batch_counts_df, KEY_COLUMNS, "left_semi")
            prior_df = prior_df.withColumnRenamed("n_copies", "n_earlier")
            counts_df = batch_counts_df.join(prior_df, KEY_COLUMNS, "left").fillna(
                0, ["n_earlier"]
            )
        _counts_table(output).add(
            count_incremental_violations(counts_df, ["reporting_month"], rules),
            batch_id,
        )
        copies_table.add(batch_counts_df.select(*KEY_COLUMNS, "n_copies"), batch_id)

    return start(records_df, process_batch, output, "rule_monitor", every)


def read_loan_statuses(output: OutputFolder) -> DataFrame:
    """Read the status table maintained by `track_loans`, with one row per loan."""
    return _status_table(output).read().drop("late_by_month")


def track_loans(
    records_df: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain each loan's latest status and recent delinquency, allowing for out-of-order records.

    The streaming state holds the first record of each loan-month. Each task partially aggregates
    before the shuffle, so a record sent millions of times does not become a hot key. Each batch
    merges its updated months into the stored loan rows and writes only the affected loans.
    """
    first_record = F.min_by(F.struct(*_LOAN_STATE_COLUMNS), "record_id").alias(
        "standing"
    )
    is_delinquent = f"(standing.current_status IN ({texts(DELINQUENT_STATES)})) IS TRUE"

    def process_batch(loan_months_df: DataFrame, batch_id: int) -> None:
        by_loan_df = loan_months_df.groupBy("loan_id").agg(
            F.expr("max_by(standing, reporting_month) AS standing"),
            F.expr(
                f"map_from_entries(collect_list((reporting_month, {is_delinquent}))) AS months"
            ),
        )
        # Evaluate the batch even if it is already committed, since that updates the state store.
        loans = materialize(by_loan_df)
        table = _status_table(output)
        if table.has(0):
            affected_loans_df = loans.hint(
                choose_join_strategy(output.spark, _KEY_BYTES * loans.count())
            )
            loans = _merge_stored_history(loans, table.read(among=affected_loans_df))
        table.add(_compute_loan_statuses(loans), batch_id)

    return start(
        records_df.groupBy(KEY_COLUMNS).agg(first_record),
        process_batch,
        output,
        "loan_status",
        every,
        "update",
    )


def _counts_table(output: OutputFolder) -> StreamTable:
    path = output.table_path("rule_counts")
    return StreamTable(output.spark, path, ["reporting_month", "rule_id"], total)


def _status_table(output: OutputFolder) -> StreamTable:
    return StreamTable(
        output.spark, output.table_path("loan_status"), ["loan_id"], latest
    )


def _merge_stored_history(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return incoming_df.join(stored_df, "loan_id", "left").selectExpr(
        "loan_id",
        f"""IF(reporting_month > standing.reporting_month, struct({", ".join(_LOAN_STATE_COLUMNS)}), standing)
            AS standing""",
        """map_zip_with(months, coalesce(late_by_month, months),
                        (month, arrived, earlier) -> coalesce(arrived, earlier)) AS months""",
    )


def _compute_loan_statuses(loans: DataFrame) -> DataFrame:
    """Derive loan statuses from the `standing` struct and the `months` map of delinquency flags."""
    prior_flags_expr = "slice(sort_array(map_entries(months), false).value, 2, size(months)) AS backwards"
    return loans.selectExpr("*", prior_flags_expr).selectExpr(
        "loan_id",
        "standing.*",
        "bigint(size(months)) AS n_months",
        "size(array_remove(slice(backwards, 1, 12), false)) AS n_delinq_last_12m",
        "int(array_contains(backwards, true)) AS ever_delinquent",
        "months AS late_by_month",
    )
