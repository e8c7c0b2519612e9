"""Servicer tape ingestion: monthly CSV deliveries, parsed per line so every line is auditable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.dates import MONTH_PATTERN
from panelrisk.functions.evaluation import evaluate_once
from panelrisk.functions.literals import text
from panelrisk.operators.ranking import with_row_number
from panelrisk.runtime import materialize
from panelrisk.sources.files import FILE_NAME_EXPR, FILE_POSITION_EXPR
from panelrisk.sources.partitioned import PartitionedTable
from panelrisk.sources.schemas import LABEL_SCHEMA, PANEL_SCHEMA, to_ddl

LINE = ["file_name", "line_no"]
REJECTION_REASONS = ("FIELD_COUNT", "MISSING_KEY", "BAD_MONTH", "BAD_NUMBER")

# Possessive quantifiers keep the match linear in the length of the line.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(PANEL_SCHEMA) - 1}}}\z"
)
_NUMBER_PATTERNS = {"int": r"\A-?[0-9]+\z", "double": r"\A-?[0-9]+(\.[0-9]+)?\z"}


def read_tape_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as (file_name, line_no, line_text). Large files are read in splits."""
    lines_df = spark.read.text(path).selectExpr(
        FILE_NAME_EXPR, FILE_POSITION_EXPR, "value AS line_text"
    )
    numbered_df = with_row_number(lines_df, ["place"], groups=["file_name"])
    return numbered_df.selectExpr("file_name", "position AS line_no", "line_text")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed panel columns and add a validation `outcome`.

    The outcome is SKIPPED for empty lines and headers, otherwise the first applicable entry in
    REJECTION_REASONS, or ACCEPTED if none applies. Empty and `NA` fields become null, and whitespace
    is not trimmed. Only rejected lines keep their `line_text`.
    """
    parsed_col = F.from_csv(
        "line_text", to_ddl(dict.fromkeys(PANEL_SCHEMA, "string")), {"escape": '"'}
    )
    fields_df = lines_df.withColumn("fields", evaluate_once(parsed_col)).selectExpr(
        *LINE,
        "line_text",
        *(
            f"IF(fields.{name} IN ('', 'NA'), NULL, fields.{name}) AS {name}"
            for name in PANEL_SCHEMA
        ),
    )
    bad_number_expr = " OR ".join(
        f"({name} IS NOT NULL AND ({name} NOT RLIKE {text(_NUMBER_PATTERNS[dtype])}"
        f" OR try_cast({name} AS {dtype}) IS NULL))"
        for name, dtype in PANEL_SCHEMA.items()
        if dtype in _NUMBER_PATTERNS
    )
    outcome_expr = f"""
        CASE WHEN line_text IN ('', {text(",".join(PANEL_SCHEMA))}) THEN 'SKIPPED'
             WHEN line_text NOT RLIKE {text(_CSV_LINE_PATTERN)} THEN 'FIELD_COUNT'
             WHEN loan_id IS NULL OR reporting_month IS NULL THEN 'MISSING_KEY'
             WHEN reporting_month NOT RLIKE {text(MONTH_PATTERN)}
               OR origination_month NOT RLIKE {text(MONTH_PATTERN)} THEN 'BAD_MONTH'
             WHEN {bad_number_expr} THEN 'BAD_NUMBER'
             ELSE 'ACCEPTED' END"""
    return fields_df.withColumn(
        "outcome", evaluate_once(F.expr(outcome_expr))
    ).selectExpr(
        *LINE,
        "outcome",
        "IF(outcome IN ('ACCEPTED', 'SKIPPED'), NULL, line_text) AS line_text",
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in PANEL_SCHEMA.items()
        ),
    )


def select_accepted_lines(classified_df: DataFrame) -> DataFrame:
    """Return the file name, line number and typed panel columns of each accepted line."""
    return classified_df.filter("outcome = 'ACCEPTED'").selectExpr(*LINE, *PANEL_SCHEMA)


def select_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the file name, line number, raw text and rejection reason of each rejected line."""
    rejected_df = classified_df.filter(F.col("outcome").isin(*REJECTION_REASONS))
    return rejected_df.selectExpr(*LINE, "line_text", "outcome AS reason")


def build_load_report(classified_df: DataFrame) -> DataFrame:
    """Report each file's line counts by outcome, superseded line count and reporting month range."""
    classified_df = materialize(
        classified_df.select("file_name", "outcome", *KEY_COLUMNS)
    )
    latest_counts_df = (
        classified_df.filter("outcome = 'ACCEPTED'")
        .groupBy(KEY_COLUMNS)
        .agg(F.max("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_last"))
    )
    count_columns = {
        f"n_{outcome.lower()}": outcome
        for outcome in ("SKIPPED", "ACCEPTED", *REJECTION_REASONS)
    }
    accepted_month_expr = "IF(outcome = 'ACCEPTED', reporting_month, NULL)"
    file_stats_df = classified_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS {name}")
            for name, outcome in count_columns.items()
        ),
        F.expr(f"min({accepted_month_expr}) AS first_month"),
        F.expr(f"max({accepted_month_expr}) AS last_month"),
    )
    return file_stats_df.join(latest_counts_df, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        *count_columns,
        "n_accepted - coalesce(n_last, 0) AS n_superseded",
        "first_month",
        "last_month",
    )


def append_new_lines(table: PartitionedTable, lines_df: DataFrame) -> None:
    """Append only the lines not already in `table`, so reloads are idempotent."""
    if table.exists:
        lines_df = lines_df.join(
            table.touched_by(lines_df).select(LINE), LINE, "left_anti"
        )
    table.append(lines_df)


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Return the latest accepted line per loan-month, with its file name as `source_file`."""
    values_struct = F.struct(
        *(name for name in PANEL_SCHEMA if name not in KEY_COLUMNS), "file_name"
    )
    latest_df = lines_df.groupBy(KEY_COLUMNS).agg(
        F.max_by(values_struct, F.struct(*LINE)).alias("line")
    )
    return latest_df.select(*KEY_COLUMNS, "line.*").withColumnRenamed(
        "file_name", "source_file"
    )


def upsert_delivery(panel: PartitionedTable, changes_df: DataFrame) -> None:
    """Upsert `get_latest_lines` output into the panel, rewriting only the affected month partitions.

    A change overwrites all panel values of its loan-month but preserves `record_id` and the labels,
    which are null for a new loan-month.
    """
    value_columns = [name for name in changes_df.columns if name not in KEY_COLUMNS]
    incoming_df = changes_df.select(
        *KEY_COLUMNS, F.struct(*value_columns).alias("change")
    )
    merged_df = panel.touched_by(changes_df).join(incoming_df, KEY_COLUMNS, "full")
    panel.replace_partitions(
        merged_df.selectExpr(
            "record_id",
            *KEY_COLUMNS,
            *(
                f"IF(change IS NULL, {name}, change.{name}) AS {name}"
                for name in value_columns
            ),
            *LABEL_SCHEMA,
        )
    )
