"""A loan book's input tables and the derived tables shared by queries."""

import uuid
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.dates import (
    ALL_MONTHS,
    MonthRange,
    to_month_index,
    format_month_index,
)
from panelrisk.operators import features, records, trust
from panelrisk.operators.reconciliation import SecondSource
from panelrisk.operators.rules import RULES, Rule, build_catalogue_rules
from panelrisk.operators.skew import HotKeys, find_hot_loans
from panelrisk.runtime import (
    collect_bounded,
    run_concurrently,
    map_concurrently,
    create_small_dataframe,
)
from panelrisk.sources.documents import RULE_CATALOGUE, parse_rule_entries
from panelrisk.sources.inputs import InputFolder
from panelrisk.sources.outputs import OutputFolder
from panelrisk.sources.partitioned import PartitionedTable
from panelrisk.sources.schemas import LABEL_SCHEMA

TRUST_TABLE = "record_trust_scores"
FEATURE_TABLE = "feature_matrix"
MONTHLY_FEATURE_TABLE = (
    "feature_matrix_by_month"  # Same rows, partitioned by month to support restatements
)
MAX_LISTED_CASES = 100_000
MAX_RULES = 1000

# Include the columns that trust reports need so they can avoid reading the panel.
STORED_TRUST_COLUMNS = [*trust.TRUST_COLUMNS, "servicer_name", "exception_required"]
# Extra columns stored in the feature table for training and reporting.
_CONTEXT_COLUMNS = (
    *LABEL_SCHEMA,
    "rules_fired",
    "origination_month",
    "days_as_reported",
)


def trust_table(output: OutputFolder) -> PartitionedTable:
    """Return the table of record-level trust scores, partitioned by month."""
    return output.partitioned_table(TRUST_TABLE, "reporting_month")


def read_rules(catalogue_df: DataFrame) -> tuple[Rule, ...]:
    """Parse the rules from the JSON catalogue in the `file_text` column."""
    return build_catalogue_rules(
        collect_bounded(parse_rule_entries(catalogue_df), MAX_RULES, "the catalogue")
    )


class LoanBook:
    """A loan book backed by an input folder. Derived tables are evaluated lazily.

    Tables passed as keyword arguments override the input tables of the same name.
    """

    def __init__(self, spark: SparkSession, input_dir: str, **tables: DataFrame):
        self.spark = spark
        self.inputs = InputFolder(spark, input_dir)
        self.settings = self.inputs.settings()
        self.calendar = self.settings.calendar
        self._tables = dict(tables)
        self._stand_ins = tables

    def with_tables(self, **tables: DataFrame) -> "LoanBook":
        """Return a copy of this book with the given tables overridden."""
        return LoanBook(self.spark, self.inputs.path, **self._stand_ins | tables)

    def table(self, name: str) -> DataFrame:
        """Return the input table `name`."""
        if name not in self._tables:
            self._tables[name] = self.inputs.table(name)
        return self._tables[name]

    @property
    def panel(self) -> DataFrame:
        """The raw monthly servicer records, including duplicates."""
        return self.table("loan_months")

    @cached_property
    def rules(self) -> tuple[Rule, ...]:
        """The rules and severities from the book's catalogue, falling back to the built-in rules."""
        if not self.inputs.has("pack_documents"):
            return RULES
        catalogue_df = self.table("pack_documents").filter(
            F.col("file_name") == RULE_CATALOGUE
        )
        return read_rules(catalogue_df) or RULES

    @cached_property
    def hot(self) -> HotKeys:
        """The panel's hot keys: loans with enough records to cause skew."""
        return find_hot_loans(self.panel)

    @cached_property
    def second_source(self) -> SecondSource:
        """All servicer updates, prepared for reconciliation."""
        return SecondSource.prepare(
            *map_concurrently(self.table, ("servicer_updates", "loans"))
        )

    @cached_property
    def logged_months(self) -> MonthRange:
        """The month range of the score log, usually a small subset of the panel's range."""
        month_index = to_month_index("reporting_month")
        bounds = self.table("score_log").agg(
            F.min(month_index).alias("low"), F.max(month_index).alias("high")
        )
        return MonthRange(
            *bounds.select(
                format_month_index("low"), format_month_index("high")
            ).first()
        )

    @cached_property
    def source(self) -> dict:
        """The input fingerprint for trust scores and features. Any change invalidates stored tables.

        Overridden tables have no files to fingerprint, so their versions are unique to this instance.
        """
        versions = {
            name: (
                uuid.uuid4().hex
                if name in self._stand_ins
                else self.inputs.version(name)
            )
            for name in ("loan_months", "servicer_updates", "loans")
        }
        rules = list(map(asdict, self.rules))
        return {**versions, "penalties": asdict(self.settings.trust), "rules": rules}

    def first_rows(self, key_filter: Column | None = None) -> DataFrame:
        """Apply `key_filter`, a predicate on the key columns, then deduplicate by loan-month."""
        panel = self.panel if key_filter is None else self.panel.filter(key_filter)
        return records.first_rows(panel, self.hot)

    def first_rows_of(
        self, monthly_df: DataFrame, months: MonthRange = ALL_MONTHS
    ) -> DataFrame:
        """Inner join `monthly_df` to the first panel record of each loan-month in `months`."""
        panel = self.panel.filter(months.condition)
        joined = records.join_loan_months(panel, monthly_df, "inner", self.hot)
        return records.first_rows(joined, self.hot)

    def reconciliation(self, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Reconcile the panel against servicer updates for each loan-month."""
        self._measure("hot", "second_source")
        return self.second_source.reconcile(
            self.panel.filter(months.condition), self.hot
        )

    def comparisons(self) -> DataFrame:
        """Return the comparison rows that aggregate to the full `reconciliation`."""
        self._measure("hot", "second_source")
        return self.second_source.compare(self.panel, self.hot)

    def scored_records(self) -> DataFrame:
        """Return every panel record with its rule violations, conflicts and trust score."""
        self._measure("rules", "hot", "second_source")
        return self.score(
            self.panel, trust.loan_month_findings(self.panel, self.comparisons())
        )

    def score(self, panel: DataFrame, findings: DataFrame) -> DataFrame:
        """Add trust columns to a panel subset, which must contain all records of its loan-months."""
        return trust.score_records(
            panel, findings, self.settings.trust, self.rules, self.hot
        )

    def scored_first_rows(self, months: MonthRange) -> DataFrame:
        """Return one record per loan-month in `months`, with violations, conflicts and trust score."""
        self._measure("rules", "hot", "second_source")
        return self._with_trust(self.first_rows(months.condition), months)

    def logged(self) -> DataFrame:
        """Join the score log to the first panel record of each loan-month."""
        self._measure("hot", "logged_months")
        return self.first_rows_of(self.table("score_log"), self.logged_months)

    def logged_with_trust(self) -> DataFrame:
        """Return `logged` with each record's rule violations, conflicts and trust score."""
        self._measure("rules", "hot", "logged_months", "second_source")
        return self._with_trust(self.logged(), self.logged_months)

    def features(
        self,
        months: MonthRange = ALL_MONTHS,
        output: OutputFolder | None = None,
        rates: DataFrame | None = None,
        history_filter: Column | None = None,
    ) -> DataFrame:
        """Return model features and labels for every loan-month in `months`.

        Features always use the loan's full history. Features or trust scores stored in `output` are
        reused if they match the current input. Pass the panel's `monthly_rates` as `rates` to avoid
        recomputing them. Downstream filters on the loan ID are pushed down to the scan.

        Per-loan cutoffs are not pushed down, so pass them as `history_filter`. This predicate on
        the key columns must retain all earlier months of a loan for every loan-month it retains.
        """
        history_filter = F.lit(True) if history_filter is None else history_filter
        if output and output.has_table(FEATURE_TABLE, self.source):
            return output.read_table(FEATURE_TABLE).filter(
                months.condition & history_filter
            )
        if output and output.has_table(MONTHLY_FEATURE_TABLE, self.source):
            monthly_table = output.partitioned_table(
                MONTHLY_FEATURE_TABLE, "reporting_month"
            )
            return monthly_table.read().filter(months.condition & history_filter)
        df, monthly_rates = run_concurrently(
            lambda: self._trusted_histories(months, history_filter, output),
            lambda: (
                features.monthly_rates_for_months(self.panel, months)
                if rates is None
                else rates
            ),
        )
        df = features.with_snapshot_features(
            features.with_rate_features(df, monthly_rates)
        )
        return df.selectExpr(*KEY_COLUMNS, *features.FEATURES, *_CONTEXT_COLUMNS)

    def features_of_few(
        self, cases: DataFrame, output: OutputFolder | None = None
    ) -> DataFrame:
        """Add features to a small set of loan-months, computing history only for those loans."""
        case_rows = collect_bounded(cases, MAX_LISTED_CASES, "the list of cases")
        months = [case.reporting_month for case in case_rows] or [
            self.calendar.cohort_month
        ]
        loan_filter = F.col("loan_id").isin([case.loan_id for case in case_rows])
        df = self.features(MonthRange(min(months), max(months)), output).filter(
            loan_filter
        )
        return df.join(
            F.broadcast(
                create_small_dataframe(self.spark, case_rows, cases.schema.toDDL())
            ),
            KEY_COLUMNS,
        )

    def stored_features(self, output: OutputFolder) -> DataFrame:
        """Return the feature table in `output`, writing it first if it is missing or stale."""
        df = self.features(output=output)
        if output.has_table(FEATURE_TABLE, self.source):
            return df
        output.write_parameters("feature_names", features.FEATURES)
        stored_df = output.write_table(FEATURE_TABLE, df)
        output.record_source(FEATURE_TABLE, self.source)
        return stored_df

    def _with_trust(self, deduplicated: DataFrame, months: MonthRange) -> DataFrame:
        reconciled = self.reconciliation(months)
        return trust.score_deduplicated_records(
            deduplicated, reconciled, self.settings.trust, self.rules
        )

    def _trusted_histories(
        self, months: MonthRange, history_filter: Column, output: OutputFolder | None
    ) -> DataFrame:
        if output and output.has_table(TRUST_TABLE, self.source):
            scores = trust_table(output).read().filter(months.condition)
            scores = records.first_rows(scores, self.hot)
            scores = scores.select(
                *KEY_COLUMNS, *features.TRUST_FEATURES, "rules_fired"
            )
            return records.join_partitioned_by_loan(
                self._histories(months, history_filter), scores
            )
        self._measure("rules", "hot", "second_source")
        return self._with_trust(self._histories(months, history_filter), months)

    def _histories(self, months: MonthRange, history_filter: Column) -> DataFrame:
        df = self.first_rows(MonthRange(last=months.last).condition & history_filter)
        return features.with_history_features(df).filter(months.condition)

    def _measure(self, *property_names: str) -> None:
        """Evaluate cached properties concurrently, since each triggers a short Spark job."""
        uncached = [name for name in property_names if name not in vars(self)]
        map_concurrently(lambda name: getattr(self, name), uncached)
