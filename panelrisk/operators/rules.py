"""Validation rules and cross-column implications, declared as row-level SQL conditions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.dates import stale_months
from panelrisk.functions.literals import constant, text
from panelrisk.functions.numeric import percent
from panelrisk.runtime import create_small_dataframe

# Points added to a record's violation score per violation, by severity.
SEVERITY_POINTS = {"high": 3, "medium": 2, "low": 1}


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule. A condition that evaluates to null is not a violation.

    Besides the panel columns, `violated_when` may use `stale_months` and `n_copies`.
    """

    id: str
    severity: str
    violated_when: str

    def __post_init__(self) -> None:
        if self.severity not in SEVERITY_POINTS:
            raise ValueError(
                f"rule {self.id} has the unknown severity {self.severity!r}"
            )
        if not self.id or "," in self.id:
            raise ValueError(
                f"{self.id!r} cannot stand in a comma-separated list of rule ids"
            )


# Rules evaluated on a single record, independently of the rest of the panel.
RECORD_RULES = (
    Rule("R001", "high", "current_balance < 0"),
    Rule("R002", "medium", "current_balance > 1.01D * original_balance"),
    Rule("R003", "high", "origination_month > reporting_month OR loan_age_months < 0"),
    Rule(
        "R004",
        "high",
        """CASE current_status
               WHEN 'CURRENT' THEN (days_past_due = 0) IS NOT TRUE
               WHEN 'DPD30' THEN (days_past_due BETWEEN 30 AND 59) IS NOT TRUE
               WHEN 'DPD60' THEN (days_past_due BETWEEN 60 AND 89) IS NOT TRUE
               WHEN 'DPD90' THEN days_past_due < 90
           END""",
    ),
    Rule("R005", "medium", "current_status = 'PREPAID' AND current_balance > 0.01D"),
    Rule(
        "R006", "low", "stale_months IS NULL OR stale_months > 3 OR stale_months < -2"
    ),
    Rule("R007", "low", "document_status IN ('MISSING_NOTE', 'PENDING_REVIEW')"),
)
DUPLICATE_RULE = Rule("R008", "high", "n_copies > 1")
RULES = (*RECORD_RULES, DUPLICATE_RULE)


def build_catalogue_rules(entries: Iterable[Sequence]) -> tuple[Rule, ...]:
    """Build rules from catalogue entries of (id, severity, condition).

    An entry without a condition falls back to the built-in rule with the same id. If there is
    none, raise ValueError, since the rule would otherwise appear to always pass.
    """
    built_in = {rule.id: rule.violated_when for rule in RULES}
    rules = {}
    for rule_id, severity, condition in entries:
        if rule_id in rules:
            raise ValueError(f"the catalogue lists {rule_id} twice")
        if not condition and rule_id not in built_in:
            raise ValueError(
                f"the catalogue gives {rule_id} no condition, and it is not built in"
            )
        rules[rule_id] = Rule(rule_id, severity, condition or built_in[rule_id])
    return tuple(rules[rule_id] for rule_id in sorted(rules))


@dataclass(frozen=True)
class Implication:
    """An expectation that any record satisfying `given` also satisfies `then`."""

    name: str
    given: str
    then: str

    @property
    def broken_when(self) -> str:
        """SQL condition that is true when a record violates the implication."""
        return f"({self.given}) AND ({self.then}) IS NOT TRUE"


_HAS_SEVERITY = "loss_severity_band NOT IN ('', 'NA')"
IMPLICATIONS = (
    Implication(
        "prepaid_has_flag", "current_status = 'PREPAID'", "prepayment_flag = 1"
    ),
    Implication("default_has_flag", "current_status = 'DEFAULT'", "default_flag = 1"),
    Implication("default_has_severity", "default_flag = 1", _HAS_SEVERITY),
    Implication(
        "severity_only_on_default", _HAS_SEVERITY, "current_status = 'DEFAULT'"
    ),
    Implication(
        "prepaid_zero_balance", "prepayment_flag = 1", "current_balance <= 0.01D"
    ),
    Implication(
        "new_loan_current", "loan_age_months = 0", "current_status = 'CURRENT'"
    ),
)
# Conditions on the `implication_marks` bitmask: offset 0 is antecedent met, offset 1 is violated.
IMPLICATION_COUNTS = {
    (check, offset): f"bit_get(implication_marks, {2 * index + offset}) = 1"
    for index, check in enumerate(IMPLICATIONS)
    for offset in (0, 1)
}


def with_staleness(records: DataFrame) -> DataFrame:
    """Add `stale_months`, the months from a record's last update to its reporting month."""
    return records.withColumn(
        "stale_months", stale_months("reporting_month", "last_updated_at")
    )


def check_rules(records: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate `rules` on records that have an `n_copies` column.

    Adds `stale_months`, `rules_fired` (comma-separated ids), `n_rules_fired`, and the
    severity-weighted `rule_violation_score`.
    """
    rules = sorted(rules, key=lambda rule: rule.id)
    ids_sql = ", ".join(
        f"IF({rule.violated_when}, {text(rule.id)}, NULL)" for rule in rules
    )
    flags = [f"IF({rule.violated_when}, 1, 0)" for rule in rules]
    points = [
        f"{SEVERITY_POINTS[rule.severity]} * {flag}" for rule, flag in zip(rules, flags)
    ]
    return with_staleness(records).selectExpr(
        "*",
        f"concat_ws(',', {ids_sql or 'NULL'}) AS rules_fired",
        f"{' + '.join(flags) or 0} AS n_rules_fired",
        f"{' + '.join(points) or 0} AS rule_violation_score",
    )


def count_violations_by_loan_month(
    panel: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count records (`n_copies`) and violations of the K-th rule (`hits_K`) per loan-month.

    The counts are additive across batches, so the only supported rule that uses `n_copies` is
    the duplicate rule, which needs no count column of its own.
    """
    count_exprs = []
    for index, rule in enumerate(rules):
        if "n_copies" not in rule.violated_when.lower():
            count_exprs.append(
                F.expr(f"count_if({rule.violated_when}) AS hits_{index}")
            )
        elif rule.violated_when != DUPLICATE_RULE.violated_when:
            raise ValueError(
                f"rule {rule.id} depends on copies that may not have arrived yet"
            )
    return (
        with_staleness(panel)
        .groupBy(KEY_COLUMNS)
        .agg(F.count("*").alias("n_copies"), *count_exprs)
    )


def count_incremental_violations(
    batch_counts: DataFrame, groups: Sequence[str], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute a batch's increments to `n_records` and each rule's `violations`, by group.

    `n_earlier` is the loan-month's record count from earlier batches. A previously unique record
    also counts as a duplicate once a second record arrives.
    """
    duplicates_sql = "IF(n_earlier + n_copies > 1, n_copies + int(n_earlier = 1), 0)"
    count_columns = (f"hits_{index}" for index in range(len(rules)))
    counts_sql = ", ".join(
        f"{text(rule.id)}, sum({column if column in batch_counts.columns else duplicates_sql})"
        for rule, column in zip(rules, count_columns)
    )
    totals = batch_counts.groupBy(*groups).agg(
        F.expr("sum(n_copies) AS n_records"), F.expr(f"map({counts_sql}) AS counts")
    )
    by_rule = totals.selectExpr("*", "explode(counts) AS (rule_id, violations)")
    return by_rule.select(*groups, "rule_id", "n_records", "violations")


def count_violations_by_rule(checked: DataFrame) -> DataFrame:
    """Count `violations` for each `rule_id` that fired in `checked`, with the total `n_records`."""
    combination_counts = checked.groupBy("rules_fired").count()
    # One row per combination of rules, so the unpartitioned window is bounded.
    exploded = combination_counts.withColumn(
        "n_records", F.expr("sum(count) OVER ()")
    ).selectExpr("n_records", "count", "explode(split(rules_fired, ',')) AS rule_id")
    return exploded.groupBy("rule_id", "n_records").agg(
        F.sum("count").alias("violations")
    )


def violation_summary(checked: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each catalogue rule with the count and percentage of checked records violating it."""
    entries = _select_rule_metadata(catalogue).withColumn("_listed", F.lit(True))
    joined = entries.join(count_violations_by_rule(checked), "rule_id", "full").fillna(
        0, ["violations"]
    )
    violation_pct = percent("violations", "max(n_records) OVER ()").alias(
        "violation_pct"
    )
    return (
        joined.select(*entries.columns, "violations", violation_pct)
        .filter("_listed")
        .drop("_listed")
    )


def violation_summary_from_counts(
    violations: dict[str, int], n_records: int, catalogue: DataFrame
) -> DataFrame:
    """Build the `violation_summary` output from precomputed counts for each catalogue rule."""
    violation_count = constant(violations, "map<string, bigint>")[F.col("rule_id")]
    summary = _select_rule_metadata(catalogue).withColumn("violations", violation_count)
    return summary.withColumn("violation_pct", percent("violations", f"{n_records}L"))


def check_implications(
    panel: DataFrame,
    implications: Sequence[Implication] = IMPLICATIONS,
    **thresholds: float,
) -> DataFrame:
    """Return the implications with sufficient support and confidence, and their violation counts.

    `thresholds` may set `min_support_pct` and `min_confidence_pct`.
    """
    checks_sql = ", ".join(
        f"""struct({text(check.name)} AS check_name, count_if({check.given}) AS n_antecedent,
                   count_if({check.broken_when}) AS n_breaks)"""
        for check in implications
    )
    counts = panel.selectExpr("count(*) AS n_records", f"array({checks_sql}) AS checks")
    return _filter_by_support_and_confidence(
        counts.selectExpr("n_records", "inline(checks)"), **thresholds
    )


def implication_marks() -> Column:
    """Encode a record's IMPLICATIONS results as a bitmask, usable without the source columns."""
    conditions = (
        condition
        for check in IMPLICATIONS
        for condition in (check.given, check.broken_when)
    )
    bits = (
        f"IF({condition}, {1 << index}, 0)"
        for index, condition in enumerate(conditions)
    )
    return F.expr(" + ".join(bits)).alias("implication_marks")


def check_implications_from_counts(spark: SparkSession, counts: dict) -> DataFrame:
    """Build the `check_implications` output from `n_records` and IMPLICATION_COUNTS in `counts`."""
    rows = [
        (counts["n_records"], check.name, counts[check, 0], counts[check, 1])
        for check in IMPLICATIONS
    ]
    schema = "n_records long, check_name string, n_antecedent long, n_breaks long"
    return _filter_by_support_and_confidence(
        create_small_dataframe(spark, rows, schema)
    ).coalesce(1)


def _filter_by_support_and_confidence(
    counts: DataFrame, min_support_pct: float = 0.1, min_confidence_pct: float = 98.0
) -> DataFrame:
    return (
        counts.withColumn("support_pct", percent("n_antecedent", "n_records"))
        .withColumn(
            "confidence_pct", percent("n_antecedent - n_breaks", "n_antecedent")
        )
        .filter(F.col("support_pct") >= min_support_pct)
        .filter(F.col("confidence_pct") >= min_confidence_pct)
        .drop("n_records")
    )


def _select_rule_metadata(catalogue: DataFrame) -> DataFrame:
    return catalogue.selectExpr(
        "id AS rule_id",
        "name AS rule_name",
        "severity",
        "array_join(fields, ',') AS checked_fields",
    )
