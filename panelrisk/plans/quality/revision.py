"""Job that measures the impact of a revised rule catalogue on record trust scores."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelrisk.domain import KEY_COLUMNS, STATES
from panelrisk.functions.literals import texts
from panelrisk.operators import trust
from panelrisk.operators.rules import Rule, count_violations_by_rule
from panelrisk.plans.book import LoanBook, read_rules
from panelrisk.runtime import create_small_dataframe
from panelrisk.sources.documents import read_document_files
from panelrisk.sources.outputs import OutputFolder

_COMPARISON_COLUMNS = ["rule_violation_score", "trust_score", "trust_band"]

# Default revision: raise the severity of missing documents, lower it for duplicates, and flag
# any status outside the six known states, which no built-in rule checks.
PROPOSED_SEVERITIES = {"R007": "high", "R008": "low"}
UNKNOWN_STATUS = Rule(
    "R009", "medium", f"(current_status IN ({texts(STATES)})) IS NOT TRUE"
)


def rule_revision_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    catalogue: str | None = None,
    added_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Rescore the panel with a revised rule catalogue, returning baseline and revised trust scores.

    `catalogue` is the path to a JSON file in the book's catalogue format, where each entry may define
    its own SQL `condition`. If omitted, the book's catalogue is updated with PROPOSED_SEVERITIES and
    UNKNOWN_STATUS. In both cases, `added_rules` are merged in last, overriding rules with the same
    ID. Also writes a report of violation counts per rule.
    """
    book = LoanBook(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    if catalogue:
        revised_rules = read_rules(read_document_files(spark, catalogue))
    else:
        severities = {
            rule.id: rule.severity for rule in book.rules
        } | PROPOSED_SEVERITIES
        revised_rules = [
            *(replace(r, severity=severities[r.id]) for r in book.rules),
            UNKNOWN_STATUS,
        ]
    rules = list({rule.id: rule for rule in (*revised_rules, *added_rules)}.values())

    baseline_df = book.scored_records().withColumnsRenamed(
        {name: f"old_{name}" for name in _COMPARISON_COLUMNS}
    )
    rescored_df = trust.score_reconciled_records(
        baseline_df.drop("rules_fired"), book.settings.trust, rules
    )
    score_columns = [
        *_COMPARISON_COLUMNS,
        *(f"old_{name}" for name in _COMPARISON_COLUMNS),
    ]
    stored_df = output.write_table(
        "revised_trust_scores",
        rescored_df.select("record_id", *KEY_COLUMNS, "rules_fired", *score_columns),
    )
    severities = [(rule.id, rule.severity) for rule in rules]
    rules_df = create_small_dataframe(
        spark, severities, "rule_id string, severity string"
    )
    counts = rules_df.join(
        count_violations_by_rule(stored_df).drop("n_records"), "rule_id", "left"
    ).fillna(0)
    output.write_report("revised_rule_violations", counts.orderBy("rule_id"))
    return stored_df
