"""Queries that build fact bundles, generate notes and fact-check them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import DEFAULT_12M, KEY_COLUMNS
from panelrisk.models.base import RiskModel
from panelrisk.operators.records import join_partitioned_by_loan
from panelrisk.plans.book import LoanBook
from panelrisk.plans.saved_models import get_risk_model
from panelrisk.runtime import spread
from panelrisk.sources.outputs import OutputFolder

# Bundle columns that do not come from the feature rows.
ANOMALY_COLUMNS = [*KEY_COLUMNS, "anomaly_score", "exception_type_pred"]


def distinct_bundles(book: LoanBook) -> DataFrame:
    """Return the `note_id` and `bundle` of every logged note, deduplicated by `note_id`."""
    return (
        book.table("reviewer_notes")
        .select("note_id", "bundle")
        .dropDuplicates(["note_id"])
    )
