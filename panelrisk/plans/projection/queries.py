"""Queries on loan state transitions."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.domain import PROBABILITY_COLUMNS
from panelrisk.models.forest import fit_next_state
from panelrisk.operators import lifecycle, splits
from panelrisk.plans.book import LoanBook
from panelrisk.sources.outputs import OutputFolder


def vintage_incidence_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute default and prepayment incidence by vintage year and loan age for the whole book."""
    book = LoanBook(spark, input_dir)
    return lifecycle.vintage_curves(book.first_rows(), book.table("loans"))
