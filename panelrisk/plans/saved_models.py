"""Saved model lookup for queries.

Models supplied in the book's `model_trees` or `model_weights` table take precedence. If that table
is missing, the model saved by the training job is loaded from the output folder.
"""

from panelrisk.domain import PREPAY_12M, Target
from panelrisk.models.base import HazardModel, RiskModel
from panelrisk.models.champion import CalibratedModel
from panelrisk.models.forest import ForestClassifier
from panelrisk.models.linear import LinearModel, SoftmaxHazards
from panelrisk.models.trees import TreeEnsemble
from panelrisk.plans.book import LoanBook
from panelrisk.sources.outputs import OutputFolder

NEXT_STATE_MODEL = "next_state"


def get_risk_model(
    book: LoanBook, target: Target, output: OutputFolder | None = None
) -> RiskModel:
    """Load the model for `target`. Book-supplied models are linear for prepayment, otherwise trees."""
    is_linear = target == PREPAY_12M
    table_name, model_class = (
        ("model_weights", LinearModel) if is_linear else ("model_trees", TreeEnsemble)
    )
    if output is None or book.inputs.has(table_name):
        return model_class.from_table(book.table(table_name), target.name)
    return CalibratedModel.load(book.spark, output.model_path(target.name))


def get_hazard_model(book: LoanBook, output: OutputFolder | None = None) -> HazardModel:
    """Load the model that predicts next month's loan state."""
    if output is None or book.inputs.has("model_weights"):
        return SoftmaxHazards.from_table(book.table("model_weights"), NEXT_STATE_MODEL)
    return ForestClassifier.load(book.spark, output.model_path(NEXT_STATE_MODEL))
