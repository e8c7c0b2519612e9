"""Queries that detect anomalous records by fitting a model or combining logged signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk.domain import KEY_COLUMNS
from panelrisk.models.boosting import fit_exception_trees
from panelrisk.models.forest import ForestClassifier
from panelrisk.operators import splits
from panelrisk.operators.features import TRUST_FEATURES
from panelrisk.operators.ranking import with_percentile_rank
from panelrisk.plans.book import FEATURE_TABLE, LoanBook
from panelrisk.runtime import materialize
from panelrisk.sources.outputs import OutputFolder
