"""Queries that each train one type of model and summarize the fit."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import (
    PROBABILITY_COLUMNS,
    DEFAULT_12M,
    KEY_COLUMNS,
    PREPAY_12M,
    TARGETS,
    Target,
)
from panelrisk.models.base import RiskModel
from panelrisk.models.boosting import fit_risk_trees
from panelrisk.models.encoding import ClassCounts
from panelrisk.models.linear import LINEAR_INPUTS, fit_logistic
from panelrisk.operators import splits
from panelrisk.plans.book import LoanBook
from panelrisk.runtime import map_concurrently, create_small_dataframe
from panelrisk.sources.outputs import OutputFolder
