"""Shared model interfaces and persistence helpers."""

import uuid
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from panelrisk.sources import files


class RiskModel(Protocol):
    """A binary classifier whose log-odds decompose into per-feature contributions."""

    @property
    def features(self) -> Sequence[str]:
        """The features to which the log-odds are attributed."""

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the predicted probability as the column `output`."""

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add `base_margin` and the array `contributions`, which sum to the row's log-odds."""


class HazardModel(Protocol):
    """A model that predicts a loan's state in the next month."""

    def state_chances(self, rows: DataFrame) -> DataFrame:
        """Add the probability of each state as the columns `domain.PROBABILITY_COLUMNS`."""


def save_model(
    spark: SparkSession, path: str, write_artifacts: Callable[[str], dict]
) -> None:
    """Save a new version of a model.

    `write_artifacts` writes to a new directory and returns the model metadata. `model.json` is
    updated last, so an interrupted save leaves the previous version active.
    """
    version = f"version-{uuid.uuid4().hex}"
    metadata = write_artifacts(f"{path}/{version}")
    files.write_json(spark, f"{path}/model.json", {"version": version, **metadata})


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at `path`."""
    return files.exists(spark, f"{path}/model.json")


def open_model(spark: SparkSession, path: str) -> tuple[dict, str]:
    """The description of the model at `path`, and the folder that holds its parts."""
    metadata = files.read_json(spark, f"{path}/model.json")
    if metadata is None:
        raise FileNotFoundError(f"there is no saved model at {path}")
    return metadata, f"{path}/{metadata['version']}"
