"""Tests for an end-to-end run that is stopped and resumed, and for each stage's output."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelrisk import runtime
from panelrisk.operators.features import FEATURES
from panelrisk.sources.outputs import OutputFolder

SMALL_MODEL_CONFIG = '{"training": {"max_risk_trees": 2, "max_exception_trees": 2, "max_forest_trees": 8}}'


def read_report(output: OutputFolder, name: str) -> pd.DataFrame:
    """Read a report's CSV part files with pandas, as a downstream consumer would."""
    parts = sorted(Path(output.path, "reports", name).glob("*.csv"))
    return pd.concat(
        [df for df in map(pd.read_csv, parts) if len(df)], ignore_index=True
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return OutputFolder(spark, tmp_path_factory.mktemp("run"))


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(spark)
