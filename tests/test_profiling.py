"""Tests for profiling, correlations and drift: edge-case columns and sketch error bounds."""

import numpy as np
import pandas as pd
import pytest

from panelrisk.operators import profiling
from panelrisk.plans.profiling import queries
from panelrisk.runtime import create_small_dataframe


def assert_near_quantile(values, estimate, quantile, tolerance):
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


@pytest.fixture(scope="module")
def panel(medium_book):
    return pd.read_parquet(f"{medium_book}/loan_months.parquet")


def test_approximate_profile_is_within_error_bounds(spark, medium_book, panel):
    panel_by_month = dict(list(panel.groupby("reporting_month")))
    profile = queries.column_profile_approx(spark, medium_book).collect()
    assert len(profile) == len(panel_by_month) * (len(panel.columns) - 1)
    for row in profile:
        column = panel_by_month[row.reporting_month][row.column_name]
        values = column.dropna()
        assert (row.n, row.n_missing) == (len(column), len(column) - len(values))
        assert abs(row.n_unique - values.nunique()) <= max(2, 0.05 * values.nunique())
        if column.dtype == object or values.empty:
            assert set(row[5:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for percentile in profiling.PERCENTILES:
            assert_near_quantile(
                values, row[f"p{percentile:02d}"], percentile / 100, 0.005
            )


def test_profile_handles_constant_single_value_and_all_null_columns(spark):
    rows = [
        ("g", 0.1, 7, None, ""),
        ("g", 0.1, None, None, None),
        ("g", 0.1, None, None, ""),
    ]
    schema = "g string, constant double, single int, empty double, text string"
    rows = create_small_dataframe(spark, rows, schema)
    profiles = {row.column_name: row for row in profiling.profile(rows, "g").collect()}
    assert (
        profiles["constant"].std_value == pytest.approx(0)
        and profiles["constant"].p99 == 0.1
    )
    assert (profiles["single"].p01, profiles["single"].std_value) == (7, None)
    assert profiles["empty"][3:6] == (3, 100, 0) and set(profiles["empty"][6:-1]) == {
        None
    }
    assert (profiles["text"].n_unique, profiles["text"].pct_negative) == (1, None)


def test_correlations_are_pairwise_and_numerically_stable_for_large_values(spark):
    rows = [
        (1e9 + n, (-2.0 * n if n < 4 else None), 0.1 if n < 4 else 0.3, 0.7)
        for n in range(6)
    ]
    rows = create_small_dataframe(
        spark, rows, "big double, half double, step double, constant double"
    )
    correlations = {
        row[:2]: row[2:] for row in profiling.top_correlations(rows).collect()
    }
    assert set(correlations) == {("big", "half"), ("big", "step")}
    assert correlations["big", "half"] == pytest.approx((4, 1.0), abs=1e-12)
