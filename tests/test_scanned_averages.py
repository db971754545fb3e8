"""Tests that the scan-based intraday moving average and correlation match the window function results."""

import numpy as np
import pandas as pd
import pytest

from barloom.operators.features import intraday_features, with_sma_correlation
from barloom.operators.series import Series


@pytest.fixture
def bars(spark):
    """Return synthetic bars that include a period of constant prices."""
    closes = (100 + np.random.default_rng(0).normal(size=200).cumsum()).round(2)
    closes[90:120] = closes[90]
    prices = {
        "open_px": closes + 0.1,
        "high_px": closes + 1,
        "low_px": closes - 1,
        "close_px": closes,
    }
    df = spark.createDataFrame(
        pd.DataFrame({"symbol": "A", "bar_time": range(200), **prices})
    )
    return Series.bounded(df, ["symbol"], ["bar_time"])


@pytest.mark.parametrize("lookback", [2, 10])
def test_scan_matches_window_functions_exactly(bars, lookback):
    expected = (
        with_sma_correlation(bars, lookback)
        .where("sma_corr IS NOT NULL")
        .frame("sma", "sma_corr")
        .collect()
    )
    assert 0 < len(expected) < 200 - 2 * lookback
    assert sorted(
        intraday_features(bars, lookback).frame("sma", "sma_corr").collect()
    ) == sorted(expected)


def test_query_plan_has_no_sliding_window_aggregates(bars, capsys):
    intraday_features(bars).frame().explain()
    plan = capsys.readouterr().out
    assert "Window" in plan
    assert "covar_pop" not in plan and "avg(" not in plan
