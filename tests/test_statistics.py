"""Tests that compare statistics not expressible in SQL with reference implementations."""

import numpy as np
import pandas as pd
import pytest

from barloom.operators import unit_root
from barloom.operators.series import Series
from barloom.plans import feeds_sql, statistics
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas


def make_series(spark, **values):
    pdf = pd.concat(
        pd.DataFrame({"symbol": name, "t": range(len(y)), "y": y})
        for name, y in values.items()
    )
    return Series.of(spark.createDataFrame(pdf), ["symbol"], ["t"])


def test_partial_autocorrelation(result, sql):
    rows = []
    for symbol, group in sql(
        f"SELECT symbol, i, close_px FROM {feeds_sql.INTRADAY}"
    ).groupby("symbol"):
        if group.close_px.nunique() > 1:
            acf = brute_force.autocorrelations(
                group.close_px.to_numpy(), min(20, len(group) // 2)
            )
            band = 1.96 / len(group) ** 0.5
            rows += [
                (symbol, k, brute_force.partial_autocorrelation(acf, k), band * (k > 0))
                for k in range(len(acf))
            ]
    actual = result(statistics.partial_autocorrelation)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.columns))


def test_unit_roots(spark, market, sql, tmp_path):
    closes = (
        sql(f"SELECT symbol, i, close_px FROM {feeds_sql.DAILY_CLOSES}")
        .groupby("symbol")
        .close_px
    )
    adf_results = {
        symbol: adf
        for symbol, y in closes
        if (adf := brute_force.dickey_fuller(y.to_numpy()))
    }
    rows = [
        (symbol, *adf, unit_root.unit_root_p_value(adf[-1]))
        for symbol, adf in adf_results.items()
    ]
    actual = statistics.unit_root_test(spark, market, tmp_path)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.columns))
    assert (
        set(pd.read_parquet(tmp_path / "untested").symbol)
        == set(sql("FROM daily_bars").symbol) - adf_results.keys()
    )


@pytest.mark.parametrize("limit", [10**6, 40])
def test_unit_root_is_rejected_only_for_stationary_series(spark, task_rows, limit):
    task_rows(limit)
    shocks = np.random.default_rng(3).normal(size=400)
    values = {
        "walk": shocks.cumsum(),
        "stationary": np.convolve(shocks, 0.5 ** np.arange(30))[:400],
    }
    actual = to_pandas(
        unit_root.unit_root_test(make_series(spark, **values), "y")
    ).set_index("symbol")
    assert actual.p_value["stationary"] < 0.01 < 0.1 < actual.p_value["walk"]
    for name, y in values.items():
        assert tuple(actual.loc[name])[:3] == pytest.approx(
            brute_force.dickey_fuller(y), rel=1e-9
        )


@pytest.mark.parametrize(
    ("tau", "p"),
    [(-19, 0), (-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.1), (-0.44, 0.9), (3, 1)],
)
def test_p_values_at_textbook_critical_values(tau, p):
    assert unit_root.unit_root_p_value(tau) == pytest.approx(p, abs=0.004)


def test_seasonality_diagnostics(result, sql):
    rows = []
    for symbol, group in sql(
        f"SELECT symbol, i, revenue FROM {feeds_sql.REVENUE}"
    ).groupby("symbol"):
        raw = group.revenue.to_numpy()
        intercept, (slope,) = brute_force.fit_ridge(group[["i"]].to_numpy(), raw)
        for variant, y in (
            ("raw", raw),
            ("detrended", raw - intercept - slope * group.i.to_numpy()),
        ):
            if np.ptp(y) > 1e-9 * abs(raw).max():
                acf = brute_force.autocorrelations(y, min(60, len(y) - 1))
                adf = brute_force.dickey_fuller(y)
                period = 2 + acf[2:].round(9).argmax() if len(acf) > 2 else None
                p_value = adf and unit_root.unit_root_p_value(adf[-1])
                for lag in range(1, len(acf)):
                    pacf = (
                        brute_force.partial_autocorrelation(acf, lag)
                        if lag <= len(y) / 2
                        else None
                    )
                    rows.append((symbol, variant, lag, acf[lag], pacf, period, p_value))
    actual = result(statistics.seasonality_diagnostics)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.columns))


def test_approximate_quantiles_are_within_rank_error_bound(result, sql):
    returns = sql(
        f"SELECT symbol, fwd_ret FROM {feeds_sql.INTRADAY_RETURNS} WHERE fwd_ret IS NOT NULL"
    )
    sorted_returns = {
        symbol: values.to_numpy()
        for symbol, values in returns.groupby("symbol").fwd_ret
    }
    actual = result(statistics.return_quantiles_approx)
    assert len(actual) == 5 * len(sorted_returns)
    for row in actual.itertuples():
        values, level = sorted_returns[row.symbol], row.level_permille / 1000
        low = np.floor((level - 0.001) * (len(values) - 1))
        high = np.ceil((level + 0.001) * (len(values) - 1))
        assert row.n_returns == len(values)
        assert values[int(low)] - 1e-12 <= row.quantile_ret <= values[int(high)] + 1e-12
