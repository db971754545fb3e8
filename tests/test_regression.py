"""Tests that compare linear models with a reference least-squares implementation."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from barloom.models import seasonal
from barloom.operators.features import MOMENTUM_FEATURES
from barloom.plans import features_sql, feeds_sql, ingest, ingest_sql, regression
from barloom.sources.feeds import to_quarterly_series
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def expected(sql):
    return brute_force.build_seasonal_tables(
        sql(f"SELECT symbol, period_date, revenue FROM {feeds_sql.REVENUE}")
    )


def compute_forecast_errors(forecasts):
    rows = forecasts.assign(segment=np.where(forecasts.is_train, "train", "test"))
    rows = rows.assign(error=abs(rows.actual - rows.predicted)).groupby(
        ["symbol", "model", "segment"], as_index=False
    )
    errors = rows.agg(
        n_periods=("error", "size"), mae=("error", "mean"), level=("actual", "mean")
    )
    return errors.assign(error_ratio_pct=100 * errors.mae / abs(errors.pop("level")))


def test_ridge_grid_search(result, expected):
    assert_same_rows(result(regression.ridge_grid_search), expected["search"])


def test_ranked_coefficients(result, expected):
    assert_same_rows(result(regression.seasonal_coefficients), expected["coefficients"])


def test_forecast_errors(result, expected):
    assert_same_rows(
        result(regression.forecast_errors),
        compute_forecast_errors(expected["forecasts"]),
    )


def test_seasonal_forecast_returns_predictions_and_writes_reports(
    spark, market, sql, expected, tmp_path
):
    assert_same_rows(
        regression.seasonal_forecast(spark, market, tmp_path), expected["forecasts"]
    )
    fitted = set(expected["forecasts"].symbol)
    assert (
        set(pd.read_parquet(tmp_path / "too_short").symbol)
        == set(sql("FROM quarterly_revenue").symbol) - fitted
    )
    top_coefs = pd.read_parquet(tmp_path / "coefficients").query(
        "model == 'ridge' and place == 1"
    )
    assert_same_rows(
        top_coefs[["symbol", "alpha"]],
        expected["search"].query("is_best")[["symbol", "alpha"]],
    )
    assert len(pd.read_parquet(tmp_path / "errors")) == 4 * len(fitted)


def test_forecast_from_files(result, sql):
    tables = brute_force.build_seasonal_tables(sql(ingest_sql.REVENUE_FILE_INGEST))
    alphas = (
        tables["search"].query("is_best")[["symbol", "alpha"]].assign(model="ridge")
    )
    actual = result(ingest.revenue_files_forecast)
    assert_same_rows(
        actual,
        compute_forecast_errors(tables["forecasts"]).merge(alphas, how="left")[
            actual.columns
        ],
    )


def test_recovers_seasonal_effects_from_noise_free_data(spark):
    effects = (0.3, -0.2, 0.1, 0.0)
    revenues = np.exp([5 + 0.02 * q + effects[q % 4] for q in range(61)]).tolist()
    rows = [
        ("A", date(1990 + q // 4, 3 * (q % 4) + 1, 1), revenue)
        for q, revenue in enumerate(revenues)
    ]
    series = to_quarterly_series(
        spark.createDataFrame(rows, "symbol string, period_date date, revenue double")
    )
    model = seasonal.fit_least_squares(seasonal.design(series)).first()
    assert model.coefficients == pytest.approx([5, *effects[:3], 0.02])


def test_pooled_regression(result, sql):
    pdf = sql(features_sql.MOMENTUM_VOLATILITY_TABLE)
    x = pdf[list(MOMENTUM_FEATURES)].to_numpy(float)
    y = pdf.fwd_ret.to_numpy()
    is_train = pdf.is_train.to_numpy()
    scale = brute_force.deviations(x[is_train])
    expected_rows = []
    for i, alpha in enumerate((*brute_force.ALPHAS, 0.0)):
        intercept, slopes = brute_force.fit_ridge(
            x[is_train], y[is_train], alpha, scale
        )
        errors = abs(y - intercept - x @ slopes)
        metrics = (
            y[is_train].mean(),
            errors[is_train].mean(),
            errors[~is_train].mean(),
        )
        expected_rows += [
            (i, name, alpha, slope, *metrics)
            for name, slope in zip(MOMENTUM_FEATURES, slopes * scale)
        ]
    actual = result(regression.pooled_return_regression)
    assert_same_rows(actual, pd.DataFrame(expected_rows, columns=actual.columns))


@pytest.mark.parametrize("limit", [10**6, 150])
def test_walk_forward_scores(spark, market, sql, task_rows, limit):
    task_rows(limit)
    expected_rows = []
    for symbol, group in (
        sql(features_sql.GAPS_AND_LAGGED_RETURNS).dropna().groupby("symbol")
    ):
        x = group.filter(like="ret_lag").to_numpy()
        y = group.fwd_ret.to_numpy()
        n_test = len(group) // 8
        for fold in range(7 if n_test else 0):
            split = len(group) - (7 - fold) * n_test
            for scheme, train_start in (("expanding", 0), ("fixed", fold * n_test)):
                mae = brute_force.holdout_mae(
                    x,
                    y,
                    slice(train_start, split),
                    slice(split, split + n_test),
                    alpha=1,
                )
                expected_rows.append(
                    (symbol, scheme, fold, split - train_start, n_test, mae)
                )
    actual = regression.walk_forward_ridge_scores(spark, market)
    assert_same_rows(actual, pd.DataFrame(expected_rows, columns=actual.columns))


def test_scoring_from_saved_models(spark, market, sql, tmp_path):
    scored = []
    columns = (
        "symbol, trade_date, is_train, close_px, open_px - close_px, high_px - low_px"
    )
    for _, group in sql(f"SELECT {columns} FROM {feeds_sql.DAILY}").groupby("symbol"):
        x = group.iloc[:, 4:].to_numpy()
        n_train = group.is_train.sum()
        if n_train:
            intercept, slopes = brute_force.fit_ridge(
                x[:n_train], np.diff(np.log(group.close_px))[:n_train]
            )
            predicted = intercept + x @ slopes
            scored.append(
                group.iloc[:, :3].assign(
                    predicted=predicted, side=np.where(predicted > 1e-10, 1, -1)
                )
            )
    assert_same_rows(
        regression.saved_model_scoring(spark, market, tmp_path),
        pd.concat(scored),
        tolerance=1e-10,
    )
    assert len(pd.read_parquet(tmp_path / "models")) == len(scored)
