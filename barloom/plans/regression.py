"""Linear regression forecasts of revenue and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.labels import side_from_forecast
from barloom.functions.values import all_present
from barloom.models import linear, ridge, seasonal
from barloom.operators import features
from barloom.operators.frames import find_missing_keys
from barloom.operators.metrics import errors_by_segment
from barloom.plans.validation import INTRADAY_FOLDS
from barloom.sources.feeds import (
    read_all_daily_bars,
    read_daily_series,
    read_intraday_series,
    read_revenue_series,
)
from barloom.sources.outputs import Outputs, job
from barloom.sources.tables import QUARTERLY_REVENUE
from barloom.storage import materialize

# A predicted return must exceed rounding error to count as positive.
_MIN_PREDICTED_RETURN = 1e-10


def seasonal_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's trend and quarter effects on log revenue, ranked by size."""
    models = seasonal.fit_least_squares(
        seasonal.design(read_revenue_series(spark, data_dir))
    )
    return seasonal.rank_coefficients(models, ["symbol"])


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ridge penalty on each revenue series with walk-forward validation, and flag the best one."""
    return seasonal.search_penalty(
        seasonal.design(read_revenue_series(spark, data_dir))
    )


def seasonal_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each company's log revenue using least squares and tuned ridge regression, with error bands.

    Writes ``forecasts``, ``coefficients`` with the selected penalties, ``errors`` and ``too_short``.
    """
    with job(spark, output_dir) as outputs:
        design_matrix, models = _fit_seasonal(spark, data_dir)
        forecasts = outputs.write("forecasts", seasonal.forecast(design_matrix, models))
        write_forecast_reports(
            outputs, QUARTERLY_REVENUE.read(spark, data_dir), models, forecasts
        )
        return forecasts


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale absolute and relative errors of both revenue forecasts on the training and test sets."""
    return errors_by_segment(
        seasonal.forecast(*_fit_seasonal(spark, data_dir)), ["symbol", "model"]
    )


def write_forecast_reports(
    outputs: Outputs,
    expected_symbols: DataFrame,
    models: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Write ``coefficients``, ``errors`` and ``too_short`` for a seasonal forecast, and return the error metrics."""
    final_models = models.where(f"fold_no = {seasonal.FINAL_FIT_NO}")
    errors = errors_by_segment(forecasts, ["symbol", "model"])
    return outputs.write_all(
        coefficients=seasonal.rank_coefficients(
            final_models, ["symbol", "model", "alpha"]
        ),
        errors=errors.join(
            final_models.selectExpr("symbol", "model", "alpha"), ["symbol", "model"]
        ),
        too_short=find_missing_keys(expected_symbols, final_models),
    )["errors"]


def pooled_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge and least-squares models of the next daily return, pooled across all symbols.

    Returns one row per penalty and feature, with standardised coefficients and the model's mean
    absolute error on the training and test periods.
    """
    feature_table = materialize(
        features.momentum_table(read_all_daily_bars(spark, data_dir)).frame()
    )
    return ridge.fit_pooled_ridge(
        feature_table, features.MOMENTUM_FEATURES, "fwd_ret", (*linear.ALPHAS, 0.0)
    )


def walk_forward_ridge_scores(
    spark: SparkSession, data_dir: str, lookback: int = 10, alpha: float = 1.0
) -> DataFrame:
    """Compute the error of a ridge model on lagged returns, per intraday series and walk-forward fold.

    Compares an expanding training window ('expanding') with a fixed-length one ('fixed').
    """
    lag_cols = features.lagged_return_names(lookback)
    lagged_returns = features.with_lagged_returns(
        read_intraday_series(spark, data_dir, "open_px"), lookback
    )
    complete_rows = lagged_returns.where(all_present([*lag_cols, "fwd_ret"]))
    return ridge.walk_forward_errors(
        complete_rows, lag_cols, "fwd_ret", alpha, INTRADAY_FOLDS
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one return model per symbol on its bar spreads, save it, and score all days with the saved model.

    Writes ``models`` and ``signals``.
    """
    spread_cols = list(features.SPREADS)
    with job(spark, output_dir) as outputs:
        daily_features = features.direction_table(read_daily_series(spark, data_dir))
        train_moments = daily_features.where("is_train").aggregate(
            moments=linear.moments(spread_cols, "fwd_ret")
        )
        models = outputs.write(
            "models", linear.with_models(train_moments).drop("moments")
        )
        predictions = daily_features.attach(models).with_columns(
            predicted=linear.prediction(spread_cols)
        )
        side_expr = side_from_forecast("predicted", above=_MIN_PREDICTED_RETURN)
        return outputs.write(
            "signals",
            predictions.frame("is_train", "predicted", f"{side_expr} AS side"),
        )


def _fit_seasonal(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    design_matrix = materialize(seasonal.design(read_revenue_series(spark, data_dir)))
    return design_matrix, materialize(
        seasonal.fit_models(design_matrix, seasonal.search_penalty(design_matrix))
    )
