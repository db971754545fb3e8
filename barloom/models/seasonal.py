"""Per-company regression of log revenue on trend and calendar quarter.

The log transform makes multiplicative seasonality additive. Fits 0 to 4 are the walk-forward folds of the
training rows, and fit ``FINAL_FIT_NO`` uses the full training set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.dates import QUARTER_FLAGS
from barloom.functions.performance import mean_absolute_error
from barloom.functions.values import array, floor_fraction, is_positive, number
from barloom.functions.windows import window
from barloom.models import linear
from barloom.operators.correlogram import Z_95
from barloom.operators.features import with_seasonal_design
from barloom.operators.folds import walk_forward_columns
from barloom.operators.frames import aggregate, explode_variants, with_columns
from barloom.operators.series import Series
from barloom.operators.splits import TRAIN_SHARE

FEATURES = (*QUARTER_FLAGS, "time")
MIN_REPORTS = 8
N_FOLDS = 5
FINAL_FIT_NO = N_FOLDS

_PREDICTION_EXPR = linear.prediction(FEATURES, "coefficients")


def design(reports: Series) -> DataFrame:
    """Build the design matrix with the target ``actual``, features, train/test split and fold assignments.

    Keeps only reports with positive revenue, in series with at least ``MIN_REPORTS`` of them.
    """
    series = with_seasonal_design(reports.where(is_positive("revenue"))).keep_series(
        f"n_rows >= {MIN_REPORTS}"
    )
    series = series.with_columns(n_train=floor_fraction("n_rows", TRAIN_SHARE))
    fold_exprs = walk_forward_columns(N_FOLDS, length="n_train")
    return series.frame(
        "log_revenue AS actual",
        *QUARTER_FLAGS,
        "row_no AS time",
        "row_no < n_train AS is_train",
        f"if(row_no < n_train, {fold_exprs['test_fold']}, {FINAL_FIT_NO}) AS test_fold",
        f"if(row_no < n_train, {fold_exprs['train_folds']} + {2**FINAL_FIT_NO}, 0) AS train_folds",
    )


def _fits(design_df: DataFrame) -> DataFrame:
    return linear.fold_moments(design_df, ["symbol"], FEATURES, "actual", N_FOLDS + 1)


def _fold_errors(
    design_df: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the validation ``mae`` of each fold's model on the training rows held out for that fold."""
    validation_df = (
        design_df.where("is_train")
        .withColumnRenamed("test_fold", "fold_no")
        .join(models_df, ["symbol", "fold_no"])
    )
    return aggregate(
        validation_df,
        ["symbol", "fold_no", *keys],
        mae=mean_absolute_error("actual", _PREDICTION_EXPR),
    )


def fit_least_squares(design_df: DataFrame) -> DataFrame:
    """Fit ordinary least squares ``coefficients`` on each symbol's training rows."""
    moments_df = aggregate(
        design_df.where("is_train"),
        ["symbol"],
        moments=linear.moments(FEATURES, "actual"),
    )
    return linear.with_models(moments_df).selectExpr("symbol", "model AS coefficients")


def search_penalty(
    design_df: DataFrame, alphas: Sequence[float] = linear.ALPHAS
) -> DataFrame:
    """Score each candidate alpha per symbol by negative walk-forward MAE, rescaling features within each fold."""
    folds_df = _fits(design_df).where(f"fold_no < {FINAL_FIT_NO}")
    candidates_df = folds_df.selectExpr(
        "*", f"posexplode({array(map(number, alphas))}) AS (candidate_no, alpha)"
    )
    models_df = linear.with_models(
        candidates_df, "alpha", scaled_by="moments"
    ).withColumnRenamed("model", "coefficients")
    scores_df = aggregate(
        _fold_errors(design_df, models_df, ["candidate_no", "alpha"]).repartition(
            "symbol"
        ),
        ["symbol", "candidate_no", "alpha"],
        mean_score="-avg(mae)",
        std_score="stddev_pop(mae)",
    )
    rank_window = window(["symbol"], ["round(mean_score, 12) DESC", "candidate_no"])
    return with_columns(scores_df, is_best=f"row_number() OVER ({rank_window}) = 1")


def fit_models(design_df: DataFrame, search_df: DataFrame) -> DataFrame:
    """Fit ``coefficients`` per symbol, ``model`` ('ols' or 'ridge') and fold, using the search's best ``alpha``.

    The ridge folds reuse the feature scaling of the final fit, because they estimate that model's error.
    """
    scaling_expr = "max_by(moments, fold_no) OVER (PARTITION BY symbol)"
    fits_df = with_columns(_fits(design_df), scaling=scaling_expr)
    fits_df = fits_df.join(
        search_df.where("is_best").selectExpr("symbol", "alpha AS best_alpha"), "symbol"
    )
    variants_expr = explode_variants(
        "kind", {"ols": {"alpha": "double(NULL)"}, "ridge": {"alpha": "best_alpha"}}
    )
    models_df = linear.with_models(
        fits_df.selectExpr("*", variants_expr),
        "coalesce(alpha, 0)",
        scaled_by="if(kind = 'ridge', scaling, NULL)",
    )
    return models_df.selectExpr(
        "symbol", "kind AS model", "alpha", "fold_no", "model AS coefficients"
    )


def forecast(design_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Predict every row with each model. Test rows get a prediction interval derived from the per-fold errors."""
    margins_df = aggregate(
        _fold_errors(design_df, models_df, ["model"]),
        ["symbol", "model"],
        margin=f"avg(mae) + {Z_95}D * stddev_pop(mae)",
    )
    final_models_df = models_df.where(f"fold_no = {FINAL_FIT_NO}").join(
        margins_df, ["symbol", "model"]
    )
    return design_df.join(final_models_df, "symbol").selectExpr(
        "symbol",
        "model",
        "period_date",
        "is_train",
        "actual",
        f"{_PREDICTION_EXPR} AS predicted",
        f"if(is_train, NULL, {_PREDICTION_EXPR} - margin) AS lower_bound",
        f"if(is_train, NULL, {_PREDICTION_EXPR} + margin) AS upper_bound",
    )


def rank_coefficients(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the signed ``coefficient`` per model and ``feature``, with its rank (``place``) by descending magnitude."""
    effects_expr = array(
        f"struct(-round(abs(coefficients[{i}]), 9) AS size, '{name}' AS feature, coefficients[{i}] AS coefficient)"
        for i, name in enumerate(FEATURES, 1)
    )
    ranked_df = models_df.selectExpr(
        "*", f"posexplode(sort_array({effects_expr})) AS (position, effect)"
    )
    return ranked_df.selectExpr(
        *keys,
        "effect.feature",
        "effect.coefficient",
        "coefficients[0] AS intercept",
        "position + 1 AS place",
    )
