"""Ridge regression on standardised features, evaluated on held-out rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.performance import mean_absolute_error
from barloom.functions.values import array, number, struct
from barloom.models import linear
from barloom.operators.folds import walk_forward_columns
from barloom.operators.frames import (
    aggregate,
    create_literal_table,
    explode_variants,
    with_columns,
)
from barloom.operators.series import Series

_POOLED_RESULT_SCHEMA = (
    "candidate_no int, feature string, alpha double, coefficient double, intercept double,"
    " train_mae double, test_mae double"
)


def fit_pooled_ridge(
    df: DataFrame, features: Sequence[str], target: str, alphas: Sequence[float]
) -> DataFrame:
    """Fit one model per alpha on the pooled training rows, in two passes over a materialised table.

    Returns one row per alpha and feature, with the standardised coefficient and the model's
    train and test mean absolute errors.
    """
    (moments,) = (
        df.where("is_train").selectExpr(linear.moments(features, target)).first()
    )
    if moments[0] is None:
        return create_literal_table(df.sparkSession, [], _POOLED_RESULT_SCHEMA)
    tiled_moments = np.tile(moments, (len(alphas), 1))
    scales = linear.deviations(tiled_moments)
    mean_target = linear.means(tiled_moments)[0, -1]
    models = linear.solve(tiled_moments, np.array(alphas), scales)

    def build_candidate_exprs(alpha: float, model: np.ndarray) -> dict[str, str]:
        mae_expr = mean_absolute_error(
            target, linear.prediction(features, array(map(number, model)))
        )
        return {
            "alpha": number(alpha),
            "coefficients": array(map(number, model[1:] * scales[0])),
            "train_mae": f"{mae_expr} FILTER (WHERE is_train)",
            "test_mae": f"{mae_expr} FILTER (WHERE NOT is_train)",
        }

    scored_df = df.selectExpr(
        explode_variants(
            "candidate_no", dict(enumerate(map(build_candidate_exprs, alphas, models)))
        )
    )
    return scored_df.selectExpr(
        "*", "posexplode(coefficients) AS (place, coefficient)"
    ).selectExpr(
        "candidate_no",
        f"{array(map(repr, features))}[place] AS feature",
        "alpha",
        "coefficient",
        f"{number(mean_target)} AS intercept",
        "train_mae",
        "test_mae",
    )


def walk_forward_errors(
    series: Series, features: Sequence[str], target: str, alpha: float, n_folds: int
) -> DataFrame:
    """Return row counts and the test ``mae`` per series, ``scheme`` ('expanding' or 'fixed') and fold.

    Each fit is standardised on its own training rows. Series with ``n_folds`` rows or fewer are dropped.
    """
    # Both schemes use the same test rows, so the fixed windows are numbered as a second set of folds.
    expanding = walk_forward_columns(n_folds)
    fixed = walk_forward_columns(n_folds, fixed=True)
    train_folds = f"{expanding['train_folds']} + shiftleft(bigint({fixed['train_folds']}), {n_folds})"
    fold_series = (
        series.select(*features, target).numbered().keep_series(f"n_rows > {n_folds}")
    )
    fold_series = fold_series.select(
        *features,
        target,
        f"{expanding['test_fold']} AS test_fold",
        f"{train_folds} AS train_folds",
    )
    fold_series = fold_series.split_on("test_fold").stored()

    fits_df = linear.fold_moments(
        fold_series.frame(), series.keys, features, target, 2 * n_folds
    )
    fits_df = with_columns(
        linear.with_models(fits_df, number(alpha), "moments"),
        test_fold=f"fold_no % {n_folds}",
    )
    fit_expr = "struct(bigint(moments[0]) AS n_train, model)"
    schemes = {
        "expanding": f"min_by({fit_expr}, fold_no)",
        "fixed": f"max_by({fit_expr}, fold_no)",
    }

    def build_metric_exprs(scheme: str) -> dict[str, str]:
        mae_expr = mean_absolute_error(
            target, linear.prediction(features, f"{scheme}.model")
        )
        return {
            "n_train": f"max({scheme}.n_train)",
            "n_test": "count(*)",
            "mae": mae_expr,
        }

    test_series = fold_series.attach(aggregate(fits_df, fold_series.keys, **schemes))
    scored_df = test_series.aggregate(
        results=array(
            struct(scheme=repr(name), **build_metric_exprs(name)) for name in schemes
        )
    )
    scored_df = scored_df.selectExpr("*", "inline(results)")
    return scored_df.selectExpr(
        *series.keys, "scheme", "test_fold AS fold_no", "n_train", "n_test", "mae"
    )
