"""Support vector classifiers that predict next-day direction from daily price spreads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barloom.functions.values import array
from barloom.models import linear_svc, search
from barloom.models.kernel_svc import Examples, KernelSvc
from barloom.models.kernels import KernelApproximation, SvcParams
from barloom.operators.backtest import calendar_performance
from barloom.operators.features import SPREADS, direction_table
from barloom.operators.folds import with_stratified_folds
from barloom.operators.frames import aggregate, find_missing_keys, union, with_columns
from barloom.operators.metrics import accuracy_by_segment
from barloom.plans.validation import DAILY_FOLDS, scale_spreads
from barloom.session import run_concurrently
from barloom.sources.feeds import to_daily_series, read_daily_series
from barloom.sources.outputs import ResumableOutputs, job, resumable_job
from barloom.sources.tables import DAILY_BARS
from barloom.storage import materialize

DIRECTIONS = (-1, 1)
FEATURES = tuple(SPREADS)
DEFAULT_GAMMA = 1 / len(FEATURES)
DEFAULT_SVC_PARAMS = SvcParams("rbf", 1.0, DEFAULT_GAMMA)
LINEAR_TERMS = linear_svc.polynomial_terms(FEATURES)

# Unscaled spreads vary widely, so the kernel approximation needs many features. A single fit can afford more
# than a grid search and its refit. Per-symbol classifiers are exact for up to 16 years of daily training data.
_TUNED = KernelApproximation(512, 128)
_SINGLE = KernelApproximation(1024, 512)
_PER_SYMBOL = KernelApproximation(4096, 4096)

_SCORED_COLUMNS = (
    *DAILY_BARS.key,
    "is_train",
    "label",
    "coalesce(get(scores, 0), predicted) AS score",
    "predicted",
)


def svc_linear(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit one linear classifier across all symbols and return its weights, objective and accuracies."""
    features_df = materialize(_load_daily_features(spark, data_dir))
    results = _fit_and_evaluate(features_df, FEATURES, {1: LINEAR_TERMS}, c)
    weight_exprs = (f"coefficients[{i}] AS w_{name}" for i, name in enumerate(FEATURES))
    return results.selectExpr(
        "n_train",
        "n_test",
        *weight_exprs,
        "intercept",
        "objective",
        "train_accuracy",
        "test_accuracy",
    )


def svc_poly(
    spark: SparkSession,
    data_dir: str,
    max_degree: int = 6,
    c: float = 1.0,
    gamma: float | str = DEFAULT_GAMMA,
) -> DataFrame:
    """Fit one polynomial-kernel classifier per degree on spreads scaled per symbol. See ``svc_rbf`` for ``gamma``."""
    scaled_cols = [f"{name}_scaled" for name in FEATURES]
    features_df = materialize(
        scale_spreads(read_daily_series(spark, data_dir)).frame(
            *scaled_cols, "label", "is_train"
        )
    )
    gamma = _resolve_gamma(gamma, features_df, scaled_cols)
    terms_by_degree = {
        degree: linear_svc.polynomial_terms(scaled_cols, degree, gamma)
        for degree in range(max_degree + 1)
    }
    return _fit_and_evaluate(features_df, scaled_cols, terms_by_degree, c)


def svc_rbf(
    spark: SparkSession,
    data_dir: str,
    c: float = 1.0,
    gamma: float | str = DEFAULT_GAMMA,
) -> DataFrame:
    """Fit one RBF-kernel classifier across all symbols and return each bar's score and prediction.

    ``gamma="scale"`` divides the default gamma by the variance of all training feature values.
    """
    features_df = materialize(_load_daily_features(spark, data_dir))
    gamma = _resolve_gamma(gamma, features_df, FEATURES)
    classifier = KernelSvc(
        _build_pooled_examples(features_df),
        {0: SvcParams("rbf", c, gamma)},
        approximation=_SINGLE,
    )
    return classifier.predict(
        features_df, "is_train", "label", details=["scores"]
    ).selectExpr(*_SCORED_COLUMNS)


def svc_per_symbol(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1.0,
    gamma: float | str = DEFAULT_GAMMA,
) -> DataFrame:
    """Fit one RBF-kernel classifier per symbol and return each bar's score and prediction.

    ``gamma="scale"`` divides the default gamma by the variance of each symbol's training feature values.

    Writes ``scores``, and the symbols whose training data lacks either class as ``unfitted``.
    """
    with job(spark, output_dir) as outputs:
        dataset = direction_table(read_daily_series(spark, data_dir))
        dataset = dataset.with_totals(
            n_up="count_if(is_train AND label = 1)",
            n_down="count_if(is_train AND label = -1)",
        )
        dataset = materialize(dataset.keep_series("n_up > 0 AND n_down > 0").frame())
        if gamma == "scale":
            dataset, gamma = materialize(_scale_per_symbol(dataset)), DEFAULT_GAMMA
        examples = replace(
            _build_pooled_examples(dataset), keys=["symbol"], group_size="n_train"
        )
        classifiers = KernelSvc(
            examples, {0: SvcParams("rbf", c, gamma)}, approximation=_PER_SYMBOL
        )
        predictions = classifiers.predict(dataset, "is_train", "label")
        scores = outputs.write("scores", predictions.selectExpr(*_SCORED_COLUMNS))
        outputs.write(
            "unfitted", find_missing_keys(DAILY_BARS.read(spark, data_dir), scores)
        )
        return scores


def svc_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[SvcParams] = search.DAILY_GRID,
) -> DataFrame:
    """Rank the candidates in ``grid`` (49 by default) by stratified five-fold cross-validation accuracy. Resumable.

    Writes ``fold_scores``, plus ``search_results`` and ``search_results_csv``, which include fit and score times.
    """
    return _run_search_job(spark, data_dir, output_dir, grid, "none")


def svc_scaled_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[SvcParams] = search.SCALED_DAILY_GRID,
) -> DataFrame:
    """Rank candidates (36 by default) as in ``svc_grid_search``, refitting min-max scaling in each fold. Resumable.

    Writes ``fold_scores``, plus ``search_results`` and ``search_results_csv``, which include fit and score times.
    """
    return _run_search_job(spark, data_dir, output_dir, grid, "range").drop("degree")


def daily_svc_strategy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gamma: float | str = DEFAULT_GAMMA,
) -> DataFrame:
    """Backtest the directions predicted by the 'default', 'tuned' and 'scaled' (also tuned) classifiers. Resumable.

    ``gamma`` applies to the default classifier; see ``svc_rbf``.

    Writes ``signals`` with test balances, ``models`` with parameters and accuracies, test
    ``performance``, and the grid search results under ``tuned`` and ``scaled``.
    """
    with resumable_job(
        spark,
        output_dir,
        "daily_svc_strategy",
        [DAILY_BARS.path(data_dir)],
        gamma=gamma,
    ) as outputs:
        features_df = outputs.stage(
            "days", partial(_load_daily_features, spark, data_dir)
        )
        train_examples = _build_pooled_examples(features_df)
        cv_examples = _build_cv_examples(outputs, features_df)

        def fit_and_predict(
            model_name: str, grid: Sequence[SvcParams], scaling: str
        ) -> DataFrame:
            candidates = dict(enumerate(grid))
            if len(grid) > 1:
                candidates = search.winner(
                    _run_grid_search(
                        outputs.within(model_name), cv_examples, grid, scaling
                    ),
                    candidates,
                )
            classifier = KernelSvc(train_examples, candidates, scaling, _TUNED)
            predictions = classifier.predict(
                features_df, "is_train", "label", "fwd_ret", details=()
            )
            predictions_with_params = with_columns(
                predictions,
                model=f"'{model_name}'",
                **search.parameter_columns(*candidates.values()),
            )
            return materialize(predictions_with_params)

        default_params = replace(
            DEFAULT_SVC_PARAMS, gamma=_resolve_gamma(gamma, features_df, FEATURES)
        )
        model_tasks = [
            partial(fit_and_predict, "default", [default_params], "none"),
            partial(fit_and_predict, "tuned", search.DAILY_GRID, "none"),
            partial(fit_and_predict, "scaled", search.SCALED_DAILY_GRID, "range"),
        ]
        trades = with_columns(
            union(run_concurrently(spark, model_tasks)),
            strategy_ret="predicted * fwd_ret",
        )
        cumulative_returns = to_daily_series(trades, "model").with_running(
            earned="if(is_train, NULL, strategy_ret)"
        )
        balance_expr = "if(strategy_ret IS NULL, NULL, 1 + earned) AS balance"
        return outputs.write_all(
            signals=cumulative_returns.frame(
                "is_train",
                "label",
                "fwd_ret",
                "predicted",
                "strategy_ret",
                balance_expr,
            ),
            models=accuracy_by_segment(trades, ["model", *search.PARAMETERS]),
            performance=calendar_performance(
                trades.where("NOT is_train"), cumulative_returns.keys
            ),
        )["signals"]


def _load_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return direction_table(read_daily_series(spark, data_dir)).frame(
        *FEATURES, "label", "is_train", "fwd_ret"
    )


def _build_pooled_examples(df: DataFrame) -> Examples:
    return Examples(
        df, DAILY_BARS.key, FEATURES, DIRECTIONS, df.where("is_train").count()
    )


def _build_cv_examples(outputs: ResumableOutputs, df: DataFrame) -> Examples:
    train_series = to_daily_series(df).where("is_train")
    folds = outputs.stage(
        "folds",
        lambda: with_stratified_folds(train_series, DAILY_FOLDS, DIRECTIONS).frame(),
    )
    return replace(_build_pooled_examples(folds), n_folds=DAILY_FOLDS)


def _resolve_gamma(
    gamma: float | str, df: DataFrame, feature_cols: Sequence[str]
) -> float:
    if gamma != "scale":
        return float(gamma)
    train_values = df.where("is_train").selectExpr(
        f"explode({array(feature_cols)}) AS x"
    )
    return (
        1
        / len(feature_cols)
        / (train_values.selectExpr("float(var_pop(x))").first()[0] or 1)
    )


def _scale_per_symbol(df: DataFrame) -> DataFrame:
    """Divide features by their symbol's training standard deviation, equivalent to dividing gamma by the variance."""
    train_values = df.where("is_train").selectExpr(
        "symbol", f"explode({array(FEATURES)}) AS x"
    )
    stddevs = aggregate(
        train_values, ["symbol"], unit="sqrt(coalesce(nullif(float(var_pop(x)), 0), 1))"
    )
    return df.join(stddevs, "symbol").withColumns(
        {name: expr(f"{name} / unit") for name in FEATURES}
    )


def _fit_and_evaluate(
    df: DataFrame,
    feature_cols: Sequence[str],
    terms_by_degree: dict[int, linear_svc.Terms],
    c: float,
) -> DataFrame:
    models = linear_svc.fit(df.where("is_train"), feature_cols, terms_by_degree, c)
    return linear_svc.evaluate(df, "degree", terms_by_degree, models, c)


def _run_grid_search(
    outputs: ResumableOutputs,
    examples: Examples,
    grid: Sequence[SvcParams],
    scaling: str,
) -> DataFrame:
    candidates = dict(enumerate(grid))
    scores = search.cross_validate(outputs, examples, candidates, scaling, _TUNED)
    ranked = outputs.stage(
        "search_results",
        lambda: search.rank_candidates(scores, candidates, DAILY_FOLDS),
    )
    outputs.write_csv("search_results_csv", search.as_flat_table(ranked, DAILY_FOLDS))
    return ranked


def _run_search_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    grid: Sequence[SvcParams],
    scaling: str,
) -> DataFrame:
    input_paths = [DAILY_BARS.path(data_dir)]
    with resumable_job(
        spark, output_dir, "daily_search", input_paths, grid=grid, scaling=scaling
    ) as outputs:
        ranked = _run_grid_search(
            outputs,
            _build_cv_examples(outputs, _load_daily_features(spark, data_dir)),
            grid,
            scaling,
        )
        return ranked.selectExpr(
            "candidate_no",
            *search.PARAMETERS,
            "n_tested AS n_rows",
            "test_scores",
            "mean_test_score",
            "std_test_score",
            "mean_train_score",
            "score_rank",
            "is_best",
        )
