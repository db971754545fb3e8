"""Classification metrics for trading signals and reports on logged hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.labels import SIDES
from barloom.functions.performance import accuracy
from barloom.models import baselines, search_log
from barloom.models.search import PARAMETERS_AS_JSON
from barloom.operators import metrics
from barloom.operators.backtest import gain_over_market
from barloom.operators.features import signal_label_table, with_direction
from barloom.operators.frames import explode_variants
from barloom.operators.series import Series
from barloom.operators.splits import split_chronologically
from barloom.sources.feeds import read_daily_closes, read_intraday_series, signals
from barloom.sources.outputs import job
from barloom.sources.tables import DAILY_SIGNALS, INTRADAY_SIGNALS, SEARCH_LOG


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily strategy's next-day directional accuracy, per symbol and segment."""
    bars = split_chronologically(with_direction(read_daily_closes(spark, data_dir)))
    predictions = bars.match(signals(spark, data_dir, DAILY_SIGNALS), "strategy")
    return metrics.aggregate_by_segment(
        predictions.frame(),
        predictions.keys,
        n_signals="count(*)",
        n_correct="count_if(side = label)",
        accuracy=accuracy("label", "side"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of actual versus signalled buy, hold and sell classes for each intraday strategy."""
    predictions = _join_signals(spark, data_dir, _load_labelled_bars(spark, data_dir))
    return metrics.confusion_matrix(
        predictions.frame(), ["strategy"], SIDES, "side"
    ).drop("support", "accuracy")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with averages, for each intraday strategy and symbol."""
    predictions = _join_signals(spark, data_dir, _load_labelled_bars(spark, data_dir))
    return metrics.classification_report(
        predictions.frame(), predictions.keys, SIDES, "side"
    )


def dummy_baselines(
    spark: SparkSession, data_dir: str, seed: int = baselines.SEED
) -> DataFrame:
    """Generate constant, most-frequent, uniform and stratified baseline predictions for every intraday test bar."""
    bars = baselines.with_baselines(
        _load_labelled_bars(spark, data_dir), seed=seed
    ).where("NOT is_train")
    return bars.frame(
        "label",
        "constant AS pred_constant",
        "most_frequent AS pred_frequent",
        "uniform AS pred_uniform",
        "stratified AS pred_stratified",
    )


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each intraday strategy with the always-long and most-frequent baselines on the same test bars."""
    bars = baselines.with_baselines(_load_labelled_bars(spark, data_dir)).where(
        "NOT is_train"
    )
    bars = _join_signals(
        spark, data_dir, bars.select("label", "fwd_ret", "constant", "most_frequent")
    )
    prediction_cols = {
        "own": "side",
        "constant": "constant",
        "most_frequent": "most_frequent",
    }
    predictions = bars.fan_out(
        "contender",
        explode_variants(
            "contender",
            {name: {"play": column} for name, column in prediction_cols.items()},
        ),
    )
    return gain_over_market(
        predictions, "play", accuracy=accuracy("label", "play")
    ).selectExpr(
        *predictions.keys,
        "n_bars",
        "accuracy",
        "strategy_total AS total_ret",
        "excess_ratio",
    )


def search_results_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ranked search results in wide format, with one row per logged candidate.

    Writes ``search_results`` as CSV, with the full parameter set as JSON in ``params``.
    """
    with job(spark, output_dir) as outputs:
        ranked = search_log.rank_candidates(SEARCH_LOG.read(spark, data_dir))
        export_df = ranked.selectExpr("*", f"{PARAMETERS_AS_JSON} AS params")
        return outputs.write_csv("search_results", export_df).drop("params")


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best parameter set for each logged search, among candidates scored on all folds."""
    return search_log.select_best_candidates(SEARCH_LOG.read(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of validation accuracy for each logged search and kernel."""
    return search_log.score_box_plots(SEARCH_LOG.read(spark, data_dir))


def _load_labelled_bars(spark: SparkSession, data_dir: str) -> Series:
    return signal_label_table(read_intraday_series(spark, data_dir, "open_px"))


def _join_signals(spark: SparkSession, data_dir: str, bars: Series) -> Series:
    return bars.match(signals(spark, data_dir, INTRADAY_SIGNALS), "strategy")
