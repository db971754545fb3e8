"""Train/test splits, cross-validation folds and scalers that avoid leaking test rows into training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import folds, scaling
from barloom.operators.features import PREVIOUS_BAR, direction_table, with_direction
from barloom.operators.frames import find_missing_keys
from barloom.operators.series import Series
from barloom.operators.splits import split_at_random, split_chronologically
from barloom.sources.feeds import read_daily_series, read_intraday_series
from barloom.sources.outputs import job
from barloom.sources.tables import INTRADAY_BARS

DAILY_FOLDS = 5
INTRADAY_FOLDS = 7
SPLIT_SEED = 42


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each intraday series chronologically and split them 80/20 into train and test."""
    bars = read_intraday_series(spark, data_dir, "bar_id")
    return split_chronologically(bars).frame("row_no", "n_rows AS n_bars", "is_train")


def split_stratified(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Apply a seeded random 70/30 split to each daily series, stratified by the up/down label."""
    labelled = with_direction(read_daily_series(spark, data_dir), down=0).where(
        "fwd_ret IS NOT NULL"
    )
    return split_at_random(labelled, (0, 1), seed).frame("label", "is_train")


def folds_expanding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = INTRADAY_FOLDS,
) -> DataFrame:
    """Return the ranges of expanding-window walk-forward folds for each intraday series.

    Writes the ranges to ``folds`` and symbols with too few bars to ``too_short``.
    """
    bars = folds.with_folds(
        read_intraday_series(spark, data_dir, "bar_id"), "expanding", n_folds
    )
    return _write_folds(spark, data_dir, output_dir, folds.fold_ranges(bars, n_folds))


def folds_fixed_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = INTRADAY_FOLDS,
) -> DataFrame:
    """Assign the bars of each intraday series to walk-forward folds with a fixed-length training window.

    Writes the assignments to ``folds`` and symbols with too few bars to ``too_short``.
    """
    bars = folds.with_folds(
        read_intraday_series(spark, data_dir, "bar_id"), "fixed", n_folds
    )
    folds_df = _write_folds(
        spark, data_dir, output_dir, bars.frame("test_fold", "train_folds")
    )
    return folds.explode_folds(folds_df, n_folds).selectExpr(
        "symbol", "fold_no", "bar_time", "in_training AS is_train"
    )


def folds_stratified(
    spark: SparkSession, data_dir: str, n_folds: int = DAILY_FOLDS
) -> DataFrame:
    """Assign each training row of a daily series to a test fold using stratified k-fold without shuffling."""
    train_series = direction_table(read_daily_series(spark, data_dir)).where("is_train")
    return folds.with_stratified_folds(train_series, n_folds, (-1, 1)).frame(
        "label", "test_fold AS fold_no"
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the intraday open and its two gap features using each series' training statistics."""
    gap_exprs = {name: PREVIOUS_BAR[name] for name in ("open_change", "open_gap")}
    bars = read_intraday_series(spark, data_dir, "open_px", "close_px").with_windows(
        gap_exprs, before=1
    )
    bars = split_chronologically(bars.where("open_gap IS NOT NULL"))
    scaled = scaling.standardize(
        bars, open_z="open_px", change_z="open_change", gap_z="open_gap"
    )
    return scaled.frame("is_train", "open_z", "change_z", "gap_z")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the two daily spreads so that each series' training rows span [0, 1]."""
    return scale_spreads(read_daily_series(spark, data_dir)).frame(
        "is_train", "open_close_scaled", "high_low_scaled"
    )


def scale_spreads(bars: Series) -> Series:
    """Return the direction table with ``open_close_scaled`` and ``high_low_scaled`` added."""
    return scaling.rescale_range(
        direction_table(bars),
        open_close_scaled="open_close",
        high_low_scaled="high_low",
    )


def _write_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None, folds_df: DataFrame
) -> DataFrame:
    with job(spark, output_dir) as outputs:
        written_df = outputs.write("folds", folds_df)
        outputs.write(
            "too_short",
            find_missing_keys(INTRADAY_BARS.read(spark, data_dir), written_df),
        )
        return written_df
