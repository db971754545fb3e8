"""Readers that return the latest valid rows of each feed as series for analysis.

Rows are deduplicated to their latest version before validation, so a retracted row never falls back to
an older version. Daily and quarterly series then have one row per date, which bounds their length;
intraday series are unbounded, so their size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.bars import HAS_PRICES, IS_CLEAN_BAR, PRICE_COLUMNS
from barloom.functions.values import is_finite, is_positive
from barloom.operators.frames import get_latest_versions
from barloom.operators.series import Series
from barloom.sources.tables import DAILY_BARS, INTRADAY_BARS, QUARTERLY_REVENUE, Table

HAS_VALID_SIDE = "side IN (-1, 0, 1)"


def signals(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the latest long, flat and short signals, returning the feed's key columns and ``side``."""
    latest_df = get_latest_versions(
        table.read(spark, data_dir), table.key, table.serial
    )
    return latest_df.where(HAS_VALID_SIDE).selectExpr(*table.key, "side")


def read_intraday_series(
    spark: SparkSession, data_dir: str, *columns: str, known: str = "true"
) -> Series:
    """Read traded intraday bars with valid OHLC prices, selecting ``columns`` (default: the prices).

    The ``known`` predicate filters raw rows before deduplication, giving a point-in-time view of the feed.
    """
    raw_df = INTRADAY_BARS.read(spark, data_dir).where(known)
    return Series.of_versions(
        raw_df, INTRADAY_BARS.key, "bar_id", IS_CLEAN_BAR, columns or PRICE_COLUMNS
    )


def to_daily_series(df: DataFrame, *extra_keys: str) -> Series:
    """Build a bounded series from rows that are unique by ``extra_keys``, ``symbol`` and ``trade_date``."""
    return Series.bounded(df, [*extra_keys, "symbol"], ["trade_date"])


def read_daily_series(
    spark: SparkSession, data_dir: str, condition: str = HAS_PRICES, known: str = "true"
) -> Series:
    """Read the latest version of each daily bar and filter by ``condition`` (default: valid OHLC prices).

    The ``known`` predicate filters raw rows before deduplication.
    """
    raw_df = DAILY_BARS.read(spark, data_dir).where(known)
    return Series.of_versions(raw_df, DAILY_BARS.key, "bar_id", condition, bounded=True)


def read_daily_closes(spark: SparkSession, data_dir: str) -> Series:
    """Read the latest version of each daily bar, keeping those with a valid close price."""
    return read_daily_series(spark, data_dir, is_positive("close_px"))


def read_all_daily_bars(spark: SparkSession, data_dir: str) -> Series:
    """Read the latest version of each daily bar, valid or not, for metrics where missing values still occupy a row."""
    return read_daily_series(spark, data_dir, "true")


def to_quarterly_series(df: DataFrame) -> Series:
    """Build a bounded series from rows that are unique by ``symbol`` and ``period_date``."""
    return Series.bounded(df, ["symbol"], ["period_date"])


def read_revenue_series(spark: SparkSession, data_dir: str) -> Series:
    """Read the latest version of each revenue report, keeping those with finite revenue of any sign."""
    raw_df = QUARTERLY_REVENUE.read(spark, data_dir)
    return Series.of_versions(
        raw_df, QUARTERLY_REVENUE.key, "report_id", is_finite("revenue"), bounded=True
    )
