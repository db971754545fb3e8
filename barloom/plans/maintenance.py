"""Data quality checks on the raw bar feeds, and incremental updates of the tables built from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.bars import PRICE_COLUMNS
from barloom.operators import quality
from barloom.operators.frames import union
from barloom.sources.daily_stores import (
    SYMBOL_BUCKETS,
    BarStore,
    IndicatorStore,
    split_into_loads,
)
from barloom.sources.outputs import Outputs, job, resolve_output_folder
from barloom.sources.tables import DAILY_BARS, INTRADAY_BARS
from barloom.storage import materialize

FIRST_LOAD_END = datetime(2023, 7, 1)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, corrections, untraded bars and invalid values per symbol in both bar feeds."""
    return union(
        quality.build_quality_report(table.read(spark, data_dir), table.key).selectExpr(
            f"'{feed}' AS feed", "*"
        )
        for feed, table in (("intraday", INTRADAY_BARS), ("daily", DAILY_BARS))
    )


def intraday_bar_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw intraday feed and return its traded, complete bars.

    Writes them to ``clean_bars``, and all other rows to ``quarantine`` with their removal reason.
    """
    key_cols = INTRADAY_BARS.key
    with job(spark, output_dir) as outputs:
        flagged_bars = materialize(
            quality.with_removal_reason(INTRADAY_BARS.read(spark, data_dir), key_cols)
        )
        return outputs.write_all(
            clean_bars=flagged_bars.where("reason IS NULL").selectExpr(
                *key_cols, "bar_id", *PRICE_COLUMNS, "volume"
            ),
            quarantine=quality.get_removed_rows(flagged_bars),
        )["clean_bars"]


def daily_bar_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily bars in one load per arrival year and return the stored table. Idempotent and restartable.

    Maintains ``bars``, and writes each load's inserted, replaced and ignored row counts to ``loads``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    store = BarStore(output_folder)
    for load in split_into_loads(
        DAILY_BARS.read(spark, data_dir), "year(received_at)", store.partition
    ):
        store.upsert(load)
    Outputs(output_folder).write("loads", store.table.history())
    return store.table.read().selectExpr(
        *DAILY_BARS.key, f"* EXCEPT ({', '.join(DAILY_BARS.key)})"
    )


def indicator_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime | str = FIRST_LOAD_END,
    num_buckets: int = SYMBOL_BUCKETS,
) -> DataFrame:
    """Build the indicator table from bars received before ``first_load_end``, then refresh it with the rest.

    Returns the stored table, with ``is_new`` flagging rows added by the refresh. Idempotent and restartable.
    """
    store = IndicatorStore(resolve_output_folder(spark, output_dir), num_buckets)
    is_late = f"int(received_at >= TIMESTAMP_NTZ '{first_load_end}')"
    for load in split_into_loads(
        DAILY_BARS.read(spark, data_dir), is_late, store.partition
    ):
        store.refresh(load)
    return store.indicators.read().selectExpr(
        "* EXCEPT (added_by)", "added_by > 0 AS is_new"
    )
