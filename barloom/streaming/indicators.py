"""Append-only intraday indicators, published as bars arrive.

A stateful streaming operator would route all of a hot symbol's rows in a micro-batch through one task. To avoid that
skew, each batch is distributed as a ``Series``, and state is persisted between batches in a small table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.bars import IS_CLEAN_BAR
from barloom.functions.recurrences import (
    average_directional_index,
    moving_average,
    filter_recurrence,
    parabolic_sar,
    relative_strength_index,
    combine_recurrences,
)
from barloom.operators import quality
from barloom.operators.frames import with_columns
from barloom.operators.series import Series
from barloom.session import run_concurrently
from barloom.sources.stored import BatchLog
from barloom.sources.tables import INTRADAY_BARS
from barloom.storage import Location
from barloom.streaming.batches import for_each_batch

_BAR_KEY_COLUMNS = {"symbol": "string", "bar_time": "timestamp_ntz"}


class LiveIndicators:
    """Writes one row per accepted bar to ``published`` and quarantines the rest in ``set_aside`` with a reason.

    Rows are processed in ``received_at``, ``bar_id`` order. A valid bar is accepted only if it is later than
    every accepted bar for its symbol, so duplicates, late arrivals and corrections are quarantined.
    """

    def __init__(self, folder: Location, lookback: int = 10):
        self._folder = folder
        self._indicators = combine_recurrences(
            moving_average(lookback),
            relative_strength_index(lookback),
            average_directional_index(lookback),
            parabolic_sar(),
        )
        indicator_columns = dict.fromkeys(self._indicators.outputs, "double")
        self.published = BatchLog(
            folder / "indicators",
            _BAR_KEY_COLUMNS | {"bar_id": "bigint"} | indicator_columns,
        )
        self.set_aside = BatchLog(
            folder / "set_aside", INTRADAY_BARS.columns | {"reason": "string"}
        )
        self._states = BatchLog(
            folder / f"states-{lookback}", _BAR_KEY_COLUMNS | {"state": "array<double>"}
        )

    def writer(self, bars_df: DataFrame) -> DataStreamWriter:
        """Return a writer that processes a stream of intraday bars."""
        return for_each_batch(bars_df, self._folder, self.apply)

    def apply(self, bars_df: DataFrame, batch_no: int) -> None:
        """Process a micro-batch, starting from the previous batch's state."""
        state_df = self._states.read_batch(batch_no - 1)
        indicators = filter_recurrence("is_accepted", self._indicators)
        result_df = (
            self._judge(bars_df, state_df)
            .scan(indicators, state_df.drop("bar_time"))
            .stored()
            .frame()
        )
        watermark_expr = (
            "greatest(accepted_until, if(is_accepted, bar_time, NULL)) AS bar_time"
        )
        updated_state_df = result_df.where("state IS NOT NULL").selectExpr(
            "symbol", watermark_expr, "state"
        )
        outputs = {
            self.published: result_df.where("is_accepted"),
            self.set_aside: quality.get_removed_rows(result_df),
            self._states: updated_state_df.unionByName(
                state_df.join(updated_state_df, "symbol", "left_anti")
            ),
        }
        run_concurrently(
            self._folder.spark,
            [partial(log.write, batch_no, df) for log, df in outputs.items()],
        )

    def _judge(self, bars_df: DataFrame, state_df: DataFrame) -> Series:
        """Validate bars, adding ``is_accepted`` and a rejection ``reason``.

        Rejected bars never advance a symbol's high watermark, so the latest valid bar is also the latest accepted one.
        """
        series = Series.of(
            with_columns(bars_df, copies="1L"),
            ["symbol"],
            ["received_at", "bar_id"],
            condense=lambda df: quality.deduplicate_versions(
                df.drop("copies"), INTRADAY_BARS.key
            ),
        )
        series = series.attach(
            state_df.selectExpr("symbol", "bar_time AS published_until"), "left"
        )
        series = series.with_running(
            "max", include_row=False, seen_until=f"if({IS_CLEAN_BAR}, bar_time, NULL)"
        )
        series = series.with_columns(
            accepted_until="greatest(published_until, seen_until)"
        )
        reason_expr = f"coalesce({quality.FAULT_REASON_EXPR}, if(bar_time <= accepted_until, 'not later', NULL))"
        validated = series.with_columns(
            reason=reason_expr, is_accepted=f"{reason_expr} IS NULL"
        )
        return validated.drop("published_until", "seen_until")
