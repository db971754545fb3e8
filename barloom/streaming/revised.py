"""Incrementally maintained tables over an intraday stream that accept arbitrarily late data.

A watermark would drop late corrections, and a state store without one would hold every bar. The latest
versions are therefore stored in tables partitioned by time and symbol. Each micro-batch reads only the partitions
it needs, and recomputes and writes only the affected keys.
Every batch appends a load to each of a job's ``tables``; compact them periodically, between batches.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.bars import IS_CLEAN_BAR, PRICE_COLUMNS
from barloom.functions.dates import half_hour_start
from barloom.functions.windows import PRECEDING_ROWS, window
from barloom.operators.features import with_forward_return
from barloom.operators.frames import aggregate, union, with_columns
from barloom.operators.series import Series
from barloom.session import run_concurrently
from barloom.sources.feeds import HAS_VALID_SIDE
from barloom.sources.stored import IncrementalTable, GroupOverwriteTable, VersionedTable
from barloom.sources.tables import INTRADAY_BARS, INTRADAY_SIGNALS, Table
from barloom.storage import Location, materialize
from barloom.streaming.batches import for_each_materialized_batch
from barloom.streaming.grid import PartitionGrid

PARTITION_HOURS = 24
SYMBOL_BUCKETS = 16

_HALF_HOUR_COLUMNS = (
    {"symbol": "string", "window_start": "timestamp_ntz"}
    | dict.fromkeys(PRICE_COLUMNS, "double")
    | {"volume": "bigint", "n_bars": "bigint"}
)
_OPENING_COLUMNS = {"bar_time": "timestamp_ntz", "open_px": "double"}
_FIRST_BAR_COLUMNS = {
    "symbol": "string",
    "period": "bigint",
    "previous": "bigint",
} | _OPENING_COLUMNS
_SENTINEL_PERIOD = 1 << 32
_HALF_HOUR = ["symbol", "window_start"]
_STRETCH = ["symbol", "period"]
_TOTALS_COLUMNS = {
    "period": "bigint",
    "strategy": "string",
    "symbol": "string",
    "session_date": "date",
    "n_bars": "bigint",
    "strategy_ret": "double",
    "market_ret": "double",
}


class CurrentRows:
    """The latest version of each key in an intraday feed, including invalid rows."""

    def __init__(self, base_dir: Location, feed: Table, grid: PartitionGrid):
        partition_expr = grid.cell(grid.period("bar_time"))
        self.table = VersionedTable(
            base_dir / feed.name, feed.columns, partition_expr, feed.key, feed.serial
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Upsert a batch idempotently and return the affected partitions."""
        if not self.table.has_applied(f"batch-{batch_id}"):
            self.table.append(f"batch-{batch_id}", batch_df)
        return self.table.partitions_of(batch_df)


class CleanBars:
    """Clean intraday bars. Retracted bars are soft-deleted so that an older version cannot reappear."""

    def __init__(
        self,
        base_dir: Location,
        partition_hours: int = PARTITION_HOURS,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        self._folder = base_dir
        self.grid = PartitionGrid(partition_hours, symbol_buckets).kept_in(base_dir)
        self._current = CurrentRows(base_dir, INTRADAY_BARS, self.grid)
        self.tables: list[IncrementalTable] = [self._current.table]

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of intraday bars."""
        return for_each_materialized_batch(bars, self._folder, self.apply)

    def apply(self, bars: DataFrame, batch_id: int) -> list[int]:
        """Apply inserts, updates and retractions, and return the affected partitions."""
        return self._current.merge(bars, batch_id)

    def read(self, partitions: list[int] | None = None) -> DataFrame:
        """Return the current clean bars."""
        bars = self._current.table.read(partitions).where(IS_CLEAN_BAR)
        return bars.selectExpr(*INTRADAY_BARS.key, "bar_id", *PRICE_COLUMNS, "volume")


class HalfHourBars:
    """Clean bars aggregated into clock-aligned half-hour windows."""

    def __init__(
        self,
        base_dir: Location,
        partition_hours: int = PARTITION_HOURS,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        self._folder = base_dir
        self._bars = CleanBars(base_dir, partition_hours, symbol_buckets)
        partition_expr = self._bars.grid.cell(self._bars.grid.period("window_start"))
        self._table = GroupOverwriteTable(
            base_dir / "half_hours", _HALF_HOUR_COLUMNS, partition_expr, _HALF_HOUR
        )
        self.tables = [*self._bars.tables, self._table]

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of intraday bars."""
        return for_each_materialized_batch(bars, self._folder, self.apply)

    def apply(self, bars: DataFrame, batch_id: int) -> None:
        """Merge a batch and recompute the affected half-hour windows."""
        partitions = self._bars.apply(bars, batch_id)
        window_start = half_hour_start("bar_time")
        keys = bars.selectExpr("symbol", f"{window_start} AS window_start").distinct()
        half_hour_bars = aggregate(
            with_columns(self._bars.read(partitions), window_start=window_start).join(
                keys, _HALF_HOUR, "left_semi"
            ),
            _HALF_HOUR,
            open_px="min_by(open_px, bar_time)",
            high_px="max(high_px)",
            low_px="min(low_px)",
            close_px="max_by(close_px, bar_time)",
            volume="sum(volume)",
            n_bars="count(*)",
        )
        self._table.replace(f"batch-{batch_id}", keys, half_hour_bars)

    def read(self) -> DataFrame:
        """Return the current half-hour bars."""
        return self._table.read()


class FirstBars:
    """Each symbol's first bar per period, with a pointer to the symbol's ``previous`` non-empty period.

    A sentinel row with no bar sorts after all periods and points to the symbol's last one. Both neighbours of a period
    can therefore be found by scanning forward, regardless of the preceding gap, and older partitions are never read.
    """

    def __init__(self, table_dir: Location, grid: PartitionGrid):
        self._grid = grid
        self.table = GroupOverwriteTable(
            table_dir, _FIRST_BAR_COLUMNS, grid.cell("period"), _STRETCH
        )

    def update(
        self,
        load_id: str,
        changed_keys: DataFrame,
        partitions: list[int],
        bars: DataFrame,
    ) -> DataFrame:
        """Update first bars and pointers from all current ``bars`` of ``changed_keys``, located in ``partitions``.

        Returns the changed (symbol, period) keys, including those that are now empty, with their ``previous`` period.
        """
        existing = self.table.read(self._grid.onwards(partitions)).join(
            changed_keys, "symbol", "left_semi"
        )
        bar_expr = f"struct({', '.join(_OPENING_COLUMNS)})"
        sources = [
            existing.selectExpr(
                *_STRETCH,
                f"{bar_expr} AS old",
                "previous AS old_previous",
                "period AS old_period",
            ),
            bars.selectExpr(*_STRETCH, *_OPENING_COLUMNS),
            changed_keys.selectExpr(*_STRETCH, "true AS is_changed"),
            changed_keys.selectExpr("symbol", f"{_SENTINEL_PERIOD} AS period"),
        ]
        periods = aggregate(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
            ),
            _STRETCH,
            is_changed="count(is_changed) > 0",
            old_period="max(old_period)",
            old_previous="max(old_previous)",
            bar_time="if(count(is_changed) > 0, min(bar_time), max(old.bar_time))",
            open_px="if(count(is_changed) > 0, min_by(open_px, bar_time), max(old.open_px))",
        )
        prev_in_scan = f"max(nvl2(bar_time, period, NULL)) OVER ({window(['symbol'], ['period'])} {PRECEDING_ROWS})"
        prev_before_scan = "min_by(old_previous, old_period) OVER (PARTITION BY symbol)"
        linked = with_columns(
            periods, previous=f"coalesce({prev_in_scan}, {prev_before_scan})"
        )
        updates = materialize(
            linked.where("is_changed OR previous IS DISTINCT FROM old_previous")
        )
        self.table.replace(
            load_id,
            updates,
            updates.where(f"bar_time IS NOT NULL OR period = {_SENTINEL_PERIOD}"),
        )
        return updates.where("is_changed").selectExpr(*_STRETCH, "previous")

    def following(self, partitions: list[int]) -> DataFrame:
        """Return the first bar after each symbol and ``period``, scanning forward from ``partitions``."""
        first_bars = self.table.read(self._grid.onwards(partitions)).where(
            "bar_time IS NOT NULL"
        )
        return first_bars.selectExpr("symbol", "previous AS period", *_OPENING_COLUMNS)


class StrategyProfits:
    """Each strategy's return per symbol and day, computed from streams of bars and signals.

    A bar's forward return depends on the next bar, which may be in any later period. ``FirstBars`` provides that bar
    and identifies which earlier period a change affects.
    """

    def __init__(
        self,
        base_dir: Location,
        partition_hours: int = PARTITION_HOURS,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        if partition_hours % 24:
            raise ValueError(
                f"daily totals need partitions of whole days, not of {partition_hours} hours"
            )
        self._bars = CleanBars(base_dir, partition_hours, symbol_buckets)
        grid = self._bars.grid
        self._folder = base_dir
        self._period = grid.period("bar_time")
        self._signals = CurrentRows(base_dir, INTRADAY_SIGNALS, grid)
        self._first_bars = FirstBars(base_dir / "first_bars", grid)
        self._totals = GroupOverwriteTable(
            base_dir / "totals", _TOTALS_COLUMNS, grid.cell("period"), _STRETCH
        )
        self.tables = [
            *self._bars.tables,
            self._signals.table,
            self._first_bars.table,
            self._totals,
        ]

    def writer(self, bars: DataFrame, signals: DataFrame) -> DataStreamWriter:
        """Return a stream writer that processes both streams in one query, so that they share a checkpoint."""

        def apply(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(
                batch_df.where("bar_id IS NOT NULL"),
                batch_df.where("signal_id IS NOT NULL"),
                batch_id,
            )

        return for_each_materialized_batch(
            bars.unionByName(signals, allowMissingColumns=True), self._folder, apply
        )

    def apply(self, bars: DataFrame, signals: DataFrame, batch_id: int) -> None:
        """Merge a batch from each feed and recompute the totals of the affected symbols and periods."""
        merges = [
            partial(self._merge_bars, bars, batch_id),
            partial(self._signals.merge, signals, batch_id),
        ]
        bar_keys, _ = run_concurrently(self._folder.spark, merges)
        affected_keys = materialize(
            union([bar_keys, self._stretches_of(signals)]).distinct()
        )
        partitions = self._totals.partitions_of(affected_keys)
        self._totals.replace(
            f"batch-{batch_id}",
            affected_keys,
            self._totals_of(affected_keys, partitions),
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read().drop("period")

    def _stretches_of(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("symbol", f"{self._period} AS period").distinct()

    def _merge_bars(self, bars: DataFrame, batch_id: int) -> DataFrame:
        """Merge bars and return the changed (symbol, period) keys, plus the previous non-empty period of each."""
        partitions = self._bars.apply(bars, batch_id)
        keys = self._stretches_of(bars)
        current_bars = with_columns(
            self._bars.read(partitions), period=self._period
        ).join(keys, _STRETCH, "left_semi")
        linked = self._first_bars.update(
            f"batch-{batch_id}", keys, partitions, current_bars
        )
        return linked.selectExpr(
            "symbol", "explode(array_compact(array(period, previous))) AS period"
        )

    def _totals_of(self, keys: DataFrame, partitions: list[int]) -> DataFrame:
        bars = with_columns(
            self._bars.read(partitions), period=self._period
        ).selectExpr(*_STRETCH, *_OPENING_COLUMNS)
        input_bars = bars.unionByName(self._first_bars.following(partitions)).join(
            keys, _STRETCH, "left_semi"
        )
        series = Series.of(input_bars, _STRETCH, ["bar_time"], sized_by=bars)
        returns = (
            with_forward_return(series, "open_px")
            .frame("fwd_ret")
            .where("fwd_ret IS NOT NULL")
        )
        trades = returns.join(
            self._signals.table.read(partitions).where(HAS_VALID_SIDE),
            list(INTRADAY_BARS.key),
        )
        return aggregate(
            with_columns(trades, session_date="date(bar_time)"),
            ["strategy", *_STRETCH, "session_date"],
            n_bars="count(*)",
            strategy_ret="sum(side * fwd_ret)",
            market_ret="sum(fwd_ret)",
        )
