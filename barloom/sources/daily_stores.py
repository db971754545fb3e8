"""Daily tables maintained by idempotent incremental loads of new, late and corrected bars."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.bars import HAS_PRICES, PRICE_COLUMNS
from barloom.functions.values import finite_or_null
from barloom.operators.features import DAILY_INDICATORS, indicator_table
from barloom.operators.frames import aggregate, with_columns
from barloom.sources.feeds import to_daily_series
from barloom.sources.stored import GroupOverwriteTable, VersionedTable
from barloom.sources.tables import DAILY_BARS
from barloom.storage import Location, materialize

SYMBOL_BUCKETS = 8

_INDICATOR_COLUMNS = (
    {"symbol": "string", "trade_date": "date"}
    | dict.fromkeys((*DAILY_INDICATORS, "fwd_ret"), "double")
    | {"up_label": "int", "return_class": "int"}
)


@dataclass(frozen=True)
class LoadBatch:
    """A batch of daily bars delivered together. Its ``name`` is derived from its content."""

    number: int
    name: str
    rows: DataFrame
    partitions: list[int]


class BarStore:
    """Stores the latest version of each daily bar, with NaN and infinite prices replaced by null."""

    def __init__(self, folder: Location, partition_expr: str = "year(trade_date)"):
        self.partition = partition_expr
        self.table = VersionedTable(
            folder / "bars",
            DAILY_BARS.columns,
            partition_expr,
            DAILY_BARS.key,
            DAILY_BARS.serial,
        )

    def upsert(self, batch: LoadBatch) -> None:
        """Validate a batch against the schema and merge it, unless it has already been applied."""
        if not self.table.has_applied(batch.name):
            price_exprs = {
                name: finite_or_null(name) for name in (*PRICE_COLUMNS, "adj_close")
            }
            self.table.append(
                batch.name, with_columns(DAILY_BARS.conform(batch.rows), **price_exprs)
            )


class IndicatorStore:
    """Stores daily bars and their indicators, both hash-partitioned by symbol.

    Indicators depend on a symbol's full history, so a refresh recomputes every row of the affected
    symbols and writes no other rows.
    """

    def __init__(self, folder: Location, n_buckets: int = SYMBOL_BUCKETS):
        self.partition = f"pmod(xxhash64(symbol), {n_buckets})"
        self.bars = BarStore(folder, self.partition)
        columns = _INDICATOR_COLUMNS | {"added_by": "int"}
        self.indicators = GroupOverwriteTable(
            folder / "indicators", columns, self.partition, ["symbol"]
        )

    def refresh(self, batch: LoadBatch) -> None:
        """Merge a batch and insert, update and delete indicator rows. New rows get its number as ``added_by``."""
        if self.indicators.has_applied(batch.name):
            return
        self.bars.upsert(batch)
        affected_symbols = materialize(batch.rows.select("symbol").distinct())
        existing_df = self.indicators.read(batch.partitions)
        bars = (
            self.bars.table.read(batch.partitions)
            .join(affected_symbols, "symbol", "left_semi")
            .where(HAS_PRICES)
        )
        lineage_df = existing_df.join(
            affected_symbols, "symbol", "left_semi"
        ).selectExpr(*DAILY_BARS.key, "added_by")
        updated_df = (
            indicator_table(to_daily_series(bars))
            .frame()
            .join(lineage_df, list(DAILY_BARS.key), "left")
        )
        updated_df = with_columns(
            updated_df, added_by=f"coalesce(added_by, {batch.number})"
        )
        self.indicators.replace(batch.name, affected_symbols, updated_df)


def split_into_loads(
    raw_df: DataFrame, batch_number_expr: str, partition_expr: str
) -> Iterator[LoadBatch]:
    """Split a feed into load batches, computing their metadata in a single pass.

    ``batch_number_expr`` must have low cardinality and increase with ``received_at``.
    """
    batch_stats_df = aggregate(
        with_columns(raw_df, number=batch_number_expr),
        ["number"],
        n_rows="count(*)",
        first="string(min(received_at))",
        last="string(max(received_at))",
        digest="hex(bit_xor(xxhash64(bar_id)))",
        partitions=f"collect_set({partition_expr})",
    )
    for stats in sorted(batch_stats_df.collect()):
        name = f"{stats.number}-{stats.n_rows}-rows-{stats.digest}"
        batch_df = raw_df.where(
            f"received_at BETWEEN TIMESTAMP_NTZ '{stats.first}' AND TIMESTAMP_NTZ '{stats.last}'"
        )
        yield LoadBatch(stats.number, name, batch_df, stats.partitions)
