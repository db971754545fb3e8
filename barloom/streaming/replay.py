"""Replay a stored feed through a streaming job in arrival order, e.g. for a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.dates import epoch_microseconds
from barloom.functions.values import array, ddl, number
from barloom.sources.tables import Table
from barloom.storage import Location

NUM_DELIVERIES = 3

_ARRIVAL_MICROS_SQL = epoch_microseconds("received_at")


class TableReplay:
    """Splits a table by ``received_at`` into similarly sized deliveries and moves them to a landing folder one by one.

    Each delivery is a folder of files moved with a single rename, so batch order is preserved regardless of
    how many tasks wrote the files.
    """

    def __init__(
        self,
        table: Table,
        data_dir: str,
        folder: Location,
        num_deliveries: int = NUM_DELIVERIES,
    ):
        self._table = table
        self._version = Location(folder.spark, table.path(data_dir)).fingerprint()
        self._waiting = folder / "replay" / table.name / self._version
        self._inbox = (folder / "inbox" / table.name).make_folder()
        if not (self._waiting / "_SUCCESS").exists():
            self._cut(table.read(folder.spark, data_dir), num_deliveries)

    def _cut(self, df: DataFrame, num_deliveries: int) -> None:
        percentiles = array(
            number(i / num_deliveries) for i in range(1, num_deliveries + 1)
        )
        (upper_bounds,) = df.selectExpr(
            f"approx_percentile({_ARRIVAL_MICROS_SQL}, {percentiles}, 1000)"
        ).collect()[0]
        delivery_expr = " + ".join(
            f"int({_ARRIVAL_MICROS_SQL} > {bound}L)" for bound in upper_bounds or [0]
        )
        deliveries_df = df.selectExpr("*", f"{delivery_expr} AS delivery")
        deliveries_df.write.parquet(
            self._waiting.path, mode="overwrite", partitionBy="delivery"
        )

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream with the table's declared schema."""
        reader = self._inbox.spark.readStream.schema(ddl(self._table.columns))
        return reader.option("recursiveFileLookup", True).parquet(self._inbox.path)

    def deliver(self) -> bool:
        """Move the next pending delivery to the landing folder. Return False if none remain."""
        pending = [
            int(name.split("=")[1])
            for name in self._waiting.names()
            if name.startswith("delivery=")
        ]
        if pending:
            (self._waiting / f"delivery={min(pending)}").move_to(
                self._inbox / f"{self._version}-{min(pending)}"
            )
        return bool(pending)


def run_to_completion(writer: DataStreamWriter, *replays: TableReplay) -> None:
    """Process all pending deliveries, restarting the query from its checkpoint for each round."""

    def deliver_next() -> bool:
        return any([replay.deliver() for replay in replays])

    deliver_next()
    while True:
        writer.trigger(availableNow=True).start().awaitTermination()
        if not deliver_next():
            return
