"""Shared ``foreachBatch`` sink for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barloom.storage import Location, materialize, scratch_scope


def for_each_batch(
    stream_df: DataFrame, folder: Location, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn(batch_df, batch_no)`` and deletes scratch tables after each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, batch_no)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", (folder / "checkpoint").path
    )


def for_each_materialized_batch(
    stream_df: DataFrame, folder: Location, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like ``for_each_batch``, but materialize each batch so ``batch_fn`` can reuse it without rereading the source."""
    return for_each_batch(
        stream_df,
        folder,
        lambda batch_df, batch_no: batch_fn(materialize(batch_df), batch_no),
    )
