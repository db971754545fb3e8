"""Shuffle many small entries by packing them into a few large rows.

Per-row overhead makes an entry of a few numbers take several times its size. To avoid this, each task hash-partitions
its entries into buckets and emits each bucket's entries as a single row of arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from barloom.llm.batches import (
    from_binary,
    find_run_starts,
    mix64,
    slices,
    to_binary,
    align_to_schema,
)

ENTRIES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 256
# Maximum rows that a task emits per slice of entries. Higher bucket counts use a two-stage shuffle.
MAX_FAN_OUT = 4096

_REPARTITION_BYTES = 8 << 20

type Entries = Mapping[str, np.ndarray]


def get_bucket_count(n_entries: int) -> int:
    """Return a bucket count high enough for each bucket to fit in one task."""
    return max(MIN_BUCKETS, n_entries // ENTRIES_PER_BUCKET)


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions entries into buckets by a 64-bit ``key``. ``columns`` maps column names to NumPy dtypes."""

    columns: Mapping[str, str]
    key: Callable[[Entries], np.ndarray]
    n_buckets: int

    @property
    def schema(self) -> str:
        """The DDL schema of the packed rows."""
        return ", ".join(["bucket int", *(f"{name} binary" for name in self.columns)])

    def pack(self, entries: Entries) -> pa.RecordBatch:
        """Pack entries into one row per non-empty first-stage bucket."""
        return self._dealt(entries, self._first_fan_out)

    def unpack(self, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Unpack rows into one array of entries per column."""
        return {
            name: from_binary(rows[name].drop_null(), dtype)[0]
            for name, dtype in self.columns.items()
        }

    def in_final_buckets(self, packed: DataFrame) -> DataFrame:
        """Return packed rows ready to be grouped by ``bucket``. Rows with null arrays pass through unchanged.

        If a second stage is needed, each first-stage bucket is salted to spread it across many tasks.
        """
        fan_out = self._first_fan_out
        first_column = next(iter(self.columns))
        if fan_out == self.n_buckets:
            return packed

        def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in slices(batches, first_column, _REPARTITION_BYTES):
                yield rows.filter(rows[first_column].is_null())
                yield align_to_schema(
                    self._dealt(self.unpack(rows), fan_out * fan_out), rows.schema
                )

        salt = pmod(xxhash64(*packed.columns), lit(fan_out))
        repartitioned = packed.repartition(
            self.n_buckets, "bucket", salt
        ).sortWithinPartitions("bucket")
        return repartitioned.mapInArrow(rebucket, packed.schema)

    @property
    def _first_fan_out(self) -> int:
        return (
            self.n_buckets
            if self.n_buckets <= MAX_FAN_OUT
            else math.isqrt(self.n_buckets) + 1
        )

    def _dealt(self, entries: Entries, n_buckets: int) -> pa.RecordBatch:
        bucket = (mix64(self.key(entries).view(np.uint64)) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        starts = find_run_starts(bucket[order])
        sizes = np.diff(starts, append=len(order))
        arrays = {
            name: to_binary(entries[name][order].astype(dtype), sizes)
            for name, dtype in self.columns.items()
        }
        return pa.record_batch(
            {"bucket": bucket[order[starts]].astype(np.int32), **arrays}
        )
