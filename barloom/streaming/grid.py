"""Partitioning of streaming tables by time period and symbol hash bucket."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from barloom.functions.values import array
from barloom.storage import Location


@dataclass(frozen=True)
class PartitionGrid:
    """A partitioning scheme in which each partition covers a period of ``hours`` and one of ``buckets`` symbol buckets.

    A batch scans every partition it affects, so match ``hours`` to the time span of a batch. The fewer symbols
    a late-arriving batch contains, the more buckets you should use.
    """

    hours: int
    buckets: int

    def __post_init__(self):
        if self.hours < 1 or self.buckets < 1:
            raise ValueError(f"hours and buckets must be at least 1: {self}")

    def period(self, time_expr: str) -> str:
        """Return a SQL expression for the number of the period containing ``time_expr``."""
        return f"floor((unix_date(date({time_expr})) * 24L + hour(CAST({time_expr} AS TIMESTAMP_NTZ))) / {self.hours})"

    def cell(self, period_expr: str) -> str:
        """Return a SQL expression for the partition number of a period and the row's ``symbol``."""
        return (
            f"{period_expr} * {self.buckets} + pmod(xxhash64(symbol), {self.buckets})"
        )

    def onwards(self, partitions: Collection[int]) -> Column:
        """Return a predicate on ``part`` that matches the given partitions and all later ones in the same buckets."""
        earliest_by_bucket = {
            part % self.buckets: part for part in sorted(partitions, reverse=True)
        }
        lower_bounds = array(
            f"bigint({earliest_by_bucket.get(bucket, 'NULL')})"
            for bucket in range(self.buckets)
        )
        return expr(f"part >= {lower_bounds}[int(pmod(part, {self.buckets}))]")

    def kept_in(self, folder: Location) -> PartitionGrid:
        """Save the grid in a job's folder, or validate it against the saved one. A mismatched grid would miss rows."""
        metadata_file = folder / "_grid.json"
        if not metadata_file.exists():
            metadata_file.create_json(asdict(self))
        elif (saved_grid := PartitionGrid(**metadata_file.read_json())) != self:
            raise ValueError(f"{folder} is partitioned by {saved_grid}, not by {self}")
        return self
