"""Append-only tables stored as plain Parquet. The current state is resolved on read by aggregating over the loads."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barloom.functions.values import ddl
from barloom.functions.windows import PRECEDING_ROWS, window
from barloom.operators.frames import aggregate, get_latest_versions, with_columns
from barloom.storage import Location

_LOAD_NO_DIGITS = 10
_LOAD_NO_SQL = f"bigint(left(load, {_LOAD_NO_DIGITS}))"

# Partition filter: partition numbers, a predicate on the ``part`` column, or None for all partitions.
type Partitions = Collection[int] | Column | None


class BatchLog:
    """An append-only table partitioned by batch number, which makes batch writes idempotent."""

    def __init__(self, folder: Location, columns: Mapping[str, str]):
        self._folder = folder.make_folder()
        self._columns = columns

    def write(self, batch_no: int, rows: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        rows.selectExpr(*self._columns).write.parquet(
            self._batch(batch_no).path, mode="overwrite"
        )

    def finished_batches(self) -> int:
        """Return the number of fully written batches. Batch numbers start at 0."""
        count = sum(name.startswith("batch_no=") for name in self._folder.names())
        return (
            count
            if not count or (self._batch(count - 1) / "_SUCCESS").exists()
            else count - 1
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below ``before``."""
        df = self._folder.spark.read.schema(
            f"{ddl(self._columns)}, batch_no bigint"
        ).parquet(self._folder.path)
        return (df if before is None else df.where(f"batch_no < {before}")).drop(
            "batch_no"
        )

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read one batch. A negative batch number returns an empty DataFrame."""
        paths = [self._batch(batch_no).path] if batch_no >= 0 else []
        return self._folder.spark.read.schema(ddl(self._columns)).parquet(*paths)

    def _batch(self, batch_no: int) -> Location:
        return self._folder / f"batch_no={batch_no}"


class IncrementalTable(ABC):
    """A single-writer Parquet table laid out as ``load=<number>-<name>/part=<partition>``.

    ``partition_expr`` is a low-cardinality integer expression over the non-null ``key``, such as a year.
    Loads are immutable and committed with a single rename, so readers never see a partial load.
    """

    def __init__(
        self,
        folder: Location,
        columns: Mapping[str, str],
        partition_expr: str,
        key: Sequence[str],
    ):
        self._folder = folder.make_folder()
        self._columns = columns
        self._partition = partition_expr
        self._key = list(key)

    @abstractmethod
    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current rows, optionally filtered by partition."""

    def has_applied(self, load_name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return quote(load_name, safe="") in (
            name.partition("-")[2] for name in self._loads()
        )

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition numbers of the given rows or keys."""
        return sorted(
            rows.selectExpr(f"collect_set({self._partition})").collect()[0][0]
        )

    def compact(self) -> None:
        """Rewrite the current rows as one load that supersedes all earlier ones. Run periodically between loads."""
        self._store("_compacted", self.read())

    def superseded_folders(self) -> list[str]:
        """Return the paths of loads before the last compaction. The caller may delete them once no reader uses them."""
        return [
            (self._folder / name).path
            for name in self._loads()[: -len(self._current_loads())]
        ]

    def _loads(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("load=")]

    def _current_loads(self) -> list[str]:
        loads = self._loads()
        return loads[
            max((i for i, name in enumerate(loads) if "-" not in name), default=0) :
        ]

    def _append(self, load_name: str, rows: DataFrame) -> None:
        self._store(f"-{quote(load_name, safe='')}", rows)

    def _store(self, suffix: str, rows: DataFrame) -> None:
        staging = self._folder / f"_draft-{uuid.uuid4().hex}"
        with_columns(rows, part=self._partition).hint(
            "rebalance", "part"
        ).write.parquet(staging.path, partitionBy="part")
        load_no = (
            max(
                (
                    int(name.removeprefix("load=")[:_LOAD_NO_DIGITS])
                    for name in self._loads()
                ),
                default=0,
            )
            + 1
        )
        staging.move_to(self._folder / f"load={load_no:0{_LOAD_NO_DIGITS}}{suffix}")

    def _scan(self, partitions: Partitions, **extra_columns: str) -> DataFrame:
        reader = self._folder.spark.read.schema(
            f"{ddl({**self._columns, **extra_columns})}, load string, part bigint"
        )
        paths = ((self._folder / name).as_pattern() for name in self._current_loads())
        df = with_columns(
            reader.option("basePath", self._folder.path).parquet(*paths),
            load_no=_LOAD_NO_SQL,
        )
        if partitions is None:
            return df
        return df.where(
            partitions
            if isinstance(partitions, Column)
            else col("part").isin(list(partitions))
        )


class VersionedTable(IncrementalTable):
    """A merge-on-read table in which the row with the highest ``version`` is current for each key.

    Rows with the same key and version must be identical. Loads are appended without reading existing rows, and
    reapplying a load leaves the current rows unchanged.
    """

    def __init__(
        self,
        folder: Location,
        columns: Mapping[str, str],
        partition_expr: str,
        key: Sequence[str],
        version: str,
    ):
        super().__init__(folder, columns, partition_expr, key)
        self._version = version

    def append(self, load_name: str, rows: DataFrame) -> None:
        """Append a load, which may contain new keys and newer, stale or duplicate versions of existing keys."""
        self._append(load_name, rows.selectExpr(*self._columns))

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the latest version of each key, optionally filtered by partition."""
        return get_latest_versions(
            self._scan(partitions), self._key, self._version
        ).selectExpr(*self._columns)

    def history(self) -> DataFrame:
        """Count inserted, replaced and ignored rows per non-empty ``load``, starting at the last compaction."""
        load_columns = ["load_no", "load"]
        versions_df = aggregate(
            self._scan(None),
            [*self._key, *load_columns],
            offered=f"max({self._version})",
            sent="count(*)",
        )
        return aggregate(
            with_columns(
                versions_df,
                held=f"max(offered) OVER ({window(self._key, ['load_no'])} {PRECEDING_ROWS})",
                load=f"substring(load, {_LOAD_NO_DIGITS + 2})",
            ),
            load_columns,
            n_inserted="count_if(held IS NULL)",
            n_replaced="count_if(offered > held)",
            n_ignored="sum(sent) - count_if(held IS NULL OR offered > held)",
        )


class GroupOverwriteTable(IncrementalTable):
    """A table overwritten by key. A key's current rows are all its rows in the latest load that includes it."""

    def replace(self, load_name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Overwrite the given distinct ``keys`` with ``rows``. Keys with no matching rows get a tombstone."""
        load_df = keys.selectExpr(*self._key).join(
            with_columns(rows, is_empty="false"), self._key, "left"
        )
        self._append(
            load_name,
            load_df.selectExpr(*self._columns, "ifnull(is_empty, true) AS is_empty"),
        )

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current rows, optionally filtered by partition."""
        df = self._scan(partitions, is_empty="boolean")
        if len(self._current_loads()) > 1:
            df = df.join(
                aggregate(df, self._key, load_no="max(load_no)"),
                [*self._key, "load_no"],
                "left_semi",
            )
        return df.where("is_empty IS NOT TRUE").selectExpr(*self._columns)
