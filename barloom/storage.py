"""Cluster file system utilities and scratch tables that truncate lineage."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet options for rows with large arrays, since writers and readers buffer a whole row group in memory.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.enable.dictionary": False,
}

_scoped_scratch: ContextVar[list[Location] | None] = ContextVar(
    "scoped_scratch", default=None
)


class Location:
    """A file or folder on any Hadoop-compatible file system available to Spark."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: object) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped so that Spark readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._hadoop_path)

    def make_folder(self) -> Location:
        """Create this folder and its parents if they are missing."""
        self._fs.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of every file under this path, without reading file contents."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return files_df.selectExpr(
            "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
        ).first()[0]

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class Journal:
    """An append-only log of immutable, numbered JSON records in a folder. The latest record is authoritative."""

    def __init__(self, folder: Location):
        self._folder = folder
        self.length = self._count()

    def _record(self, record_no: int) -> Location:
        return self._folder / f"{record_no:08d}.json"

    def _count(self) -> int:
        """Count records by exponential search, relying on contiguous numbering to avoid a directory listing."""
        low, high = 0, 1
        while self._record(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._record(mid).exists() else (low, mid)
        return low

    def read(self, record_no: int) -> Any:
        """Read a record by its 1-based number."""
        return self._record(record_no).read_json()

    def latest(self) -> Any:
        """Return the latest record, or None if the journal is empty."""
        return self.read(self.length) if self.length else None

    def append(self, record: Any) -> None:
        """Append a record. Fails if another writer has appended since this journal was opened."""
        self._record(self.length + 1).create_json(record)
        self.length += 1


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a fully qualified Spark path to a URI that PyArrow can open on an executor."""
    return quote(qualified_path.replace("s3a://", "s3://"), safe=":/@")


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the session's shared checkpoint folder.

    It must be configured except in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique location under the checkpoint folder."""
    return get_checkpoint_root(spark) / f"barloom-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession) -> Location:
    """Create an empty folder that is deleted on application exit."""
    folder = new_scratch_location(spark).make_folder()
    folder._fs.deleteOnExit(folder._hadoop_path)
    return folder


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write rows to a scratch table on shared storage and read them back, so they are computed only once.

    The result survives executor loss, has truncated lineage, and provides size statistics that Spark uses to
    plan broadcast joins. The table is deleted when the enclosing ``scratch_scope`` exits, or on application
    exit if there is no scope. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    table = new_scratch_location(spark)
    rows.write.options(**options).parquet(table.path)
    scope = _scoped_scratch.get()
    if scope is None:
        table._fs.deleteOnExit(table._hadoop_path)
    else:
        scope.append(table)
    return spark.read.schema(rows.schema).parquet(table.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch tables that ``materialize`` creates in this context and delete them on exit."""
    tables: list[Location] = []
    token = _scoped_scratch.set(tables)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for table in tables:
            table._fs.delete(table._hadoop_path, True)
