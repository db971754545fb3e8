"""SparkSession setup and helpers for the library's session configuration."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.barloom.taskRows"
DEFAULT_TASK_ROWS = 250_000
FIT_ROWS_KEY = "spark.barloom.fitRows"
DEFAULT_FIT_ROWS = 20_000
BLOCKS_PER_TASK = 8
ROWS_PER_PARTITION = 1_000_000
MAX_CONCURRENT_ACTIONS = 8


def create_local_session(
    cpus: int | str = "*", memory: str = "8g", **overrides: str
) -> SparkSession:
    """Create a local-mode session. On a cluster, pass the library your own session instead."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cpus}]").appName("barloom")
    return builder.config(map=defaults | overrides).getOrCreate()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task. Larger groups are split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))


def get_max_fit_rows(spark: SparkSession) -> int:
    """Return a kernel classifier's labelled training row limit per fold or key. Larger inputs are randomly sampled."""
    return int(spark.conf.get(FIT_ROWS_KEY, str(DEFAULT_FIT_ROWS)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per block when a group is split across tasks."""
    return max(get_max_task_rows(spark) // BLOCKS_PER_TASK, 1)


def compute_partitions(spark: SparkSession, per_core: int = 1, rows: int = 0) -> int:
    """Return the partition count for a CPU-bound stage, where sizing by bytes would leave cores idle.

    Pass ``rows`` to scale a large stage beyond the configured number of shuffle partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        shuffle_partitions,
        per_core * spark.sparkContext.defaultParallelism,
        -(-rows // ROWS_PER_PARTITION),
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete a query's shuffle files as soon as its result is written."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to fit in CPU cache. Rows holding whole blocks would otherwise arrive in 64 MB batches."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20)


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return results in order. A failure does not cancel the others."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
