"""Job output tables and the progress tracking used to resume interrupted jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.operators.frames import union
from barloom.session import run_concurrently, get_max_fit_rows
from barloom.storage import Journal, Location, scratch_scope, create_session_folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, defaulting to a temporary folder deleted on application exit."""
    return (
        create_session_folder(spark)
        if output_dir is None
        else Location(spark, output_dir)
    )


class Outputs:
    """Named tables in one output folder. A write only overwrites a table that a job previously created."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows as Parquet and return a DataFrame backed by the written files."""
        path = self._claim(name)
        rows.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def write_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows as CSV with a header and nulls as empty fields, then read them back."""
        path = self._claim(name)
        rows.write.csv(path, mode="overwrite", **_CSV_OPTIONS)
        # Empty fields are null regardless of nullValue; a sentinel that never matches preserves "" as an empty string.
        return self.spark.read.csv(
            path,
            rows.schema,
            multiLine=True,
            mode="FAILFAST",
            nullValue="\0",
            **_CSV_OPTIONS,
        )

    def write_model(self, name: str, model: MLWritable) -> str:
        """Save a fitted Spark ML model or pipeline and return its path."""
        path = self._claim(name)
        model.write().session(self.spark).overwrite().save(path)
        return path

    def _claim(self, name: str) -> str:
        """Reserve and return a table path, which must be unused or already marked as a job output."""
        table = self.folder / name
        marker = self.folder / "_outputs" / name
        if not marker.exists():
            if table.exists():
                raise FileExistsError(
                    f"{table} was not written by a job; choose another output folder"
                )
            marker.make_folder()
        return table.path


class ResumableOutputs(Outputs):
    """Output tables for a run that tracks its completed stages."""

    def __init__(self, folder: Location, progress_folder: Location):
        super().__init__(folder)
        self._progress = progress_folder

    def within(self, name: str) -> ResumableOutputs:
        """Return outputs for the same run, scoped to a subfolder."""
        return ResumableOutputs(self.folder / name, self._progress / name)

    def finished(self, name: str) -> DataFrame | None:
        """Return a stage's output table, or None if this run has not completed the stage."""
        marker = self._progress / f"{name}.json"
        if not marker.exists():
            return None
        return self.spark.read.schema(StructType.fromJson(marker.read_json())).parquet(
            (self.folder / name).path
        )

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table, or reuse it if this run has already completed the stage."""
        if (df := self.finished(name)) is None:
            with scratch_scope():
                df = self.write(name, build())
            (self._progress / f"{name}.json").create_json(df.schema.jsonValue())
        return df

    def stage_in_parts(
        self, name: str, num_parts: int, build: Callable[[int], DataFrame]
    ) -> DataFrame:
        """Run a long stage as concurrent parts, writing each as it completes, then union them into one table."""

        def build_parts() -> DataFrame:
            builders = {
                f"parts/{name}-{i + 1}-of-{num_parts}": partial(build, i)
                for i in range(num_parts)
            }
            return union(
                run_concurrently(
                    self.spark,
                    (partial(self.stage, *part) for part in builders.items()),
                )
            )

        return self.stage(name, build_parts if num_parts > 1 else partial(build, 0))


@contextmanager
def job(spark: SparkSession, output_dir: str | None) -> Iterator[Outputs]:
    """Yield a job's output tables and delete its scratch tables on exit."""
    with scratch_scope():
        yield Outputs(resolve_output_folder(spark, output_dir))


@contextmanager
def resumable_job(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    inputs: Sequence[str],
    **parameters: object,
) -> Iterator[ResumableOutputs]:
    """Yield the output tables of a job that can resume after an interruption.

    If the last run in the folder was interrupted and had the same name, inputs and parameters, its completed
    stages are reused. Otherwise the job runs from the beginning and overwrites the outputs.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_log = Journal(folder / "_runs")
    fingerprints = [Location(spark, path).fingerprint() for path in inputs]
    start_record = {
        "started": json.dumps(
            [name, fingerprints, parameters, get_max_fit_rows(spark)],
            sort_keys=True,
            default=repr,
        )
    }
    if run_log.latest() != start_record:
        run_log.append(start_record)
    with scratch_scope():
        yield ResumableOutputs(folder, folder / "_runs" / f"stages-{run_log.length}")
    run_log.append({"finished": run_log.length})
