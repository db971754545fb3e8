"""Shared definitions for corpus operators: word tokenization, document keys and held-out folds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, struct, xxhash64

from barloom.llm.batches import SLICE_BYTES
from barloom.session import setting

# Words are delimited by the six ASCII whitespace characters.
WORDS = r"regexp_extract_all(coalesce(text, ''), r'\S+', 0)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def small_footprint(
    spark: SparkSession, batch_bytes: int = SLICE_BYTES
) -> Iterator[None]:
    """Temporarily limit the Arrow batch size and enable shuffle file cleanup after each result is written."""
    with (
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield


def doc_key(*content_columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash, to distinguish documents with null or duplicate IDs.

    The key itself is never null, so joins do not need null-safe equality.
    """
    content_hash = xxhash64(
        *content_columns, *(isnull(name) for name in content_columns)
    )
    return struct("doc_id", content_hash.alias("content")).alias("key")


def with_doc_key(docs_df: DataFrame, *content_columns: str) -> DataFrame:
    """Add ``key`` and nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return docs_df.select(doc_key(*content_columns), struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per ``key``. Duplicates are dropped both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")


def is_held_out(num_folds: int, fold: int = 0) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null IDs are held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(True),
    )


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    The optimizer may inline an ordinary column's expression into a lambda, where it is evaluated once per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def get_column_type(df: DataFrame, name: str) -> str:
    """Return the SQL type of a column."""
    return df.schema[name].dataType.simpleString()
