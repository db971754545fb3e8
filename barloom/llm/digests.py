"""Incremental hashing of lists that are too large to collect into a single value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.llm.batches import slices

_ROWS_PER_BATCH = 10_000


def ordered_sha256(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    text_expr: str,
    separator: str = ",",
) -> DataFrame:
    """Compute a ``sha256`` hex digest per key of the non-null ``text_expr``, concatenated in ``order_by`` order.

    SHA-256 cannot be parallelized, so one task processes all rows for a key. They are streamed from Spark's sort and
    never held in memory together. Pack multiple items into each input row to reduce that task's work.
    """
    parts_df = df.selectExpr(
        *keys, f"{order_by} AS place", f"binary({text_expr}) AS part"
    )
    schema = parts_df.selectExpr(*keys, "string(NULL) AS sha256").schema
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        batch_columns = (
            (batch[name].to_pylist() for name in (*keys, "part"))
            for batch in slices(batches, "part")
        )
        for key, group in groupby(
            (row for columns in batch_columns for row in zip(*columns)),
            lambda row: row[:-1],
        ):
            digest = hashlib.sha256(next(group)[-1])
            for row in group:
                digest.update(separator.encode() + row[-1])
            yield dict(zip(keys, key), sha256=digest.hexdigest())

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(compute_digests(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        parts_df.repartition(*keys)
        .sortWithinPartitions(*keys, "place")
        .mapInArrow(hash_partition, schema)
    )
