"""Repeated aggregation passes over large sets of labelled points. Each pass sums a few fixed-size arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.operators.frames import with_columns
from barloom.session import (
    compute_partitions,
    run_concurrently,
    small_arrow_batches,
    get_max_task_rows,
)
from barloom.storage import LARGE_ROW_PARQUET_OPTIONS, materialize

# Partial sums are collected to the driver without merging only if their combined size is within this limit.
MAX_COLLECTED_BYTES = 128 << 20

_BLOCK_ROWS = 2048
_KEPT_ROWS = 256
_PIECE_VALUES = 1 << 16
_MERGE_WIDTH = 64
# Input that fits in this many tasks may be in a single partition, so it is repartitioned first.
_SPREAD_TASKS = 4
_BLOCK_SCHEMA = "points binary, classes binary, draws binary"
_CHUNK_SCHEMA = "piece int, values binary"
_SENDER_CHUNK_SCHEMA = f"sender int, {_CHUNK_SCHEMA}"

type BlockSums = Callable[..., list[np.ndarray]]


@dataclass(frozen=True)
class PointBlocks:
    """Points and their class indices, stored as dense blocks to avoid per-row conversion on each pass."""

    blocks: DataFrame
    width: int
    n_tasks: int

    @classmethod
    def pack(cls, points: DataFrame, n_rows: int, width: int) -> PointBlocks:
        """Materialize ``_point``, ``_class`` and a random ``_draw`` as blocks. Large inputs are not shuffled."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in rebatch(batches, _BLOCK_ROWS):
                columns = {
                    "points": block["_point"].flatten(),
                    "classes": block["_class"],
                    "draws": block["_draw"],
                }
                yield pa.record_batch(
                    {
                        name: [column.to_numpy().tobytes()]
                        for name, column in columns.items()
                    }
                )

        spark = points.sparkSession
        n_tasks = max(
            min(compute_partitions(spark), n_rows // _BLOCK_ROWS),
            n_rows // get_max_task_rows(spark) + 1,
        )
        if n_rows <= _SPREAD_TASKS * get_max_task_rows(spark):
            points = points.repartition(n_tasks, "_draw").sortWithinPartitions("_draw")
        uniform_expr = f"float(pmod(xxhash64(_draw), {1 << 24}) / {1 << 24}) AS _draw"
        blocks = points.selectExpr(
            "_point", "int(_class) AS _class", uniform_expr
        ).mapInArrow(pack_batches, _BLOCK_SCHEMA)
        return cls(materialize(blocks, **LARGE_ROW_PARQUET_OPTIONS), width, n_tasks)

    def thinned(self, downsample_factor: int) -> PointBlocks:
        """Materialize a random sample of ``1 / downsample_factor`` of the points, rescaling their draws to [0, 1)."""
        width = self.width

        def sample_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points, classes, draws in _unpacked(batches, width, downsample_factor):
                columns = {
                    "points": points,
                    "classes": classes,
                    "draws": draws * downsample_factor,
                }
                sample_indices = np.flatnonzero(columns["draws"] < 1)
                yield pa.record_batch(
                    {
                        name: [column[sample_indices].tobytes()]
                        for name, column in columns.items()
                    }
                )

        return replace(
            self,
            blocks=materialize(
                self.blocks.mapInArrow(sample_batches, _BLOCK_SCHEMA),
                **LARGE_ROW_PARQUET_OPTIONS,
            ),
        )

    def sum(self, block_fn: BlockSums) -> list[np.ndarray]:
        """Sum the arrays returned by ``block_fn(points, classes)`` across all blocks."""
        return self.sum_with_draws(
            lambda points, classes, draws: block_fn(points, classes)
        )

    def sum_with_draws(
        self, block_fn: BlockSums, blocks_at_once: int = 1
    ) -> list[np.ndarray]:
        """Sum ``block_fn(points, classes, draws)`` across blocks. ``draws`` holds each row's random value in [0, 1)."""
        width = self.width
        shapes = [array.shape for array in block_fn(*_empty_block(width))]

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = _SumBuffer(shapes)
            for block in _unpacked(batches, width, blocks_at_once):
                acc.add(block_fn(*block))
            yield from map(pa.record_batch, acc.pieces())

        return self._total(self.blocks.mapInArrow(sum_partition, _CHUNK_SCHEMA), shapes)

    def sum_and_keep(
        self, block_fn: Callable, blocks_at_once: int = 1
    ) -> tuple[list[np.ndarray], PointBlocks]:
        """In one pass, sum the arrays and materialize the (points, classes, draws) that ``block_fn`` returns."""
        width = self.width
        empty_sums, (empty_points, *_) = block_fn(*_empty_block(width))
        shapes = [array.shape for array in empty_sums]
        schema = StructType.fromDDL(f"{_BLOCK_SCHEMA}, {_CHUNK_SCHEMA}")
        arrow_schema = to_arrow_schema(schema)

        def to_record_batch(columns: dict) -> pa.RecordBatch:
            return pa.record_batch(
                dict.fromkeys(arrow_schema.names, [None]) | columns, schema=arrow_schema
            )

        def concat_blocks(blocks: list[tuple]) -> pa.RecordBatch:
            return to_record_batch(
                {
                    name: [np.concatenate(arrays).tobytes()]
                    for name, arrays in zip(arrow_schema.names, zip(*blocks))
                }
            )

        def sum_and_select(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = _SumBuffer(shapes)
            pending = []
            n_pending = 0
            for block in _unpacked(batches, width, blocks_at_once):
                sums, selected = block_fn(*block)
                acc.add(sums)
                pending.append(selected)
                if (n_pending := n_pending + len(selected[0])) >= _KEPT_ROWS:
                    yield concat_blocks(pending)
                    pending, n_pending = [], 0
            if n_pending:
                yield concat_blocks(pending)
            yield from map(to_record_batch, acc.pieces())

        spark = self.blocks.sparkSession
        with small_arrow_batches(spark):
            materialized = materialize(
                self.blocks.mapInArrow(sum_and_select, schema),
                **LARGE_ROW_PARQUET_OPTIONS,
            )
        # Repartition to avoid skew: the selected points may all come from a few partitions.
        selected = (
            materialized.where("piece IS NULL")
            .drop("piece", "values")
            .repartition(spark.sparkContext.defaultParallelism)
        )
        compute_total = partial(
            self._total,
            materialized.where("piece IS NOT NULL").select("piece", "values"),
            shapes,
        )
        sums, blocks = run_concurrently(
            spark,
            [
                compute_total,
                partial(materialize, selected, **LARGE_ROW_PARQUET_OPTIONS),
            ],
        )
        return sums, PointBlocks(
            blocks, empty_points.shape[1], spark.sparkContext.defaultParallelism
        )

    def _total(
        self, pieces: DataFrame, shapes: list[tuple[int, ...]]
    ) -> list[np.ndarray]:
        """Merge the tasks' chunked partial sums, using tree aggregation if they are too large to collect directly."""
        total = _SumBuffer(shapes)
        n_partials = self.n_tasks
        pieces = pieces.selectExpr("spark_partition_id() AS sender", "*")
        while n_partials > 1 and total.values.nbytes * n_partials > MAX_COLLECTED_BYTES:
            n_partials = -(-n_partials // _MERGE_WIDTH)
            grouped = with_columns(pieces, sender=f"sender % {n_partials}").groupBy(
                "sender", "piece"
            )
            pieces = grouped.applyInArrow(_sum_chunks, _SENDER_CHUNK_SCHEMA)
        with small_arrow_batches(pieces.sparkSession):
            collected = pieces.toArrow()
        for chunk_index, values in zip(
            collected["piece"].to_pylist(), collected["values"]
        ):
            total.values[chunk_index * _PIECE_VALUES :][
                :_PIECE_VALUES
            ] += np.frombuffer(values.as_buffer())
        return total.parts


class _SumBuffer:
    """A zero-initialized accumulator. ``parts`` are views with the given shapes into the flat ``values`` buffer."""

    def __init__(self, shapes: list[tuple[int, ...]]):
        end_offsets = np.cumsum([np.prod(shape, dtype=int) for shape in shapes])
        self.values = np.zeros(end_offsets[-1])
        self.parts = [
            view.reshape(shape)
            for view, shape in zip(np.split(self.values, end_offsets[:-1]), shapes)
        ]

    def add(self, arrays: list[np.ndarray]) -> None:
        for acc, array in zip(self.parts, arrays):
            acc += array

    def pieces(self) -> Iterator[dict]:
        for chunk_index, start in enumerate(range(0, len(self.values), _PIECE_VALUES)):
            yield {
                "piece": np.int32([chunk_index]),
                "values": [self.values[start : start + _PIECE_VALUES].tobytes()],
            }


def _empty_block(width: int) -> tuple[np.ndarray, ...]:
    return np.empty((0, width)), np.empty(0, np.int32), np.empty(0, np.float32)


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches of ``n_rows``. The last batch may be smaller."""
    pending, n_needed = [], n_rows
    for batch in batches:
        while len(batch) >= n_needed:
            yield (
                pa.concat_batches([*pending, batch[:n_needed]])
                if pending
                else batch[:n_needed]
            )
            batch = batch[n_needed:]
            pending = []
            n_needed = n_rows
        if len(batch):
            pending.append(batch)
            n_needed -= len(batch)
    if pending:
        yield pa.concat_batches(pending)


def _unpacked(
    batches: Iterator[pa.RecordBatch], width: int, blocks_at_once: int
) -> Iterator[tuple[np.ndarray, ...]]:
    blocks = (
        [scalar.as_buffer() for scalar in block]
        for batch in batches
        for block in zip(*batch.columns)
    )
    for block_group in batched(blocks, blocks_at_once):
        points, classes, draws = map(
            np.frombuffer,
            map(b"".join, zip(*block_group)),
            (float, np.int32, np.float32),
        )
        yield points.reshape(-1, width), classes, draws


def _sum_chunks(pieces: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(values.as_buffer()) for values in pieces["values"])
    return pieces.select(["sender", "piece"])[:1].append_column(
        "values", pa.array([total.tobytes()])
    )
