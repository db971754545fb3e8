"""Exact pairwise comparisons within groups of any size, using bounded-size tiles instead of one row per pair."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, combinations, product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, struct

from barloom.llm.batches import groups
from barloom.session import compute_partitions
from barloom.storage import materialize

_TILE_KEYS = ("group", "low", "high")
_TILES_PER_BATCH = 256
_SIDE_ROWS = 2048

ComparisonResult = dict[str, np.ndarray]


class Tile(NamedTuple):
    """Rows from one or two blocks, with a boolean matrix of which ``probes`` to compare with which ``targets``."""

    rows: pa.RecordBatch
    probes: np.ndarray
    targets: np.ndarray
    wanted: np.ndarray


def assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Add ``block`` and ``partners`` (the number of blocks to compare with) to members (group, node, label, weight, ...).

    Members that share a label are known to belong together and need no comparison, so single-label groups are
    dropped. If a group's heaviest label exceeds ``block_weight``, it gets dedicated blocks that are not compared with
    each other. The work per group is therefore proportional to its cross-label pairs, regardless of group size.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_weights = label_weights.groupBy("group").agg(
        F.sum("weight").alias("total"), F.max(struct("weight", "label")).alias("top")
    )
    pure_weight_expr = f"if(top.weight > {block_weight}, top.weight, 0)"
    layouts = group_weights.filter("total > top.weight").selectExpr(
        "group",
        "top.label AS top_label",
        f"int(ceil((total - {pure_weight_expr}) / {block_weight})) AS mixed",
        f"int(ceil({pure_weight_expr} / {block_weight})) AS pure",
    )
    block_expr = "if(pure > 0 AND label = top_label, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed))"
    return (
        members.join(materialize(layouts), "group")
        .withColumn("block", expr(block_expr).cast("int"))
        .withColumn("partners", expr("if(block < mixed, mixed + pure, mixed)"))
        .drop("top_label", "mixed", "pure", "weight")
    )


def compare_tiles(
    blocked_members: DataFrame,
    compare_fn: Callable[[Tile], ComparisonResult],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to every tile. Each cross-label pair within a group is selected in exactly one tile."""
    return compare_blocks(
        blocked_members, lambda rows: map(compare_fn, cut(rows)), schema
    )


def compare_blocks(
    blocked_members: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], Iterable[ComparisonResult]],
    schema: str,
    n_members: int = 0,
) -> DataFrame:
    """Apply ``compare_fn`` to the rows of each block and pair of partner blocks. Parallelism scales with ``n_members``."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        comparisons = (
            result
            for rows in groups(batches, _TILE_KEYS)
            for result in compare_fn(rows)
        )
        for results in batched(comparisons, _TILES_PER_BATCH):
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    return (
        blocked_members.withColumn(
            "partner", expr("explode(sequence(0, partners - 1))")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
        .repartition(
            compute_partitions(blocked_members.sparkSession, rows=n_members),
            *_TILE_KEYS,
        )
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(compare_partition, schema)
    )


def cut(rows: pa.RecordBatch) -> Iterator[Tile]:
    """Split the rows of one or two blocks into tiles, so that block size is not limited by the pairwise matrix size."""

    def split_block(block: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [
            block.slice(start, _SIDE_ROWS) for start in range(0, len(block), _SIDE_ROWS)
        ]

    low, high, block = (rows[name].to_numpy() for name in ("low", "high", "block"))
    if low[0] == high[0]:
        yield from map(_build_single_block_tile, split_block(rows))
        yield from starmap(_build_cross_block_tile, combinations(split_block(rows), 2))
    else:
        yield from starmap(
            _build_cross_block_tile,
            product(
                split_block(rows.filter(block == low)),
                split_block(rows.filter(block == high)),
            ),
        )


def _build_cross_block_tile(left: pa.RecordBatch, right: pa.RecordBatch) -> Tile:
    probes, targets = np.split(np.arange(len(left) + len(right)), [len(left)])
    pair_mask = left["label"].to_numpy()[:, None] != right["label"].to_numpy()
    return Tile(pa.concat_batches([left, right]), probes, targets, pair_mask)


def _build_single_block_tile(rows: pa.RecordBatch) -> Tile:
    labels = rows["label"].to_numpy()
    distinct_labels, counts = np.unique(labels, return_counts=True)
    is_top_label = labels == distinct_labels[counts.argmax()]
    probes = np.flatnonzero(~is_top_label)
    targets = np.arange(len(labels))
    return Tile(
        rows,
        probes,
        targets,
        (labels[probes, None] != labels) & (is_top_label | (probes[:, None] < targets)),
    )
