"""Exact greedy split finding for tree nodes whose rows are distributed across many tasks.

Training rows are stored in blocks and never shuffled: tasks route them through the splits found so far. For each level,
one pass builds histograms, which give the gain of every split between bins and an upper bound for splits within a bin.
Further passes refine the most promising bins to individual values, until no remaining bin's bound reaches the best
gain. Binning affects the cost of the search, never its result.

A cell is a range of a feature's values. Arrays have one column per cell: its minimum and maximum value, followed by its
sums, which are the row count, the total weight and each weighted target.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.models.cart import FEATURE_TOLERANCE, MIN_GAIN, GAIN_QUANTIZATION_STEPS
from barloom.session import setting, small_arrow_batches
from barloom.storage import LARGE_ROW_PARQUET_OPTIONS, materialize

# Values are binned by their rank in a sample of at most this size.
_N_RANKS = (1 << 16) - 1
_BLOCK_ROWS = 2048
_ROWS_PER_BATCH = 1 << 17
_MASKING_RATIO = 8
_MAX_BUFFERED_VALUES = 1 << 22
# A level with more bins than this across all nodes and features is processed in halves.
_HELD_BINS = 1 << 21
_SPLITS_PER_TASK = 8
# The first refinement pass covers this many bins, plus as many again per _BINS_PER_REFINEMENT bins of a feature.
_FIRST_OPENED = 96
_BINS_PER_REFINEMENT = 256
_REFINEMENT_GROWTH = 4
_BINS_PER_GROUP = 64
# Compact the blocks, dropping inactive rows, once they hold this many times the number of active rows.
_MAX_SURPLUS_RATIO = 4
_BLOCK_SCHEMA = "nodes binary, values binary, ranks binary, targets binary"

# Maps each split node's ID to its feature, threshold and left child ID. The right child has the next ID.
type Tests = Mapping[int, tuple[int, float, int]]


class Node(NamedTuple):
    """A tree node with its training row count and the inclusive range of possible ranks for each feature."""

    tree: int
    path: str
    n_rows: int
    min_leaf: int
    ranks: np.ndarray

    @classmethod
    def root(cls, tree: int, n_rows: int, min_leaf: int, n_features: int) -> Node:
        """Create the root node, which holds all of a tree's rows."""
        return cls(tree, "", n_rows, min_leaf, np.tile([0, _N_RANKS], (n_features, 1)))

    @property
    def n_bins(self) -> int:
        """Bins per feature. Noise in a sum grows as sqrt(n_rows), and pruning a bin requires a bound below that."""
        return min(2 * math.isqrt(self.n_rows) + 1, _N_RANKS)

    def bins(self, feature: int, ranks: np.ndarray) -> np.ndarray:
        """Map a feature's ranks to bin indices."""
        min_rank, max_rank = self.ranks[feature]
        return (
            (ranks - float(min_rank)) * (self.n_bins / (max_rank - min_rank + 1))
        ).astype(np.intp)


class _Split(NamedTuple):
    """A candidate split. Better splits sort first."""

    negative_grade: float
    feature: int
    threshold: float
    merit: float
    n_low: int


_NO_SPLIT = _Split(math.inf, 0, 0.0, -1.0, 0)
_SPLIT_SCHEMA = "negative_grade double, feature bigint, threshold double, merit double, n_low bigint"


class _RowBlock(NamedTuple):
    """Training data with one array column per row. ``targets`` holds the weight followed by the targets."""

    nodes: np.ndarray
    values: np.ndarray
    ranks: np.ndarray
    targets: np.ndarray

    def packed(self, indices: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(indices), _BLOCK_ROWS):
            block_indices = indices[start : start + _BLOCK_ROWS]
            yield pa.record_batch(
                [[field.take(block_indices, axis=1).tobytes()] for field in self],
                self._fields,
            )

    @classmethod
    def unpacked(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_RowBlock]:
        buffer = []
        n_buffered = 0
        dtypes = (np.int32, float, np.uint16, float)
        for block in (block for batch in batches for block in zip(*batch.columns)):
            fields = [
                np.frombuffer(field.as_buffer(), dtype)
                for field, dtype in zip(block, dtypes)
            ]
            buffer.append([field.reshape(-1, len(fields[0])) for field in fields])
            if (n_buffered := n_buffered + len(fields[0])) >= _ROWS_PER_BATCH:
                yield cls(*map(np.hstack, zip(*buffer)))
                buffer, n_buffered = [], 0
        if buffer:
            yield cls(*map(np.hstack, zip(*buffer)))


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric columns as the rows of a matrix. Missing values become infinity, above every threshold."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )
    values[np.isnan(values)] = np.inf
    return values


def route_to_leaves(
    tests: Tests, start_nodes: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows down from their start nodes, yielding each leaf's ID and the indices of the rows that reach it.

    Noisy targets produce long chains of unbalanced splits. While a node holds a large fraction of all rows, they are
    tracked in a boolean mask, since comparing a whole feature is far cheaper than gathering values by index.
    """
    order = np.argsort(start_nodes, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(start_nodes[order])) + 1)
    pending = [(int(start_nodes[rows[0]]), rows) for rows in groups if len(rows)]
    while pending:
        node_id, rows = pending.pop()
        if node_id in tests and _MASKING_RATIO * len(rows) > len(start_nodes):
            in_node = np.zeros(len(start_nodes), bool)
            n_rows = len(rows)
            in_node[rows] = True
            while node_id in tests and _MASKING_RATIO * n_rows > len(start_nodes):
                feature, threshold, left_id = tests[node_id]
                is_left = in_node & (values[feature] <= threshold)
                child_masks = (is_left, in_node ^ is_left)
                larger_side = int(2 * np.count_nonzero(is_left) < n_rows)
                if len(sibling_rows := np.flatnonzero(child_masks[1 - larger_side])):
                    pending.append((left_id + 1 - larger_side, sibling_rows))
                node_id = left_id + larger_side
                in_node = child_masks[larger_side]
                n_rows = n_rows - len(sibling_rows)
            rows = np.flatnonzero(in_node)
        if node_id not in tests:
            yield node_id, rows
            continue
        feature, threshold, left_id = tests[node_id]
        is_left = values[feature].take(rows) <= threshold
        pending += (
            child
            for child in enumerate(map(rows.compress, (is_left, ~is_left)), left_id)
            if len(child[1])
        )


def split_large_nodes(
    train_df: DataFrame, roots: Sequence[Node], is_large: Callable[[Node], bool]
) -> tuple[list[Node], Tests]:
    """Split the roots, then every node that satisfies ``is_large``. Return all nodes by ID and the split conditions.

    The columns of ``train_df`` are the root node ID, the features, the weight and the targets, in that order.
    """
    nodes, tests = list(roots), {}
    level = {node_id: node for node_id, node in enumerate(nodes) if node.n_rows}
    if not level:
        return nodes, tests
    n_stored = sum(node.n_rows for node in roots)
    edges = _compute_rank_edges(train_df, len(roots[0].ranks), n_stored)
    pending = [
        (
            level,
            materialize(
                train_df.mapInArrow(partial(_pack_blocks, edges), _BLOCK_SCHEMA),
                **LARGE_ROW_PARQUET_OPTIONS,
            ),
            n_stored,
        )
    ]
    while pending:
        level, blocks, n_stored = pending.pop()
        if (
            _MAX_SURPLUS_RATIO
            * (n_active := sum(node.n_rows for node in level.values()))
            <= n_stored
        ):
            active_df = blocks.mapInArrow(
                partial(_repack_blocks, tests, set(level)), _BLOCK_SCHEMA
            )
            blocks, n_stored = (
                materialize(active_df, **LARGE_ROW_PARQUET_OPTIONS),
                n_active,
            )
        if (
            len(level) > 1
            and len(edges) * sum(node.n_bins for node in level.values()) > _HELD_BINS
        ):
            pending += (
                (dict(half), blocks, n_stored)
                for half in batched(level.items(), -(-len(level) // 2))
            )
            continue
        first_child = len(nodes)
        for node_id, split in sorted(_find_best_splits(blocks, tests, level).items()):
            node, rank = level[node_id], np.searchsorted(
                edges[split.feature], split.threshold
            )
            tests[node_id] = split.feature, split.threshold, len(nodes)
            for side, n_rows in enumerate((split.n_low, node.n_rows - split.n_low)):
                nodes.append(
                    node._replace(
                        path=f"{node.path}{side}",
                        n_rows=n_rows,
                        ranks=node.ranks.copy(),
                    )
                )
                nodes[-1].ranks[split.feature, 1 - side] = rank
        if level := {
            node_id: node
            for node_id, node in enumerate(nodes[first_child:], first_child)
            if is_large(node)
        }:
            pending.append((level, blocks, n_stored))
    return nodes, tests


def _compute_rank_edges(
    train_df: DataFrame, n_features: int, n_rows: int
) -> np.ndarray:
    features_df = train_df.select(train_df.columns[1 : n_features + 1])
    sample = np.sort(
        as_matrix(
            features_df.sample(min(_N_RANKS / n_rows, 1.0), seed=0).toArrow().columns
        )
    )
    return sample.take(np.arange(_N_RANKS) * sample.shape[1] // _N_RANKS, axis=1)


def _pack_blocks(
    edges: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, targets = np.split(as_matrix(batch.columns[1:]), [len(edges)])
        ranks = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, values)], np.uint16
        )
        yield from _RowBlock(batch[0].to_numpy()[None], values, ranks, targets).packed(
            np.arange(len(batch))
        )


def _repack_blocks(
    tests: Tests, wanted: set[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for node_id, block, rows in _iter_node_rows(tests, wanted, batches):
        block.nodes[0, rows] = node_id
        yield from block.packed(rows)


def _iter_node_rows(
    tests: Tests, wanted: set[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, _RowBlock, np.ndarray]]:
    for block in _RowBlock.unpacked(batches):
        yield from (
            (node_id, block, rows)
            for node_id, rows in route_to_leaves(tests, block.nodes[0], block.values)
            if node_id in wanted
        )


def _find_best_splits(
    blocks: DataFrame, tests: Tests, level: Mapping[int, Node]
) -> dict[int, _Split]:
    """Return the best split for each impure node that has a valid one."""
    spark = blocks.sparkSession
    n_cores = spark.sparkContext.defaultParallelism

    def map_reduce(
        mapper: Callable,
        map_schema: str,
        keys: list[str],
        reducer: Callable,
        result_schema: str,
    ) -> list[dict]:
        grouped = (
            blocks.coalesce(n_cores)
            .mapInArrow(mapper, map_schema)
            .repartition(n_cores, *keys)
            .groupBy(*keys)
        )
        # Use small file splits to avoid skew: a few large ones would give some tasks twice the work.
        with (
            small_arrow_batches(spark),
            setting(
                spark, "spark.sql.files.minPartitionNum", _SPLITS_PER_TASK * n_cores
            ),
        ):
            return (
                grouped.applyInArrow(reducer, f"node bigint, {result_schema}")
                .toArrow()
                .to_pylist()
            )

    best, candidates = {}, {}
    mapper, map_schema = (
        partial(_build_bin_histograms, tests, level),
        "node bigint, cells binary, extremes binary",
    )
    for row in map_reduce(
        mapper,
        map_schema,
        ["node"],
        _make_bin_evaluator(level),
        f"{_SPLIT_SCHEMA}, total binary, doubtful binary",
    ):
        node_id, total = row["node"], np.frombuffer(row["total"])
        best[node_id] = _Split(*map(row.get, _Split._fields))
        candidates[node_id] = (
            np.frombuffer(row["doubtful"]).reshape(-1, 3 + len(total)),
            total,
        )
    n_to_refine = _FIRST_OPENED
    while True:
        opened = {}
        for node_id, (bins, total) in candidates.items():
            bin_limit = n_to_refine * (
                1 + level[node_id].n_bins // _BINS_PER_REFINEMENT
            )
            selected, deferred = np.split(
                bins[_may_beat_best(bins[:, 0], best[node_id])], [bin_limit]
            )
            candidates[node_id] = deferred, total
            for feature in set(selected[:, 1]):
                feature_bins = selected[selected[:, 1] == feature]
                feature_bins = feature_bins[np.argsort(feature_bins[:, 2])]
                opened.setdefault(node_id, {})[int(feature)] = (
                    feature_bins[:, 2].astype(int),
                    feature_bins[:, 3:].T,
                    total[:, None],
                )
        if not opened:
            return {
                node_id: split for node_id, split in best.items() if split != _NO_SPLIT
            }
        mapper, map_schema = (
            partial(_build_value_histograms, tests, level, opened),
            "node bigint, tested bigint, part bigint, cells binary",
        )
        for row in map_reduce(
            mapper,
            map_schema,
            ["node", "tested", "part"],
            _make_value_evaluator(level, opened),
            _SPLIT_SCHEMA,
        ):
            best[row["node"]] = min(
                best[row["node"]], _Split(*map(row.get, _Split._fields))
            )
        n_to_refine *= _REFINEMENT_GROWTH


def _build_bin_histograms(
    tests: Tests, level: Mapping[int, Node], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's target ranges and partial feature histograms, with positive target sums appended to each cell."""
    buffer, n_buffered = {}, 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            node_id, (cells, extremes) = buffer.popitem()
            yield pa.record_batch(
                {
                    "node": [node_id],
                    "cells": [cells.tobytes()],
                    "extremes": [extremes.tobytes()],
                }
            )

    for node_id, block, rows in _iter_node_rows(tests, set(level), batches):
        node = level[node_id]
        targets = block.targets.take(rows, axis=1)
        weighted = targets[0] * targets[1:]
        terms = [None, targets[0], *weighted, *np.maximum(weighted, 0)]
        if node_id not in buffer:
            cells = np.zeros((len(block.values), 2 + len(terms), node.n_bins))
            cells[:, 0], cells[:, 1] = np.inf, -np.inf
            buffer[node_id], n_buffered = (
                cells,
                np.full((2, len(weighted)), -np.inf),
            ), n_buffered + cells.size
        cells, extremes = buffer[node_id]
        np.maximum(
            extremes, [-targets[1:].min(axis=1), targets[1:].max(axis=1)], out=extremes
        )
        for feature, (mins, maxs, *sums) in enumerate(cells):
            values = block.values[feature].take(rows)
            bins = node.bins(feature, block.ranks[feature].take(rows))
            np.minimum.at(mins, bins, values)
            np.maximum.at(maxs, bins, values)
            for total, term in zip(sums, terms):
                total += np.bincount(bins, term, len(total))
        if n_buffered > _MAX_BUFFERED_VALUES:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _make_bin_evaluator(level: Mapping[int, Node]) -> Callable:
    """Build a reducer that finds an impure node's best split between bins and the bins that may contain a better one.

    Each candidate bin holds its gain bound, feature, index and the sums of preceding bins, sorted by descending bound.
    """

    def evaluate_bins(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        node_id = key[0].as_py()
        cells = None
        extremes = -np.inf
        node = level[node_id]
        for _, raw_cells, raw_extremes in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            partial_cells = (
                np.frombuffer(raw_cells.as_buffer())
                .reshape(len(node.ranks), -1, node.n_bins)
                .swapaxes(0, 1)
            )
            extremes = np.maximum(
                extremes, np.frombuffer(raw_extremes.as_buffer()).reshape(2, -1)
            )
            if cells is None:
                cells = partial_cells.copy()
            else:
                cells[0], cells[1] = np.minimum(cells[0], partial_cells[0]), np.maximum(
                    cells[1], partial_cells[1]
                )
                cells[2:] += partial_cells[2:]
        if not (-extremes[0] < extremes[1]).any():
            return
        best, candidates = _NO_SPLIT, []
        for feature, histogram in enumerate(cells.swapaxes(0, 1)):
            bins = np.flatnonzero(histogram[2])
            (mins, maxs), sums, positive_sums = np.split(
                histogram[:, bins], [2, -extremes.shape[1]]
            )
            low = sums.cumsum(axis=1)
            preceding, total = low - sums, low[:, -1:]
            best = min(
                best,
                _find_best_threshold(
                    feature, maxs[:-1], mins[1:], low[:, :-1], total, node.min_leaf
                ),
            )
            can_split = (maxs - mins > FEATURE_TOLERANCE) & (
                np.minimum(low[0], total[0] - preceding[0]) > node.min_leaf
            )
            bin_stats = [
                _gain_upper_bounds(preceding, low, positive_sums, total),
                np.full(len(bins), feature),
                bins,
                preceding,
            ]
            candidates.append(np.vstack(bin_stats).T[can_split])
        candidates = np.vstack(candidates)
        candidates = candidates[_may_beat_best(candidates[:, 0], best)]
        extra_fields = {
            "total": total.tobytes(),
            "doubtful": candidates[np.argsort(-candidates[:, 0])].tobytes(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"node": node_id, **best._asdict(), **extra_fields}]
        )

    return evaluate_bins


def _build_value_histograms(
    tests: Tests,
    level: Mapping[int, Node],
    opened: Mapping,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Refine the ``opened`` bins into cells of near-equal values, each prefixed with its bin's position among them."""
    buffer, n_buffered = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            (node_id, feature), chunks = buffer.popitem()
            merged = np.hstack(chunks)
            positions, values, weights, *targets = merged.take(
                np.argsort(merged[1]), axis=1
            )
            starts = np.append(
                0,
                np.flatnonzero(
                    (np.diff(values) > FEATURE_TOLERANCE) | (np.diff(positions) > 0)
                )
                + 1,
            )
            ends = np.append(starts[1:], len(values))
            sums = (np.add.reduceat(weights * term, starts) for term in (1, *targets))
            cells = np.column_stack(
                [
                    positions[starts],
                    values[starts],
                    values[ends - 1],
                    ends - starts,
                    *sums,
                ]
            )
            groups, offsets = np.unique(
                cells[:, 0].astype(int) // _BINS_PER_GROUP, return_index=True
            )
            for group, group_cells in zip(groups, np.split(cells, offsets[1:])):
                yield pa.record_batch(
                    {
                        "node": [node_id],
                        "tested": [feature],
                        "part": [group],
                        "cells": [group_cells.tobytes()],
                    }
                )

    for node_id, block, rows in _iter_node_rows(tests, set(opened), batches):
        for feature, (bins, _, _) in opened[node_id].items():
            positions = np.full(level[node_id].n_bins, -1)
            positions[bins] = np.arange(len(bins))
            positions = positions.take(
                level[node_id].bins(feature, block.ranks[feature].take(rows))
            )
            if len(matched := np.flatnonzero(positions >= 0)):
                chunk = np.vstack(
                    [
                        positions[matched],
                        block.values[feature, rows[matched]],
                        block.targets[:, rows[matched]],
                    ]
                )
                buffer[node_id, feature].append(chunk)
                n_buffered += chunk.size
        if n_buffered > _MAX_BUFFERED_VALUES:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _make_value_evaluator(level: Mapping[int, Node], opened: Mapping) -> Callable:
    """Build a reducer that finds the best split per node, feature and bin group. Cells may overlap across tasks."""

    def evaluate_values(key: tuple, table: pa.Table) -> pa.Table:
        node_id, feature, _ = (field.as_py() for field in key)
        _, preceding, total = opened[node_id][feature]
        cells = np.concatenate(
            [np.frombuffer(raw.as_buffer()) for raw in table["cells"]]
        ).reshape(-1, 3 + len(total))
        (positions, mins, maxs), sums = np.split(cells[np.argsort(cells[:, 1])].T, [3])
        cumulative = sums.cumsum(axis=1)
        low = (
            cumulative
            - (cumulative - sums)[:, np.searchsorted(positions, positions)]
            + preceding[:, positions.astype(int)]
        )
        cuts = np.flatnonzero(np.diff(positions) == 0)
        maxs = np.maximum.accumulate(maxs)
        best = _find_best_threshold(
            feature,
            maxs[cuts],
            mins[cuts + 1],
            low[:, cuts],
            total,
            level[node_id].min_leaf,
        )
        return pa.Table.from_pylist([{"node": node_id, **best._asdict()}])

    return evaluate_values


def _find_best_threshold(
    feature: int,
    before: np.ndarray,
    after: np.ndarray,
    low: np.ndarray,
    total: np.ndarray,
    min_leaf: int,
) -> _Split:
    """Return the best valid split among ascending cut points, given their adjacent values and left-side sums."""
    gains = _split_gains(low[2:], low[1], total).sum(axis=0)
    is_separable = (after - before > FEATURE_TOLERANCE) & np.isfinite(after)
    valid = np.flatnonzero(
        is_separable
        & (np.minimum(low[0], total[0] - low[0]) >= min_leaf)
        & np.isfinite(gains)
    )
    if not len(valid):
        return _NO_SPLIT
    quantized = np.floor(
        np.log(gains[valid] + MIN_GAIN) * GAIN_QUANTIZATION_STEPS + 0.5
    )
    idx = valid[quantized.argmax()]
    return _Split(
        -float(quantized.max()),
        feature,
        float(before[idx] + after[idx]) / 2,
        float(gains[idx]),
        int(low[0, idx]),
    )


def _split_gains(
    left_sums: np.ndarray, left_weight: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Compute each target's contribution to the split gain. Higher gain means lower remaining impurity."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return left_sums**2 / left_weight + (total[2:] - left_sums) ** 2 / (
            total[1] - left_weight
        )


def _gain_upper_bounds(
    preceding: np.ndarray, low: np.ndarray, positive_sums: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Bound the gain within each bin. Gain is convex in the left-side sum and weight, so it peaks at their extremes."""
    extremes = preceding[2:] + positive_sums, low[2:] - positive_sums
    bounds = np.max(
        [
            _split_gains(sums, stats[1], total)
            for sums in extremes
            for stats in (preceding, low)
        ],
        axis=0,
    ).sum(axis=0)
    return np.where(np.isnan(bounds), np.inf, bounds)


def _may_beat_best(bounds: np.ndarray, best: _Split) -> np.ndarray:
    return bounds >= best.merit * (1 - 100 / GAIN_QUANTIZATION_STEPS)
