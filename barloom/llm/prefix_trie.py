"""Build a prefix trie over conversation turns to measure the savings from prefix sharing.

Each conversation is a path of turn digests. Conversations that share a node are contiguous in sort order, so range
partitioning on sampled splitters keeps every node within one shard, except for nodes on a splitter's path. Those
boundary nodes form the skeleton, a small trie that is broadcast. Each shard traverses its paths with a stack, emitting
final statistics for local nodes and partial sums for skeleton nodes, which are merged in a single aggregation. The work
is independent of trie depth, and duplicate conversations do not cause skew because ids break ties.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    ntile,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.batches import objects
from barloom.session import compute_partitions
from barloom.storage import materialize

# Maximum number of non-root skeleton nodes. Splitter paths are truncated to stay within this limit.
MAX_SKELETON_NODES = 1_000_000
IDS_PER_BLOCK = 4096

_DIGEST_BYTES = 16
_SAMPLES_PER_SHARD = 32
_ROWS_PER_BATCH = 2048
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes")
_STAT_COLUMNS = ("conv_id", "depth", "turn_bytes", *_SUM_COLUMNS)
# Shards emit three row types: complete nodes, partial sums for skeleton nodes, and blocks of ids ending at a node.
_REPORT_SCHEMA = (
    f"{', '.join(f'{name} long' for name in _STAT_COLUMNS)}, digest binary, skeleton_no int, skeleton_parent int,"
    " parent_conv_id long, ending long, conv_ids array<long>"
)

type Splitter = tuple[bytes, int]
# Maps (parent node number, turn digest) to the child node number. The root is 0.
type Skeleton = dict[tuple[int, bytes], int]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames. Nodes are keyed by ``conv_id`` (their minimum conversation id) and ``depth``.

    nodes: conv_id, depth, parent_conv_id (null at the root), the ``digest`` and UTF-8 ``turn_bytes`` of the last turn,
        n_convs (conversations with this prefix), n_ends (conversations ending here), n_children, n_leaves (leaves in
        the subtree) and saved_bytes (bytes saved in the subtree by storing turns once instead of per conversation).
    endings: conv_id, depth and ``conv_ids``, the conversations ending at the node, in ascending blocks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn (null at the root), storing each prefix once."""
        texts = _with_turn_digest(turns).drop("turn").distinct()
        return self.nodes.join(texts, ["conv_id", "digest"], "left")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a prefix trie from conversation turns (conv_id, turn, role, text) with integer ids.

    Each distinct prefix of turns, compared by role and text, becomes a node under an empty root. Ids that appear only
    in ``conversations`` (conv_id) have no turns and end at the root. Texts are hashed to 128-bit digests before any
    shuffle, so a conversation takes 20 bytes per turn regardless of text length.

    A null role or text is treated as empty, and null turn numbers sort first. Turns with the same number, including
    duplicate rows, are all kept and ordered by digest. Rows with a null id are dropped. Extra columns are ignored,
    and empty input produces no nodes.
    """
    spark = turns.sparkSession
    paths = materialize(_build_paths(turns, conversations))
    splitters = _choose_splitters(paths)
    partitioning_bc = spark.sparkContext.broadcast((splitters, _skeleton(splitters)))
    report_schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(objects(batch["path"]), batch["conv_id"].to_pylist())
            shard_ids = [bisect_right(partitioning_bc.value[0], key) for key in keys]
            yield batch.append_column("shard", pa.array(shard_ids, pa.int32()))

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("shard", "conv_id", "path", "sizes")
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in columns))
        )
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            for chunk in batched(
                _Shard(shard_id, *partitioning_bc.value).reports(
                    row[1:] for row in shard_rows
                ),
                _ROWS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(chunk, report_schema)

    sharded_paths = paths.mapInArrow(
        assign_shards, "conv_id long, path binary, sizes array<int>, shard int"
    )
    shards = sharded_paths.repartitionById(
        len(splitters) + 1, "shard"
    ).sortWithinPartitions("shard", "path", "conv_id")
    return _merge_shard_reports(
        materialize(shards.mapInArrow(traverse_shards, _REPORT_SCHEMA))
    )


def _with_turn_digest(turns: DataFrame) -> DataFrame:
    fill_exprs = (f"ifnull(string({name}), '') AS {name}" for name in ("role", "text"))
    digest_expr = f"unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * _DIGEST_BYTES})) AS digest"
    return turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", *fill_exprs
    ).selectExpr("*", digest_expr)


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation with its concatenated turn digests (``path``) and text ``sizes`` in bytes."""
    steps = _with_turn_digest(turns).selectExpr(
        "conv_id", "struct(turn, digest, octet_length(text) AS size) AS step"
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.selectExpr("bigint(conv_id) AS conv_id"),
            allowMissingColumns=True,
        )
    sorted_steps = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    path_expr = (
        "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path"
    )
    return sorted_steps.selectExpr("conv_id", path_expr, "steps.size AS sizes")


def _choose_splitters(paths: DataFrame) -> list[Splitter]:
    """Sample range boundaries that give shards similar turn counts. They affect only load balance, not results."""
    weight_expr = "(size(sizes) + 1)"
    (total_weight,) = paths.selectExpr(f"ifnull(sum({weight_expr}), 1)").first()
    n_shards = compute_partitions(paths.sparkSession, rows=total_weight)
    sample = paths.filter(
        f"pmod(xxhash64(conv_id), {total_weight}) < {weight_expr} * {_SAMPLES_PER_SHARD * n_shards}L"
    )
    truncated_path = substring(
        "path", 1, _DIGEST_BYTES * (MAX_SKELETON_NODES // n_shards)
    )
    keys = sample.select(struct(truncated_path.alias("path"), "conv_id").alias("key"))
    tiles = keys.withColumn("tile", ntile(n_shards).over(Window.orderBy("key"))).filter(
        "tile > 1"
    )
    boundaries = tiles.groupBy("tile").agg(F.min("key").alias("key")).select("key.*")
    return sorted((bytes(path), conv_id) for path, conv_id in boundaries.collect())


def _split_digests(path: bytes) -> list[bytes]:
    return [
        path[start:stop]
        for start, stop in pairwise(range(0, len(path) + 1, _DIGEST_BYTES))
    ]


def _skeleton(splitters: list[Splitter]) -> Skeleton:
    children: Skeleton = {}
    for path, _ in splitters:
        node = 0
        for digest in _split_digests(path):
            node = children.setdefault((node, digest), len(children) + 1)
    return children


@dataclass(slots=True)
class _Node:
    """A node on a shard's traversal stack, with running statistics for the conversations seen so far.

    ``ending`` is the first conversation id that ended here and is the join key between the node and its id blocks.
    ``waiting`` buffers the reports of completed children until the node's minimum conversation id is known.
    """

    conv_id: int
    depth: int
    turn_bytes: int
    digest: bytes | None
    skeleton_no: int | None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    ending: int | None = None
    waiting: list[dict] = field(default_factory=list)

    def report(self) -> dict:
        return {
            name: getattr(self, name)
            for name in (*_STAT_COLUMNS, "digest", "skeleton_no", "ending")
        }


class _Shard:
    """Depth-first traversal of one range partition of sorted paths.

    A node is counted as a child, a leaf and a stored turn only in the shard that holds its last conversation. This
    makes all skeleton node statistics additive across shards.
    """

    def __init__(self, number: int, splitters: list[Splitter], skeleton: Skeleton):
        self._skeleton, self._stack = skeleton, []
        # Nodes on the path of this shard's upper-bound splitter also have conversations in later shards.
        self._continued: set[int] = set()
        if number < len(splitters):
            self._continued.add(node := 0)
            for digest in _split_digests(splitters[number][0]):
                self._continued.add(node := skeleton[node, digest])

    def reports(
        self, conversations: Iterable[tuple[int, bytes, list[int]]]
    ) -> Iterator[dict]:
        """Yield report rows from (conv_id, path, sizes) rows, which must be sorted by path and id."""
        for (path, sizes), path_rows in groupby(conversations, itemgetter(1, 2)):
            for block_no, ids in enumerate(
                batched(map(itemgetter(0), path_rows), IDS_PER_BLOCK)
            ):
                if block_no == 0:
                    yield from self._move_to(
                        ids[0], [None, *_split_digests(path)], [0, *sizes]
                    )
                    self._stack[-1].ending = ids[0]
                node = self._stack[-1]
                node.n_convs += len(ids)
                node.n_ends += len(ids)
                yield {"ending": node.ending, "conv_ids": ids}
        yield from self._close_down_to(0)

    def _move_to(
        self, conv_id: int, digests: list[bytes | None], sizes: list[int]
    ) -> Iterator[dict]:
        stack, prefix_len = self._stack, 0
        while (
            prefix_len < min(len(stack), len(digests))
            and stack[prefix_len].digest == digests[prefix_len]
        ):
            prefix_len += 1
        yield from self._close_down_to(prefix_len)
        for depth in range(prefix_len, len(digests)):
            skeleton_no = (
                self._skeleton.get((stack[-1].skeleton_no, digests[depth]))
                if depth
                else 0
            )
            stack.append(
                _Node(conv_id, depth, sizes[depth], digests[depth], skeleton_no)
            )

    def _close_down_to(self, stack_size: int) -> Iterator[dict]:
        while len(self._stack) > stack_size:
            node = self._stack.pop()
            is_last_shard = node.skeleton_no not in self._continued
            node.n_leaves += is_last_shard and not node.n_children
            node.saved_bytes += (node.n_convs - is_last_shard) * node.turn_bytes
            for child in node.waiting:
                yield child | {"parent_conv_id": node.conv_id}
            if not self._stack:
                yield node.report()
                return
            parent = self._stack[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += is_last_shard
            parent.n_leaves += node.n_leaves
            parent.saved_bytes += node.saved_bytes
            if parent.skeleton_no is None:
                parent.waiting.append(node.report())
            else:
                yield node.report() | {"skeleton_parent": parent.skeleton_no}


def _merge_shard_reports(reports: DataFrame) -> PrefixTrie:
    """Aggregate skeleton nodes across shards and propagate their minimum conv_id to their children and id blocks."""
    node_reports = reports.filter("conv_ids IS NULL")
    id_blocks = reports.filter("conv_ids IS NOT NULL")
    group_cols = ("skeleton_no", "skeleton_parent", "depth", "digest", "turn_bytes")
    agg_exprs = (
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    skeleton = materialize(
        node_reports.filter("skeleton_no IS NOT NULL")
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )

    def with_min_conv_id(df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        min_ids = broadcast(
            skeleton.selectExpr(f"skeleton_no AS {join_key}", "conv_id AS smallest")
        )
        return df.join(min_ids, join_key, "left").withColumn(
            id_col, coalesce("smallest", id_col)
        )

    nodes = node_reports.filter("skeleton_no IS NULL").unionByName(
        skeleton, allowMissingColumns=True
    )
    nodes = with_min_conv_id(nodes, "skeleton_parent", "parent_conv_id")
    terminal_nodes = with_min_conv_id(
        node_reports.filter("ending IS NOT NULL"), "skeleton_no", "conv_id"
    )
    return PrefixTrie(
        nodes.select(
            "conv_id", "depth", "parent_conv_id", "digest", "turn_bytes", *_SUM_COLUMNS
        ),
        terminal_nodes.select("ending", "conv_id", "depth")
        .join(id_blocks.select("ending", "conv_ids"), "ending")
        .drop("ending"),
    )
