"""Score rows using decision trees stored as a table of nodes.

Each tree is packed into a few arrays, so a single expression traverses it from root to leaf. This takes one join for
per-key trees and none for a single tree, regardless of depth. Only trees too large for one row are split into
subtrees of several levels, with one join per layer of subtrees.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions.values import array, struct
from barloom.functions.windows import CUMULATIVE_ROWS, window
from barloom.operators.frames import aggregate, attach, with_columns
from barloom.storage import materialize

PAGE_LEVELS = 11


def node_id(path: str) -> str:
    """Return SQL for a node's binary heap index: the root is 1, and node k has children 2k and 2k + 1.

    Falls back to a negative hash of the path when the index would overflow 64 bits.
    """
    return f"if(length({path}) < 63, bigint(conv(concat('1', {path}), 2, 10)), xxhash64({path}) | shiftleft(1L, 63))"


def with_leaves(
    rows: DataFrame,
    nodes_df: DataFrame,
    keys: Sequence[str],
    feature_exprs: Mapping[str, str],
    /,
    **leaf_exprs: str,
) -> DataFrame:
    """Add columns by evaluating ``leaf_exprs`` on each row's leaf node. Rows whose keys have no tree are dropped.

    ``feature_exprs`` maps each feature name used by the nodes to a SQL expression over ``rows``.
    """
    tree_stats_df = aggregate(nodes_df, keys, size="count(*)", depth="max(depth)")
    max_size, max_depth = tree_stats_df.selectExpr(
        "zeroifnull(max(size))", "zeroifnull(max(depth))"
    ).first()
    n_levels = max(max_depth, 1) if max_size < 2 << PAGE_LEVELS else PAGE_LEVELS
    node_exprs = {
        "_node": "node_id",
        **{f"_added{i}": sql for i, sql in enumerate(leaf_exprs.values())},
    }
    rows = with_columns(
        rows, _values=f"CAST({array(feature_exprs.values())} AS array<double>)"
    )
    for root_depth in range(0, max(max_depth, 1), n_levels):
        subtrees_df = materialize(
            _build_subtree_arrays(
                nodes_df, keys, list(feature_exprs), node_exprs, root_depth, n_levels
            )
        )
        rows = (
            rows.join(subtrees_df, [*keys, "_node"], "left")
            if root_depth
            else attach(rows, subtrees_df.drop("_node"), keys)
        )
        child_offset = "int(NOT _values[_tested[at]] <= _limits[at])"
        traversal_expr = f"aggregate(sequence(1, {n_levels}), 0, (at, level) -> if(_tested[at] < 0, at, _lower[at] + {child_offset}))"
        lookup_exprs = {
            name: f"coalesce({name}s[_at], {name})" if root_depth else f"{name}s[_at]"
            for name in node_exprs
        }
        rows = with_columns(
            with_columns(rows, _at=traversal_expr), **lookup_exprs
        ).drop("_at", *subtrees_df.columns[len(keys) + 1 :])
    return with_columns(rows, **dict(zip(leaf_exprs, list(node_exprs)[1:]))).drop(
        "_values", *node_exprs
    )


def _build_subtree_arrays(
    nodes_df: DataFrame,
    keys: Sequence[str],
    features: list[str],
    node_exprs: Mapping[str, str],
    root_depth: int,
    n_levels: int,
) -> DataFrame:
    """Pack each ``_node`` at ``root_depth`` and up to ``n_levels`` of descendants into arrays, in breadth-first order.

    In this order, the children of the n-th internal node (counting from 1) are at indices 2n - 1 and 2n.
    """
    is_internal = f"feature IS NOT NULL AND depth < {root_depth + n_levels}"
    layer_df = with_columns(
        nodes_df.where(f"depth BETWEEN {root_depth} AND {root_depth + n_levels}"),
        _node=node_id(f"left(path, {root_depth})"),
    )
    bfs_window = (
        f"OVER ({window([*keys, '_node'], ['depth', 'path'])} {CUMULATIVE_ROWS})"
    )
    fields = {
        "_tested": f"if({is_internal}, int(array_position({array(map(repr, features))}, feature)) - 1, -1)",
        "_limits": "threshold",
        "_lower": f"int(2 * count_if({is_internal}) {bfs_window} - 1)",
        **{f"{name}s": sql for name, sql in node_exprs.items()},
    }
    entries_df = layer_df.selectExpr(
        *keys, "_node", f"{struct(place=f'count(*) {bfs_window}', **fields)} AS entry"
    )
    subtrees_df = aggregate(
        entries_df, [*keys, "_node"], entries="sort_array(collect_list(entry))"
    )
    return subtrees_df.selectExpr(
        *keys, "_node", *(f"entries.{name} AS {name}" for name in fields)
    )
