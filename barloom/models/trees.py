"""Decision trees of any depth, pooled or per key, trained as in PLANET (Panda et al., 2009).

The root of a pooled tree, and every node too large for a single task, is split by ``large_nodes``. The remaining
subtrees are built in parallel, each within one task. Both methods choose the exact best split, so the result is
the exact greedy tree at any scale and depends only on the training rows. MLlib's trees are unsuitable: they are
limited to depth 30, bin their thresholds, and merge sibling leaves with the same prediction.

A node is identified by its ``path`` from the root: 0 for the left (``<=``) branch and 1 for the right (``>``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit

from barloom.functions.values import array
from barloom.models.cart import build_tree
from barloom.models.large_nodes import (
    Node,
    as_matrix,
    route_to_leaves,
    split_large_nodes,
)
from barloom.models.tree_scoring import node_id, with_leaves
from barloom.operators.frames import (
    aggregate,
    create_literal_table,
    union,
    with_columns,
)
from barloom.operators.grouped import extend_groups
from barloom.session import compute_partitions, get_max_task_rows
from barloom.storage import materialize, scratch_scope

_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class TreeSpec:
    """Training configuration: a Gini classifier if ``classes`` is set, otherwise a regression tree.

    ``min_leaf`` and ``weight`` are SQL expressions, so they may vary between the trees of different
    ``keys``. Only rows where ``is_train`` is true are used for training; the rest are just routed to leaves.
    """

    identity: Sequence[str]
    features: Sequence[str]
    target: str
    min_leaf: int | str
    classes: Sequence[int] = ()
    max_depth: float = math.inf
    weight: str = "1D"
    keys: Sequence[str] = ()

    @property
    def node_key(self) -> list[str]:
        """The columns that identify a node."""
        return [*self.keys, "path"]

    @property
    def is_pooled(self) -> bool:
        """Whether each tree is trained on all series, rather than on the one identified by its keys."""
        return set(self.keys).isdisjoint(self.identity)

    @property
    def targets(self) -> list[str]:
        """SQL expressions for the one-hot class indicators, or the target column for regression."""
        return [f"int({self.target} = {label})" for label in self.classes] or [
            self.target
        ]

    @property
    def target_sums(self) -> dict[str, str]:
        """Aggregate expressions for the weighted sums of the ``targets``."""
        return {
            f"sum{i}": f"sum(_weight * {value})" for i, value in enumerate(self.targets)
        }


@dataclass(frozen=True)
class Tree:
    """A fitted tree and its predictions. ``rows`` is the input with ``leaf_id`` and ``predicted`` added.

    ``nodes`` has each node's ``node_id``, ``path``, ``depth``, split (null on leaves), training
    ``n_rows``, ``impurity`` and ``predicted``, and for a classifier its ``class_counts``.
    """

    rows: DataFrame
    nodes: DataFrame

    def leaf_rule(
        self, *order_by: str
    ) -> tuple[int | None, list[tuple[str, str, float]]]:
        """Return the id and decision path conditions of the first leaf, sorted ascending by ``order_by``."""
        order = ", ".join([*order_by, "node_id", "path"])
        (best,) = (
            self.nodes.where("feature IS NULL")
            .selectExpr(f"min(struct({order}))")
            .first()
        )
        if best is None:
            return None, []
        ancestors = self.nodes.where(
            f"feature IS NOT NULL AND startswith('{best.path}', path)"
        )
        steps = sorted(ancestors.selectExpr("depth", "feature", "threshold").collect())
        return best.node_id, [
            (name, "<=" if best.path[depth] == "0" else ">", value)
            for depth, name, value in steps
        ]


def fit_trees(df: DataFrame, spec: TreeSpec) -> Tree:
    """Fit one tree per key, dropping keys without training rows. ``df`` should be materialized."""
    large_leaf_dfs, subtree_df, splits = _grow_trees(df, spec)
    assigned_df = union([materialize(subtree_df), *large_leaf_dfs])
    nodes = materialize(_aggregate_node_stats(assigned_df, splits, spec))
    return Tree(_with_predictions(assigned_df, nodes, spec, df.columns), nodes)


def fit_tree_nodes(df: DataFrame, spec: TreeSpec) -> DataFrame:
    """Return only the ``nodes`` of ``fit_trees``, without materializing each row's leaf assignment."""
    large_leaf_dfs, subtree_df, splits = _grow_trees(df, spec)
    return materialize(
        _aggregate_node_stats(union([subtree_df, *large_leaf_dfs]), splits, spec)
    )


def predict(df: DataFrame, nodes: DataFrame, spec: TreeSpec) -> DataFrame:
    """Add ``leaf_id`` and ``predicted`` to new rows using a materialized node table."""
    features = {name: name for name in spec.features}
    return with_leaves(
        df, nodes, spec.keys, features, leaf_id="node_id", predicted="predicted"
    )


def _with_predictions(
    assigned_df: DataFrame, nodes: DataFrame, spec: TreeSpec, columns: Sequence[str]
) -> DataFrame:
    leaves = nodes.where("feature IS NULL").selectExpr(
        *spec.node_key, "node_id AS leaf_id", "predicted"
    )
    return assigned_df.join(leaves, spec.node_key).selectExpr(
        *columns, "leaf_id", "predicted"
    )


def _grow_trees(
    df: DataFrame, spec: TreeSpec
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Grow the trees and assign each row the ``path`` of its leaf.

    Return the rows in any leaves produced by distributed splitting, the rows in subtrees built within tasks,
    and the splits of the large nodes. Only those splits and the keys of their trees are collected to the driver.
    """
    spark = df.sparkSession
    keys = list(spec.keys)
    max_task_rows = get_max_task_rows(df.sparkSession)
    df = with_columns(
        df,
        _weight=f"if(is_train, double({spec.weight}), 0D)",
        _min_leaf=str(spec.min_leaf),
    )
    sizes = aggregate(
        df,
        keys,
        _all="count(*)",
        _train="count_if(is_train)",
        _least="int(max(_min_leaf))",
    )
    is_distributed = [
        str(spec.is_pooled or f"_all > {max_task_rows}"),
        *(f"{name} IS NOT NULL" for name in keys),
    ]
    trees = sizes.where(" AND ".join(is_distributed)).toArrow()
    n_total, n_train, min_leaf = (
        trees.select(["_all", "_train", "_least"]).to_pydict().values()
    )
    tree_ids = spark.createDataFrame(
        trees.append_column("_tree", pa.array(range(len(trees)), pa.int32()))
    )
    tree_ids = broadcast(tree_ids.select(*keys, "_tree"))
    df = (
        df.join(tree_ids, keys, "left").fillna(-1, "_tree")
        if keys
        else with_columns(df, _tree="0")
    )

    def is_large(node: Node) -> bool:
        """Check if the node is too large for a task, assuming all rows are distributed like the training rows."""
        return node.n_rows * n_total[node.tree] > max_task_rows * n_train[node.tree]

    feature_exprs = [f"double({name})" for name in spec.features]
    train_exprs = [*feature_exprs, "_weight", *map("double({})".format, spec.targets)]
    train_df = df.where("is_train AND _tree >= 0")
    train_df = train_df.selectExpr(
        "_tree", *(f"{sql} AS _value{i}" for i, sql in enumerate(train_exprs))
    )
    roots = [
        Node.root(tree, *counts, len(feature_exprs))
        for tree, counts in enumerate(zip(n_train, min_leaf))
    ]
    with scratch_scope():
        nodes, rules = split_large_nodes(
            train_df, roots, lambda n: len(n.path) < spec.max_depth and is_large(n)
        )
    splits = (
        (nodes[i].tree, nodes[i].path, spec.features[feature], value)
        for i, (feature, value, _) in rules.items()
    )
    splits = create_literal_table(
        spark, splits, "_tree int, path string, feature string, threshold double"
    )

    # The last entry is a sentinel for the root of any tree that fits in a single task.
    is_leaf = [
        *(not 0 < len(node.path) < spec.max_depth or is_large(node) for node in nodes),
        False,
    ]
    node_lookup = pa.StructArray.from_arrays(
        [[*(node.path for node in nodes), ""], is_leaf], ["path", "is_leaf"]
    )

    @arrow_udf("path string, is_leaf boolean")
    def route(*columns: pa.Array) -> pa.Array:
        node_indices = np.empty(len(columns[0]), int)
        for node, row_indices in route_to_leaves(
            rules, columns[0].to_numpy(), as_matrix(columns[1:])
        ):
            node_indices[row_indices] = node % len(node_lookup)
        return node_lookup.take(node_indices)

    def route_and_filter(condition: str) -> DataFrame:
        # Mark the UDF nondeterministic so Spark does not evaluate it once for the filter and again for the path.
        routed_df = df.withColumn(
            "_end", route.asNondeterministic()("_tree", *map(expr, feature_exprs))
        )
        return with_columns(routed_df.where(condition), path="_end.path").drop(
            "_end", "_tree"
        )

    small_node_df = (
        route_and_filter("NOT _end.is_leaf")
        if nodes
        else with_columns(df, path="''").drop("_tree")
    )
    subtree_df = _split_small_nodes(small_node_df, spec, sum(n_total))
    large_leaf_dfs = []
    if any(is_leaf[i] for i in range(len(nodes)) if i not in rules):
        large_leaf_dfs.append(
            route_and_filter("_end.is_leaf").withColumn("_splits", lit(None))
        )
    return large_leaf_dfs, subtree_df, splits.join(tree_ids, "_tree").drop("_tree")


def _split_small_nodes(df: DataFrame, spec: TreeSpec, n_rows: int) -> DataFrame:
    """Build each small node's subtree and assign rows to leaves; a subtree's first row holds its ``_splits``."""

    def build_subtree(key, columns):
        root_path, target = key[-1], columns[spec.target]
        leaf_paths, local_splits = build_tree(
            np.array([columns[name] for name in spec.features], dtype=float),
            columns["_weight"],
            np.array(
                [target == label for label in spec.classes] or [target], dtype=float
            ),
            int(columns["_min_leaf"][0]),
            spec.max_depth - len(root_path),
        )
        splits = [
            (root_path + path, spec.features[feature], threshold)
            for path, feature, threshold in local_splits
        ]
        return {
            "_below": leaf_paths,
            "_splits": [splits] + [None] * (len(leaf_paths) - 1),
        }

    inputs = [*spec.features, spec.target, "_weight", "_min_leaf"]
    added_schema = "_below string, _splits array<struct<path: string, feature: string, threshold: double>>"
    spark = df.sparkSession
    tasks_per_core = (
        compute_partitions(spark, _TASKS_PER_CORE, n_rows)
        // spark.sparkContext.defaultParallelism
    )
    subtree_df = extend_groups(
        df,
        spec.node_key,
        spec.identity,
        inputs,
        build_subtree,
        added_schema,
        tasks_per_core,
    )
    return with_columns(subtree_df, path="concat(path, _below)").drop("_below")


def _aggregate_node_stats(
    assigned_df: DataFrame, splits: DataFrame, spec: TreeSpec
) -> DataFrame:
    """Aggregate training statistics per leaf, then roll them up to every ancestor node."""
    counts = {
        f"count{i}": f"count_if({spec.target} = {label})"
        for i, label in enumerate(spec.classes)
    }
    sums = {
        "n_rows": "count(*)",
        "weight": "sum(_weight)",
        "squares": f"sum(_weight * power({spec.target}, 2))",
    }
    sums |= spec.target_sums | counts
    splits_expr = "flatten(collect_list(_splits))"
    leaves = materialize(
        aggregate(
            assigned_df, [*spec.node_key, "is_train"], **sums, _splits=splits_expr
        )
    )
    splits = splits.unionByName(leaves.selectExpr(*spec.keys, "inline(_splits)"))
    leaves = leaves.where("is_train")
    exploded_df = with_columns(
        leaves,
        path="explode(transform(sequence(0, length(path)), depth -> left(path, depth)))",
    )
    nodes = aggregate(
        exploded_df, spec.node_key, **{name: f"sum({name})" for name in sums}
    )
    sum_sq_means = " + ".join(f"power({name} / weight, 2)" for name in spec.target_sums)
    if spec.classes:
        max_weight = f"array_max({array(spec.target_sums)}) * (1 - 1e-12)"
        cases = (
            f"WHEN {name} >= {max_weight} THEN {label}"
            for label, name in zip(spec.classes, spec.target_sums)
        )
        stat_exprs = [
            f"1 - ({sum_sq_means}) AS impurity",
            f"CASE {' '.join(cases)} END AS predicted",
            f"{array(counts)} AS class_counts",
        ]
    else:
        stat_exprs = [
            f"greatest(squares / weight - {sum_sq_means}, 0) AS impurity",
            "sum0 / weight AS predicted",
        ]
    position_exprs = (f"{node_id('path')} AS node_id", "path", "length(path) AS depth")
    nodes = nodes.join(splits, spec.node_key, "left")
    return nodes.selectExpr(
        *spec.keys, *position_exprs, "feature", "threshold", "n_rows", *stat_exprs
    )
