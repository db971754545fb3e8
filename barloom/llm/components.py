"""Connected components using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, collect_set

from barloom.storage import materialize

_BATCHES_PER_UNION = 100


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, given edges (left, right)."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find each node's ``root``, the smallest node in its component, from integer edges (node, other).

    Root nodes are omitted from the result. Each iteration reduces every task's edges to star graphs, collects each
    node's candidate roots across tasks, and adds its grandparent, which halves all path lengths. Edges are keyed
    by their larger endpoint, so a huge component never ends up in a single group. Each iteration is materialized.
    """
    adjacency_df = edges_df.select("node", array("other").alias("parents")).hint(
        "rebalance", "node"
    )
    while True:
        stars_df = adjacency_df.mapInArrow(_reduce_to_stars, "node long, parent long")
        forest_df = materialize(
            stars_df.groupBy("node").agg(collect_set("parent").alias("parents"))
        )
        roots_df = forest_df.withColumn("root", array_min("parents"))
        grandparents_df = roots_df.join(
            roots_df.selectExpr("node AS root", "root AS grandparent"), "root", "left"
        )
        if not grandparents_df.filter(
            "size(parents) > 1 OR grandparent IS NOT NULL"
        ).count():
            return roots_df.select("node", "root")
        adjacency_df = grandparents_df.selectExpr(
            "node", "array_compact(array_append(parents, grandparent)) AS parents"
        )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_UNION):
        batch = pa.concat_batches(chunk)
        children = (
            batch["node"].take(pc.list_parent_indices(batch["parents"])).to_numpy()
        )
        nodes, endpoints = np.unique(
            np.concatenate([children, batch["parents"].flatten().to_numpy()]),
            return_inverse=True,
        )
        roots = nodes[union_find(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "parent": roots[roots != nodes]}
        )
