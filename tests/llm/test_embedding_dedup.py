"""Tests for pivot-index embedding deduplication against brute-force comparison of synthetic vectors."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import embedding_dedup, pivot_lists, tiles
from barloom.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.made_up_corpus import to_sorted_tuples, table
from tests.llm.test_near_dedup import reference_component_ids

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosines(vectors, cosines, rng):
    """Generate random vectors with the given cosine similarities to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def run(spark, vectors):
    result = (
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        )
        .toPandas()
        .sort_values("vec_id")
    )
    return result, (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(2000, 64)))
    result, adjacency = run(
        spark,
        np.vstack(
            [
                originals,
                3
                * make_vectors_at_cosines(
                    originals, rng.uniform(0.945, 0.955, 2000), rng
                ),
            ]
        ),
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.97 * adjacency.sum() > 1500


def test_recall_within_topic_with_large_pivot_set(spark, monkeypatch):
    rng = np.random.default_rng(4)
    topic_vectors = make_vectors_at_cosines(
        normalize_vectors(rng.normal(size=(1, 64)))[[0] * 6061],
        np.full(6061, math.sqrt(0.7)),
        rng,
    )
    originals = topic_vectors[:600]
    pivots = np.vstack(
        [topic_vectors[600:], normalize_vectors(rng.normal(size=(10_923, 64)))]
    )
    monkeypatch.setattr(embedding_dedup, "_pivots", lambda *_: pivots)
    result, adjacency = run(
        spark,
        np.vstack(
            [
                originals,
                make_vectors_at_cosines(originals, rng.uniform(0.95, 0.96, 600), rng),
            ]
        ),
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.98 * adjacency.sum() > 1100


def test_dense_clusters_have_exact_link_counts_with_small_blocks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.normal(size=(400, 32)))
    cluster = make_vectors_at_cosines(
        centroids[[0] * 250], rng.uniform(0.96, 1, 250) ** 0.7, rng
    )
    result, adjacency = run(
        spark,
        rng.permutation(
            np.vstack([centroids, cluster, cluster[[3] * 30], centroids[[5] * 60]])
        ),
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.tolist() == reference_component_ids(
        len(adjacency), zip(*np.nonzero(adjacency))
    )
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_borderline_pairs_are_verified_at_full_precision(spark, many_partitions):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(60, 48)))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosines(originals, 0.95 + np.tile([1e-9, -1e-9], 30), rng),
        ]
    )
    exhaustive_index = embedding_dedup.PivotIndex(depth=64, lists=64, min_shared=1)
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), index=exhaustive_index
    )
    assert [row.n_links for row in sorted(result.collect())] == [1, 0] * 60


@pytest.mark.parametrize("high", [0, 1], ids=["one block", "two blocks"])
def test_large_blocks_split_into_tiles_covering_each_pair_once(monkeypatch, high):
    monkeypatch.setattr(tiles, "_SIDE_ROWS", 7)
    rng = np.random.default_rng(3)
    labels = rng.integers(6, size=45)
    block_ids = rng.integers(high + 1, size=45)
    batch = pa.record_batch(
        {
            "node": range(45),
            "label": labels,
            "block": block_ids,
            "low": [0] * 45,
            "high": [high] * 45,
        }
    )
    actual = []
    for tile in tiles.cut(batch):
        assert max(tile.wanted.shape) <= 7
        nodes = tile.rows["node"].to_pylist()
        actual += [
            sorted([nodes[tile.probes[i]], nodes[tile.targets[j]]])
            for i, j in np.argwhere(tile.wanted)
        ]
    pairs = combinations(range(45), 2)
    assert sorted(actual) == [
        [a, b]
        for a, b in pairs
        if labels[a] != labels[b] and block_ids[a] + block_ids[b] == high
    ]


@pytest.mark.parametrize("saving", [0, 10**9], ids=["sublists", "tiles"])
@pytest.mark.parametrize("high", [0, 1], ids=["one block", "two blocks"])
def test_sublist_and_tile_candidates_match_reference(monkeypatch, high, saving):
    monkeypatch.setattr(pivot_lists, "_LEAST_SAVING", saving)
    monkeypatch.setattr(pivot_lists, "_PAIRS_AT_ONCE", 150)
    monkeypatch.setattr(tiles, "_SIDE_ROWS", 25)
    rng = np.random.default_rng(6)
    size = 90
    list_pivot = 20
    index = pivot_lists.PivotIndex(depth=9, lists=3, min_shared=4, further=2)
    other_pivots = [pivot for pivot in range(30) if pivot != list_pivot]
    nearest = [
        np.insert(rng.permutation(other_pivots)[:8], rng.integers(3), list_pivot)
        for _ in range(size)
    ]
    labels = rng.integers(12, size=size)
    block_ids = rng.integers(high + 1, size=size)
    columns = {
        "node": range(size),
        "label": labels,
        "block": block_ids,
        "low": [0] * size,
        "high": [high] * size,
    }
    columns |= {
        "group": [(8 << 32) + list_pivot] * size,
        "nearest": [row.astype(">u2").tobytes() for row in nearest],
    }

    def is_candidate(a, b):
        shared_lists, shared_sublists, shared_pivots = (
            set(nearest[a][:k]) & set(nearest[b][:k]) for k in (3, 5, 9)
        )
        is_eligible = labels[a] != labels[b] and block_ids[a] + block_ids[b] == high
        return (
            is_eligible
            and min(shared_lists) == list_pivot
            and len(shared_sublists) >= 2
            and len(shared_pivots) >= 4
        )

    actual = []
    for rows, pairs, _ in pivot_lists.generate_candidates(
        index, pa.record_batch(columns)
    ):
        actual += np.sort(rows["node"].to_numpy()[pairs].T).tolist()
    assert sorted(actual) == [
        [a, b] for a, b in combinations(range(size), 2) if is_candidate(a, b)
    ]
    assert len(actual) > 200


@pytest.mark.parametrize("size", [4000, 16_000, 64_000])
def test_maintains_recall_with_bounded_dot_products_per_vector(spark, size):
    rng = np.random.default_rng(7)
    metrics = embedding_dedup.SearchMetrics(spark)
    originals = normalize_vectors(rng.normal(size=(size - 500, 64)))
    vectors = np.vstack(
        [originals, make_vectors_at_cosines(originals[:500], np.full(500, 0.951), rng)]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(size), "embedding": list(vectors)})
    ).coalesce(4)
    assert (
        find_near_duplicate_vectors(vectors_df, effort=metrics)
        .where("NOT kept")
        .count()
        >= 0.97 * 500
    )
    assert 0 < metrics.multiplied.value < min(50 * size, metrics.retrieved.value / 4)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(2 * invalid_vectors, 100))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
    ]
    rows += [
        (4, [-1.0, -1.0]),
        (None, [1.0, -1.0]),
        (5, [1.0, 1.0, 0.0]),
        (6, [2.0, 2.0, 0.1]),
    ]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
        (3, 3, 2, False),
    ]
    expected += [
        (4, 0, 4, True),
        (None, 0, None, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA))
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5])]], ids=["no rows", "no vector", "one vector"]
)
def test_fewer_than_two_vectors_produce_no_links(spark, rows):
    assert to_sorted_tuples(
        find_near_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA))
    ) == [(1, 0, 1, True)] * len(rows)
