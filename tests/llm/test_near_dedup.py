"""Tests for near-duplicate clustering against brute force, plus SuperMinHash, connected components and tiling."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import near_dedup, superminhash, tiles
from barloom.llm.components import connected_components
from barloom.llm.near_dedup import (
    SimilarityConfig,
    find_near_duplicates,
    without_near_duplicates,
)
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    to_sorted_tuples,
    split,
    table,
    words,
)


def reference_component_ids(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return list(map(min, components))


def shingles(text, width):
    tokens = [word.lower() for word in split(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def make_near_duplicate_texts():
    """Generate copies with varying edits, a long chain of overlapping texts, and texts sharing only boilerplate."""
    rng, texts = random.Random(0), []
    for n in range(150):
        tokens = words(n % 3, 120)
        for position in rng.sample(range(120), n % 7):
            tokens[position] = f"changed{rng.randrange(40)}"
        texts.append(tokens)
    texts += [words(7, 600)[start : start + 100] for start in range(0, 500, 8)]
    texts += [words(8, 60) + words(100 + n, n % 25) for n in range(60)]
    texts += [["A", "b"], ["a", "B"], ["a", "b", "c"], ["É"], ["é"], []]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize(
    "is_spread", [False, True], ids=["as configured", "in small blocks"]
)
def test_clusters_match_brute_force(spark, request, monkeypatch, is_spread):
    if is_spread:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 2500)
        monkeypatch.setattr(near_dedup, "_BROADCAST_KEYS", 0)
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, 4) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = (
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    )
    roots = reference_component_ids(len(shingle_sets), edges)
    result = find_near_duplicates(
        table(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (n, len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)
    )
    assert 30 < len(set(roots)) < len(roots) - 100


def test_inclusive_threshold_and_edge_case_rows(spark):
    tokens = words(0, 104)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:84])),
        (3, " ".join(tokens[21:])),
        (None, " ".join(tokens)),
    ]
    result = find_near_duplicates(table(spark, rows + make_edge_case_rows())).select(
        "doc_id", "component_id", "kept"
    )
    expected_edge_cases = [
        (row[0], 9007, False) if row[0] == 9009 else (row[0], row[0], True)
        for row in make_edge_case_rows()
    ]
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [
            (1, 1, True),
            (2, 1, False),
            (3, 3, True),
            (None, 1, False),
            *expected_edge_cases,
        ]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = {
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in make_edge_case_rows()
        if row[0] != 9009
    }
    assert to_sorted_tuples(
        without_near_duplicates(table(spark, make_edge_case_rows()))
    ) == to_sorted_tuples(expected)
    assert find_near_duplicates(table(spark, [])).count() == 0


def test_early_termination_preserves_signatures():
    shingle_sets = superminhash.compute_shingle_sets(
        pa.array([" ".join(words(n, n)) for n in (1, 7, 60, 900)]), 5
    )
    for elements, signature in zip(
        shingle_sets, superminhash.compute_signatures(shingle_sets, 31)
    ):
        permutations = superminhash.LazyPermutations(elements, 31)
        positions, values = map(
            np.array, zip(*(permutations.offer() for _ in range(31)))
        )
        assert (np.sort(positions, axis=0) == np.arange(31)[:, None]).all()
        assert signature.tolist() == [
            values[positions == position].min() for position in range(31)
        ]


def test_permutations_are_uniformly_distributed():
    permutations = superminhash.LazyPermutations(
        np.random.default_rng(0).integers(0, 2**64, 120_000, np.uint64), 5
    )
    _, counts = np.unique(
        [permutations.offer()[0] for _ in range(5)], axis=1, return_counts=True
    )
    assert len(counts) == 120
    assert 850 < counts.min() <= counts.max() < 1150


@pytest.mark.parametrize("union", [10, 50, 400])
def test_pairs_at_threshold_share_an_lsh_band(union):
    config = SimilarityConfig()
    n_exclusive = union // 10
    elements = np.random.default_rng(1).integers(0, 2**64, (2000, union), np.uint64)
    signature_length = config.bands * config.band_rows
    left, right = (
        superminhash.compute_signatures(list(subsets), signature_length)
        for subsets in (elements[:, n_exclusive:], elements[:, :-n_exclusive])
    )
    assert (left == right).reshape(2000, config.bands, -1).all(axis=2).any(
        axis=1
    ).mean() >= 0.999


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**64, (1500, 40), np.uint64)
    left, right = (
        superminhash.compute_signatures(list(subsets), 193)
        for subsets in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 193


def test_connected_components_of_path_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(0)
    path = rng.sample(range(1000), 1000)
    edges = [*zip(path, path[1:]), *((1999, node) for node in range(1000, 2000))]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(550)
    ]
    roots = connected_components(spark.createDataFrame(edges, "node long, other long"))
    assert dict(roots.collect()) == {
        node: root
        for node, root in enumerate(reference_component_ids(3000, edges))
        if root != node
    }


def test_tiles_cover_each_pair_with_different_labels_once(spark):
    labels = [[0] * 40 + [1] * 12 + list(range(2, 15)), range(5), [0] * 30]
    members = [
        (group, 100 * group + n, label, 1)
        for group in range(3)
        for n, label in enumerate(labels[group])
    ]

    def extract_pairs(tile):
        left, right = np.nonzero(tile.wanted)
        endpoints = np.sort(
            tile.rows["node"].to_numpy()[
                np.stack([tile.probes[left], tile.targets[right]])
            ],
            axis=0,
        )
        return {
            "a": endpoints[0],
            "b": endpoints[1],
            "size": np.full(len(left), len(tile.rows)),
        }

    blocks_df = tiles.assign_blocks(
        spark.createDataFrame(
            members, "group long, node long, label long, weight long"
        ),
        8,
    )
    actual = tiles.compare_tiles(
        blocks_df, extract_pairs, "a long, b long, size long"
    ).collect()
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert max(row.size for row in actual) < 30
