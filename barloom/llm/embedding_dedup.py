"""Near-duplicate vector clustering with a pivot-permutation index (based on Amato and Savino 2008).

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the posting lists of the
first few. Two vectors in a posting list form a candidate pair if their signatures share enough pivots
(``pivot_lists``). Cosine similarity is computed only for candidate pairs.

Posting lists store int8-quantized vectors along with their quantization error. By the triangle inequality, this
resolves all candidates except those near the threshold, so full-precision vectors are fetched only for those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    count,
    expr,
    first,
    monotonically_increasing_id,
    struct,
)

from barloom.llm import tiles
from barloom.llm.batches import from_binary, to_binary
from barloom.llm.components import connected_components, union_find
from barloom.llm.corpus import get_column_type
from barloom.llm.pivot_lists import PivotIndex, generate_candidates, factorize_positions
from barloom.storage import materialize

_BLOCK_VECTORS = 1024
_MAX_BLOCK_BYTES = 16 << 20
_POSTING_OVERHEAD_BYTES = 100
_PIVOTS_PER_SQRT_N = 4
_CELLS_PER_PAIR = 8
_SCORES_PER_BATCH = 4_000_000
_ROUNDING_MARGIN = 1e-9
_QUANTIZATION_MARGIN = 1e-6
_DIGEST = "named_struct('high', xxhash64(embedding), 'low', xxhash64(size(embedding), embedding))"
_IS_VALID_VECTOR = (
    "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
)
_POSTING_COLUMNS = ("node", "label", "copies", "nearest", "code", "blur", "1 AS weight")
_MATCH_SCHEMA = (
    "group long, node long, label long, links long, other long, in_doubt boolean"
)


class SearchMetrics:
    """Accumulators for the pairs ``retrieved`` from posting lists and the pairs whose codes were ``multiplied``.

    Intended for index tuning. Retried tasks may be counted twice.
    """

    def __init__(self, spark: SparkSession):
        self.retrieved = spark.sparkContext.accumulator(0)
        self.multiplied = spark.sparkContext.accumulator(0)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    index: PivotIndex = PivotIndex(),
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Link vectors (vec_id, embedding) whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: vec_id, n_links (number of other rows linked directly), component_id (the smallest
    id in its connected component) and kept (whether vec_id equals component_id). Links are counted within each task,
    so the full edge list is never materialized. Identical vectors are indexed once, and vectors within half the
    threshold angle of the same pivot are linked without a pairwise comparison.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Rows with a null or duplicate id are treated like any other, so duplicate rows link
    to each other; null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine lies above 0 and at most at 1")
    rows = vectors.selectExpr("vec_id", "embedding", f"{_DIGEST} AS digest")
    n_distinct = rows.agg(approx_count_distinct("digest.high", 0.02)).first()[0]
    pivots = _pivots(rows, n_distinct, min_cosine, index)
    index = index.for_pivots(len(pivots))
    nodes = materialize(_build_nodes(_encode_vectors(rows, pivots, min_cosine, index)))
    verifier = _CandidateVerifier(min_cosine, index, effort)
    matches = _search_posting_lists(
        nodes, rows, n_distinct, _choose_block_size(n_distinct, pivots, index), verifier
    )

    roots = connected_components(
        matches.filter("label != other").selectExpr("label AS node", "other")
    )
    cliques = nodes.groupBy("label").agg(
        F.sum("copies").alias("clique_size"), F.min("first_id").alias("first_id")
    )
    cliques = cliques.join(roots.withColumnRenamed("node", "label"), "label", "left")
    cliques = materialize(cliques.withColumn("root", coalesce("root", "label")))
    component_ids = materialize(
        cliques.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    node_results = (
        nodes.select("node", "label", "digest")
        .join(cliques.join(component_ids, "root"), "label")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "digest", "clique_size - 1 + zeroifnull(links) AS n_links", "component_id"
        )
    )
    return (
        rows.join(node_results, "digest", "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to matrix rows. Null elements become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _pack_matrix(matrix: np.ndarray, dtype: str) -> pa.Array:
    return to_binary(matrix.astype(dtype), np.full(len(matrix), matrix.shape[1]))


def _unpacked(column: pa.Array, dtype: str) -> np.ndarray:
    return from_binary(column, dtype)[0].reshape(len(column), -1)


def _pivots(
    rows: DataFrame, n_distinct: int, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Select unit-norm pivots from a sample, replacing near-duplicates with their centroid.

    Tightly clustered pivots would be ranked by noise, giving near-duplicate vectors different signatures.
    """
    sample_size = min(
        math.ceil(_PIVOTS_PER_SQRT_N * math.sqrt(n_distinct)), index.max_pivots
    )
    sample_df = rows.filter(
        f"pmod(digest.high, {max(n_distinct, 1)}) < {2 * sample_size} AND {_IS_VALID_VECTOR}"
    )
    sample_df = (
        sample_df.dropDuplicates(["digest"]).orderBy("digest").limit(sample_size)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return np.ones((1, 1))
    lengths = pc.list_value_length(sample)
    points = _l2_normalize(
        _to_matrix(sample.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"])))
    )
    is_unassigned = np.ones(len(points), bool)
    pivots = []
    for chunk in np.array_split(
        np.arange(len(points)), len(points) ** 2 // _SCORES_PER_BATCH + 1
    ):
        for row, is_close in zip(
            chunk, points[chunk] @ points.T >= min_cosine**2 - _ROUNDING_MARGIN
        ):
            if is_unassigned[row]:
                pivots.append(points[is_close & is_unassigned].mean(axis=0))
                is_unassigned &= ~is_close
    return _l2_normalize(np.array(pivots))


def _encode_vectors(
    rows: DataFrame, pivots: np.ndarray, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Encode each valid vector for indexing.

    The encoding consists of ``length`` (the dimension), ``nearest`` (the nearest pivots, in order), ``code`` (the
    int8-quantized vector), ``blur`` (the quantization error, as the distance between the normalized vector and
    code) and, for vectors close enough to a pivot, ``clique`` (the id of a group whose members are all linked).
    """
    depth = index.depth
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN

    def encode_batch(
        batch: pa.RecordBatch, resized_pivots: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        points = _to_matrix(batch["embedding"])
        is_valid = np.isfinite(points).all(axis=1) & points.any(axis=1)
        if not is_valid.any():
            return
        batch = batch.filter(is_valid)
        points = _l2_normalize(points[is_valid])
        distances = -(points @ resized_pivots.T)
        nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
        )
        is_outside_clique = -distances.min(axis=1) < half_angle_cosine
        codes = np.rint(points * (127 / np.abs(points).max(axis=1, keepdims=True)))
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "digest": batch["digest"],
                "length": np.full(len(batch), points.shape[1]),
                "nearest": _pack_matrix(nearest, ">u2"),
                "code": _pack_matrix(codes, "i1"),
                "blur": (
                    np.linalg.norm(points - _l2_normalize(codes), axis=1)
                    + _QUANTIZATION_MARGIN
                ).astype(np.float32),
                "clique": pa.array(
                    -((points.shape[1] << 32) + nearest[:, 0]), mask=is_outside_clique
                ),
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = max(_SCORES_PER_BATCH // max(pivots.shape), 1)
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
            for length in np.unique(lengths[lengths > 0]):
                # Truncate or repeat the pivot coordinates to match vectors of a different dimension.
                resized_pivots = _l2_normalize(
                    pivots.take(np.arange(length), axis=1, mode="wrap")
                )
                same_length_rows = batch.filter(lengths == length)
                for start in range(0, len(same_length_rows), batch_size):
                    yield from encode_batch(
                        same_length_rows.slice(start, batch_size), resized_pivots
                    )

    key_schema = ", ".join(
        f"{name} {get_column_type(rows, name)}" for name in ("vec_id", "digest")
    )
    return rows.mapInArrow(
        encode_partition,
        f"{key_schema}, length long, nearest binary, code binary, blur float, clique long",
    )


def _build_nodes(encoded: DataFrame) -> DataFrame:
    """Build one ``node`` per distinct vector. Nodes share a ``label`` only if they are all linked to each other."""
    encoding = first(struct("length", "nearest", "code", "blur", "clique")).alias(
        "description"
    )
    return (
        encoded.groupBy("digest")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"), encoding)
        .select(
            "digest",
            "copies",
            "first_id",
            "description.*",
            monotonically_increasing_id().alias("node"),
        )
        .withColumn("label", coalesce("clique", "node"))
        .drop("clique")
    )


def _choose_block_size(n_distinct: int, pivots: np.ndarray, index: PivotIndex) -> int:
    """Size blocks to hold two average posting lists if memory allows, since a list is shuffled once per block."""
    max_vectors = _MAX_BLOCK_BYTES // (pivots.shape[1] + _POSTING_OVERHEAD_BYTES)
    return max(
        min(2 * index.lists * n_distinct // len(pivots), max_vectors), _BLOCK_VECTORS
    )


def _search_posting_lists(
    nodes: DataFrame,
    rows: DataFrame,
    n_distinct: int,
    block_size: int,
    verifier: _CandidateVerifier,
) -> DataFrame:
    """Return the label, linked row count (``links``) and a connected label (``other``) per list and matched node."""
    pivot_expr = "bigint(conv(hex(substring(nearest, 2 * place - 1, 2)), 16, 10))"
    n_lists = verifier.index.lists
    exploded = nodes.withColumn("place", expr(f"explode(sequence(1, {n_lists}))"))
    postings = tiles.assign_blocks(
        exploded.selectExpr(
            f"shiftleft(length, 32) + {pivot_expr} AS group", *_POSTING_COLUMNS
        ),
        block_size,
    )
    matches = materialize(
        tiles.compare_blocks(
            postings, verifier.by_codes, _MATCH_SCHEMA, n_distinct * n_lists
        )
    )

    ambiguous = matches.filter("in_doubt").select("group", "node")
    if not (n_ambiguous := ambiguous.count()):
        return matches
    ambiguous = materialize(
        ambiguous.distinct()
        .join(nodes, "node")
        .selectExpr("group", "digest", *_POSTING_COLUMNS)
    )
    embeddings = (
        rows.select("digest", "embedding")
        .join(ambiguous, "digest", "left_semi")
        .dropDuplicates(["digest"])
    )
    blocks = (
        tiles.assign_blocks(ambiguous, block_size)
        .join(embeddings, "digest")
        .drop("digest")
    )
    return matches.union(
        materialize(
            tiles.compare_blocks(
                blocks, verifier.by_vectors, _MATCH_SCHEMA, n_ambiguous
            )
        )
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies the candidate pairs in posting list blocks, using either quantized or full-precision vectors."""

    min_cosine: float
    index: PivotIndex
    effort: SearchMetrics | None

    def by_codes(self, blocks: pa.RecordBatch) -> Iterator[tiles.ComparisonResult]:
        """Link the pairs confirmed by their quantized codes, and flag both nodes of each ambiguous pair."""
        for rows, pairs, is_confirmed in self._possible_links(blocks):
            yield _aggregate_matches(
                rows, pairs[:, is_confirmed], pairs[:, ~is_confirmed].ravel()
            )

    def by_vectors(self, blocks: pa.RecordBatch) -> Iterator[tiles.ComparisonResult]:
        """Verify at full precision only the pairs that their quantized codes leave ambiguous."""
        for rows, pairs, is_confirmed in self._possible_links(blocks):
            pairs = pairs[:, ~is_confirmed]
            cosines, _ = _dot_products(
                _l2_normalize(_to_matrix(rows["embedding"])), pairs
            )
            yield _aggregate_matches(
                rows, pairs[:, cosines >= self.min_cosine], np.empty(0, int)
            )

    def _possible_links(
        self, blocks: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield rows, the candidate pairs that their codes cannot rule out, and a mask of confirmed links.

        Dot products of codes are exact integers, so the result for a pair does not depend on block or operand order.
        """
        max_distance = math.sqrt(2 - 2 * self.min_cosine)
        for rows, pairs, n_retrieved in generate_candidates(self.index, blocks):
            if self.effort:
                self.effort.retrieved.add(n_retrieved)
            if not len(rows):
                continue
            codes = _unpacked(rows["code"], "i1").astype(float)
            errors = rows["blur"].to_numpy().astype(float)
            (products, n_multiplied), norms = _dot_products(codes, pairs), np.sqrt(
                np.vecdot(codes, codes)
            )
            if self.effort:
                self.effort.multiplied.add(n_multiplied)
            distances = np.sqrt(
                np.maximum(2 - 2 * products / (norms[pairs[0]] * norms[pairs[1]]), 0)
            )
            error_bound = errors[pairs[0]] + errors[pairs[1]]
            if (is_possible := distances - error_bound <= max_distance).any():
                yield rows, pairs[:, is_possible], (
                    distances + error_bound < max_distance
                )[is_possible]


def _dot_products(points: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each pair's dot product and the number computed. Dense pair sets use one matrix multiplication."""
    (probes, left), (targets, right) = (
        factorize_positions(endpoints, len(points)) for endpoints in pairs
    )
    if len(probes) * len(targets) <= _CELLS_PER_PAIR * len(left):
        return (points[probes] @ points[targets].T)[left, right], len(probes) * len(
            targets
        )
    chunks = np.array_split(
        pairs, pairs.size * points.shape[1] // _SCORES_PER_BATCH + 1, axis=1
    )
    return np.concatenate([np.vecdot(*points[chunk]) for chunk in chunks]), len(left)


def _aggregate_matches(
    rows: pa.RecordBatch, linked_pairs: np.ndarray, doubtful: np.ndarray
) -> tiles.ComparisonResult:
    """Aggregate links into one row per node that belongs to a linked or ambiguous pair."""
    (left, right), size, copies = linked_pairs, len(rows), rows["copies"].to_numpy()
    result = {name: rows[name].to_numpy() for name in ("group", "node", "label")}
    result["links"] = (
        np.bincount(left, copies[right], size) + np.bincount(right, copies[left], size)
    ).astype(np.int64)
    result["other"] = result["label"][union_find(size, left, right)]
    result["in_doubt"] = np.bincount(doubtful, minlength=size) > 0
    return {
        name: values[(result["links"] > 0) | result["in_doubt"]]
        for name, values in result.items()
    }
