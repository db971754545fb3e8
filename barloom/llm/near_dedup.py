"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents with identical shingle sets collapse into one node. Nodes whose signatures match in a band share a bucket.
Every pair in a bucket is resolved using the full shingle sets, without materializing the pairs:

1. Each node is verified against one leader, the most central node that it shares a bucket with. This connects most
   of each duplicate cluster in linear time.
2. In buckets that still span several components, nodes with too many unique shingles to reach the threshold are
   pruned, such as pages that only share boilerplate. The remaining nodes are compared across components in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from barloom.llm import tiles
from barloom.llm.batches import lengths_to_offsets, from_binary, slices, to_binary
from barloom.llm.components import connected_components, union_find
from barloom.llm.corpus import (
    doc_key,
    with_doc_key,
    deduplicate_by_key,
    small_footprint,
    get_column_type,
)
from barloom.llm.superminhash import compute_shingle_sets, compute_signatures
from barloom.storage import materialize

_TEXT_BYTES = 2 << 20
_BLOCK_SHINGLES = 500_000
# Fixed overhead per node, in shingles. This also bounds the number of nodes in a block.
_NODE_WEIGHT = 256
# Maximum number of keys to broadcast; above this, the join shuffles the texts.
_BROADCAST_KEYS = 1_000_000
_MAX_BAND_BYTES = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have Jaccard similarity >= ``percent``.

    LSH misses a pair of similarity s with probability (1 - s ** band_rows) ** bands, which by default is 6 in
    100,000 at 0.8 and under one in a million from 0.85. No other step introduces false negatives.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.band_rows <= _MAX_BAND_BYTES
        ):
            raise ValueError(
                f"a shingle needs words, percent is 1 to 100, and a band has 1 to {_MAX_BAND_BYTES} rows"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents (doc_id, text) into connected components of near-duplicates.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id in its cluster) and kept
    (whether doc_id equals component_id).

    A null or wordless text has no shingles and matches nothing; long texts are not truncated. Rows with a null or
    duplicate id are clustered by their own texts. Null ids sort last, and duplicate rows get the same result.
    Other columns are ignored, and empty input yields empty output.
    """
    return _with_group_representative(docs, config).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def without_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, one with the smallest id, with all its columns."""
    representatives = (
        _with_group_representative(docs, config).filter("key = first").select("key")
    )
    return (
        deduplicate_by_key(with_doc_key(docs, "text"))
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def _with_group_representative(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return key, n_shingles and ``first`` (the cluster representative's key) for each input row."""
    with small_footprint(docs.sparkSession):
        return _cluster_documents(
            docs.select(doc_key("text"), col("text").cast("string")), config
        )


def _cluster_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, config))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(
            F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key")).alias(
                "earliest"
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _bucket_members(nodes, config)
    centrality = members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    candidates = materialize(nodes.drop("signature").join(centrality, "node"))
    shingle_sets = materialize(_build_candidate_shingles(texts, candidates, config))

    roots = connected_components(
        _verify_candidates(
            _build_leader_groups(members, candidates), shingle_sets, config
        )
    )
    extra_edges = _verify_candidates(
        _build_unresolved_groups(
            _with_component_label(members, roots), shingle_sets, config
        ),
        shingle_sets,
        config,
    )
    roots = connected_components(
        roots.withColumnRenamed("root", "other").unionByName(extra_edges)
    )

    labelled = materialize(
        _with_component_label(nodes.select("node", "digest", "earliest"), roots)
    )
    representatives = materialize(
        labelled.groupBy("label").agg(F.min("earliest")["key"].alias("first"))
    )
    clusters = labelled.join(representatives, "label").select("digest", "first")
    return sketches.join(clusters, "digest", "left").selectExpr(
        "key", "n_shingles", "coalesce(first, key) AS first"
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and signature (the low byte of each value)."""
    signature_length = config.bands * config.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            low_bytes = compute_signatures(shingle_sets, signature_length).astype(
                np.uint8
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": to_binary(
                        low_bytes, np.full(len(shingle_sets), signature_length)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"key {get_column_type(texts, 'key')}, n_shingles long, digest binary, signature binary",
    )


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (bucket, bucket_size, node) rows for all LSH buckets with more than one node."""
    band_value_sql = f"bigint(conv(hex(substring(signature, band * {config.band_rows} + 1, {config.band_rows})), 16, 10))"
    entries = nodes.withColumn(
        "band", explode(lit(list(range(config.bands))))
    ).selectExpr(
        "node",
        f"shiftleft(bigint(band), {8 * _MAX_BAND_BYTES}) + {band_value_sql} AS bucket",
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return materialize(entries.join(shared_buckets, "bucket"))


def _build_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute shingles for nodes that share a bucket, which is cheaper than storing them for every node."""
    candidate_keys = candidates.select("earliest.key", "node")
    if candidates.count() <= _BROADCAST_KEYS:
        candidate_keys = broadcast(candidate_keys)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            sizes = np.array(list(map(len, shingle_sets)))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": sizes,
                    "shingles": to_binary(np.concatenate(shingle_sets), sizes),
                }
            )

    return deduplicate_by_key(texts.join(candidate_keys, "key")).mapInArrow(
        shingle_batches, "node long, n_shingles long, shingles binary"
    )


def _with_component_label(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``label`` of each node's component."""
    return (
        rows.join(roots, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _build_leader_groups(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build one comparison group per leader, with the leader labelled 1 and its followers labelled 0."""
    leader_rank = struct("centrality", "digest", "node").alias("leader")
    leaders = materialize(
        members.join(candidates, "node")
        .groupBy("bucket")
        .agg(F.max(leader_rank).alias("leader"))
    )
    assignments = (
        members.join(leaders, "bucket")
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("group"))
    )
    labelled = assignments.filter("node != group").selectExpr(
        "group", "stack(2, node, 0L, group, 1L) AS (node, label)"
    )
    return labelled.distinct().join(candidates.select("node", "n_shingles"), "node")


def _build_unresolved_groups(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build comparison groups covering every pair in a bucket that could still connect two components.

    Buckets with the same most frequent component are merged into one group, so a duplicate cluster is not compared
    once per band. Pruning uses an upper bound: a node with p shingles unique to it among these nodes and s shared
    shingles has a similarity of at most s / (p + max(s, n)) with a node of n shingles.
    """
    members = materialize(members)
    label_counts = members.groupBy("bucket", "label").count()
    mixed_buckets = label_counts.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("group"),
        count("*").alias("labels"),
    )
    mixed_buckets = materialize(mixed_buckets.filter("labels > 1"))
    grouped = materialize(
        members.join(mixed_buckets, "bucket")
        .select("group", "node", "label")
        .distinct()
    )

    unresolved_sets = shingle_sets.join(grouped, "node", "left_semi")
    node_bounds = unresolved_sets.mapInArrow(
        _min_max_nodes_per_shingle, "shingle long, low long, high long"
    )
    node_bounds = node_bounds.groupBy("shingle").agg(
        F.min("low").alias("node"), F.max("high").alias("high")
    )
    unique_counts = (
        node_bounds.filter("node = high")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    node_stats = materialize(
        grouped.join(shingle_sets.drop("shingles"), "node")
        .join(unique_counts, "node", "left")
        .fillna(0, "private")
    )
    min_sizes = materialize(
        node_stats.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    )
    can_reach_threshold = f"100 * (n_shingles - private) >= {config.percent} * greatest(n_shingles, private + smallest)"
    return (
        node_stats.join(min_sizes, "group")
        .filter(can_reach_threshold)
        .drop("private", "smallest")
    )


def _min_max_nodes_per_shingle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum and maximum node id for each shingle within each batch slice."""
    for batch in slices(batches, "shingles"):
        shingles, sizes = from_binary(batch["shingles"], "<i8")
        postings = pa.table(
            {"shingle": shingles, "node": np.repeat(batch["node"].to_numpy(), sizes)}
        )
        node_bounds = postings.group_by("shingle", use_threads=False).aggregate(
            [("node", "min"), ("node", "max")]
        )
        yield from node_bounds.rename_columns(
            {"node_min": "low", "node_max": "high"}
        ).to_batches()


def _verify_candidates(
    groups: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (node, other) spanning all similar pairs with different labels in groups (group, node, label)."""

    def verify_tile(tile: tiles.Tile) -> dict[str, np.ndarray]:
        shingles, sizes = from_binary(tile.rows["shingles"], "<u8")
        codes, distinct = pd.factorize(shingles)
        offsets = lengths_to_offsets(sizes)
        is_match = tile.wanted.copy()
        for row, probe in enumerate(tile.probes):
            in_probe = np.zeros(len(distinct), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            overlap = np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int64)
            is_match[row] &= (
                100 * overlap >= config.percent * (sizes[probe] + sizes - overlap)
            )[tile.targets]
        left, right = np.nonzero(is_match)
        nodes = tile.rows["node"].to_numpy()
        roots = nodes[union_find(len(nodes), tile.probes[left], tile.targets[right])]
        return {"node": nodes[roots != nodes], "other": roots[roots != nodes]}

    weighted = materialize(
        groups.selectExpr(
            "group", "node", "label", f"n_shingles + {_NODE_WEIGHT} AS weight"
        )
    )
    blocks = tiles.assign_blocks(weighted, _BLOCK_SHINGLES).join(
        shingle_sets.select("node", "shingles"), "node"
    )
    return tiles.compare_tiles(blocks, verify_tile, "node long, other long")
