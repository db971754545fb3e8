"""Mix data sources to target weights using a low-discrepancy schedule.

The mixture is a sequence of slots, each holding one block with a fixed word count. Slot i maps to the i-th point of
the van der Corput sequence and is assigned to the source whose cumulative weight interval contains that point. Any
contiguous range of slots therefore contains every source in nearly its exact proportion. A source's k-th slot holds
the k-th block of its shuffled documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.llm.corpus import WORDS, doc_key, with_doc_key, deduplicate_by_key
from barloom.llm.offsets import with_cumulative_offset
from barloom.session import compute_partitions
from barloom.storage import materialize

_POSITION_COLUMNS = ("slot", "offset")

type Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of documents. ``origin`` wraps the source in a struct to form a null-safe join key.

    sizes: one row per input row: row_id, key, origin, size.
    targets: one row per source: origin, source_size, weight, target, quota (the target in whole words).
    pieces: the schedule: slot (defines the order), offset (within the block), row_id, key, origin, epoch, start
        (word offset within the document) and length.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return usage statistics per input row: doc_id, size, source_size, target, taken, source and slots.

        ``taken`` is the number of words sampled across all epochs; ``slots`` lists where each occurrence starts.
        """
        start_slots = sort_array(
            collect_list(when(col("start") == 0, col("slot")))
        ).alias("slots")
        sampled = self.pieces.groupBy("row_id").agg(
            F.sum("length").alias("taken"), start_slots
        )
        usage_stats = (
            self.sizes.join(sampled, "row_id", "left")
            .fillna(0, "taken")
            .join(self.targets, "origin")
        )
        slots_expr = "ifnull(slots, array()) AS slots"
        return usage_stats.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            slots_expr,
        )

    def documents(self) -> DataFrame:
        """Return whole documents with all their columns, in schedule order, with one row per sampled occurrence.

        A document truncated by its source's quota is included if at least half of it was sampled. Rows with the
        same doc_id, text and source are duplicates, and an arbitrary one represents them all.
        """
        occurrences = self.pieces.groupBy("row_id", "epoch").agg(
            F.min("slot").alias("slot"),
            min_by("offset", "slot").alias("offset"),
            F.sum("length").alias("taken"),
        )
        selected = materialize(
            occurrences.join(self.sizes, "row_id")
            .filter("2 * taken >= size")
            .select("key", *_POSITION_COLUMNS)
        )
        rows = (
            deduplicate_by_key(with_doc_key(self.docs, "text", "source"))
            .join(selected, "key")
            .select("row", *_POSITION_COLUMNS)
        )
        # Slots are equally sized, so equal-width slot ranges give balanced sort partitions without a sampling pass.
        n_partitions = compute_partitions(self.docs.sparkSession)
        n_slots = (selected.agg(F.max("slot")).first()[0] or 0) + 1
        partitioned = rows.repartitionById(
            n_partitions, expr(f"int(slot * {n_partitions} div {n_slots})")
        )
        return partitioned.sortWithinPartitions(*_POSITION_COLUMNS).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Mix documents (doc_id, text, source) so that each source's word count is proportional to its weight.

    ``weights`` is either a mapping by source, where missing sources have zero weight, or a sequence cycled over the
    sources in code-point order (nulls last). The total word budget is ``budget`` times the corpus word count. Each
    source is capped at ``max_epochs`` times its own word count, and any shortfall is redistributed among the others
    by weight. Each source meets its target to the word, and each epoch is shuffled independently. Results are
    deterministic regardless of partitioning.

    Null or empty text has size 0 and is never sampled; long text spans multiple blocks. Null is treated as a regular
    source. Every row counts separately, even with a null or duplicate id. Other columns do not affect the mixture,
    and empty input produces an empty mixture.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget, max_epochs) < 0
        or block_words < 1
    ):
        raise ValueError(
            "a mix needs weights and a block size, and nothing may be negative"
        )
    sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            doc_key("text", "source"),
            struct(col("source").cast("string").alias("source")).alias("origin"),
            expr(f"bigint(size({WORDS})) AS size"),
        )
    )
    targets = materialize(_compute_source_quotas(sizes, weights, budget, max_epochs))
    blocks = _build_blocks(sizes, targets, block_words, seed)
    pieces = blocks.join(schedule_blocks(targets, block_words), ["origin", "block"])
    pieces = pieces.select(
        "slot", "offset", "row_id", "key", "origin", "epoch", "start", "length"
    )
    return Mixture(docs, sizes, targets, pieces)


def _weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("origin.source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    rank = row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1
    return lit([float(value) for value in weights])[rank % len(weights)]


def _compute_source_quotas(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate word quotas by weighted water-filling, operating on one row per source.

    Sources saturate in order of their cap-to-weight ratio. Assuming that only the first k are saturated gives a
    candidate level (words per unit of weight) for the rest, and the true level is the maximum over all k.
    """
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {"weight": _weight(weights), "most": col("source_size") * float(max_epochs)}
    )
    saturation_order = Window.orderBy(
        try_divide("most", "weight").asc_nulls_last(), "origin"
    )
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(all_rows) * float(budget) - zeroifnull(
        F.sum("most").over(preceding_rows)
    )
    weight_left = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    levels = sources.withColumn("level", try_divide(words_left, weight_left))
    target = least("most", col("weight") * zeroifnull(F.max("level").over(all_rows)))
    quota = "least(bigint(round(target)), floor(most)) AS quota"
    return levels.withColumn("target", target).selectExpr(
        "origin", "source_size", "weight", "target", quota
    )


def schedule_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block needed to meet the quotas: slot, origin and ``block`` (the slot's rank in its source).

    The points lie on a grid whose size is a power of two, and each source is assigned one grid point per block.
    Slots that map to unassigned points are dropped, so slot numbers have gaps.
    """
    block_counts = targets.filter("quota > 0").withColumn(
        "blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    bits = max(
        ((block_counts.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length(), 1
    )
    # Bin the grid into coarse cells so that the range join of points to intervals runs as an equi-join.
    cell_size = 1 << bits // 2
    intervals = block_counts.withColumn(
        "high", F.sum("blocks").over(Window.orderBy("origin"))
    ).selectExpr(
        "origin",
        "high - blocks AS low",
        "high",
        f"explode(sequence((high - blocks) div {cell_size}, (high - 1) div {cell_size})) AS cell",
    )
    bit_reversed_id = f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10))"
    points = targets.sparkSession.range(1 << bits).selectExpr(
        "id AS slot", f"{bit_reversed_id} AS point"
    )
    candidates = points.withColumn("cell", expr(f"point div {cell_size}")).join(
        intervals, "cell"
    )
    slots = materialize(
        candidates.filter("low <= point AND point < high").select("slot", "origin")
    )
    return with_cumulative_offset(
        slots, ["origin"], ["slot"], "1", bits
    ).withColumnRenamed("position", "block")


def _build_blocks(
    sizes: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split the result into blocks."""
    quotas = targets.filter("quota > 0").select("origin", "source_size", "quota")
    doc_epochs = (
        sizes.filter("size > 0")
        .join(quotas, "origin")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) div source_size))"))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    return (
        with_cumulative_offset(
            doc_epochs, ["origin", "epoch"], ["draw", "key", "row_id"], "size"
        )
        .withColumn("head", expr("epoch * source_size + position"))
        .filter("head < quota")
        .withColumn("tail", expr("least(head + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(head div {block_words}, (tail - 1) div {block_words}))"
            ),
        )
        .withColumn("piece_head", expr(f"greatest(head, block * {block_words})"))
        .withColumns(
            {
                "offset": expr(f"piece_head - block * {block_words}"),
                "start": expr("piece_head - head"),
                "length": expr(
                    f"least(tail, (block + 1) * {block_words}) - piece_head"
                ),
            }
        )
    )
