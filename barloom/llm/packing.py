"""Mixture-controlled sequence packing using deficit round-robin over source queues.

Each source's documents are queued in shuffled order. In every round, each queue is credited a quantum (its target
share of one window), emits as many whole tokens as its credit allows, and carries the remainder over as its deficit.
The emitted tokens form one stream that is split into windows, so only the last window can be partially filled.

A queue's state after r rounds is a function of r alone (Shreedhar and Varghese 1996, with one-token packets). Each
task can therefore compute the exact deficits left by all earlier windows without waiting for them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from barloom.llm.batches import (
    expand_run_lengths,
    from_binary,
    find_run_starts,
    slices,
    to_binary,
)
from barloom.llm.corpus import small_footprint, get_column_type
from barloom.llm.offsets import with_cumulative_offset
from barloom.llm.tokens import TEXT_BYTES, Vocabulary
from barloom.storage import materialize

# Fixed-point scale: quanta and deficits are integer numbers of credits.
CREDITS_PER_TOKEN = 1 << 16
_ID_BYTES = 4
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin schedule: each queue's token count and credits per round, in serving order."""

    tokens: np.ndarray
    quanta: np.ndarray

    @classmethod
    def sharing(
        cls, window: int, token_counts: list[int], shares: list[float]
    ) -> RoundRobin:
        """Build a schedule whose quanta divide one window according to ``shares``."""
        quanta = np.maximum(np.rint(np.array(shares) * window * CREDITS_PER_TOKEN), 1)
        return cls(np.array(token_counts, np.int64), quanta.astype(np.int64))

    def round_of(self, queue: np.ndarray | int, position: np.ndarray) -> np.ndarray:
        """Return the round in which ``queue`` emits the token at ``position``."""
        return ((position + 1) * CREDITS_PER_TOKEN - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens ``queue`` has emitted after ``rounds`` rounds; unspent credit is its deficit."""
        rounds = np.minimum(rounds, self.round_of(queue, self.tokens[queue]) + 1)
        return np.minimum(
            rounds * self.quanta[queue] // CREDITS_PER_TOKEN, self.tokens[queue]
        )

    def place_in_stream(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Convert a token's position in its queue to its offset in the interleaved stream."""
        current_round = self.round_of(queue, position)
        stream_offset = position.copy()
        for other in range(len(self.tokens)):
            stream_offset += np.where(
                other == queue, 0, self.sent(other, current_round + (other < queue))
            )
        return stream_offset

    def turns(
        self, queue: np.ndarray, position: np.ndarray, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents at queue switches into segments: (document index, start, length, stream offset)."""
        first_round = self.round_of(queue, position)
        rounds = self.round_of(queue, position + doc_lengths - 1) - first_round + 1
        # A queue with a quantum below one token skips some rounds, so each of its tokens is a separate turn.
        doc_idx, turn = expand_run_lengths(np.minimum(rounds, doc_lengths))
        start = np.maximum(
            turn,
            self.sent(queue[doc_idx], first_round[doc_idx] + turn) - position[doc_idx],
        )
        stream_offset = self.place_in_stream(queue[doc_idx], position[doc_idx] + start)
        boundaries = find_run_starts(doc_idx, stream_offset - start)
        doc_idx = doc_idx[boundaries]
        start = start[boundaries]
        stream_offset = stream_offset[boundaries]
        next_start = np.roll(start, -1)
        return (
            doc_idx,
            start,
            np.where(next_start == 0, doc_lengths[doc_idx], next_start) - start,
            stream_offset,
        )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Pack the tokens of all documents (doc_id, text, source) into sequences of ``window`` tokens.

    ``weights`` maps sources to target proportions. If omitted, every source keeps its share of the corpus in every
    sequence, provided that share is at least one token. All other sources go into one default queue, which keeps its
    share of the corpus. When a queue is exhausted, its share is redistributed proportionally among the others.

    Returns one row per piece: doc_id, start (in the document), length, doc_tokens, sequence_id, offset (in the
    sequence), source, doc_position and ``ids`` (little-endian unsigned 32-bit). Every token is in exactly one
    piece, and the result does not depend on the input's order or partitioning.

    A null or empty text yields only the end token, and a long one spans multiple sequences. Null is treated as a
    regular source. Every input row is packed, even with a null or duplicate id; source and doc_position (the offset
    in its queue) distinguish such rows. Other columns are ignored, and empty input yields empty output.
    """
    if window < 1 or any(not weight > 0 for weight in (weights or {}).values()):
        raise ValueError("the window and all weights must be positive")
    with small_footprint(docs.sparkSession, TEXT_BYTES):
        tokens = materialize(
            vocabulary.tokenize(docs).withColumn(
                "draw", xxhash64(lit(seed), "doc_id", "ids")
            )
        )
    queue, round_robin = _assign_queues(tokens, window, weights)
    queued = with_cumulative_offset(
        tokens.withColumn("queue", queue),
        ["queue"],
        ["draw", "doc_id", "source"],
        "doc_tokens",
    )
    dtype = vocabulary.dtype

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", _SLICE_BYTES):
            ids, doc_lengths = from_binary(batch["ids"], dtype)
            position = batch["position"].to_numpy()
            doc_idx, start, length, stream_offset = round_robin.turns(
                batch["queue"].to_numpy(), position, doc_lengths
            )
            segment, piece_idx = expand_run_lengths(
                (stream_offset + length - 1) // window - stream_offset // window + 1
            )
            sequence_id = stream_offset[segment] // window + piece_idx
            piece_starts = np.maximum(stream_offset[segment], sequence_id * window)
            piece_lengths = (
                np.minimum(
                    (stream_offset + length)[segment], (sequence_id + 1) * window
                )
                - piece_starts
            )
            piece_doc_idx = doc_idx[segment]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(piece_doc_idx),
                    "start": start[segment] + piece_starts - stream_offset[segment],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[piece_doc_idx],
                    "sequence_id": sequence_id,
                    "offset": piece_starts - sequence_id * window,
                    "source": batch["source"].take(piece_doc_idx),
                    "doc_position": position[piece_doc_idx],
                    "ids": to_binary(ids.astype("<u4"), piece_lengths),
                }
            )

    return queued.mapInArrow(
        split_documents,
        f"doc_id {get_column_type(tokens, 'doc_id')}, start long, length long, doc_tokens long, sequence_id long, "
        "offset long, source string, doc_position long, ids binary",
    )


def _assign_queues(
    tokens: DataFrame, window: int, weights: Mapping[str | None, float] | None
) -> tuple[Column, RoundRobin]:
    """Return the queue index column and the schedule. At most ``window`` sources can have a one-token share."""
    totals = materialize(
        tokens.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    corpus_tokens = totals.agg(F.sum("tokens")).first()[0] or 1
    dedicated_sources = totals.filter(
        col("tokens") >= corpus_tokens / window
        if weights is None
        else _source_index(list(weights)) > 0
    )
    source_tokens = dict(
        sorted(
            dedicated_sources.collect(),
            key=lambda row: (row.source is None, row.source),
        )
    )
    other_tokens = corpus_tokens - sum(source_tokens.values())
    target_weights = [(weights or source_tokens)[source] for source in source_tokens]
    shares = [
        other_tokens / corpus_tokens,
        *(
            (1 - other_tokens / corpus_tokens) * weight / sum(target_weights)
            for weight in target_weights
        ),
    ]
    return _source_index(list(source_tokens)), RoundRobin.sharing(
        window, [other_tokens, *source_tokens.values()], shares
    )


def _source_index(sources: list[str | None]) -> Column:
    """Return the 1-based index of each row's source in ``sources``, or 0 if it is absent."""
    null_index = sources.index(None) + 1 if None in sources else 0
    source_array = array(*map(lit, sources)).cast("array<string>")
    return coalesce(array_position(source_array, col("source")), lit(null_index))


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows: sequence_id, n_tokens, piece_offsets and ``ids``.

    A short sequence is padded to ``window`` ids, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    padded_ids_sql = f"""rpad(
        aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece)),
        int({_ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {window})),
        X'{pad_id.to_bytes(_ID_BYTES, "little").hex()}')"""
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS piece_offsets",
        f"{padded_ids_sql} AS ids",
    )
