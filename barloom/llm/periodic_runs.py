"""Detect periodic runs (tandem repeats) in text using minimizers (Roberts et al. 2004) at doubling scales.

Generated and scraped texts often repeat a word, a sentence or a whole page many times in a row. Comparing a text
with itself at every lag would find them all in quadratic time, so only the shortest lags are scanned that way.

Scale P covers periods from P to 2P - 1. It hashes every n-gram of 2P words and keeps the minimum hash in each sliding
window. A run is long enough to contain two such windows one period apart. These are identical, so they select equal
minimizers one period apart, and no n-gram in between equals them, since each spans a whole period. Every run is
therefore seeded by two successive equal minimizers. Seeds are then extended by comparing the words directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    slices,
    split_words,
)
from barloom.llm.corpus import get_column_type

# Periods below this power of two are found by direct scans.
FIRST_SCALE = 8

_TEXT_BYTES = 1 << 20
_POSITION_MASK = np.uint64((1 << 32) - 1)
_RUN_FIELDS = ("start", "length", "period")


@dataclass(frozen=True)
class RunThresholds:
    """A periodic span is a run if it has at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError(
                "minimizers need at least three repeats to be sure of a run"
            )

    def accepts(self, length: np.ndarray | int, period: np.ndarray | int) -> np.ndarray:
        """Return whether spans with these lengths and periods qualify as runs."""
        return length >= np.maximum(self.min_words, self.min_repeats * period)

    def window(self, scale: int) -> int:
        """Return the largest window, in n-grams, that fits twice, one period apart, in every run at this scale."""
        return (self.min_repeats - 3) * scale + 1


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Find every periodic run in each document (doc_id, text) and collapse it to one period.

    A run is a maximal periodic span of words whose length and smallest period meet ``thresholds``. Words are split
    on ASCII whitespace and compared exactly. Runs may overlap or be nested.

    Returns one row per input row: doc_id, n_words, ``runs`` (start, length and period in words, sorted by start and
    then period) and ``collapsed``: the words left after removing all but the first period of each run, joined by
    single spaces. No shuffle is required.

    A null or empty text has no runs and collapses to "". Long texts are searched in full, in O(n log n) time for n
    words. Rows with null or duplicate ids are processed independently, other columns are ignored, and empty input
    yields empty output.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            words = split_words(batch["text"].cast(pa.string()))
            doc_idx, start, length, period = _runs(words, thresholds)
            run_structs = pa.StructArray.from_arrays(
                [start, length, period], _RUN_FIELDS
            )
            run_offsets = lengths_to_offsets(words.per_text)[doc_idx] + start
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.per_text,
                    "runs": pa.ListArray.from_arrays(
                        lengths_to_offsets(np.bincount(doc_idx, minlength=len(batch))),
                        run_structs,
                    ),
                    "collapsed": _join_words_excluding_ranges(
                        words, run_offsets + period, run_offsets + length
                    ),
                }
            )

    texts = docs.selectExpr("doc_id", "string(text) AS text")
    run_fields_ddl = ", ".join(f"{name}: long" for name in _RUN_FIELDS)
    schema = f"doc_id {get_column_type(texts, 'doc_id')}, n_words long, runs array<struct<{run_fields_ddl}>>, collapsed string"
    return texts.mapInArrow(search_batches, schema)


def _runs(words: EncodedWords, thresholds: RunThresholds) -> tuple[np.ndarray, ...]:
    """Return (document index, start, length, period) for all runs, sorted by document, start and period."""
    # Terminate each text with a unique sentinel so that runs cannot cross document boundaries.
    sentinels = -1 - np.arange(len(words.per_text))
    stream = np.insert(words.codes, np.cumsum(words.per_text), sentinels)
    runs = [
        *_scan_short_lags(stream, thresholds),
        *_extend_minimizer_pairs(stream, words.per_text + 1, thresholds),
    ]
    start, stop, period = np.unique(np.array(runs, np.int64).reshape(-1, 3), axis=0).T
    # The same span is also detected at multiples of its period; keep only the smallest period.
    min_period_idx = find_run_starts(start, stop)
    min_period_idx = min_period_idx[
        np.lexsort([period[min_period_idx], start[min_period_idx]])
    ]
    start = start[min_period_idx]
    stop = stop[min_period_idx]
    period = period[min_period_idx]
    doc_starts = lengths_to_offsets(words.per_text + 1)
    doc_idx = np.searchsorted(doc_starts, start, side="right") - 1
    return doc_idx, start - doc_starts[doc_idx], stop - start, period


def _scan_short_lags(
    stream: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    for period in range(1, FIRST_SCALE):
        is_match = stream[period:] == stream[:-period]
        start, match_stop = (
            np.flatnonzero(np.diff(is_match, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        for i in np.flatnonzero(
            thresholds.accepts(match_stop + period - start, period)
        ):
            yield start[i], match_stop[i] + period, period


def _extend_minimizer_pairs(
    stream: np.ndarray, lengths: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Find runs at doubling scales. A run's minimizers repeat at lower scales too, so prune texts with no repeat."""
    positions = np.arange(len(stream))
    doc_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    ngram_hashes = mix64(stream.astype(np.uint32) + (doc_idx.astype(np.uint64) << 32))
    scale = 1
    while len(positions) > thresholds.min_repeats * scale:
        ngram_hashes = mix64(3 * ngram_hashes + np.roll(ngram_hashes, -scale) + 1)
        if scale >= FIRST_SCALE:
            first, second = _find_next_occurrences(
                ngram_hashes, _find_minimizers(ngram_hashes, thresholds.window(scale))
            )
            is_seed = (scale <= second - first) & (second - first < 2 * scale)
            yield from _extend_seeds(
                stream, positions[first[is_seed]], (second - first)[is_seed], thresholds
            )
            has_repeat = np.bincount(doc_idx[first], minlength=len(lengths)) > 0
            is_active = (has_repeat & (lengths > 2 * scale * thresholds.min_repeats))[
                doc_idx
            ]
            positions = positions[is_active]
            doc_idx = doc_idx[is_active]
            ngram_hashes = ngram_hashes[is_active]
        scale *= 2


def _find_minimizers(ngram_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the leftmost on ties.

    A window covers a suffix of one block and a prefix of the next, so two running minima give every window's minimum.
    """
    sort_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    blocks = np.pad(sort_keys, (0, -len(ngram_hashes) % window), "edge").reshape(
        -1, window
    )
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    window_min = np.minimum(
        suffix_min[: len(ngram_hashes) - window + 1],
        prefix_min[window - 1 : len(ngram_hashes)],
    )
    return (window_min[find_run_starts(window_min)] & _POSITION_MASK).astype(np.int64)


def _find_next_occurrences(
    ngram_hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of ``positions`` with the next one that has the same n-gram hash, if any."""
    positions = positions[np.argsort(ngram_hashes[positions], kind="stable")]
    is_pair = ngram_hashes[positions[:-1]] == ngram_hashes[positions[1:]]
    return positions[:-1][is_pair], positions[1:][is_pair]


def _extend_seeds(
    stream: np.ndarray,
    positions: np.ndarray,
    periods: np.ndarray,
    thresholds: RunThresholds,
) -> Iterator[tuple[int, int, int]]:
    """Extend each seed in both directions, skipping later seeds of the same period that the extension covers."""
    seeds = np.sort(periods * len(stream) + positions)
    seed_idx = 0
    while seed_idx < len(seeds):
        period, position = divmod(int(seeds[seed_idx]), len(stream))
        forward_len = _common_prefix_length(
            stream[position:], stream[position + period :], period
        )
        backward_len = _common_prefix_length(
            stream[:position][::-1], stream[: position + period][::-1], period
        )
        if thresholds.accepts(backward_len + period + forward_len, period):
            yield position - backward_len, position + period + forward_len, period
        seed_idx = np.searchsorted(seeds, seeds[seed_idx] + forward_len, side="right")


def _common_prefix_length(left: np.ndarray, right: np.ndarray, length_hint: int) -> int:
    """Return the common prefix length of two arrays, in time proportional to that length plus ``length_hint``."""
    matched, length = 0, min(len(left), len(right))
    while matched < length:
        stop = min(2 * matched + 4 * length_hint, length)
        is_mismatch = left[matched:stop] != right[matched:stop]
        if is_mismatch.any():
            return matched + int(is_mismatch.argmax())
        matched = stop
    return length


def _join_words_excluding_ranges(
    words: EncodedWords, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Join each text's words with spaces, excluding those in the given ranges."""
    size = len(words.codes) + 1
    is_kept = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )[:-1]
        == 0
    )
    offsets = lengths_to_offsets(is_kept)[lengths_to_offsets(words.per_text)]
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.distinct.take(words.codes[is_kept])),
        " ",
    )
