"""Language-independent text statistics, used as features for quality models."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.batches import (
    lengths_to_offsets,
    from_binary,
    find_run_starts,
    mix64,
    slices,
    split_words,
)

# ASCII character classes, each reported as a share of all characters in the text.
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+=@^_`~",
    "markup_share": "/<>[\\]{|}",
}
STATISTICS = (
    "n_chars",
    *_CHARACTER_CLASSES,
    "non_ascii_share",
    "n_words",
    "mean_word_chars",
    "longest_word_chars",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_gram_share",
    "n_lines",
    "mean_line_chars",
    "repeated_line_share",
    "finished_line_share",
)

_TEXT_BYTES = 1 << 20
_SHORT_WORD_CHARS = 3
_NGRAM_SIZE = 4
_SENTENCE_END = r"""[.!?]["')\]]*$"""


def compute_text_statistics(
    docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per input row, with ``passthrough_cols`` and the ``STATISTICS`` of its full ``text``.

    A null text is treated as empty, and a share or mean over no values is 0. Blank lines are not counted.
    """

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            texts = batch["text"].cast(pa.string())
            stats = (
                _compute_character_stats(texts)
                | _compute_word_stats(texts)
                | _compute_line_stats(texts)
            )
            passthrough = {name: batch[name] for name in passthrough_cols}
            yield pa.record_batch(
                passthrough | {name: stats[name].astype(float) for name in STATISTICS}
            )

    rows = docs.selectExpr(*passthrough_cols, "ifnull(string(text), '') AS text")
    return rows.mapInArrow(
        compute_partition_stats,
        rows.selectExpr(
            *passthrough_cols, *(f"double(NULL) AS {name}" for name in STATISTICS)
        ).schema,
    )


def _reduce_per_text(
    ufunc: np.ufunc, values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Reduce each text's consecutive values with ``ufunc``, returning 0 for a text with no values."""
    result = np.zeros(len(counts), np.int64)
    result[counts > 0] = ufunc.reduceat(
        values, lengths_to_offsets(counts)[:-1][counts > 0], dtype=np.int64
    )
    return result


def _mean_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _reduce_per_text(np.add, values, counts) / np.maximum(counts, 1)


def _count_occurrences(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequency of each distinct 40-bit code within each text, and the distinct count per text."""
    keys = np.sort(np.repeat(np.arange(len(counts)) << 40, counts) | codes)
    starts = find_run_starts(keys)
    return np.diff(starts, append=len(keys)), np.bincount(
        keys[starts] >> 40, minlength=len(counts)
    )


def _duplicate_fraction(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts - _count_occurrences(codes, counts)[1]) / np.maximum(counts, 1)


def _compute_character_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    class_bytes = {
        name: list(characters.encode())
        for name, characters in _CHARACTER_CLASSES.items()
    }
    class_bytes["non_ascii_share"] = list(range(0xC0, 0x100))
    data, sizes = from_binary(texts.cast(pa.binary()), "u1")
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, lengths_to_offsets(sizes)[1:-1])
        ]
    )
    n_chars = pc.utf8_length(texts).to_numpy()
    shares = {
        name: histograms[:, values].sum(axis=1) / np.maximum(n_chars, 1)
        for name, values in class_bytes.items()
    }
    return shares | {"n_chars": n_chars}


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    distinct_words, codes, counts = split_words(texts)
    word_lengths = pc.utf8_length(distinct_words).to_numpy()[codes]
    trimmed_lengths = pc.binary_length(
        pc.ascii_trim(distinct_words, string.punctuation + string.digits)
    ).to_numpy()[codes]
    occurrences, n_distinct = _count_occurrences(codes, counts)
    ngrams = np.zeros(len(codes), np.uint64)
    for offset in range(_NGRAM_SIZE):
        ngrams = mix64(ngrams + np.roll(codes, -offset).astype(np.uint64) + 1)
    in_bounds = np.arange(len(codes)) + _NGRAM_SIZE <= np.repeat(
        lengths_to_offsets(counts)[1:], counts
    )
    return {
        "n_words": counts,
        "mean_word_chars": _mean_per_text(word_lengths, counts),
        "longest_word_chars": _reduce_per_text(np.maximum, word_lengths, counts),
        "short_word_share": _mean_per_text(
            (word_lengths <= _SHORT_WORD_CHARS) & (trimmed_lengths > 0), counts
        ),
        "letterless_word_share": _mean_per_text(trimmed_lengths == 0, counts),
        "distinct_word_share": n_distinct / np.maximum(counts, 1),
        "top_word_share": _reduce_per_text(np.maximum, occurrences, n_distinct)
        / np.maximum(counts, 1),
        "repeated_gram_share": _duplicate_fraction(
            (ngrams[in_bounds] >> 24).view(np.int64),
            _reduce_per_text(np.add, in_bounds, counts),
        ),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    has_words = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(has_words)
    counts = _reduce_per_text(
        np.add, has_words, pc.list_value_length(line_lists).to_numpy()
    )
    ends_sentence = pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    return {
        "n_lines": counts,
        "mean_line_chars": _mean_per_text(pc.utf8_length(lines).to_numpy(), counts),
        "repeated_line_share": _duplicate_fraction(
            lines.dictionary_encode().indices.to_numpy(), counts
        ),
        "finished_line_share": _mean_per_text(ends_sentence, counts),
    }
