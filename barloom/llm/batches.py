"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_IS_WHITE_SPACE = bytes(bytes([value]).isspace() for value in range(256))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 48


class EncodedWords(NamedTuple):
    """The words of some texts, laid end to end as positions in a list of the distinct ones."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = lists.flatten().dictionary_encode()
    per_text = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), per_text)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = objects(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word that ``split_words`` finds, and how many each text has.

    Words are never cut out. Their bytes are read in place, eight at a time, which is several times faster.
    """
    encoded = objects(texts.fill_null("").cast(pa.large_binary()))
    data = b" ".join([b"", *encoded, b" " * 8])
    is_blank = np.frombuffer(data.translate(_IS_WHITE_SPACE), bool)
    starts, ends = (np.flatnonzero(is_blank[1:] != is_blank[:-1]) + 1).reshape(-1, 2).T
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes, unread = (ends - starts).view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ), np.arange(len(starts))
    for done in range(0, _SHORT_WORD_BYTES, 8):
        chosen = unread if done else slice(None)
        left = ends[chosen] - (places := starts[chosen] + done)
        hashes[chosen] = mix64(
            hashes[chosen] ^ eights[places] & _BYTE_PREFIX_MASKS.take(left, mode="clip")
        )
        unread = unread[left > 8]
    hashes[unread] = [
        xxhash.xxh3_64_intdigest(data[starts[word] : ends[word]]) for word in unread
    ]
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in encoded]))
    )


def align_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """The batch's columns that a schema names, and nulls for its others."""
    own = dict(zip(batch.schema.names, batch.columns))
    return pa.record_batch(
        [own.get(field.name, pa.nulls(len(batch), field.type)) for field in schema],
        schema,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every bit affects every other (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def objects(column: pa.Array) -> list:
    """A string or binary column as Python values; several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive runs, the number of its run and its place there."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - lengths_to_offsets(lengths)[owner]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and every row that differs from the one before in some column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of numbers as one binary value each."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_binary(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``to_binary``: all the numbers, and how many each row holds."""
    values = np.frombuffer(b"".join(objects(column)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a part holds at most ``size`` bytes of a column, plus one row.

    A Python worker outlives its task, so at the end the memory that it has kept for reuse is given back.
    """
    for batch in batches:
        before = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise([*find_run_starts(before // size), len(batch)]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system: Arrow's, and where the C library can do so, that of NumPy and Python."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with equal integer keys, however the rows were batched before."""
    pending, pending_key = [], None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in keys]
        for start, stop in pairwise([*find_run_starts(*columns), len(batch)]):
            key = [column[start] for column in columns]
            if pending and key != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)
