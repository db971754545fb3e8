"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from barloom.llm.batches import (
    lengths_to_offsets,
    objects,
    slices,
    split_words,
    to_binary,
)
from barloom.llm.corpus import get_column_type

# Bytes of text encoded per batch. In larger batches, a smaller fraction of the words needs a lookup.
TEXT_BYTES = 8 << 20

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 1000
_PROBE_TEXT = " Ab cd,\tEF?! g's\n\n12 (é) . "


class _Encoder:
    """Encodes texts within one task.

    A tokenizer that marks word ends, ignores case and splits off punctuation gives a word the same ids regardless
    of context or casing. With such a tokenizer, words are encoded once and cached, which is several times faster than
    encoding full texts. A probe text is used to detect whether the tokenizer qualifies.
    """

    def __init__(self, definition: str, dtype: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = np.dtype(dtype)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab() if word_suffix else {}
        self._ends_word = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if token.endswith(word_suffix)
            ]
        ] = True
        # Words of only lowercase ASCII letters can skip normalization and the tokenizer's own pre-tokenizer.
        self._bare = self._tokenizer
        if not any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            self._bare = Tokenizer(self._tokenizer.model)
            self._bare.pre_tokenizer = WhitespaceSplit()
        self._by_word = bool(word_suffix) and np.array_equal(
            self._whole(probe)[0], self._word_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        return self._word_by_word(texts) if self._by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in objects(texts)
        )
        ids = [np.array(encoding.ids, self._dtype) for encoding in encodings]
        return np.concatenate(ids), np.array(list(map(len, ids)))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts.cast(pa.string()))
        part_ids = self._look_up(_split_trailing_punctuation(words.distinct))
        word_ids = pc.binary_join_element_wise(part_ids[::2], part_ids[1::2], b"")
        _, offsets, data = word_ids.take(words.codes).buffers()
        text_offsets = (
            np.frombuffer(offsets, np.int32, len(words.codes) + 1)[
                lengths_to_offsets(words.per_text)
            ]
            // self._dtype.itemsize
        )
        return np.frombuffer(data or b"", self._dtype, text_offsets[-1]), np.diff(
            text_offsets
        ).astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Dictionary-encoding cached words first keeps their indices and puts misses last."""
        n_cached = (
            len(self._known)
            if len(self._known) <= _CACHED_WORDS
            else _CACHED_WORDS // 2
        )
        dict_encoded = pa.concat_arrays(
            [self._known[:n_cached], words]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        is_ascii_lower = pc.and_(
            pc.ascii_is_alpha(new_words), pc.ascii_is_lower(new_words)
        )
        categories = np.asarray(pc.utf8_is_alpha(new_words), np.int8) + np.asarray(
            is_ascii_lower, np.int8
        )
        ids = [self._known_ids[:n_cached]]
        order = np.argsort(categories, kind="stable")
        for category, bulk_tokenizer in enumerate((None, self._tokenizer, self._bare)):
            chunks = batched(
                objects(new_words.filter(categories == category)), _WORDS_PER_CALL
            )
            ids += (self._encode_words(chunk, bulk_tokenizer) for chunk in chunks)
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(ids).take(
            np.r_[:n_cached, n_cached + np.argsort(order)]
        )
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(
        self, words: tuple[str, ...], bulk_tokenizer: Tokenizer | None
    ) -> pa.Array:
        """Encode each word. Alphabetic words are faster to encode as one text and then split at end-of-word tokens."""
        if bulk_tokenizer is not None:
            (encoding,) = bulk_tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, self._dtype)
            lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            if len(lengths) == len(words):
                return to_binary(ids, lengths)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return to_binary(np.array(encoding.ids, self._dtype), lengths)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into its ASCII-lowercased letters and trailing punctuation, falling back to the word and "".

    A final letter at or above U+0130 may normalize to a letter plus a mark, which would merge with the punctuation.
    """
    stems = pc.ascii_rtrim(words, punctuation)
    is_splittable = pc.and_(
        pc.utf8_is_alpha(stems), pc.less(pc.utf8_slice_codeunits(stems, -1), "\u0130")
    )
    words = pc.if_else(is_splittable, pc.ascii_lower(words), words)
    offsets = np.repeat(lengths_to_offsets(pc.binary_length(words).to_numpy()), 2)[:-1]
    offsets[1::2] += pc.binary_length(
        pc.if_else(is_splittable, stems, words)
    ).to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets.astype(np.int32)), words.buffers()[2]
    )


def load_ranked_words(tokenizer_file: str, min_letters: int = 4) -> list[str]:
    """Return the whole words of a tokenizer with an end-of-word suffix, ordered by token id (roughly by frequency)."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocab = tokenizer.get_vocab()
    word_suffix = tokenizer.model.end_of_word_suffix
    words = (
        token.removesuffix(word_suffix)
        for token in sorted(vocab, key=vocab.get)
        if token.endswith(word_suffix)
    )
    return [
        word
        for word in words
        if len(word) >= min_letters and word.isascii() and word.isalpha()
    ]


class Vocabulary:
    """A tokenizer definition, read from a file on the driver and shipped to the executors in the task closure."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = "<u2" if max_id < 1 << 16 else "<u4"

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: doc_id, source, doc_tokens, and ``ids`` packed as ``dtype``.

        The ids encode the full text, with no special tokens added, followed by the end id. A null text is treated
        as empty.
        """

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = None
            for batch in slices(batches, "text", TEXT_BYTES):
                encoder = encoder or _Encoder(self._definition, self.dtype)
                ids, lengths = encoder.encode(batch["text"])
                packed_ids = to_binary(
                    np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "source": batch["source"],
                        "doc_tokens": lengths + 1,
                        "ids": packed_ids,
                    }
                )

        rows = docs.selectExpr(
            "doc_id", "string(source) AS source", "string(text) AS text"
        )
        return rows.mapInArrow(
            encode_partition,
            f"doc_id {get_column_type(rows, 'doc_id')}, source string, doc_tokens long, ids binary",
        )
