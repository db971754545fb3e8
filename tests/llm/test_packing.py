"""Tests for sequence packing against direct tokenizer output and a token-by-token deficit round-robin."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import packing, queries, tokens
from barloom.llm.corpus import read_table
from barloom.llm.packing import CREDITS_PER_TOKEN, RoundRobin
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    to_sorted_tuples,
    make_prose,
    table,
)

WORD_BPE, BYTE_BPE = (
    f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    for name in ("word_bpe_49k", "byte_bpe_50k")
)
ROWS = [(n, make_prose(n, 20 + n % 90), "abbccc"[n % 6]) for n in range(150)]
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " ",
    "\n",
    "'S",
    "Word",
    "ΣΑΣ",
    "İ",
    "́",
    ".",
    ",!",
    " ",
    "中",
    "7",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.Vocabulary(WORD_BPE, end_id=1)


@pytest.fixture(scope="module")
def encoders():
    return tokens._Encoder(Path(WORD_BPE).read_text(), "<u2"), Tokenizer.from_file(
        WORD_BPE
    )


def reference_round_robin(sizes, quanta):
    """Run textbook deficit round-robin and return (queue, position) for each emitted token."""
    emitted = [0] * len(sizes)
    deficits = [0] * len(sizes)
    stream = []
    while len(stream) < sum(sizes):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while (
                deficits[queue] >= CREDITS_PER_TOKEN and emitted[queue] < sizes[queue]
            ):
                stream.append((queue, emitted[queue]))
                emitted[queue] += 1
                deficits[queue] -= CREDITS_PER_TOKEN
    return stream


@given(
    st.lists(st.tuples(st.integers(1, 60), st.floats(0.01, 1)), min_size=1, max_size=5)
)
def test_closed_form_schedule_matches_deficit_round_robin(queues):
    sizes, shares = map(list, zip(*queues))
    schedule = RoundRobin.sharing(8, sizes, shares)
    turns = zip(
        *schedule.turns(
            np.arange(len(sizes)), np.zeros(len(sizes), int), np.array(sizes)
        )
    )
    actual = sorted(
        (position + i, queue, start + i)
        for queue, start, length, position in turns
        for i in range(length)
    )
    assert actual == [
        (position, *token)
        for position, token in enumerate(reference_round_robin(sizes, schedule.quanta))
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids, lengths = encoder.encode(pa.array(texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoding_matches_tokenizer_for_letters_before_punctuation(encoders):
    encoder, tokenizer = encoders
    texts = [
        f"{letter}. a{letter}?!"
        for letter in map(chr, range(0x10000))
        if letter.isalpha()
    ]
    expected = [
        token_id
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        for token_id in encoding.ids
    ]
    assert encoder.encode(pa.array(texts))[0].tolist() == expected


def test_word_cache_overflow_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 100)
    encoder, tokenizer = encoders
    for text in (make_prose(seed, 3000) for seed in range(3)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("tokenizer_file", [WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def test_packs_every_token_once_without_gaps(spark, many_partitions, tokenizer_file):
    rows = ROWS + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack(
        table(spark, rows), tokens.Vocabulary(tokenizer_file, 1), 100
    ).collect()
    ids_by_doc, n_packed = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = ids_by_doc[
            piece.doc_id, piece.doc_tokens, piece.source, piece.doc_position
        ]
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(n_packed, 100),
            len(ids),
        )
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        n_packed += piece.length
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in rows
    ]
    assert to_sorted_tuples(
        (key[0], key[1], ids) for key, ids in ids_by_doc.items()
    ) == to_sorted_tuples((doc_id, len(ids), ids) for doc_id, ids in expected)


def test_sequences_match_target_proportions_until_a_source_is_exhausted(
    spark, vocabulary
):
    rows = [
        (doc_id, text, None if source == "c" else source)
        for doc_id, text, source in ROWS
    ]
    token_counts = defaultdict(Counter)
    for piece in packing.pack(
        table(spark, rows), vocabulary, 100, {"a": 4, "b": 2, None: 1, "absent": 9}
    ).collect():
        token_counts[piece.sequence_id][piece.source] += piece.length
    last_sequence = {
        source: max(n for n in token_counts if token_counts[n][source])
        for source in ("a", "b")
    }
    assert 10 < last_sequence["a"] < last_sequence["b"] - 10
    for n in range(last_sequence["a"]):
        assert token_counts[n] == pytest.approx(
            {"a": 400 / 7, "b": 200 / 7, None: 100 / 7}, abs=2
        )
    for n in range(last_sequence["a"] + 1, last_sequence["b"]):
        assert token_counts[n]["b"] == pytest.approx(200 / 3, abs=10)


def test_schedules_all_200_sources_in_every_round(spark, vocabulary):
    rows = [(n, make_prose(n, 30 + n % 50), f"source {n % 200}") for n in range(400)]
    pieces = packing.pack(table(spark, rows), vocabulary).drop("ids").toPandas()
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    assert token_counts.shape[0] > 20 and token_counts.shape[1] == 200
    sizes = token_counts.sum().tolist()
    shares = token_counts.sum() / pieces.length.sum()
    expected_queues = np.array(
        reference_round_robin(sizes, RoundRobin.sharing(2048, sizes, shares).quanta)
    )[:, 0]
    assert (
        token_counts.to_numpy()
        == pd.crosstab(
            np.arange(len(expected_queues)) // 2048, expected_queues
        ).to_numpy()
    ).all()
    # A round-robin turn that crosses a sequence boundary ends in the next sequence, so a source lags by at most one turn.
    assert (abs((token_counts - 2048 * shares)[:-1].cumsum()) <= 2048 * shares + 1).all(
        axis=None
    )


def test_query_checksums_match_tokenizer_output(spark, sample_data, encoders):
    texts = dict(
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: [*encoders[1].encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_data).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )


def test_pieces_are_independent_of_partitioning_and_assemble_into_padded_sequences(
    spark, vocabulary
):
    pieces = packing.pack(table(spark, ROWS), vocabulary, 100)
    collected = pieces.collect()
    assert to_sorted_tuples(collected) == to_sorted_tuples(
        packing.pack(table(spark, ROWS[::-1], partitions=1), vocabulary, 100)
    )
    stream = b"".join(
        piece.ids
        for piece in sorted(
            collected, key=lambda piece: (piece.sequence_id, piece.offset)
        )
    )
    assembled = b"".join(
        row.ids
        for row in sorted(packing.assemble_sequences(pieces, 100, pad_id=7).collect())
    )
    assert assembled == stream + (7).to_bytes(4, "little") * (-len(stream) // 4 % 100)


def test_power_of_two_length_is_not_padded_and_empty_input_produces_no_pieces(
    spark, vocabulary
):
    (row,) = packing.assemble_sequences(
        packing.pack(table(spark, [(1, "a b c")]), vocabulary)
    ).collect()
    assert (row.n_tokens, len(row.ids), row.piece_offsets) == (4, 16, [0])
    assert packing.pack(table(spark, []), vocabulary).count() == 0
