"""Tests for source mixing: targets match iterative budget redistribution and sources are evenly interleaved."""

from collections import Counter, defaultdict

import pytest

from barloom.llm.mixing import mix_sources
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    to_sorted_tuples,
    make_prose,
    split,
    table,
)

ROWS = [
    (
        n,
        make_prose(n, 5 + n * 7 % 200),
        ["B", "a", "a", "a", "z", "😀", "￿", None][n % 8],
    )
    for n in range(160)
]


def reference_mixing_targets(sizes, weights, budget):
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        allocations = {
            source: remaining * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, remaining = targets | capped, remaining - sum(capped.values())


def test_sources_meet_redistributed_targets(spark, many_partitions):
    rows = [*ROWS, *make_edge_case_rows(), (7000, None, "wordless")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mixing_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
    )
    usage = (
        mix_sources(table(spark, rows), (5, 2, 1), 1.5, block_words=64)
        .usage()
        .collect()
    )
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.source) for row in usage
    ) == to_sorted_tuples(
        (doc_id, len(split(text)), source) for doc_id, text, source in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=0.5
        )


def test_every_schedule_prefix_preserves_source_proportions(spark):
    weights = {"a": 5, "z": 2, None: 1}
    blocks = defaultdict(list)
    for piece in mix_sources(
        table(spark, ROWS), weights, 0.7, block_words=16
    ).pieces.collect():
        blocks[piece.slot, piece.origin.source].append((piece.offset, piece.length))
    assert len({slot for slot, _ in blocks}) == len(blocks) > 500
    assert sum(
        sum(length for _, length in pieces) != 16 for pieces in blocks.values()
    ) <= len(weights)
    block_counts = Counter()
    for prefix_length, (_, source) in enumerate(sorted(blocks), 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - prefix_length * weight / 8) < 4
            for name, weight in weights.items()
        )


def test_slots_follow_van_der_corput_sequence_and_determine_document_order(
    spark, many_partitions
):
    mixture = mix_sources(
        table(spark, ROWS), {"a": 5, "z": 2, "B": 1}, 0.7, block_words=16
    )
    quotas = sorted(
        mixture.targets.filter("quota > 0").select("origin.source", "quota").collect()
    )
    block_sources = [source for source, quota in quotas for _ in range(-(-quota // 16))]
    bits = (len(block_sources) - 1).bit_length()
    points = (int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(1 << bits))
    pieces = sorted(mixture.pieces.collect(), key=lambda piece: piece[:2])
    assert {piece.slot: piece.origin.source for piece in pieces} == {
        slot: block_sources[point]
        for slot, point in enumerate(points)
        if point < len(block_sources)
    }
    sampled_words = Counter()
    start_slots = defaultdict(list)
    for piece in pieces:
        assert piece.start == sampled_words[piece.key.doc_id, piece.epoch]
        sampled_words[piece.key.doc_id, piece.epoch] += piece.length
        start_slots[piece.key.doc_id] += [piece.slot] * (piece.start == 0)
    assert all(
        row.slots == start_slots[row.doc_id] for row in mixture.usage().collect()
    )
    expected_ids = [
        doc_id
        for (doc_id, _), n_words in sampled_words.items()
        if 2 * n_words >= len(split(ROWS[doc_id][1]))
    ]
    assert [row.doc_id for row in mixture.documents().collect()] == expected_ids


def test_mixing_is_deterministic_and_varies_by_seed(spark):
    baseline, same_seed, different_seed = (
        to_sorted_tuples(
            mix_sources(
                table(spark, rows, partitions=partitions), (1,), 0.5, seed=seed
            ).usage()
        )
        for rows, partitions, seed in ((ROWS, 3, 0), (ROWS[::-1], 1, 0), (ROWS, 3, 1))
    )
    assert baseline == same_seed != different_seed


def test_excess_budget_samples_nonempty_rows_twice_and_preserves_columns(spark):
    docs = table(spark, ROWS[:20] + make_edge_case_rows())
    expected = [row for row in docs.collect() if split(row.text)]
    assert to_sorted_tuples(
        mix_sources(docs, (5, 2, 1), budget=9).documents()
    ) == to_sorted_tuples(2 * expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, "", None)]], ids=["no rows", "no words"]
)
def test_empty_input_produces_no_documents(spark, rows):
    mixture = mix_sources(table(spark, rows), (5, 2, 1), 1.5)
    assert to_sorted_tuples(mixture.usage()) == [
        (doc_id, 0, 0, 0.0, 0, source, []) for doc_id, _, source in rows
    ]
    assert mixture.documents().count() == 0
