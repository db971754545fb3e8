"""Tests for the conversation trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import random

import pyarrow as pa
import pytest

from barloom.llm import prefix_trie, queries
from barloom.llm.digests import ordered_sha256
from tests.llm import by_definition
from tests.llm.made_up_corpus import to_sorted_tuples, table

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CONVERSATION_ID_SCHEMA = pa.schema({"conv_id": pa.int64()})


def make_conversations(count: int) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations: about a third duplicate one template, most others share its first turn, some are empty."""
    rng = random.Random(count)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "héllo 😀"),
        ("use", "rhi"),
        ("", ""),
    ]
    template = [turns[0], turns[1], turns[2], turns[1]]
    prefix_factories = (
        lambda: template,
        lambda: template[: rng.randrange(5)],
        lambda: template[:1] + rng.choices(turns, k=3),
    )
    ids = rng.sample(range(-50, 100_000), count)
    return {
        n: prefix_factories[n % 3]() + rng.choices(turns, k=rng.randrange(3) * (n % 3))
        for n in ids
    }


def to_dataframes(spark, conversations):
    rows = [
        (conv_id, 10 * position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    return table(spark, rows, TURN_SCHEMA), table(
        spark, zip(conversations), CONVERSATION_ID_SCHEMA
    )


@pytest.mark.parametrize(
    ("shards", "skeleton_nodes"),
    [(5, 1_000_000), (40, 1_000_000), (40, 80)],
    ids=["few", "many", "cut splitters"],
)
def test_nodes_match_reference_regardless_of_sharding(
    spark, many_partitions, monkeypatch, shards, skeleton_nodes
):
    monkeypatch.setattr(prefix_trie, "compute_partitions", lambda spark, rows: shards)
    monkeypatch.setattr(prefix_trie, "MAX_SKELETON_NODES", skeleton_nodes)
    monkeypatch.setattr(prefix_trie, "IDS_PER_BLOCK", 7)
    conversations = make_conversations(600)
    assert to_sorted_tuples(
        queries.shared_prefixes(*to_dataframes(spark, conversations))
    ) == to_sorted_tuples(by_definition.expected_trie_rows(conversations))


def test_duplicate_conversations_are_balanced_across_shards(spark, many_partitions):
    turns_df, _ = to_dataframes(spark, {n: [("user", "the same")] for n in range(2000)})
    boundaries = [
        0,
        *(
            conv_id
            for _, conv_id in prefix_trie._choose_splitters(
                prefix_trie._build_paths(turns_df, None)
            )
        ),
        2000,
    ]
    assert len(boundaries) == 6
    assert max(high - low for low, high in zip(boundaries, boundaries[1:])) < 700


def test_edge_case_rows(spark):
    long_text = "word " * 200_000
    many_turns = [("user", str(n)) for n in range(1200)]
    rows = [
        *[
            (1, None, None, None),
            (1, -3, "user", long_text),
            (2, 7, "user", long_text),
            (2, 0, "", ""),
        ],
        *[(3, 0, "user", "twice")] * 2,
        *[
            (4, 0, "user", "a"),
            (4, 0, "user", "b"),
            (5, 0, "user", "b"),
            (5, 0, "user", "a"),
        ],
        *((6, position, *turn) for position, turn in enumerate(many_turns)),
        (None, 0, "user", "nobody's"),
    ]
    conversations = dict.fromkeys(
        [1, 2], [("", ""), ("user", long_text)]
    ) | dict.fromkeys([4, 5], [("user", "a"), ("user", "b")])
    expected = by_definition.expected_trie_rows(
        conversations | {3: [("user", "twice")] * 2, 6: many_turns}
    )
    assert to_sorted_tuples(
        queries.shared_prefixes(table(spark, rows, TURN_SCHEMA))
    ) == to_sorted_tuples(expected)


def test_conversations_round_trip_through_trie(spark, many_partitions):
    conversations = make_conversations(80)
    turns_df, ids_df = to_dataframes(spark, conversations)
    trie = prefix_trie.build_trie(turns_df, ids_df)
    nodes = {
        (row.conv_id, row.depth): row for row in trie.with_turns(turns_df).collect()
    }

    def reconstruct_turns(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    assert {
        n: reconstruct_turns(row.conv_id, row.depth)
        for row in trie.endings.collect()
        for n in row.conv_ids
    } == conversations
    stored_bytes = sum(node.turn_bytes for node in nodes.values())
    assert stored_bytes + nodes[min(conversations), 0].saved_bytes == sum(
        len(text.encode()) for c in conversations.values() for _, text in c
    )


def test_empty_input(spark):
    assert queries.shared_prefixes(table(spark, [], TURN_SCHEMA)).count() == 0


def test_ordered_sha256_streams_across_batches(spark):
    df = spark.range(1000).selectExpr("if(id < 990, 1, NULL) AS key", "id")
    ordered_groups = [(1, range(989, -1, -1)), (None, range(999, 989, -1))]
    expected = [
        (key, by_definition.sha256(",".join(map(str, ids))))
        for key, ids in ordered_groups
    ]
    assert (
        to_sorted_tuples(ordered_sha256(df, ["key"], "-id", "string(id)")) == expected
    )
