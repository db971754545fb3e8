"""Small synthetic corpora of generated words. They contain no real text."""

from __future__ import annotations

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# The operators' internal column names, plus a name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row repeat size position queue ids words known step node label digest score hits spans removed".split(),
    *"remaining times kept component_id offset start length copy original payload origin".split(),
    "a.b c",
)


def words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Sample three-syllable words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    word_ids = (rng.randrange(vocabulary) * 67 for _ in range(n_words))
    return [
        syllables[n % 70] + syllables[n // 70 % 70] + syllables[n // 4900 % 70]
        for n in word_ids
    ]


def make_prose(seed: int, n_words: int, words_per_line: int = 10) -> str:
    """Generate a text of ``n_words`` random words, split into lines."""
    tokens = words(seed, n_words)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty to very long texts, and a duplicate row, id and text."""
    return [
        (9001, None, "a"),
        (9002, "", "b"),
        (9003, " \t\r\n\x0b\x0c", None),
        (9004, "one", "a"),
        (9005, make_prose(9005, 30_000), "b"),
        (9006, make_prose(9006, 60), None),
        (9006, make_prose(9006, 60), None),
        (9007, make_prose(9007, 40), "a"),
        (9007, make_prose(9008, 40), "b"),
        (9009, make_prose(9007, 40), "é"),
        (-5, "Ünï code 😀 İ x\x1fy " + make_prose(5, 30), ""),
        (None, make_prose(1, 50), "a"),
        (None, make_prose(2, 50), "a"),
        (None, None, None),
    ]


def table(spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA, partitions: int = 3):
    """Create a DataFrame from rows, adding a column for each conflicting name. Missing values are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def split(text: str | None) -> list[bytes]:
    """Split text into words, encoding it first so that only ASCII whitespace is a delimiter."""
    return (text or "").encode().split()
