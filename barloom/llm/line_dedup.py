"""Deduplicate passages using a sliding window of consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, sort_array, struct

from barloom.llm.corpus import doc_key, with_doc_key, let
from barloom.storage import materialize


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each run of ``window`` lines from documents (doc_id, text).

    Occurrences are ordered by doc_id (nulls last) and then by line, so duplicates within a document are removed too.
    Lines are split on line feeds and compared after trimming whitespace. Blank lines do not count towards a window
    and are removed only when they fall inside a removed window.

    Returns one row per input row: doc_id, the remaining text, n_lines (before removal), n_removed_lines and
    ``removed``, the merged line ranges (first_line, last_line; zero-based, inclusive).

    Null text stays null and has zero lines. Text shorter than one window is unchanged, and processing time is linear
    in text length. Rows with the same id and text are treated as one document and get the same result; other rows
    sharing an id are ordered by text hash. Other columns are ignored, and empty input produces empty output.
    """
    return _cut(docs.select("doc_id", "text"), window).selectExpr(
        "row.doc_id",
        "remaining AS text",
        r"bigint(coalesce(array_size(split(row.text, '\n')), 0)) AS n_lines",
        "aggregate(removed, 0L, (n, span) -> n + span.last_line - span.first_line + 1) AS n_removed_lines",
        "removed",
    )


def remove_duplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate text as in ``dedup_lines``, keeping all columns and dropping documents that become blank."""
    deduplicated = _cut(docs, window).filter(
        r"size(removed) = 0 OR remaining RLIKE r'\S'"
    )
    return deduplicated.select(
        col("row").withField("text", col("remaining")).alias("row")
    ).select("row.*")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window: key, first_line, last_line, and a 128-bit hash of its lines (high, low)."""
    trimmed_line = r"btrim(line, ' \t\r\u000B\u000C')"
    numbered_lines = rf"transform(split(text, '\n'), (line, i) -> named_struct('number', i, 'content', {trimmed_line}))"
    window_struct = let(
        "passage",
        rf"array_join(slice(lines, i + 1, {window}).content, '\n')",
        f"""named_struct('first_line', line.number, 'last_line', lines[i + {window - 1}].number,
                         'high', xxhash64(passage), 'low', xxhash64(length(passage), passage))""",
    )
    windows = let(
        "lines",
        f"filter({numbered_lines}, line -> line.content != '')",
        f"transform(slice(lines, 1, greatest(size(lines) - {window - 1}, 0)), (line, i) -> {window_struct})",
    )
    return docs.select(doc_key("text"), "text").selectExpr("key", f"inline({windows})")


def _covered(docs: DataFrame, window: int) -> DataFrame:
    """Return the key and the merged line ranges to remove for each document that contains duplicates.

    Partial aggregation reduces a frequent window to one row per task before the shuffle. Its first occurrence is then
    joined back with a plain join of two materialized tables, so adaptive query execution can split skewed partitions.
    """
    windows = materialize(_hash_line_windows(docs, window))
    position = struct(isnull("key.doc_id").alias("lacks_id"), "key", "first_line")
    counts = windows.groupBy("high", "low").agg(
        F.min(position).alias("earliest"), count("*").alias("occurrences")
    )
    repeated_windows = materialize(counts.filter("occurrences > 1").drop("occurrences"))
    duplicates = windows.join(repeated_windows, ["high", "low"]).filter(
        position != col("earliest")
    )
    spans = duplicates.groupBy("key").agg(
        sort_array(collect_set(struct("first_line", "last_line"))).alias("spans")
    )
    start_spans = "filter(spans, (span, i) -> i = 0 OR span.first_line > get(spans, i - 1).last_line + 1)"
    end_spans = "filter(spans, (span, i) -> i = size(spans) - 1 OR get(spans, i + 1).first_line > span.last_line + 1)"
    merged_spans = f"zip_with({start_spans}, {end_spans}, (first, last) -> struct(first.first_line, last.last_line))"
    return spans.selectExpr("key", f"{merged_spans} AS removed")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``removed`` line ranges and ``remaining`` text."""
    if window < 1:
        raise ValueError("a window needs at least one line")
    retained_slices = """zip_with(
        concat(array(0), transform(removed, span -> span.last_line + 1)),
        concat(removed.first_line, array(size(lines))),
        (start, stop) -> slice(lines, start + 1, stop - start))"""
    remaining_text = let(
        "lines",
        r"split(row.text, '\n')",
        rf"array_join(flatten({retained_slices}), '\n')",
    )
    # The ranges grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the text.
    rows = with_doc_key(docs, "text").join(
        materialize(_covered(docs, window)).hint("shuffle_hash"), "key", "left"
    )
    return rows.selectExpr(
        "row",
        f"if(removed IS NULL, row.text, {remaining_text}) AS remaining",
        "coalesce(removed, array()) AS removed",
    )
