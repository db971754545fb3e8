"""Read text files of any size as numbered lines.

Spark reads a file's splits in parallel, so no task knows how many lines precede its own. Each task numbers its lines
locally, and a metadata table with one row per split supplies the line number offset and the file's header. The text is
scanned once and materialized, because a second scan could produce different split boundaries.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from barloom.functions.windows import ALL_ROWS, CUMULATIVE_ROWS, window
from barloom.operators.frames import aggregate, with_columns
from barloom.session import compute_partitions
from barloom.storage import to_arrow_uri, materialize

SPLIT_BYTES = 16 << 20

_SPLIT_KEY = ["path", "split"]


def scan(
    reader: DataFrameReader | DataStreamReader, path: str, file_filter: str = "true"
) -> DataFrame:
    """Read each ``line`` with its file's ``path``, ``modified`` time and ``size``, and its ``split`` start offset.

    LF is the only line separator, and a byte-order mark is dropped. The ``path`` column is a URI. ``file_filter`` is a
    SQL predicate on that column; files that do not match are never opened.
    """
    metadata_fields = {
        "path": "file_path",
        "modified": "file_modification_time",
        "size": "file_size",
    }
    columns = (
        f"_metadata.{field} AS {name}"
        for name, field in (metadata_fields | {"split": "file_block_start"}).items()
    )
    return (
        reader.text(path, lineSep="\n")
        .selectExpr(*columns, "value AS line")
        .where(file_filter)
    )


def scan_listed_files(files_df: DataFrame) -> DataFrame:
    """Read lines like ``scan``, using PyArrow on the files listed by ``path`` and ``size`` in ``files_df``.

    This also reads files whose names Spark would treat as hidden or as glob patterns.
    """
    split_bytes = SPLIT_BYTES

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, buffered_bytes = [], 0
            for end, (path, size, start) in enumerate(
                zip(*batch.to_pydict().values()), 1
            ):
                chunks.append(
                    _read_lines_in_range(path, start, min(start + split_bytes, size))
                )
                buffered_bytes += len(chunks[-1] or "")
                if buffered_bytes >= split_bytes or end == len(batch):
                    yield batch[end - len(chunks) : end].append_column(
                        "text", pa.array(chunks, pa.binary())
                    )
                    chunks, buffered_bytes = [], 0

    splits_df = files_df.where("size > 0").selectExpr(
        "path", "size", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS split"
    )
    (num_tasks,) = files_df.selectExpr(
        f"zeroifnull(sum(size)) DIV {split_bytes}"
    ).first()
    repartitioned_df = splits_df.repartition(
        max(compute_partitions(files_df.sparkSession), num_tasks), *_SPLIT_KEY
    )
    text_df = repartitioned_df.mapInArrow(
        read_splits, "path string, size bigint, split bigint, text binary"
    )
    return text_df.selectExpr(
        "path", "size", "split", r"explode(split(string(text), '\n')) AS line"
    )


def _read_lines_in_range(path: str, start: int, stop: int) -> bytes | None:
    """Read the lines that start within a byte range, without the trailing LF. Return None if there are none."""
    fs, file_path = FileSystem.from_uri(to_arrow_uri(path))
    with BufferedReader(fs.open_input_file(file_path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        text = stream.read(max(stop - stream.tell(), 0))
        if text and not text.endswith(b"\n"):
            text += stream.readline()
    return (
        text.removeprefix(b"" if start else BOM_UTF8).removesuffix(b"\n")
        if text
        else None
    )


@dataclass(frozen=True)
class ScannedLines:
    """Materialized lines and their ``splits``, which carry the file metadata and the file's first line as ``header``.

    Prefer adding file-level columns to ``splits``. Filtering out a split also filters out its lines.
    """

    stored: DataFrame
    splits: DataFrame

    @classmethod
    def of(cls, scan_df: DataFrame) -> ScannedLines:
        """Materialize a ``scan`` and compute its split metadata. The rows must still be in read order."""
        lines_df = materialize(
            with_columns(
                scan_df,
                _place="monotonically_increasing_id()",
                _bytes="octet_length(line)",
            )
        )
        group_keys = [name for name in scan_df.columns if name != "line"]
        agg_exprs = {
            "_first": "min(_place)",
            "_last": "max(_place)",
            "_bytes": "sum(_bytes + 1)",
        }
        split_stats_df = materialize(aggregate(lines_df, group_keys, **agg_exprs))
        # Look up headers by row ID, because a string aggregate would sort every line in each file's first split.
        header_ids_df = split_stats_df.where("split = 0").select("_first")
        header_candidates_df = lines_df.where("split = 0").selectExpr(
            "_place AS _first", "line AS header"
        )
        splits_df = split_stats_df.join(
            header_candidates_df.join(header_ids_df, "_first", "left_semi"),
            "_first",
            "left",
        )
        file_window = window(["path"], ["split"])
        # Without a trailing LF, counting one LF per line exceeds the file size by one byte, minus any dropped BOM.
        is_unterminated = f"sum(_bytes) OVER ({file_window} {CUMULATIVE_ROWS}) - size IN (1, {1 - len(BOM_UTF8)})"
        header_expr = rf"regexp_replace(first(header) OVER ({file_window} {ALL_ROWS}), r'\r\z', '')"
        split_metadata_df = splits_df.selectExpr(
            *group_keys,
            f"{header_expr} AS header",
            f"sum(_last - _first + 1) OVER ({file_window} {CUMULATIVE_ROWS}) - _last AS _shift",
            f"if(split = max(split) OVER ({file_window} {ALL_ROWS}) AND {is_unterminated}, _last, -1) AS _unfinished",
        )
        return cls(
            lines_df.select(*_SPLIT_KEY, "_place", "line"),
            materialize(split_metadata_df),
        )

    def with_splits(self, splits_df: DataFrame) -> ScannedLines:
        """Return a copy that uses a filtered or enriched splits table."""
        return ScannedLines(self.stored, splits_df)

    def numbered(self) -> DataFrame:
        """Return each ``line``, stripped of its LF or CRLF, with a 1-based ``line_no`` and its split's columns."""
        ends_in_crlf = r"endswith(line, '\r') AND _place != _unfinished"
        lines_df = with_columns(
            self.stored.join(self.splits, _SPLIT_KEY),
            line_no="_place + _shift",
            line=f"if({ends_in_crlf}, string(substring(binary(line), 1, octet_length(line) - 1)), line)",
        )
        return lines_df.drop("_place", "_shift", "_unfinished")
