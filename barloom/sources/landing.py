"""Landing zone for incoming CSV files.

File contents do not include the symbol, so it is parsed from the file name. A plain name such as ``SPY.csv`` is
versioned by modification time. ``<file_id>@<percent-encoded symbol>.csv`` sets the version explicitly, with higher
IDs being newer. A symbol too long for one path segment continues in nested segments prefixed with @.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from barloom.operators.frames import with_columns
from barloom.session import compute_partitions
from barloom.sources.tables import RAW_FILES
from barloom.sources.text_lines import ScannedLines, scan
from barloom.storage import Location, to_arrow_uri, materialize

TEMP_FILE_SUFFIX = ".barloom-draft"
FILES_PER_SCAN = 50_000

_FILE_NAME_PATTERN = r"/(-?[0-9]+)@([^/]*(?:/@[^/]*)*)[.]csv\z"
_PLAIN_NAME_PATTERN = r"([^/]*)[.]csv\z"
_SYMBOL_CHARACTERS_PER_NAME = 200
_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


def file_name(file_id: int, symbol: str) -> str:
    """Return a file's path relative to the landing folder."""
    encoded = quote(symbol, safe="")
    step = _SYMBOL_CHARACTERS_PER_NAME
    return f"{file_id}@{'/@'.join(encoded[start : start + step] for start in range(0, len(encoded), step))}.csv"


def unpack_archive(archive_df: DataFrame, folder: Location) -> int:
    """Write archived files (``file_id``, ``symbol``, ``body``) from the executors and return the file count.

    Spark skips files with no lines, so a null or empty body is written as a single newline.
    """

    def row_to_file(row: dict) -> tuple[str, str]:
        return file_name(row["file_id"], row["symbol"]), (
            "\n" if row["body"] in (None, "", "\ufeff") else row["body"]
        )

    repartitioned_df = archive_df.repartition(
        compute_partitions(folder.spark), "file_id"
    ).selectExpr("file_id", "symbol", "body")
    return write_files(repartitioned_df, folder, row_to_file)


def write_files(
    rows: DataFrame, folder: Location, row_to_file: Callable[[dict], tuple[str, str]]
) -> int:
    """Write one file per row and return the file count.

    ``row_to_file`` maps a row to its relative path and text content. Each file is written atomically.
    """
    uri = to_arrow_uri(folder.make_folder().qualified())

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in map(row_to_file, batch.to_pylist()):
                target_path = f"{root}/{name}"
                temp_path = f"{root}/.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
                if posixpath.dirname(target_path) != root:
                    fs.create_dir(posixpath.dirname(target_path))
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.encode())
                fs.move(temp_path, target_path)
            yield pa.record_batch({"n_files": [len(batch)]})

    return (
        rows.mapInArrow(write_partition, "n_files bigint")
        .selectExpr("zeroifnull(sum(n_files))")
        .first()[0]
    )


def unpack_feed(data_dir: str, feed: str, folder: Location) -> tuple[Location, int]:
    """Unpack a feed from ``raw_files`` once per table fingerprint, and return its landing folder and file count."""
    landing = folder / "files"
    marker = (
        folder
        / "_unpacked"
        / f"{feed}-{Location(folder.spark, RAW_FILES.path(data_dir)).fingerprint()}.json"
    )
    if not marker.exists():
        marker.create_json(
            unpack_archive(
                RAW_FILES.read(folder.spark, data_dir).where(f"feed = '{feed}'"),
                landing,
            )
        )
    return landing, marker.read_json()


def scan_files(
    folder: Location, loaded_files: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield scans that cover the folder's files, skipping those in ``loaded_files`` without opening them.

    The remaining files are selected by path hashes inlined in the query plan, ``FILES_PER_SCAN`` at a time.
    """
    spark = folder.spark
    if loaded_files is None:
        yield scan(spark.read.options(**_READ_OPTIONS), folder.path)
        return
    files = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(folder.path)
    files = _with_file_metadata(
        files.selectExpr("_metadata.file_path AS path", "modificationTime AS modified")
    )
    new_path_hashes = materialize(
        files.join(loaded_files, ["file_id", "symbol"], "left_anti").selectExpr(
            "xxhash64(path) AS code"
        )
    )
    for batch in batched(new_path_hashes.toLocalIterator(), FILES_PER_SCAN):
        path_filter = (
            f"xxhash64(path) IN ({', '.join(f'{row.code}L' for row in batch)})"
        )
        yield scan(spark.read.options(**_READ_OPTIONS), folder.path, path_filter)


def stream_files(folder: Location, files_per_batch: int) -> DataFrame:
    """Scan the folder as a stream. Each file is read once, within a single micro-batch."""
    return scan(
        folder.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **_READ_OPTIONS
        ),
        folder.path,
    )


def to_lines_with_metadata(scan_df: DataFrame) -> ScannedLines:
    """Return the scanned lines with ``file_id`` and ``symbol`` derived from the file name."""
    lines = ScannedLines.of(scan_df)
    return lines.with_splits(_with_file_metadata(lines.splits))


def _with_file_metadata(files: DataFrame) -> DataFrame:
    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    file_id, encoded_symbol = (
        f"regexp_extract(_name, r'{_FILE_NAME_PATTERN}', {group})" for group in (1, 2)
    )
    symbol = url_decode_sql(f"replace({encoded_symbol}, '/@')")
    return with_columns(
        with_columns(files, _name=url_decode_sql("path")),
        file_id=f"if({file_id} = '', unix_millis(modified), bigint({file_id}))",
        symbol=f"if({file_id} = '', regexp_extract(_name, r'{_PLAIN_NAME_PATTERN}', 1), {symbol})",
    ).drop("_name")
