"""A typed table kept in sync with a folder of price and revenue files that use plain file names."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from textwrap import wrap
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from barloom.functions.bars import IS_TRADED, PRICE_COLUMNS
from barloom.operators.frames import (
    get_latest_versions,
    create_literal_table,
    union,
    with_columns,
)
from barloom.session import compute_partitions, run_concurrently
from barloom.sources.landing import TEMP_FILE_SUFFIX
from barloom.sources.stored import GroupOverwriteTable
from barloom.sources.text_lines import ScannedLines, scan_listed_files
from barloom.sources.vendor_csv import (
    DAILY_FILES,
    INTRADAY_FILES,
    REVENUE_FILES,
    FileFormat,
    parse_lines,
)
from barloom.storage import Location, to_arrow_uri, materialize, scratch_scope

NAME_BUCKETS = 4

_VALUE_COLUMNS = dict.fromkeys((*PRICE_COLUMNS, "adj_close"), "double") | {
    "volume": "bigint",
    "revenue": "double",
}
_ROW_COLUMNS = {
    "file_name": "string",
    "series": "string",
    "kind": "string",
    "observed_at": "timestamp_ntz",
} | _VALUE_COLUMNS
_QUARANTINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "line": "string",
}
_LEDGER_COLUMNS = {"file_name": "string", "size": "bigint", "modified_ns": "bigint"}

_ESCAPE_PREFIX = "%%"
_MAX_NAME_BYTES = 255
_LISTING_SCHEMA = (
    "name string, is_folder boolean, file_name string, size bigint, modified_ns bigint"
)
_ENTRIES_PER_BATCH = 10_000


def encode_file_name(name: str) -> str:
    """Return a safe file name unchanged; otherwise percent-encode it and split it into prefixed path segments."""
    is_valid = (
        name not in ("", ".", "..")
        and len(name.encode()) <= _MAX_NAME_BYTES
        and not set(name) & set("/\0")
    )
    if is_valid and not name.startswith(_ESCAPE_PREFIX):
        return name
    return "/".join(
        _ESCAPE_PREFIX + part
        for part in wrap(
            quote(name, safe="") + "%", _MAX_NAME_BYTES - len(_ESCAPE_PREFIX)
        )
    )


def _decode_file_name(relative_path: str) -> str:
    if not (relative_path.startswith(_ESCAPE_PREFIX) and relative_path.endswith("%")):
        return relative_path
    return unquote(
        "".join(part.removeprefix(_ESCAPE_PREFIX) for part in relative_path.split("/"))[
            :-1
        ]
    )


class FolderMirror:
    """Syncs a folder's files to a ``rows`` table, with a ``quarantine`` for rejected lines and a file ``ledger``."""

    def __init__(self, folder: Location, n_buckets: int = NAME_BUCKETS):
        self._spark = folder.spark
        self.rows, self.quarantine, self.ledger = (
            GroupOverwriteTable(
                folder / name,
                columns,
                f"pmod(xxhash64(file_name), {n_buckets})",
                ["file_name"],
            )
            for name, columns in (
                ("rows", _ROW_COLUMNS),
                ("quarantine", _QUARANTINE_COLUMNS),
                ("ledger", _LEDGER_COLUMNS),
            )
        )

    def sync(self, source: Location) -> None:
        """Replace the rows of files that were added, deleted, or changed in size or mtime. No other file is opened.

        The ledger is written last, so an interrupted sync is safe to retry.
        """
        with scratch_scope():
            ledger_df = self.ledger.read().selectExpr(
                "file_name", "size AS old_size", "modified_ns AS old_ns"
            )
            is_unchanged = "size <=> old_size AND modified_ns <=> old_ns"
            changed_files = materialize(
                _list_files(source)
                .join(ledger_df, "file_name", "full")
                .where(f"NOT ({is_unchanged})")
            )
            if changed_files.isEmpty():
                return
            files_to_load = changed_files.where("path IS NOT NULL")
            lines = ScannedLines.of(scan_listed_files(files_to_load))
            lines = lines.with_splits(
                lines.splits.join(
                    files_to_load.selectExpr("path", "file_name AS symbol"), "path"
                )
            )
            parsed_df = materialize(
                union(
                    _parse_feed_lines(lines, file_format)
                    for file_format in (DAILY_FILES, INTRADAY_FILES, REVENUE_FILES)
                )
            )
            accepted_df = parsed_df.where("line_no > 1 AND reason IS NULL")
            latest_df = get_latest_versions(
                accepted_df, ["file_name", "observed_at"], "line_no"
            )
            updates_by_table = {
                self.rows: latest_df.where(
                    f"kind != '{INTRADAY_FILES.feed}' OR {IS_TRADED}"
                ).selectExpr(*_ROW_COLUMNS),
                self.quarantine: parsed_df.where("reason IS NOT NULL").selectExpr(
                    *_QUARANTINE_COLUMNS
                ),
            }
            writes = (
                partial(table.replace, "sync", changed_files, df)
                for table, df in updates_by_table.items()
            )
            run_concurrently(self._spark, writes)
            self.ledger.replace("sync", changed_files, files_to_load)


def _list_files(folder: Location) -> DataFrame:
    """List files on the executors: the top-level folder first, then its subfolders in parallel.

    Spark's built-in listing would skip empty files and names that begin with a dot or an underscore.
    """
    qualified_path = folder.qualified()

    def expand_folders(
        recursive: bool, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(to_arrow_uri(qualified_path))
        for batch in batches:
            yield batch.filter(~pc.field("is_folder"))
            for subfolder in batch.filter(pc.field("is_folder"))["name"].to_pylist():
                listing = fs.get_file_info(
                    FileSelector(f"{root}/{subfolder}".rstrip("/"), recursive=recursive)
                )
                for infos in batched(listing, _ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        [_entry(info, root) for info in infos], batch.schema
                    )

    entries = create_literal_table(
        folder.spark, [("", True)], _LISTING_SCHEMA
    ).mapInArrow(partial(expand_folders, False), _LISTING_SCHEMA)
    entries = entries.repartition(compute_partitions(folder.spark), "name")
    files = entries.mapInArrow(partial(expand_folders, True), _LISTING_SCHEMA)
    files = files.where(f"NOT is_folder AND NOT endswith(name, '{TEMP_FILE_SUFFIX}')")
    return files.select(
        "file_name",
        concat(lit(f"{qualified_path}/"), "name").alias("path"),
        "size",
        "modified_ns",
    )


def _entry(info: FileInfo, root: str) -> dict:
    relative_path = info.path[len(root) + 1 :]
    metadata = {
        "file_name": _decode_file_name(relative_path),
        "size": info.size,
        "modified_ns": info.mtime_ns,
    }
    return {
        "name": relative_path,
        "is_folder": info.type == FileType.Directory,
    } | metadata


def _feed_kind_sql() -> str:
    def has_column(name: str) -> str:
        return rf"header RLIKE r'(?i)(\A|,) *{name} *(,|\z)'"

    fallback_expr = (
        f"if({has_column('sales')}, '{REVENUE_FILES.feed}', '{DAILY_FILES.feed}')"
    )
    return f"if({has_column('time')}, '{INTRADAY_FILES.feed}', {fallback_expr})"


def _parse_feed_lines(lines: ScannedLines, file_format: FileFormat) -> DataFrame:
    """Parse the files that match ``file_format`` into the schema shared by all feeds."""
    splits = with_columns(
        lines.splits.where(f"{_feed_kind_sql()} = '{file_format.feed}'"),
        file_id="xxhash64(path)",
    )
    parsed_df = parse_lines(lines.with_splits(splits), file_format)
    return parsed_df.selectExpr(
        "symbol AS file_name",
        r"regexp_replace(symbol, r'(?i)[.]csv\z', '') AS series",
        f"'{file_format.feed}' AS kind",
        f"CAST({file_format.time} AS timestamp_ntz) AS observed_at",
        *(
            name if name in file_format.fields else f"{dtype}(NULL) AS {name}"
            for name, dtype in _VALUE_COLUMNS.items()
        ),
        *("line_no", "reason", "line"),
    )
