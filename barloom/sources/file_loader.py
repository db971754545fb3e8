"""File ingestion with a ledger of processed files and a quarantine for rejected lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from barloom.session import run_concurrently
from barloom.sources.landing import to_lines_with_metadata, scan_files
from barloom.sources.stored import BatchLog, VersionedTable
from barloom.sources.vendor_csv import (
    REJECTION_REASONS,
    FileFormat,
    get_accepted_rows,
    build_file_ledger,
    parse_lines,
    get_rejected_lines,
)
from barloom.storage import Location, materialize, scratch_scope

_FILE_COLUMNS = {"file_id": "bigint", "symbol": "string"}
_QUARANTINE_COLUMNS = _FILE_COLUMNS | {
    "line_no": "bigint",
    "reason": "string",
    "line": "string",
}
_LEDGER_COLUMNS = (
    _FILE_COLUMNS
    | {
        f"n_{outcome}": "bigint"
        for outcome in ("lines", *REJECTION_REASONS, "accepted")
    }
    | {"first_date": "date", "last_date": "date"}
)


class FileLoader:
    """Loads one feed's files and maintains its ``ledger``, ``quarantine`` and merged ``rows`` tables."""

    def __init__(self, folder: Location, file_format: FileFormat):
        self._spark = folder.spark
        self._form = file_format
        self.ledger = BatchLog(folder / "ledger", _LEDGER_COLUMNS)
        self.quarantine = BatchLog(folder / "quarantine", _QUARANTINE_COLUMNS)
        partition_expr = (
            f"year({file_format.time})"
            if file_format.time_kind == "date"
            else f"unix_date(date({file_format.time})) DIV 7"
        )
        key = ["symbol", file_format.time]
        self.rows = VersionedTable(
            folder / "rows",
            file_format.columns,
            partition_expr,
            key,
            "struct(file_id, line_no)",
        )

    def load_folder(self, landing: Location) -> DataFrame:
        """Upsert files not yet in the ledger and return the table. Previously loaded files are not opened.

        For each symbol and time, keeps the last accepted line from the file with the highest ID.
        """
        n_committed = self.ledger.finished_batches()
        with scratch_scope():
            scans = scan_files(
                landing, self.ledger.read(before=n_committed) if n_committed else None
            )
            for batch_id, scan_df in enumerate(scans, n_committed):
                self.load_batch(
                    scan_df, batch_id, partial(self.rows.append, f"batch-{batch_id}")
                )
        return self.rows.read()

    def load_batch(
        self,
        scan_df: DataFrame,
        batch_id: int,
        write_accepted: Callable[[DataFrame], None],
    ) -> None:
        """Parse scanned files and pass the accepted rows to ``write_accepted``, which must be idempotent.

        The ledger is written last, so every file it lists has been fully loaded.
        """
        with scratch_scope():
            parsed_df = materialize(
                parse_lines(to_lines_with_metadata(scan_df), self._form)
            )
            write_quarantine = partial(
                self.quarantine.write, batch_id, get_rejected_lines(parsed_df)
            )
            run_concurrently(
                self._spark,
                [
                    partial(write_accepted, get_accepted_rows(parsed_df)),
                    write_quarantine,
                ],
            )
            self.ledger.write(batch_id, build_file_ledger(parsed_df, self._form))
