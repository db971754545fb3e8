"""Ingest delivered CSV files into typed tables, and run forecasts or backtests on them.

Functions that take ``data_dir`` first unpack one feed from its ``raw_files`` archive into a landing folder
(see ``barloom.sources.landing``). The others read an existing landing folder or a single bulk file.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.bars import IS_TRADED
from barloom.functions.dates import QUARTER_FLAGS
from barloom.models import seasonal
from barloom.operators.backtest import trading_day_performance, with_segment_curves
from barloom.operators.features import with_seasonal_design
from barloom.operators.frames import get_latest_versions, with_columns
from barloom.plans.backtests import apply_momentum_rule
from barloom.plans.regression import write_forecast_reports
from barloom.sources.feeds import to_daily_series, to_quarterly_series
from barloom.sources.file_loader import FileLoader
from barloom.sources.folder_mirror import NAME_BUCKETS, FolderMirror, encode_file_name
from barloom.sources.landing import unpack_feed, write_files
from barloom.sources.outputs import job, resolve_output_folder, resumable_job
from barloom.sources.tables import RAW_FILES
from barloom.sources.text_lines import ScannedLines, scan
from barloom.sources.vendor_csv import (
    BULK_FILES,
    DAILY_FILES,
    INTRADAY_FILES,
    REVENUE_FILES,
    FileFormat,
    get_accepted_rows,
    parse_lines,
    get_rejected_lines,
)
from barloom.storage import Location, materialize


def daily_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest daily price files with varying layouts into one typed table. Idempotent and restartable.

    Maintains ``rows``, a ``ledger`` of files and a ``quarantine`` of rejected lines.
    """
    return _ingest_files(spark, data_dir, output_dir, DAILY_FILES)


def intraday_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest intraday files into one typed table and return the traded bars. Idempotent and restartable.

    The stored ``rows`` include untraded bars, so that an older file cannot restore a superseded version of one.
    """
    return (
        _ingest_files(spark, data_dir, output_dir, INTRADAY_FILES)
        .where(IS_TRADED)
        .drop("line_no")
    )


def revenue_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest revenue files and add log revenue, quarter flags and a trend index. Idempotent and restartable."""
    reports = with_seasonal_design(
        to_quarterly_series(_ingest_files(spark, data_dir, output_dir, REVENUE_FILES))
    )
    return reports.frame("revenue", "log_revenue", *QUARTER_FLAGS, "row_no", "file_id")


def load_bulk_file(
    spark: SparkSession,
    csv_file: str,
    output_dir: str | None = None,
    feed: str = "intraday",
    percent_encoded: bool = False,
) -> DataFrame:
    """Load a multi-symbol CSV file of 'intraday' or 'daily' bars, of any size, into a typed table.

    The file is read in parallel. Every row keeps its ``line_no``, and duplicate lines are retained. The header must
    contain Symbol and either Time or Date, plus any of the feed's value columns, in any order and case.

    Writes ``rows``, and a ``quarantine`` with the file, line number, reason and text of each rejected line.
    """
    if feed not in BULK_FILES:
        raise ValueError(f"the feed is one of {', '.join(BULK_FILES)}, not {feed!r}")
    with job(spark, output_dir) as outputs:
        raw_lines = ScannedLines.of(
            scan(spark.read, Location(spark, csv_file).as_pattern())
        )
        raw_lines = raw_lines.with_splits(
            with_columns(raw_lines.splits, file_id="path")
        )
        parsed_lines = materialize(
            parse_lines(raw_lines, BULK_FILES[feed], percent_encoded)
        )
        return outputs.write_all(
            rows=get_accepted_rows(parsed_lines).drop("file_id"),
            quarantine=get_rejected_lines(parsed_lines)
            .withColumnRenamed("file_id", "file")
            .drop("symbol"),
        )["rows"]


def revenue_files_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the seasonal forecast on the archived revenue files and return its error metrics. Restartable."""
    output_folder = resolve_output_folder(spark, output_dir)
    landing_folder, _ = unpack_feed(data_dir, REVENUE_FILES.feed, output_folder)
    return forecast_revenue_folder(spark, landing_folder.path, output_folder.path)


def forecast_revenue_folder(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of revenue files, forecast each company's revenue, and return the error metrics. Restartable.

    Writes ``forecasts``, ``coefficients``, ``errors`` and ``too_short`` alongside the loader's tables.
    """
    with resumable_job(
        spark, output_dir, "forecast_revenue_folder", [files_dir]
    ) as stages:
        loader = FileLoader(stages.folder, REVENUE_FILES)
        landing_folder = Location(spark, files_dir)
        design_matrix = stages.stage(
            "design",
            lambda: seasonal.design(
                to_quarterly_series(loader.load_folder(landing_folder))
            ),
        )
        models = stages.stage(
            "models",
            lambda: seasonal.fit_models(
                design_matrix, seasonal.search_penalty(design_matrix)
            ),
        )
        forecasts = stages.stage(
            "forecasts", lambda: seasonal.forecast(design_matrix, models)
        )
        errors = write_forecast_reports(stages, loader.ledger.read(), models, forecasts)
        return errors.selectExpr(
            "symbol", "model", "segment", "n_periods", "alpha", "error_ratio_pct"
        )


def daily_files_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the momentum and volatility rule on the archived daily files and return its performance. Restartable."""
    output_folder = resolve_output_folder(spark, output_dir)
    landing_folder, _ = unpack_feed(data_dir, DAILY_FILES.feed, output_folder)
    return backtest_daily_folder(spark, landing_folder.path, output_folder.path)


def backtest_daily_folder(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of daily price files and backtest the momentum and volatility rule. Restartable.

    Writes ``signals`` with cumulative returns and ``performance`` alongside the loader's tables.
    """
    with resumable_job(
        spark, output_dir, "backtest_daily_folder", [files_dir]
    ) as stages:

        def build_signals() -> DataFrame:
            bars = to_daily_series(
                FileLoader(stages.folder, DAILY_FILES).load_folder(
                    Location(spark, files_dir)
                )
            )
            daily_signals = with_segment_curves(
                apply_momentum_rule(bars), cumulative_ret="side * fwd_ret"
            )
            return daily_signals.frame("is_train", "side", "fwd_ret", "cumulative_ret")

        signals = stages.stage("signals", build_signals)
        return stages.stage(
            "performance", lambda: trading_day_performance(signals, ["symbol"])
        )


def csv_folder_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Extract the archived files into a folder under their original names and return the synced table. Restartable.

    Files are written to ``files`` in batches ordered by ``file_id``, overwriting any file with the same name.
    The table is synced after each batch.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    archive = RAW_FILES.read(spark, data_dir)
    min_id, max_id = archive.selectExpr(
        "zeroifnull(min(file_id))", "zeroifnull(max(file_id))"
    ).first()
    fingerprint = Location(spark, RAW_FILES.path(data_dir)).fingerprint()
    for start_id, end_id in pairwise(
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ):
        batch_marker = (
            output_folder / "_delivered" / f"{fingerprint}-{start_id}-{end_id}.json"
        )
        if not batch_marker.exists():
            files = get_latest_versions(
                archive.where(f"file_id >= {start_id} AND file_id < {end_id}"),
                ["file_name"],
                "file_id",
            )
            batch_marker.create_json(
                write_files(
                    files.select("file_name", "body"),
                    output_folder / "files",
                    _get_name_and_body,
                )
            )
        synced_rows = sync_csv_folder(
            spark, (output_folder / "files").path, output_folder.path
        )
    return synced_rows


def sync_csv_folder(
    spark: SparkSession,
    files_dir: str,
    output_dir: str | None = None,
    num_buckets: int = NAME_BUCKETS,
) -> DataFrame:
    """Sync a typed table with a folder of daily, intraday and revenue files. Idempotent.

    Each file's feed type is inferred from its header, and its series from its file name. Maintains ``rows``,
    a ``quarantine`` of rejected lines and a ``ledger`` of the files as of the last sync.
    """
    mirror = FolderMirror(resolve_output_folder(spark, output_dir), num_buckets)
    mirror.sync(Location(spark, files_dir))
    return mirror.rows.read()


def _get_name_and_body(file: dict) -> tuple[str, str]:
    return encode_file_name(file["file_name"]), file["body"] or ""


def _ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None, file_format: FileFormat
) -> DataFrame:
    output_folder = resolve_output_folder(spark, output_dir)
    landing_folder, _ = unpack_feed(data_dir, file_format.feed, output_folder)
    return FileLoader(output_folder, file_format).load_folder(landing_folder)
