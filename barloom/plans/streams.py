"""Restartable streaming jobs that run to completion over replays of the stored feeds."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.session import compute_partitions, setting
from barloom.sources.file_loader import FileLoader
from barloom.sources.landing import stream_files, unpack_feed
from barloom.sources.outputs import resolve_output_folder
from barloom.sources.stored import BatchLog
from barloom.sources.tables import DAILY_BARS, INTRADAY_BARS, INTRADAY_SIGNALS
from barloom.sources.vendor_csv import DAILY_FILES
from barloom.streaming.batches import for_each_batch
from barloom.streaming.indicators import LiveIndicators
from barloom.streaming.replay import NUM_DELIVERIES, TableReplay, run_to_completion
from barloom.streaming.revised import CleanBars, HalfHourBars, StrategyProfits
from barloom.streaming.rule_signals import LiveRuleSignals
from barloom.streaming.scoring import LiveScoring

HISTORY_END = datetime(2023, 1, 1)

# Use coarse partitions: a replay has few micro-batches, each spanning weeks and most symbols.
REPLAY_PARTITION_HOURS = 7 * 24
REPLAY_SYMBOL_BUCKETS = 2


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERIES,
) -> DataFrame:
    """Ingest each daily price file exactly once as it arrives, and return the file ledger.

    Appends to ``accepted``, ``quarantine`` and ``ledger``.
    """
    folder = resolve_output_folder(spark, output_dir)
    landing, n_files = unpack_feed(data_dir, DAILY_FILES.feed, folder)
    loader = FileLoader(folder, DAILY_FILES)
    accepted_log = BatchLog(folder / "accepted", DAILY_FILES.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.load_batch(batch_df, batch_id, partial(accepted_log.write, batch_id))

    # Limit listing parallelism: Spark re-lists each batch's files, by default with one task per file.
    with setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        compute_partitions(spark),
    ):
        run_to_completion(
            for_each_batch(
                stream_files(landing, max(-(-n_files // batches), 1)),
                folder,
                process_batch,
            )
        )
    return loader.ledger.read()


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERIES,
    partition_hours: int = REPLAY_PARTITION_HOURS,
    symbol_buckets: int = REPLAY_SYMBOL_BUCKETS,
) -> DataFrame:
    """Upsert a feed into the table of clean intraday bars, applying corrections and retractions."""
    folder = resolve_output_folder(spark, output_dir)
    bars = TableReplay(INTRADAY_BARS, data_dir, folder, batches)
    table = CleanBars(folder, partition_hours, symbol_buckets)
    run_to_completion(table.writer(bars.stream()), bars)
    return table.read()


def stream_half_hour_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERIES,
    partition_hours: int = REPLAY_PARTITION_HOURS,
    symbol_buckets: int = REPLAY_SYMBOL_BUCKETS,
) -> DataFrame:
    """Aggregate intraday bars into 30-minute bars, updating them for late data and corrections."""
    folder = resolve_output_folder(spark, output_dir)
    bars = TableReplay(INTRADAY_BARS, data_dir, folder, batches)
    table = HalfHourBars(folder, partition_hours, symbol_buckets)
    run_to_completion(table.writer(bars.stream()), bars)
    return table.read()


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERIES,
) -> DataFrame:
    """Compute SMA, RSI, ADX and parabolic SAR for each bar as it arrives."""
    folder = resolve_output_folder(spark, output_dir)
    bars = TableReplay(INTRADAY_BARS, data_dir, folder, batches)
    indicators = LiveIndicators(folder)
    run_to_completion(indicators.writer(bars.stream()), bars)
    return indicators.published.read()


def stream_rule_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERIES,
) -> DataFrame:
    """Emit a long or flat signal for each incoming daily bar using the momentum and volatility rule."""
    folder = resolve_output_folder(spark, output_dir)
    bars = TableReplay(DAILY_BARS, data_dir, folder, batches)
    signals = LiveRuleSignals(folder)
    run_to_completion(signals.writer(bars.stream()), bars)
    return signals.published()


def stream_strategy_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERIES,
    partition_hours: int = REPLAY_PARTITION_HOURS,
    symbol_buckets: int = REPLAY_SYMBOL_BUCKETS,
) -> DataFrame:
    """Incrementally update each intraday strategy's profit per symbol and day from the signal and bar streams."""
    folder = resolve_output_folder(spark, output_dir)
    bars, signals = (
        TableReplay(feed, data_dir, folder, batches)
        for feed in (INTRADAY_BARS, INTRADAY_SIGNALS)
    )
    profits = StrategyProfits(folder, partition_hours, symbol_buckets)
    run_to_completion(profits.writer(bars.stream(), signals.stream()), bars, signals)
    return profits.read()


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERIES,
    history_end: datetime | str = HISTORY_END,
) -> DataFrame:
    """Train a direction classifier on bars received before ``history_end``, then score the rest as a stream."""
    folder = resolve_output_folder(spark, output_dir)
    is_history = f"received_at < TIMESTAMP_NTZ '{history_end}'"
    bars = TableReplay(DAILY_BARS, data_dir, folder, batches)
    scoring = LiveScoring(folder)
    scoring.train(DAILY_BARS.read(spark, data_dir).where(is_history))
    run_to_completion(scoring.writer(bars.stream().where(f"NOT {is_history}")), bars)
    return scoring.predictions()
