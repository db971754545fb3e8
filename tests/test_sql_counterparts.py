"""Tests that every query expressible in SQL matches its reference SQL statement."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.cli import discover_entry_points
from barloom.plans import maintenance_sql, streams_sql
from barloom.session import TASK_ROWS_KEY
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_entry_points()
MODULES = (
    "backtests",
    "evaluation",
    "features",
    "ingest",
    "maintenance",
    "statistics",
    "validation",
)
SQL_STATEMENTS = {
    name.lower(): statement
    for module in MODULES
    for name, statement in vars(
        importlib.import_module(f"barloom.plans.{module}_sql")
    ).items()
    if name.isupper() and name.lower() in QUERIES
} | {
    "intraday_bar_cleaning": maintenance_sql.CLEAN_INTRADAY_BARS,
    "stream_bar_upsert": maintenance_sql.CLEAN_INTRADAY_BARS,
    "stream_file_ingest": streams_sql.FILE_LEDGER,
    "stream_half_hour_bars": streams_sql.HALF_HOUR_BARS,
    "stream_indicators": streams_sql.LIVE_INDICATORS,
    "stream_rule_signals": streams_sql.LIVE_RULE_SIGNALS,
    "stream_strategy_returns": streams_sql.DAILY_STRATEGY_PROFITS,
}

# Together, these queries cover every operation on a series partitioned into blocks.
LONG_SERIES_QUERIES = (
    "autocorrelation",
    "bar_quality_report",
    "compare_to_baseline",
    "detrended_strategy_returns",
    "equity_curves",
    "folds_expanding",
    "intraday_bar_cleaning",
    "intraday_trade_ledger",
    "return_quantiles",
    "scale_standard",
    "score_distribution",
    "search_results_export",
    "stream_indicators",
    "stream_strategy_returns",
)
SAMPLE_DATA_QUERIES = (
    "best_rule_holdout",
    "classification_report",
    "csv_folder_sync",
    "daily_file_ingest",
    "single_leaf_backtest",
)
CASES = [
    *((name, "odd rows") for name in sorted(SQL_STATEMENTS)),
    *((name, "in blocks") for name in LONG_SERIES_QUERIES),
    *((name, "sample data") for name in SAMPLE_DATA_QUERIES),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, market, sample_data):
    """Yield an (actual, expected) future per selected case. Small queries are latency-bound, so run them in parallel."""
    small_task_session = spark.newSession()
    small_task_session.conf.set(TASK_ROWS_KEY, "150")

    def run_case(name, variant):
        session = small_task_session if variant == "in blocks" else spark
        data_dir = sample_data if variant == "sample data" else market
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            data_dir, SQL_STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, *case) for case in selected_cases}


@pytest.mark.parametrize("case", CASES, ids=": ".join)
def test_query_matches_reference_sql(outcomes, case):
    assert_same_rows(*outcomes[case].result())
