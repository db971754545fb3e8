"""Shared fixtures: a small Spark session and the test data directories."""

from __future__ import annotations

import os
from functools import cache

import pytest

from barloom.session import TASK_ROWS_KEY, create_local_session
from tests import made_up_market
from tests.compare import run_sql, to_pandas


def pytest_addoption(parser):
    parser.addoption(
        "--market",
        help="check the models on this data folder instead of the made-up market",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a session with a daylight-saving time zone and tiny Arrow batches; neither should affect results."""
    conf = {
        "spark.default.parallelism": "2",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
    }
    session = create_local_session("*", "4g", **conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def task_rows(spark):
    """Yield a setter for the row limit above which a group is too large for a single task."""
    yield lambda max_rows: spark.conf.set(TASK_ROWS_KEY, str(max_rows))
    spark.conf.unset(TASK_ROWS_KEY)


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the smallest shared dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    """Write small synthetic feeds covering every kind of edge-case row and return their directory."""
    return made_up_market.write(
        tmp_path_factory.mktemp("market"), **made_up_market.tables()
    )


@pytest.fixture(scope="session")
def market(request, made_up):
    """Return the data directory for tests that should pass on any dataset."""
    return request.config.getoption("--market", None) or made_up


@pytest.fixture(scope="session")
def result(spark, market):
    """Return a function that runs a query on the market data and caches the result."""
    run_cached = cache(lambda query: to_pandas(query(spark, market)))
    return lambda query: run_cached(query).copy()


@pytest.fixture(scope="session")
def sql(market):
    """Return a function that runs DuckDB SQL on the market data and sorts by the first two columns."""
    return lambda query: to_pandas(run_sql(market, f"FROM ({query}) ORDER BY 1, 2"))
