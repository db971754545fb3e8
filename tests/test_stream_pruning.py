"""Tests that streaming tables read only the partitions affected by a batch and stay correct. All bars are synthetic."""

import math
import random
from collections import defaultdict
from datetime import datetime
from itertools import pairwise, product

import pandas as pd
import pytest

from barloom.functions.bars import PRICE_COLUMNS
from barloom.functions.values import ddl
from barloom.sources.tables import INTRADAY_BARS, INTRADAY_SIGNALS
from barloom.storage import Location, materialize
from barloom.streaming.revised import CleanBars, HalfHourBars, StrategyProfits

SYMBOLS = "ABCD"


def bars(spark, version, prices):
    rows = [
        (version, symbol, time, *[price] * len(PRICE_COLUMNS), 1, time)
        for (symbol, time), price in prices.items()
    ]
    return materialize(spark.createDataFrame(rows, ddl(INTRADAY_BARS.columns)))


def make_long_signals(spark, keys):
    rows = [(1, "desk", symbol, time, 1, time) for symbol, time in keys]
    return materialize(spark.createDataFrame(rows, ddl(INTRADAY_SIGNALS.columns)))


def collect_daily_returns(prices):
    totals = defaultdict(float)
    for prev_key, next_key in pairwise(
        sorted(key for key, price in prices.items() if price)
    ):
        if prev_key[0] == next_key[0]:
            totals[prev_key[0], prev_key[1].date()] += math.log(
                prices[next_key] / prices[prev_key]
            )
    return dict(totals)


@pytest.mark.parametrize("kind", [HalfHourBars, StrategyProfits])
def test_correction_skips_partitions_of_other_symbols_and_older_days(
    spark, tmp_path, kind
):
    times = [datetime(2023, 1, day, 10) for day in range(1, 6)]
    prices = dict.fromkeys(product(SYMBOLS, times), 10.0)
    table = kind(Location(spark, tmp_path), symbol_buckets=16)

    def apply_batch(changes, signal_keys, batch_id):
        signals = [make_long_signals(spark, signal_keys)] * (kind is StrategyProfits)
        table.apply(bars(spark, batch_id, changes), *signals, batch_id)

    def should_be_pruned(file):
        day = int(file.parent.name.removeprefix("part=")) // 16
        return day < (times[2] - datetime(1970, 1, 1)).days or "A" not in set(
            pd.read_parquet(file).symbol
        )

    apply_batch(prices, prices, 0)
    rows_before = set(table.read().collect())
    # Deliberately corrupt these files for one batch so that any attempt to read them fails.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.rglob("part=*/*.parquet")
        if should_be_pruned(file)
    }
    assert len(backups) > 0.75 * len(list(tmp_path.rglob("part=*/*.parquet")))
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    apply_batch({("A", times[3]): 20.0}, [], 1)
    for file, content in backups.items():
        file.write_bytes(content)
    assert len(set(table.read().collect()) - rows_before) == (
        2 if kind is StrategyProfits else 1
    )


def test_profits_reflect_random_upserts_and_retractions_across_time_gaps(
    spark, tmp_path
):
    rng, prices = random.Random(5), {}
    times = [datetime(year, 6, 1, 10) for year in (1968, 1969, 1999, 2020, 2021)] + [
        datetime(2021, 6, 1, 11)
    ]
    keys = list(product("ABCDEFGHIJKL", times))
    profits = StrategyProfits(Location(spark, tmp_path), symbol_buckets=2)
    for batch_id, start_index in enumerate([0, 3, 2, 4, 0]):
        changed_keys = [
            key for key in keys if key[1] >= times[start_index] and rng.random() < 0.5
        ]
        changes = {
            key: None if rng.random() < 0.4 else rng.uniform(5, 20)
            for key in changed_keys
        }
        prices |= changes
        for _ in range(1 + (batch_id == 2)):
            profits.apply(
                bars(spark, batch_id, changes),
                make_long_signals(spark, [] if batch_id else keys),
                batch_id,
            )
        actual = {
            (row.symbol, row.session_date): row.strategy_ret
            for row in profits.read().collect()
        }
        assert actual == pytest.approx(collect_daily_returns(prices))


def test_reopening_table_with_different_partitioning_raises(spark, tmp_path):
    CleanBars(Location(spark, tmp_path), symbol_buckets=4)
    CleanBars(Location(spark, tmp_path), symbol_buckets=4)
    with pytest.raises(ValueError, match="is partitioned by"):
        CleanBars(Location(spark, tmp_path), symbol_buckets=8)
