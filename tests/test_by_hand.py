"""Test evaluation queries against hand-computed results on a small synthetic dataset."""

import math
from datetime import date, datetime, timedelta

import pytest

from barloom.functions.bars import PRICE_COLUMNS
from barloom.plans import backtests, evaluation
from tests import made_up_market

BAR_TIMES = [datetime(2023, 1, 2, 23, 46) + timedelta(minutes=n) for n in range(16)]
# Twelve training returns put the label thresholds at 0 and 0.1, giving three sells, eight holds and a buy.
# The three test returns are labelled buy, sell and hold. The last two bars fall after midnight.
RETURNS = [-0.1] * 3 + [0.0] * 4 + [0.1] * 4 + [0.2] + [0.3, -0.2, 0.05]
SIDES = {0: -1, 1: -1, 2: 1, 3: 0, 12: 1, 13: -1, 14: -1}


def numbered(id_col, rows):
    return [
        row | {id_col: n, "received_at": datetime.max} for n, row in enumerate(rows)
    ]


def make_bar(log_price, **time_fields):
    return (
        {"symbol": "A", "volume": 1}
        | time_fields
        | dict.fromkeys(PRICE_COLUMNS, math.exp(log_price))
    )


def make_signal(side, **time_fields):
    return {"strategy": "desk", "symbol": "A", "side": side} | time_fields


def trials(candidate_no, scores):
    params = {"kernel": "rbf", "c": float(candidate_no), "gamma": 1.0}
    base_row = {"search_id": 1, "candidate_no": candidate_no, "params": params}
    return [
        base_row | {"fold_no": fold, "test_score": score}
        for fold, score in enumerate(scores)
    ]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    days = [date(2021, 1, 1), date(2021, 7, 1), date(2023, 1, 1)]
    trial_rows = [
        *trials(0, [0.9] * 4),
        *trials(1, [0.5] * 5),
        *trials(2, [0.4, 0.5, 0.6, 0.7, 0.8]),
        *trials(3, [0.6] * 5),
    ]
    data_dir = made_up_market.write(
        tmp_path_factory.mktemp("by_hand"),
        intraday_bars=numbered(
            "bar_id",
            (
                make_bar(sum(RETURNS[:n]), bar_time=time)
                for n, time in enumerate(BAR_TIMES)
            ),
        ),
        intraday_signals=numbered(
            "signal_id",
            (make_signal(side, bar_time=BAR_TIMES[n]) for n, side in SIDES.items()),
        ),
        daily_bars=numbered(
            "bar_id",
            (
                make_bar(price, trade_date=day)
                for price, day in zip((0, 0.25, -0.3), days)
            ),
        ),
        daily_signals=numbered(
            "signal_id",
            (make_signal(side, trade_date=day) for side, day in zip((1, -1, 1), days)),
        ),
        search_log=numbered(
            "trial_id", [*trial_rows, *trials(4, [0.9] * 5), *trials(4, [math.nan])]
        ),
    )
    return lambda query, **options: sorted(
        map(tuple, query(spark, data_dir, **options).collect())
    )


def test_confusion_matrix(rows_of):
    cells = {
        (label, side): (n, share)
        for _, label, side, n, share in rows_of(evaluation.confusion_matrix)
    }
    nonzero_cells = {
        (-1, -1): (3, 0.75),
        (-1, 1): (1, 0.25),
        (0, -1): (1, 0.5),
        (0, 0): (1, 0.5),
        (1, 1): (1, 1.0),
    }
    assert (
        cells
        == {(label, side): (0, 0.0) for label in (-1, 0, 1) for side in (-1, 0, 1)}
        | nonzero_cells
    )


def test_baselines(rows_of):
    # Cumulative returns are 0.3, 0.1, 0.15 for the always-long baseline and 0.3, 0.5, 0.45 for the "desk" strategy.
    stddev = math.sqrt(0.065) / 3
    assert [row[2:] for row in rows_of(evaluation.compare_to_baseline)] == [
        pytest.approx(("constant", 3, 1 / 3, 0.15, 0)),
        pytest.approx(("most_frequent", 3, 1 / 3, 0, None)),
        pytest.approx(("own", 3, 2 / 3, 0.45, 0.3 / stddev)),
    ]


def test_calendar_performance(rows_of):
    # Returns of 0.25 and 0.55 take the balance from 1.25 to 1.8, a 20% CAGR over two years.
    sharpe = math.sqrt(365) * 0.4 / (0.15 * math.sqrt(2))
    assert rows_of(backtests.calendar_performance) == [
        pytest.approx(("desk", "A", 730, 1.25, 1.8, 0.2, sharpe))
    ]
    (train_row,) = rows_of(backtests.calendar_performance, segment="train")
    assert train_row[2:6] == pytest.approx((181, 1.25, 1.8, 1.44 ** (365 / 181) - 1))
    assert rows_of(backtests.calendar_performance, segment="test") == []


def test_strategy_returns_and_single_symbol_portfolio(rows_of):
    expected = [(1, 0.25, 0.25), (-1, -0.55, 0.55), (1, None, None)]
    assert [row[3:] for row in rows_of(backtests.strategy_returns)] == list(
        map(pytest.approx, expected)
    )
    metrics = math.sqrt(252) * (0.4 - 0.05 / 252) / (0.15 * math.sqrt(2)), 100 * (
        1.8**126 - 1
    )
    expected = [
        (1, 1, 0, 0.25, 0.25, 0.25, 0.25, *metrics),
        (1, 0, 1, 0.55, -0.55, 0.8, -0.3, *metrics),
    ]
    assert [row[2:] for row in rows_of(backtests.portfolio_backtest)] == list(
        map(pytest.approx, expected)
    )


def test_excess_curve_ratio(rows_of):
    stddev = math.sqrt(0.065) / 3
    expected = ("desk", "A", 3, 0.45, 0.15, stddev, 0.3 / stddev)
    assert rows_of(backtests.excess_curve_ratio) == [pytest.approx(expected)]


def test_equity_curves_apply_base_and_percent_scale(rows_of):
    curves = [
        row[4:]
        for row in rows_of(backtests.equity_curves, base=1, scale=100)
        if row[3] == "test"
    ]
    assert curves == list(map(pytest.approx, [(31, 31), (51, 11), (46, 16)]))


def test_best_candidate_requires_all_folds_and_breaks_ties_by_candidate_no(rows_of):
    assert rows_of(evaluation.best_candidate) == [
        pytest.approx((1, 2, "rbf", 2.0, 1.0, None, 0.6, 3, 2))
    ]


def test_overnight_position_is_split_into_two_trades(rows_of):
    trades = [
        (*map(BAR_TIMES.index, row[2:4]), *row[4:6], *row[8:])
        for row in rows_of(backtests.intraday_trade_ledger)
    ]
    assert trades == [
        pytest.approx((0, 2, -1, 2, False, 0.2)),
        pytest.approx((2, 3, 1, 1, False, -0.1)),
        pytest.approx((12, 13, 1, 1, False, 0.3)),
        pytest.approx((13, 13, -1, 1, True, 0)),
        pytest.approx((14, 15, -1, 1, False, -0.05)),
    ]
