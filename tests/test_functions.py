"""Edge-case tests for the SQL expression builders."""

from datetime import date, datetime

import pytest

from barloom.functions import dates, labels, performance, values

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, data_type="double"):
        df = spark.createDataFrame(
            [(value,) for value in inputs], f"x {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_return_of_exactly_two_percent_is_in_top_class(evaluate):
    assert evaluate(
        labels.return_class("x"), [-0.01, 0.0, 0.01, 0.02, 0.025, 0.03, None]
    ) == [0, 0, 1, 3, 2, 3, None]


def test_returns_within_tolerance_of_threshold_are_labeled_hold(evaluate):
    assert evaluate(
        labels.three_way_label("x", "0", "0"), [-1e-11, -1e-13, 1e-13, 1e-11]
    ) == [-1, 0, 0, 1]


def test_invalid_numbers_become_null(evaluate):
    assert evaluate(values.positive_or_null("x"), [NAN, INF, -INF, 0.0, None, 2.0]) == [
        None
    ] * 5 + [2.0]
    assert evaluate(values.finite_or_null("x"), [NAN, INF, -INF, -1.0]) == [
        None
    ] * 3 + [-1.0]


def test_clip_preserves_null(evaluate):
    assert evaluate(values.clip("x", -1, 1), [-2.0, 0.5, 2.0, None]) == [
        -1,
        0.5,
        1,
        None,
    ]


def test_fractions_are_exact_beyond_double_precision(evaluate):
    counts = [1, 10, 10**17 + 4]
    assert evaluate(values.floor_fraction("x", 0.8), counts, "long") == [
        0,
        8,
        8 * 10**16 + 3,
    ]
    assert evaluate(values.ceil_fraction("x", 0.3), counts, "long") == [
        1,
        3,
        3 * 10**16 + 2,
    ]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(evaluate):
    good = ["2/29/2020", "02/29/2020", "2020-02-29"]
    bad = [
        "2/29/2021",
        "13/1/2020",
        "2020-2-29",
        "2020-02-29\n",
        "2020-02-29 00:00:00",
        "1/1/0000",
        "1/1/20",
        "",
        None,
    ]
    assert evaluate(dates.parse_date("x"), good + bad, "string") == [
        date(2020, 2, 29)
    ] * 3 + [None] * len(bad)


def test_parsed_timestamps_are_timezone_naive(evaluate):
    inputs = [
        "3/12/2023 2:45",
        "2023-03-12 02:29:59",
        "3/12/2023 2:60",
        "2023-03-12 2:45:00",
    ]
    starts = evaluate(dates.half_hour_start(dates.parse_time("x")), inputs, "string")
    assert starts == [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12, 2, 0),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("expression", "returns", "expected"),
    [
        (performance.sharpe("x"), [0.1, 0.1, 0.1], None),
        (performance.sharpe("x", 4, risk_free=0), [0.0, 1.0, 2.0], 2.0),
        (performance.cagr_pct("x"), [-0.6, -0.4], None),
        (performance.cagr_pct("x"), [1e3], None),
        (performance.cagr_pct("x"), [0.001] * 126, pytest.approx(100 * (1.126**2 - 1))),
        (performance.error_ratio_pct("x", "0"), [-1.0, 1.0], None),
    ],
)
def test_performance_metrics(evaluate, expression, returns, expected):
    assert evaluate(expression, returns) == [expected]
