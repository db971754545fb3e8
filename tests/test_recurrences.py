"""Unit tests for recursive indicators. These run without Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions import recurrences

COMBINED_RECURRENCE = recurrences.combine_recurrences(
    recurrences.moving_average(3),
    recurrences.relative_strength_index(3),
    recurrences.average_directional_index(3, ("adx", "plus_di", "minus_di")),
    recurrences.parabolic_sar(0.02, 0.2, ("sar", "side")),
    recurrences.lag_recurrence(
        recurrences.average_directional_index(2, ("known_adx",), range_from_open=True)
    ),
)
CLOSES = st.lists(st.integers(1, 9).map(float), min_size=2, max_size=40)


def run(closes, recurrence=COMBINED_RECURRENCE, state=None):
    closes = np.array(closes, dtype=float)
    bars = {
        "open_px": closes - 0.25,
        "high_px": closes + 0.5,
        "low_px": closes - 0.5,
        "close_px": closes,
    }
    outputs, state = recurrence.step(
        recurrence.start if state is None else np.array(state, dtype=float), bars
    )
    return dict(zip(recurrence.outputs, outputs)), state


@settings(deadline=None, derandomize=True, database=None)
@given(CLOSES, st.data())
def test_resuming_from_any_split_point_matches_single_pass(closes, data):
    split_index = data.draw(st.integers(1, len(closes) - 1))
    (expected, expected_state), (first, state) = run(closes), run(closes[:split_index])
    second, state = run(closes[split_index:], state=state)
    np.testing.assert_array_equal(state, expected_state)
    for name in COMBINED_RECURRENCE.outputs:
        np.testing.assert_array_equal(
            np.concatenate([first[name], second[name]]), expected[name]
        )


@settings(deadline=None, derandomize=True, database=None)
@given(CLOSES)
def test_indicators_are_nan_during_warmup_then_stay_in_range(closes):
    outputs, _ = run(closes)
    for name, warmup in {
        "sma": 2,
        "rsi": 3,
        "plus_di": 3,
        "adx": 5,
        "sar": 1,
        "known_adx": 4,
    }.items():
        assert np.isnan(outputs[name][:warmup]).all()
        assert ((outputs[name][warmup:] >= 0) & (outputs[name][warmup:] <= 100)).all()


def test_rsi_and_adx_are_zero_for_constant_prices():
    outputs, _ = run([5] * 12)
    assert (outputs["rsi"][-1], outputs["adx"][-1]) == (0, 0)


def test_steady_uptrend_maximizes_rsi_and_adx_without_sar_reversal():
    outputs, _ = run(range(1, 13))
    assert (outputs["rsi"][-1], outputs["adx"][-1], outputs["minus_di"][-1]) == (
        100,
        100,
        0,
    )
    assert (outputs["side"][1:] == 1).all()


def test_rsi_matches_hand_computed_values():
    outputs, _ = run([10, 12, 11, 14, 13], recurrences.relative_strength_index(2))
    assert list(outputs["rsi"][2:]) == pytest.approx(
        [100 / 1.5, 100 * 2 / 2.25, 100 / 1.625]
    )


def test_parabolic_sar_accelerates_and_reverses_to_extreme_point():
    outputs, _ = run(
        [10, 11, 12, 13, 5], recurrences.parabolic_sar(0.1, 0.2, ("sar", "side"))
    )
    assert list(outputs["sar"][1:]) == pytest.approx(
        [9.5, 9.7, 9.7 + 0.2 * (12.5 - 9.7), 13.5]
    )
    assert list(outputs["side"][1:]) == [1, 1, 1, -1]
