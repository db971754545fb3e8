"""Stateful indicators that depend on their own previous value, which a window function cannot express.

Each is a step function that takes a small state and consecutive bars and returns the updated state, so
``Series.scan`` can split a series at any row: between blocks of a long history or streaming micro-batches.
The formulas are Wilder's (New Concepts in Technical Trading Systems, 1978).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from barloom.functions.windows import CONSTANT_WINDOW_TOLERANCE

State = Sequence[float]
Step = Callable[[State, dict[str, np.ndarray]], tuple[list[np.ndarray], State]]

NAN = float("nan")

# After this many lookback periods, a smoothed value is bit-for-bit independent of its initial state.
_CONVERGENCE_LOOKBACKS = 60
_SAR_MEMORY = 500


@dataclass(frozen=True)
class Recurrence:
    """A stateful step function with its input columns, output columns and initial state.

    ``step(state, columns)`` returns one array per output (NaN where undefined) and the next state.
    ``memory`` is the number of rows after which the state rarely depends on its initial value; it only
    affects performance.
    """

    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    start: tuple[float, ...]
    step: Step
    memory: int


def combine_recurrences(*recurrences: Recurrence) -> Recurrence:
    """Combine several recurrences so that they run in a single pass."""
    offsets = np.cumsum([0, *(len(rec.start) for rec in recurrences)]).tolist()

    def step(state, columns):
        results = [
            rec.step(state[start:stop], columns)
            for rec, start, stop in zip(recurrences, offsets, offsets[1:])
        ]
        return [output for outputs, _ in results for output in outputs], [
            x for _, next_state in results for x in next_state
        ]

    return Recurrence(
        inputs=tuple(dict.fromkeys(name for rec in recurrences for name in rec.inputs)),
        outputs=tuple(name for rec in recurrences for name in rec.outputs),
        start=tuple(x for rec in recurrences for x in rec.start),
        step=step,
        memory=max(rec.memory for rec in recurrences),
    )


def lag_recurrence(inner: Recurrence) -> Recurrence:
    """Lag a recurrence's outputs by one bar, so that they only use data available at the bar's open."""
    num_outputs = len(inner.outputs)

    def step(state, columns):
        outputs, next_state = inner.step(state[num_outputs:], columns)
        lagged = [
            _lag_values(values, prev_value)
            for values, prev_value in zip(outputs, state)
        ]
        return lagged, [*(values[-1] for values in outputs), *next_state]

    return Recurrence(
        inner.inputs,
        inner.outputs,
        (NAN,) * num_outputs + inner.start,
        step,
        inner.memory + 1,
    )


def filter_recurrence(flag_column: str, inner: Recurrence) -> Recurrence:
    """Apply a recurrence only to rows where ``flag_column`` is true; skipped rows get null outputs."""

    def step(state, columns):
        mask = columns[flag_column]
        outputs = np.full((len(inner.outputs), len(mask)), NAN)
        if mask.any():
            outputs[:, mask], state = inner.step(
                state, {name: columns[name][mask] for name in inner.inputs}
            )
        return list(outputs), state

    return Recurrence(
        (*inner.inputs, flag_column), inner.outputs, inner.start, step, 2 * inner.memory
    )


def moving_average(
    n: int, name: str = "sma", close_column: str = "close_px"
) -> Recurrence:
    """Compute the simple moving average (SMA) of ``n`` closes for streaming, where earlier rows are unavailable."""

    def step(state, columns):
        closes = np.concatenate([state, columns[close_column]])
        return [
            np.lib.stride_tricks.sliding_window_view(closes[1:], n).mean(axis=1)
        ], closes[-n:]

    return Recurrence((close_column,), (name,), (NAN,) * n, step, n)


def moving_average_with_correlation(
    n: int, names: tuple[str, str] = ("sma", "sma_corr"), close_column: str = "close_px"
) -> Recurrence:
    """Compute the ``n``-bar SMA and the ``n``-bar rolling correlation of the close with the previous bar's SMA.

    Spark recomputes a sliding frame for every row, so this is cheaper when the series is scanned anyway.
    Values are summed oldest first to match Spark.
    """

    def step(state, columns):
        closes = np.concatenate([state, columns[close_column]])
        means = sum(_sliding_windows(closes, n)) / n
        return [
            means[n:],
            _correlation(
                _sliding_windows(closes[n:], n), _sliding_windows(means[:-1], n)
            ),
        ], closes[1 - 2 * n :]

    return Recurrence((close_column,), names, (NAN,) * (2 * n - 1), step, 2 * n)


def relative_strength_index(
    n: int, name: str = "rsi", close_column: str = "close_px"
) -> Recurrence:
    """Compute the RSI from bar ``n`` onward: smoothed gains as a percentage of smoothed gains plus losses."""

    def step(state, columns):
        change = columns[close_column] - _lag_values(columns[close_column], state[0])
        gains, gain_state = _smoothed_mean(np.maximum(change, 0), n, state[1:3])
        losses, loss_state = _smoothed_mean(np.maximum(-change, 0), n, state[3:5])
        total_movement = gains + losses
        rsi = np.where(total_movement == 0, 0.0, _percent(gains, total_movement))
        return [rsi], [columns[close_column][-1], *gain_state, *loss_state]

    return Recurrence(
        (close_column,), (name,), (NAN, 0, 0, 0, 0), step, _CONVERGENCE_LOOKBACKS * n
    )


def average_directional_index(
    n: int, names: tuple[str, ...] = ("adx",), range_from_open: bool = False
) -> Recurrence:
    """Compute the ADX (trend strength) from bar ``2n - 1`` onward; a second and third name add +DI and -DI.

    With ``range_from_open``, a bar's true range uses its own open instead of the previous close.
    """
    reference_column = "open_px" if range_from_open else "close_px"

    def step(state, columns):
        high = columns["high_px"]
        low = columns["low_px"]
        reference = columns[reference_column]
        last_bar = [high[-1], low[-1], reference[-1]]
        up_move = high - _lag_values(high, state[0])
        down_move = _lag_values(low, state[1]) - low
        if not range_from_open:
            reference = _lag_values(reference, state[2])
        true_range = np.maximum(
            high - low, np.maximum(abs(high - reference), abs(low - reference))
        )
        true_range[np.isnan(up_move)] = NAN
        plus_dm, plus_state = _smoothed_sum(
            np.maximum(up_move, 0) * (up_move > down_move), n, state[3:5]
        )
        minus_dm, minus_state = _smoothed_sum(
            np.maximum(down_move, 0) * (down_move > up_move), n, state[5:7]
        )
        smoothed_tr, tr_state = _smoothed_sum(true_range, n, state[7:9])
        plus_di = _percent(plus_dm, smoothed_tr)
        minus_di = _percent(minus_dm, smoothed_tr)
        valid_mask = ~np.isnan(smoothed_tr)
        adx, adx_state = _smoothed_mean(
            _percent(abs(plus_di - minus_di), plus_di + minus_di),
            n,
            state[9:11],
            valid_mask,
        )
        return [adx, plus_di, minus_di][: len(names)], [
            *last_bar,
            *plus_state,
            *minus_state,
            *tr_state,
            *adx_state,
        ]

    initial_state = (NAN,) * 3 + (0,) * 8
    return Recurrence(
        ("high_px", "low_px", reference_column),
        names,
        initial_state,
        step,
        _CONVERGENCE_LOOKBACKS * n,
    )


def parabolic_sar(
    acceleration: float = 0.2, maximum: float = 0.2, names: tuple[str, ...] = ("sar",)
) -> Recurrence:
    """Compute the stop-and-reverse (SAR) level from bar 1 onward; a second name adds the side (1 long, -1 short)."""
    initial_factor = min(acceleration, maximum)

    def step(state, columns):
        prev_high, prev_low, side, stop, extreme, factor = map(float, state)
        stops, sides = [], []
        for high, low in zip(columns["high_px"].tolist(), columns["low_px"].tolist()):
            if not side and not np.isnan(prev_high):
                is_downtrend = prev_low - low > max(high - prev_high, 0)
                side, stop, extreme = (
                    (-1, prev_high, low) if is_downtrend else (1, prev_low, high)
                )
                prev_high, prev_low = high, low
            if side > 0 and low <= stop:
                side = -1
                stop = max(extreme, prev_high, high)
                extreme = low
                factor = initial_factor
            elif side < 0 and high >= stop:
                side = 1
                stop = min(extreme, prev_low, low)
                extreme = high
                factor = initial_factor
            elif high > extreme if side > 0 else low < extreme:
                extreme = high if side > 0 else low
                factor = min(factor + acceleration, maximum)
            stops.append(stop)
            sides.append(side or NAN)
            stop += factor * (extreme - stop)
            stop = min(stop, prev_low, low) if side > 0 else max(stop, prev_high, high)
            prev_high, prev_low = high, low
        outputs = [
            np.array(values, dtype=float) for values in (stops, sides)[: len(names)]
        ]
        return outputs, [prev_high, prev_low, side, stop, extreme, factor]

    return Recurrence(
        ("high_px", "low_px"),
        names,
        (NAN, NAN, 0, NAN, NAN, initial_factor),
        step,
        _SAR_MEMORY,
    )


def _lag_values(values: np.ndarray, prev_value: float) -> np.ndarray:
    return np.concatenate([[prev_value], values[:-1]])


def _sliding_windows(values: np.ndarray, n: int) -> np.ndarray:
    """Return a view with one column per sliding window of ``n`` values."""
    return np.lib.stride_tricks.sliding_window_view(values, len(values) - n + 1)


def _correlation(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Compute column-wise Pearson correlation (Welford, 1962); NaN if a value is missing or a column is constant."""
    mean_x, mean_y, m2_x, m2_y, comoment = np.zeros((5, xs.shape[1]))
    with np.errstate(all="ignore"):
        for count, (x, y) in enumerate(zip(xs, ys), 1):
            delta_x, delta_y = x - mean_x, y - mean_y
            update_x, update_y = delta_x / count, delta_y / count
            mean_x += update_x
            mean_y += update_y
            m2_x += delta_x * (delta_x - update_x)
            m2_y += delta_y * (delta_y - update_y)
            comoment += delta_x * (y - mean_y)
        stddev_product = np.sqrt(m2_x / len(xs) * (m2_y / len(xs)))
        has_variance = (
            np.ptp(xs, axis=0) > CONSTANT_WINDOW_TOLERANCE * abs(mean_x)
        ) & (np.ptp(ys, axis=0) > CONSTANT_WINDOW_TOLERANCE * abs(mean_y))
        return np.where(
            has_variance & (stddev_product != 0),
            np.maximum(np.fmin(comoment / len(xs) / stddev_product, 1), -1),
            NAN,
        )


def _percent(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return 100 * (numerator / np.where(denominator == 0, NAN, denominator))


def _accumulate_warmup(
    values: np.ndarray, warmup_size: int, state: State
) -> tuple[int, float, list[float]]:
    """Sum values until the count reaches ``warmup_size``; return the count, total and remaining values."""
    count, total = int(state[0]), float(state[1])
    warmup_values = values[: warmup_size - count].tolist()
    for value in warmup_values:
        total += value if value == value else 0.0
    return count + len(warmup_values), total, values[len(warmup_values) :].tolist()


def _left_pad(values: list[float], length: int) -> np.ndarray:
    padded = np.full(length, NAN)
    padded[length - len(values) :] = values
    return padded


def _smoothed_sum(values: np.ndarray, n: int, state: State) -> tuple[np.ndarray, State]:
    """Compute Wilder's smoothed sum, seeded with ``n - 1`` values and decaying by ``1 / n`` per new value."""
    count, smoothed, remaining = _accumulate_warmup(
        values[~np.isnan(values)], n - 1, state
    )
    results = [smoothed := smoothed - smoothed / n + value for value in remaining]
    return _left_pad(results, len(values)), (count, smoothed)


def _smoothed_mean(
    values: np.ndarray, n: int, state: State, valid_mask: np.ndarray | None = None
) -> tuple[np.ndarray, State]:
    """Compute Wilder's moving average, seeded with ``n`` values.

    A NaN selected by ``valid_mask`` counts as 0 during warm-up and leaves the average unchanged afterwards.
    """
    count, smoothed, remaining = _accumulate_warmup(
        values[~np.isnan(values) if valid_mask is None else valid_mask], n, state
    )
    results = [smoothed := smoothed / n] if state[0] < count == n else []
    prev_weight = n - 1.0
    results += [
        smoothed := (smoothed * prev_weight + value) / n if value == value else smoothed
        for value in remaining
    ]
    return _left_pad(results, len(values)), (count, smoothed)
