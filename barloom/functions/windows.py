"""Window expressions for ``Series.with_windows``. Frames are row-based, not time-based."""

from __future__ import annotations

import math
from collections.abc import Sequence

# Placeholder that the series replaces with its PARTITION BY and ORDER BY clauses.
SERIES = "{series}"

ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# A window whose range is at most this fraction of its mean is constant up to rounding error.
CONSTANT_WINDOW_TOLERANCE = 1e-10


def window(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a SQL window specification."""
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def previous(x: str, offset: int = 1) -> str:
    """Return the value lagged by ``offset`` rows."""
    return f"lag({x}, {offset}) OVER ({SERIES})"


def following(x: str) -> str:
    """Return the value from the next row."""
    return f"lead({x}) OVER ({SERIES})"


def log_return(price: str) -> str:
    """Compute ln(price / previous price)."""
    return f"ln({price} / {previous(price)})"


def forward_log_return(price: str) -> str:
    """Compute ln(next price / price)."""
    return f"ln({following(price)} / {price})"


def forward_simple_return(price: str) -> str:
    """Compute next price / price - 1."""
    return f"({following(price)} / {price} - 1)"


def rolling_aggregate(aggregate: str, window_size: int, skip: int = 0) -> str:
    """Aggregate over a frame of up to ``window_size`` rows ending ``skip`` rows before the current row."""
    frame_end = f"{skip} PRECEDING" if skip else "CURRENT ROW"
    return f"{aggregate} OVER ({SERIES} ROWS BETWEEN {window_size + skip - 1} PRECEDING AND {frame_end})"


def rolling(function: str, x: str, window_size: int, skip: int = 0) -> str:
    """Compute ``function(x)`` over a trailing window; null unless it has ``window_size`` non-null values."""
    is_full = f"{rolling_aggregate(f'count({x})', window_size, skip)} = {window_size}"
    return f"if({is_full}, {rolling_aggregate(f'{function}({x})', window_size, skip)}, NULL)"


def rolling_sums_and_stddevs(
    x: str, window_sizes: Sequence[int], total: str, deviation: str
) -> list[dict[str, str]]:
    """Build stages that add a rolling sum and sample standard deviation per window size; null for partial windows.

    Column names are the prefix ``total`` or ``deviation`` followed by the window size. Spark recomputes a sliding
    frame for every row, so only one short frame is evaluated and its lagged results are combined into each window.
    """
    step = math.gcd(*window_sizes)
    offsets = range(0, max(window_sizes), step)
    lagged_stats = {
        f"{name}{offset}": previous(name, offset)
        for offset in offsets
        for name in ("_sum", "_variance")
    }
    sums, stddevs = {}, {}
    for n in window_sizes:
        sums[f"{total}{n}"] = " + ".join(
            f"_sum{offset}" for offset in offsets[: n // step]
        )
        mean_deltas = {
            offset: f"(_sum{offset} * {1 / step}D - {total}{n} * {1 / n}D)"
            for offset in offsets[: n // step]
        }
        variance_terms = " + ".join(
            f"_variance{offset} + {delta} * {delta}"
            for offset, delta in mean_deltas.items()
        )
        stddevs[f"{deviation}{n}"] = f"sqrt(({variance_terms}) * {step} / {n - 1})"
    return [
        {
            "_sum": rolling("sum", x, step),
            "_variance": rolling_aggregate(f"var_pop({x})", step),
        },
        lagged_stats,
        sums,
        stddevs,
    ]


def rolling_correlation(x: str, y: str, window_size: int) -> str:
    """Compute Pearson correlation over ``window_size`` rows; null if a value is missing or an input is constant."""

    def over(aggregate: str) -> str:
        return rolling_aggregate(aggregate, window_size)

    def has_variance(v: str) -> str:
        return f"{over(f'max({v})')} - {over(f'min({v})')} > {CONSTANT_WINDOW_TOLERANCE} * abs({over(f'avg({v})')})"

    # The built-in corr raises on a constant window under ANSI mode, even when guarded by a condition.
    stddev_product = f"sqrt({over(f'var_pop({x})')} * {over(f'var_pop({y})')})"
    correlation = f"try_divide({over(f'covar_pop({x}, {y})')}, {stddev_product})"
    return f"if({over(f'count({x}, {y})')} = {window_size} AND {has_variance(x)} AND {has_variance(y)}, {correlation}, NULL)"
