"""Exponentially decaying sums, implemented as a prefix scan with window functions.

The recurrence is ``s[t] = decay * s[t - 1] + value[t]``. Unrolled, ``s[t]`` is the sum of
``decay ** (t - j) * value[j]``, which is an ordinary running sum once the values are divided by ``decay ** j``. That
power quickly underflows a double, so rows are split into segments short enough to keep it in range, and each segment
then adds the decayed sums of the previous two. Older weights have decayed to below the smallest double.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions.values import number
from barloom.functions.windows import CUMULATIVE_ROWS, window
from barloom.operators.frames import with_columns

# A sum decays by this many bits per segment. Values are scaled up or down by at most half as many bits (about 1e84).
STRETCH_BITS = 560


def with_decaying_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    decay: float,
    values: Mapping[str, str],
) -> DataFrame:
    """Add each value's decaying sum, starting at 0. ``position`` must number each group's rows from 0 without gaps."""
    if not 0 <= decay < 1:
        raise ValueError(
            f"the share that is kept must be at least 0 and below 1, not {decay}"
        )
    values = {name: f"zeroifnull(double({sql}))" for name, sql in values.items()}
    if decay == 0:
        return with_columns(df, **values)
    span = math.ceil(STRETCH_BITS / -math.log2(decay))
    df = with_columns(
        df, _stretch=f"({position}) DIV {span}", _step=f"({position}) % {span}"
    )
    df = with_columns(
        df, _scale=f"power({number(decay)}, _step - {number((span - 1) / 2)})"
    )
    within = f"{window([*keys, '_stretch'], ['_step'])} {CUMULATIVE_ROWS}"
    across = window(keys, ["_stretch", "_step"])
    local_sums = {
        f"_own_{name}": f"_scale * sum({sql} / _scale) OVER ({within})"
        for name, sql in values.items()
    }

    def add_carry(column: str) -> str:
        end_sum = f"last(if(_step = {span - 1}, {column}, NULL), true) OVER ({across} ROWS BETWEEN UNBOUNDED PRECEDING"
        lag1_sum, lag2_sum = (
            f"zeroifnull({end_sum} AND {offset} PRECEDING))" for offset in (1, span + 1)
        )
        carry = f"power({number(decay)}, _step + 1) * ({lag1_sum} + {number(decay**span)} * {lag2_sum})"
        return f"if(_stretch = 0, {column}, {column} + {carry})"

    sums = dict(zip(values, map(add_carry, local_sums)))
    return with_columns(with_columns(df, **local_sums), **sums).drop(
        "_stretch", "_step", "_scale", *local_sums
    )
