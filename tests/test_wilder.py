"""Test Wilder smoothing with window functions against a row-by-row reference implementation."""

from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from barloom.operators.series import Series
from tests.compare import to_pandas

INDICATORS = ["rsi", "adx", "plus_di", "minus_di"]


@pytest.fixture(scope="module")
def bars():
    """Return a long random walk with 700 flat bars, a series that starts flat, a constant series and a single bar."""
    random_walk = 100 * np.exp(
        np.cumsum(np.random.default_rng(3).normal(0, 0.01, 2200))
    ).round(4)
    closes = {
        "long": np.r_[random_walk[:500], [random_walk[500]] * 700, random_walk[500:]],
        "late": np.r_[[100.0] * 60, random_walk[:90]],
    }
    closes |= {"flat": [5.0] * 40, "one": [1.0]}
    pdf = pd.concat(
        pd.DataFrame({"k": k, "close_px": prices}) for k, prices in closes.items()
    ).reset_index(names="t")
    abs_change = pdf.groupby("k").close_px.diff().abs().fillna(0)
    return pdf.assign(
        high_px=pdf.close_px + 0.7 * abs_change, low_px=pdf.close_px - 0.2 * abs_change
    )


@pytest.mark.parametrize(
    ("kept", "most_rows"),
    [(0.0, 9000), (1e-100, 9000), (0.5, 9000), (0.5, 500), (0.999, 500)],
)
def test_decaying_sums_match_recurrence_even_near_zero(
    spark, task_rows, bars, kept, most_rows
):
    task_rows(most_rows)
    series = Series.of(spark.createDataFrame(bars), ["k"], ["t"]).numbered()
    actual = to_pandas(
        series.with_decaying_sums(kept, level="nullif(high_px - low_px, 0)").frame()
    ).sort_values("t")
    for _, group in actual.groupby("k"):
        expected = list(
            accumulate(group.high_px - group.low_px, lambda acc, x: kept * acc + x)
        )
        assert np.allclose(group.level, expected, rtol=1e-12, atol=1e-300)
