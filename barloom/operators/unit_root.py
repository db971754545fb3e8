"""The augmented Dickey-Fuller (ADF) test with a constant.

Each block of a series reduces its rows of the maximum-lag regression matrix to the R factor of a QR
decomposition. These factors are merged by stacking and factorizing again (tall-skinny QR). The final
factor also gives the fit for every lower lag order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barloom.operators.layout import Block, SeriesAggregator
from barloom.operators.series import Series

MIN_ROWS = 4

# MacKinnon (1994): polynomial coefficients, lowest power first, that map tau to a normal quantile
# on either side of TAU_SWITCH, and the limits beyond which the p-value is 0 or 1.
SMALL_TAU_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_TAU_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
TAU_SWITCH, TAU_MIN, TAU_MAX = -1.61, -18.83, 2.74

# A column is collinear if projecting out the preceding columns leaves at most this fraction of its norm.
_COLLINEARITY_TOLERANCE = 1e-9


def unit_root_test(series: Series, value: str) -> DataFrame:
    """Run the ADF test on each series, returning ``n_lags`` (selected by AIC), ``n_obs``, ``tau`` and ``p_value``.

    The maximum lag follows Schwert's rule, 12 * (N / 100) ** 0.25. Series that are too short, collinear or
    perfectly fitted are omitted.
    """

    def get_max_lags(n_rows: int) -> int:
        return max(min(math.ceil(12 * (n_rows / 100) ** 0.25), n_rows // 2 - 2), 0)

    def summarize_block(block: Block) -> np.ndarray:
        lags = get_max_lags(block.n_rows)
        levels = block.columns["_level"]
        presample = np.zeros(lags + 1)
        block_presample = presample[block.index * block.size :][
            : len(levels) - block.borrowed
        ]
        block_presample[:] = levels[block.borrowed :][: len(block_presample)]
        r_factor = _qr_r_factor(
            _build_regression_matrix(levels[max(block.borrowed - lags - 1, 0) :], lags)
        )
        return np.concatenate([presample, r_factor.ravel()])

    def merge_summaries(summaries: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
        presamples, r_factors = zip(
            *(_unpack_summary(summary, get_max_lags(n_rows)) for summary in summaries)
        )
        return np.concatenate(
            [sum(presamples), _qr_r_factor(np.vstack(r_factors)).ravel()]
        )

    def finalize(summary: np.ndarray, n_rows: int) -> dict[str, list] | None:
        return (
            _run_adf_test(*_unpack_summary(summary, get_max_lags(n_rows)), n_rows)
            if n_rows >= MIN_ROWS
            else None
        )

    centred = series.with_totals(_mean=f"avg({value})").select(
        f"{value} - _mean AS _level"
    )
    result_schema = "n_lags int, n_obs bigint, tau double, p_value double"
    overlap = get_max_lags(centred.longest_in_blocks()) + 1
    return centred.summarize(
        SeriesAggregator(
            ["_level"],
            summarize_block,
            finalize,
            result_schema,
            merge_summaries,
            before=overlap,
        )
    )


def unit_root_p_value(tau: float) -> float:
    """Return MacKinnon's approximate left-tail p-value for ``tau`` under the unit root null hypothesis."""
    if not TAU_MIN <= tau <= TAU_MAX:
        return float(tau > TAU_MAX)
    quantile = sum(
        c * tau**power
        for power, c in enumerate(
            SMALL_TAU_COEFFICIENTS if tau <= TAU_SWITCH else LARGE_TAU_COEFFICIENTS
        )
    )
    return math.erfc(-quantile / math.sqrt(2)) / 2


def _unpack_summary(summary: np.ndarray, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the presample (the first ``lags + 1`` values) and the regression's R factor for the remaining rows."""
    return summary[: lags + 1], summary[lags + 1 :].reshape(lags + 3, lags + 3)


def _build_regression_matrix(levels: np.ndarray, lags: int) -> np.ndarray:
    """Build a matrix with columns: constant, lagged level, ``lags`` lagged differences and the target difference."""
    if len(levels) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(levels), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), levels[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _qr_r_factor(matrix: np.ndarray) -> np.ndarray:
    n_cols = matrix.shape[1]
    return np.linalg.qr(
        np.vstack([matrix, np.zeros((max(n_cols - len(matrix), 0), n_cols))]), mode="r"
    )


def _run_adf_test(
    presample: np.ndarray, r_factor: np.ndarray, n_rows: int
) -> dict[str, list] | None:
    if (
        abs(np.diag(r_factor))
        <= _COLLINEARITY_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    ).any():
        return None
    rss_by_lag = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    lags = int(
        np.argmin(
            (n_rows - len(presample)) * np.log(rss_by_lag)
            + 2 * np.arange(len(presample))
        )
    )
    # A lower lag order makes some presample rows usable, so include them in the refit. Placing the lagged
    # level last among the regressors lets its t-statistic be read directly from the R factor.
    refit_matrix = np.vstack(
        [r_factor[:, [*range(lags + 2), -1]], _build_regression_matrix(presample, lags)]
    )
    refit_r = _qr_r_factor(refit_matrix[:, [0, *range(2, lags + 2), 1, -1]])
    n_obs = n_rows - 1 - lags
    tau = float(
        np.sign(refit_r[-2, -2])
        * refit_r[-2, -1]
        / abs(refit_r[-1, -1])
        * math.sqrt(n_obs - lags - 2)
    )
    return {
        "n_lags": [lags],
        "n_obs": [n_obs],
        "tau": [tau],
        "p_value": [unit_root_p_value(tau)],
    }
