"""Returns, technical indicators and the feature tables built from them."""

from __future__ import annotations

from collections.abc import Sequence

from barloom.functions import labels
from barloom.functions.dates import quarter_flags
from barloom.functions.recurrences import (
    Recurrence,
    moving_average_with_correlation,
    lag_recurrence,
    average_directional_index,
    parabolic_sar,
    relative_strength_index,
    combine_recurrences,
)
from barloom.functions.values import all_present, clip, positive_or_null
from barloom.functions.windows import (
    following,
    forward_log_return,
    forward_simple_return,
    log_return,
    previous,
    rolling,
    rolling_correlation,
    rolling_sums_and_stddevs,
)
from barloom.operators import wilder
from barloom.operators.frames import explode_variants
from barloom.operators.series import Series
from barloom.operators.splits import TRAIN_SHARE, split_chronologically

SPREADS = {"open_close": "open_px - close_px", "high_low": "high_px - low_px"}
DAILY_INDICATORS = ("adx", "rsi", "sma")
MOMENTUM_WINDOWS = (5, 10, 20, 40)
MOMENTUM_FEATURES = (
    "ret1",
    *(f"ret{n}" for n in MOMENTUM_WINDOWS),
    *(f"std{n}" for n in MOMENTUM_WINDOWS),
    "volume",
)
PREVIOUS_BAR = {
    "prev_close": previous("close_px"),
    "prev_high": previous("high_px"),
    "prev_low": previous("low_px"),
    "open_change": f"open_px - {previous('open_px')}",
    "open_gap": f"open_px - {previous('close_px')}",
}

# Quantiles of the training forward returns: bars below the first are labelled sell, and above the second buy.
SELL_QUANTILE = 0.34
BUY_QUANTILE = 0.66


def lagged_return_names(lookback: int) -> list[str]:
    """Return the names of the ``lookback - 1`` lagged return columns."""
    return [f"ret_lag{lag}" for lag in range(1, lookback)]


def intraday_feature_names(lookback: int) -> list[str]:
    """Return the names of the ``lookback + 10`` feature columns in ``intraday_model_table``."""
    return [
        "open_px",
        *PREVIOUS_BAR,
        *lagged_return_names(lookback),
        "sma",
        "sma_corr",
        "sar",
        "rsi",
        "adx",
    ]


def with_forward_return(bars: Series, price: str) -> Series:
    """Add ``fwd_ret``, the log return to the next bar; null on the last bar."""
    return bars.with_windows({"fwd_ret": forward_log_return(price)}, after=1)


def with_direction(bars: Series, down: int = -1) -> Series:
    """Add ``label`` (1 if the next close is higher, otherwise ``down``) and the close-to-close ``fwd_ret``."""
    label = labels.direction("close_px", following("close_px"), down)
    return bars.with_windows(
        {"label": label, "fwd_ret": forward_log_return("close_px")}, after=1
    )


def with_daily_returns(bars: Series) -> Series:
    """Add trailing, forward and cumulative returns; each is null if the current or adjacent price is missing."""
    returns = {
        "log_ret": log_return("adj_close"),
        "fwd_log_ret": forward_log_return("close_px"),
        "fwd_simple_ret": forward_simple_return("close_px"),
    }
    bars = bars.with_columns(
        adj_close=positive_or_null("adj_close"), close_px=positive_or_null("close_px")
    )
    bars = bars.with_windows(returns, before=1, after=1).with_running(
        cum_log_ret="log_ret"
    )
    return bars.with_columns(cum_log_ret="if(log_ret IS NULL, NULL, cum_log_ret)")


def _lag_stages(lookback: int) -> list[dict[str, str]]:
    lags = {
        name: previous("fwd_ret", lag)
        for lag, name in enumerate(lagged_return_names(lookback), 1)
    }
    return [{"fwd_ret": forward_log_return("open_px")}, lags]


def _sma_stages(lookback: int) -> list[dict[str, str]]:
    return [
        {
            "sma": rolling("avg", "close_px", lookback, skip=1),
            "prev_close": previous("close_px"),
        },
        {"prev_sma": previous("sma")},
        {"sma_corr": rolling_correlation("prev_close", "prev_sma", lookback)},
        {"sma_corr": clip("sma_corr", -1, 1)},
    ]


def with_lagged_returns(bars: Series, lookback: int = 10) -> Series:
    """Add the open-to-open ``fwd_ret`` and its lags."""
    return bars.with_windows(*_lag_stages(lookback), before=lookback, after=1)


def with_gaps_and_lags(bars: Series, lookback: int = 10) -> Series:
    """Add the previous bar's prices, the opening gaps, the open-to-open ``fwd_ret`` and its lags."""
    forward_return, lags = _lag_stages(lookback)
    return bars.with_windows(
        PREVIOUS_BAR | forward_return, lags, before=lookback, after=1
    )


def with_sma_correlation(bars: Series, lookback: int = 10) -> Series:
    """Add ``sma``, the moving average of prior closes, and ``sma_corr``, its rolling correlation with the close."""
    return bars.with_windows(*_sma_stages(lookback), before=2 * lookback)


def _rsi_adx_recurrence(lookback: int, suffix: str = "") -> Recurrence:
    return combine_recurrences(
        relative_strength_index(lookback, f"rsi{suffix}"),
        average_directional_index(lookback, (f"adx{suffix}",), range_from_open=True),
    )


def indicators_by_lookback(bars: Series, lookbacks: Sequence[int]) -> Series:
    """Return one row per bar and ``lookback`` with ``sma``, ``rsi`` and ``adx`` as of the bar's open."""
    sma_exprs = {f"sma{n}": rolling("avg", "close_px", n, skip=1) for n in lookbacks}
    wide = bars.with_windows(sma_exprs, before=max(lookbacks))
    wide = wide.scan(
        lag_recurrence(
            combine_recurrences(*(_rsi_adx_recurrence(n, str(n)) for n in lookbacks))
        )
    )
    columns = {
        n: {name: f"{name}{n}" for name in ("sma", "rsi", "adx")} for n in lookbacks
    }
    return wide.fan_out("lookback", explode_variants("lookback", columns)).select(
        "sma", "rsi", "adx"
    )


def with_signal_labels(series: Series) -> Series:
    """Add a buy, hold or sell ``label`` using ``fwd_ret`` quantiles computed from the training rows only."""
    series = series.with_quantiles(
        "if(is_train, fwd_ret, NULL)", low_cut=SELL_QUANTILE, high_cut=BUY_QUANTILE
    )
    return series.with_columns(
        label=labels.three_way_label("fwd_ret", "low_cut", "high_cut")
    )


def signal_label_table(bars: Series) -> Series:
    """Compute the forward return, train/test split, thresholds and label for each intraday bar that has a next bar."""
    returns = (
        with_forward_return(bars, "open_px")
        .where("fwd_ret IS NOT NULL")
        .select("fwd_ret")
    )
    return with_signal_labels(
        split_chronologically(returns).select("fwd_ret", "is_train")
    )


def intraday_features(
    bars: Series, lookback: int = 10, required_cols: Sequence[str] = ()
) -> Series:
    """Compute the features, ``fwd_ret`` and series length ``n_bars``, dropping bars with missing features."""
    features = intraday_feature_names(lookback)
    indicators = combine_recurrences(
        _rsi_adx_recurrence(lookback),
        parabolic_sar(),
        moving_average_with_correlation(lookback),
    )
    series = with_gaps_and_lags(
        bars.scan(lag_recurrence(indicators)).numbered(), lookback
    )
    return series.where(all_present([*features, *required_cols])).select(
        *features, "fwd_ret", "n_rows AS n_bars"
    )


def intraday_model_table(
    bars: Series, lookback: int = 10, train_ratio: float = TRAIN_SHARE
) -> Series:
    """Build the features as of each bar's open, with ``fwd_ret``, a chronological split and the three-way ``label``.

    The training set size is a fraction of all bars, counted before the warm-up rows are dropped, so
    a long lookback can leave a series without test rows.
    """
    series = with_signal_labels(
        split_chronologically(
            intraday_features(bars, lookback, ["fwd_ret"]), train_ratio, of="n_bars"
        )
    )
    label_cols = ("fwd_ret", "is_train", "label", "low_cut", "high_cut")
    return series.select(
        *intraday_feature_names(lookback), *label_cols, "row_no", "n_rows", "n_train"
    )


def direction_table(bars: Series) -> Series:
    """Compute each daily bar's two spreads, next-day direction and return, and train/test split."""
    series = split_chronologically(with_direction(bars)).with_columns(**SPREADS)
    return series.select(*SPREADS, "label", "is_train", "fwd_ret", "n_train")


def indicator_table(bars: Series, lookback: int = 14, sma_window: int = 20) -> Series:
    """Compute daily ``adx``, ``rsi``, ``sma``, the simple ``fwd_ret`` and its labels, dropping incomplete rows."""
    windows = {
        "sma": rolling("avg", "close_px", sma_window),
        "fwd_ret": forward_simple_return("close_px"),
    }
    series = bars.select("high_px", "low_px", "close_px").with_windows(
        windows, before=sma_window - 1, after=1
    )
    series = wilder.with_indicators(series, lookback)
    return series.where(all_present([*DAILY_INDICATORS, "fwd_ret"])).select(
        *DAILY_INDICATORS,
        "fwd_ret",
        f"{labels.up_label('fwd_ret')} AS up_label",
        f"{labels.return_class('fwd_ret')} AS return_class",
    )


def momentum_table(bars: Series, train_ratio: float = TRAIN_SHARE) -> Series:
    """Compute daily momentum and volatility features and ``fwd_ret``, then split complete rows chronologically.

    Returns use the adjusted close. Bars missing it are kept during windowing, so no window spans a gap.
    """
    first_stage, *later_stages = rolling_sums_and_stddevs(
        "ret1", MOMENTUM_WINDOWS, total="ret", deviation="std"
    )
    stages = [
        {"ret1": log_return("price")},
        first_stage | {"fwd_ret": following("ret1")},
        *later_stages,
    ]
    series = bars.select(f"{positive_or_null('adj_close')} AS price", "volume")
    series = series.with_windows(*stages, before=max(MOMENTUM_WINDOWS), after=1).select(
        *MOMENTUM_FEATURES, "fwd_ret"
    )
    series = series.where(
        all_present([f"ret{max(MOMENTUM_WINDOWS)}", "volume", "fwd_ret"])
    )
    return split_chronologically(series, train_ratio).select(
        *MOMENTUM_FEATURES, "fwd_ret", "is_train"
    )


def with_seasonal_design(reports: Series) -> Series:
    """Add ``log_revenue`` (null unless revenue is positive), quarter flags and the trend term ``row_no``."""
    return reports.numbered().with_columns(
        log_revenue="ln(revenue)", **quarter_flags("period_date")
    )
