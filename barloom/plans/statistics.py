"""Time series statistics: moments, quantiles, trend, autocorrelation and stationarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.bars import IS_CLEAN_BAR
from barloom.functions.labels import SEGMENT
from barloom.functions.values import array, number
from barloom.operators import trend, unit_root
from barloom.operators.correlogram import correlogram
from barloom.operators.features import with_forward_return
from barloom.operators.frames import (
    deduplicate_and_split_by_size,
    find_missing_keys,
    union,
    explode_variants,
    with_columns,
)
from barloom.operators.series import Series
from barloom.operators.splits import split_chronologically
from barloom.operators.summaries import head_and_tail
from barloom.sources.feeds import (
    read_daily_closes,
    read_intraday_series,
    read_revenue_series,
)
from barloom.sources.outputs import job
from barloom.sources.tables import DAILY_BARS, INTRADAY_BARS, QUARTERLY_REVENUE

# Quantile levels used by labels and significance tests, in thousandths.
LEVELS_PERMILLE = (25, 340, 660, 950, 975)
_QUANTILE_LEVELS = [level / 1000 for level in LEVELS_PERMILLE]

# The sketch's relative rank error is 1 / accuracy, a tenth of the documented 0.001 bound.
_SKETCH_ACCURACY = 10_000


def series_head_tail(
    spark: SparkSession, data_dir: str, num_bars: int = 5
) -> DataFrame:
    """Return the first and last ``num_bars`` bars of each intraday series."""
    size_groups = deduplicate_and_split_by_size(
        INTRADAY_BARS.read(spark, data_dir), ["symbol"], ["bar_time"], "bar_id"
    )
    preview = union(
        head_and_tail(bars.where(IS_CLEAN_BAR), ["symbol"], "bar_time", num_bars)
        for bars in size_groups
    )
    return preview.selectExpr(
        "symbol", "series_end", "place", "bar_time", "close_px", "volume"
    )


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute endpoints and return statistics for the training, test and full period of each intraday series."""
    bars = split_chronologically(read_intraday_series(spark, data_dir, "open_px"))
    bars = with_forward_return(bars, "open_px").fan_out(
        "segment", f"explode(array({SEGMENT}, 'all')) AS segment"
    )
    return bars.aggregate(
        n_bars="count(*)",
        n_returns="count(fwd_ret)",
        first_time="min(bar_time)",
        last_time="max(bar_time)",
        first_open="min_by(open_px, bar_time)",
        last_open="max_by(open_px, bar_time)",
        mean_ret="avg(fwd_ret)",
        min_ret="min(fwd_ret)",
        std_population="stddev_pop(fwd_ret)",
        std_sample="stddev_samp(fwd_ret)",
    )


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated return quantiles for each intraday series, regardless of its length."""
    return _unpivot_quantiles(
        _load_intraday_returns(spark, data_dir).quantiles("fwd_ret", _QUANTILE_LEVELS)
    )


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the return quantiles with a mergeable sketch, avoiding a sort. Relative rank error is below 0.001."""
    percentile_expr = f"approx_percentile(fwd_ret, {array(map(number, _QUANTILE_LEVELS))}, {_SKETCH_ACCURACY})"
    return _unpivot_quantiles(
        _load_intraday_returns(spark, data_dir).aggregate(
            n_values="count(fwd_ret)", quantiles=percentile_expr
        )
    )


def detrend_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each revenue series into a linear trend and a residual."""
    return trend.with_trend(read_revenue_series(spark, data_dir), "revenue").frame(
        "row_no", "trend", "residual"
    )


def detrend_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend intraday open prices and shift them above zero so that log returns are defined."""
    bars = read_intraday_series(spark, data_dir, "open_px")
    return trend.with_positive_detrended(bars, "open_px").frame("residual", "detrended")


def autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 50) -> DataFrame:
    """Compute the autocorrelation of each intraday close series, with its 95% confidence band."""
    correlations = correlogram(
        read_intraday_series(spark, data_dir, "close_px"), "close_px", max_lag
    )
    return correlations.selectExpr("symbol", "lag_no", "acf", "acf_band AS band")


def partial_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 20
) -> DataFrame:
    """Compute the partial autocorrelation of each intraday close series, to help choose a lookback."""
    correlations = correlogram(
        read_intraday_series(spark, data_dir, "close_px"), "close_px", max_lag, max_lag
    )
    return correlations.where("pacf_band IS NOT NULL").selectExpr(
        "symbol", "lag_no", "pacf", "pacf_band AS band"
    )


def unit_root_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each daily close series.

    Writes the results to ``unit_roots``, and the symbols that cannot be tested to ``untested``.
    """
    with job(spark, output_dir) as outputs:
        adf_results = outputs.write(
            "unit_roots",
            unit_root.unit_root_test(read_daily_closes(spark, data_dir), "close_px"),
        )
        outputs.write(
            "untested", find_missing_keys(DAILY_BARS.read(spark, data_dir), adf_results)
        )
        return adf_results


def seasonality_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_lag: int = 60
) -> DataFrame:
    """Compute autocorrelations, cycle length and unit-root p-value for each revenue series, raw and detrended.

    Writes the results to ``diagnostics``, and the symbols and variants without a p-value to ``untested``.
    """
    key_cols = ["symbol", "variant"]
    variants_expr = explode_variants(
        "variant", {"raw": {"value": "revenue"}, "detrended": {"value": "residual"}}
    )
    with job(spark, output_dir) as outputs:
        series = trend.with_trend(
            read_revenue_series(spark, data_dir), "revenue"
        ).fan_out("variant", variants_expr)
        series = series.with_totals(
            low="min(value)", high="max(value)", largest="max(abs(revenue))"
        )
        series = (
            series.keep_series(f"high - low > {trend.STRAIGHT} * largest")
            .select("value")
            .stored()
        )
        correlations = correlogram(series, "value", max_lag, max_lag).where(
            "lag_no > 0"
        )
        peak_acf_expr = "min(if(lag_no > 1, struct(-round(acf, 9), lag_no), NULL))"
        correlations = with_columns(
            correlations,
            cycle_lag=f"({peak_acf_expr} OVER (PARTITION BY symbol, variant)).lag_no",
        )
        correlations = correlations.join(
            unit_root.unit_root_test(series, "value"), key_cols, "left"
        )
        diagnostics = outputs.write(
            "diagnostics",
            correlations.selectExpr(
                *key_cols, "lag_no", "acf", "pacf", "cycle_lag", "p_value"
            ),
        )
        expected_keys = QUARTERLY_REVENUE.read(spark, data_dir).selectExpr(
            "symbol", "explode(array('raw', 'detrended')) AS variant"
        )
        outputs.write(
            "untested",
            find_missing_keys(
                expected_keys, diagnostics.where("p_value IS NOT NULL"), key_cols
            ),
        )
        return diagnostics


def _load_intraday_returns(spark: SparkSession, data_dir: str) -> Series:
    return with_forward_return(
        read_intraday_series(spark, data_dir, "open_px"), "open_px"
    )


def _unpivot_quantiles(quantiles: DataFrame) -> DataFrame:
    exploded = quantiles.selectExpr(
        "symbol", "n_values", "posexplode(quantiles) AS (place, quantile_ret)"
    )
    return exploded.selectExpr(
        "symbol",
        f"{array(LEVELS_PERMILLE)}[place] AS level_permille",
        "n_values AS n_returns",
        "quantile_ret",
    )
