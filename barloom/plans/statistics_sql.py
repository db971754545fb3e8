"""The results of ``barloom.plans.statistics`` in DuckDB SQL."""

from barloom.plans.feeds_sql import INTRADAY, INTRADAY_RETURNS, REVENUE


def _linear_trend_sql(column: str) -> str:
    window = "OVER (PARTITION BY symbol)"
    return f"if(n = 1, {column}, regr_intercept({column}, i) {window} + regr_slope({column}, i) {window} * i)"


SERIES_HEAD_TAIL = f"""
    SELECT symbol, series_end, place::INT AS place, bar_time, close_px, volume
    FROM (SELECT *, unnest(['head', 'tail']) AS series_end, unnest([i + 1, n - i]) AS place FROM {INTRADAY})
    WHERE place <= 5"""

RETURN_MOMENTS = f"""
    SELECT symbol, part AS segment, count(*) AS n_bars, count(fwd_ret) AS n_returns, min(bar_time) AS first_time,
           max(bar_time) AS last_time, arg_min(open_px, i) AS first_open, arg_max(open_px, i) AS last_open,
           avg(fwd_ret) AS mean_ret, min(fwd_ret) AS min_ret, stddev_pop(fwd_ret) AS std_population,
           stddev_samp(fwd_ret) AS std_sample
    FROM (SELECT *, unnest([segment, 'all']) AS part FROM {INTRADAY_RETURNS}) GROUP BY symbol, part"""

RETURN_QUANTILES = f"""
    SELECT symbol, unnest([25, 340, 660, 950, 975]) AS level_permille, count(*) AS n_returns,
           unnest(quantile_cont(fwd_ret, [0.025, 0.34, 0.66, 0.95, 0.975])) AS quantile_ret
    FROM {INTRADAY_RETURNS} WHERE fwd_ret IS NOT NULL GROUP BY symbol"""

DETREND_LINEAR = f"""
    SELECT symbol, period_date, i AS row_no, {_linear_trend_sql("revenue")} AS trend, revenue - trend AS residual
    FROM {REVENUE}"""

DETREND_POSITIVE = f"""
    SELECT symbol, bar_time, residual,
           if(max(abs(residual)) OVER s > 1e-9 * avg(open_px) OVER s,
              residual + 1.1 * abs(min(residual) OVER s), NULL) AS detrended
    FROM (SELECT *, open_px - {_linear_trend_sql("open_px")} AS residual FROM {INTRADAY})
    WINDOW s AS (PARTITION BY symbol)"""

AUTOCORRELATION = f"""
    WITH centred AS MATERIALIZED (
        SELECT symbol, i, n, close_px - avg(close_px) OVER s AS x FROM {INTRADAY}
        WINDOW s AS (PARTITION BY symbol) QUALIFY min(close_px) OVER s < max(close_px) OVER s),
    products AS (
        SELECT a.symbol, lag_no, a.n, sum(a.x * b.x) AS total
        FROM (SELECT *, unnest(range(51))::INT AS lag_no FROM centred) a
        JOIN centred b ON a.symbol = b.symbol AND b.i = a.i - lag_no GROUP BY ALL)
    SELECT symbol, lag_no, acf,
           if(lag_no = 0, 0, 1.96 * sqrt((1 + 2 * sum(if(lag_no = 0, 0, acf * acf)) OVER earlier) / n)) AS band
    FROM (SELECT *, total / first(total) OVER (PARTITION BY symbol ORDER BY lag_no) AS acf FROM products)
    WINDOW earlier AS (PARTITION BY symbol ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
