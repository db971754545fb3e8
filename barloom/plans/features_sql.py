"""The results of ``barloom.plans.features`` in DuckDB SQL. Recursive indicators run bar by bar."""

from barloom.plans.feeds_sql import (
    CURRENT_DAILY,
    DAILY,
    SYMBOL_WINDOW,
    INTRADAY,
    INTRADAY_RETURNS,
    good,
    numbered,
)


def rsi(period: int) -> str:
    """Build a subquery that returns ``symbol``, ``i`` and ``rsi`` from a row-numbered table named ``bars``."""
    return f"""(
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT symbol, i, greatest(close_px - lag(close_px) OVER w, 0) AS gain,
               greatest(lag(close_px) OVER w - close_px, 0) AS loss
        FROM bars {SYMBOL_WINDOW}),
    smooth AS (
        SELECT symbol, max(i) AS i, avg(gain) AS g, avg(loss) AS l
        FROM moves WHERE i BETWEEN 1 AND {period} GROUP BY symbol HAVING count(*) = {period}
        UNION ALL
        SELECT m.symbol, m.i, (g * {period - 1} + gain) / {period}, (l * {period - 1} + loss) / {period}
        FROM smooth s JOIN moves m ON m.symbol = s.symbol AND m.i = s.i + 1)
    SELECT symbol, i, if(g + l = 0, 0, 100 * g / (g + l)) AS rsi FROM smooth)"""


def adx(period: int, reference_price: str = "lag(close_px) OVER w") -> str:
    """Build a subquery that returns ``symbol``, ``i``, ``plus_di``, ``minus_di`` and ``adx``.

    Expects a row-numbered table named ``bars``.
    """
    return f"""(
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT symbol, i, if(rise > 0 AND rise > fall, rise, 0) AS up, if(fall > 0 AND fall > rise, fall, 0) AS down,
               greatest(high_px - low_px, abs(high_px - anchor), abs(low_px - anchor)) AS span
        FROM (SELECT *, high_px - lag(high_px) OVER w AS rise, lag(low_px) OVER w - low_px AS fall,
                     {reference_price} AS anchor
              FROM bars {SYMBOL_WINDOW})),
    sums AS (
        SELECT symbol, max(i) AS i, sum(up) AS u, sum(down) AS d, sum(span) AS r
        FROM moves WHERE i BETWEEN 1 AND {period - 1} GROUP BY symbol
        UNION ALL
        SELECT m.symbol, m.i, u - u / {period} + up, d - d / {period} + down, r - r / {period} + span
        FROM sums s JOIN moves m ON m.symbol = s.symbol AND m.i = s.i + 1),
    directions AS MATERIALIZED (
        SELECT symbol, i, 100 * u / nullif(r, 0) AS plus_di, 100 * d / nullif(r, 0) AS minus_di,
               100 * abs(plus_di - minus_di) / nullif(plus_di + minus_di, 0) AS dx
        FROM sums WHERE i >= {period}),
    smooth AS (
        SELECT symbol, max(i) AS i, avg(coalesce(dx, 0)) AS adx
        FROM directions WHERE i < {2 * period} GROUP BY symbol HAVING count(*) = {period}
        UNION ALL
        SELECT m.symbol, m.i, coalesce((adx * {period - 1} + dx) / {period}, adx)
        FROM smooth s JOIN directions m ON m.symbol = s.symbol AND m.i = s.i + 1)
    SELECT symbol, i, plus_di, minus_di, adx FROM directions LEFT JOIN smooth USING (symbol, i))"""


# Subquery that returns symbol, i, sar and is_long from a row-numbered table named bars.
SAR = """(
    WITH RECURSIVE walk AS (
        SELECT a.symbol, a.i, NOT a.low_px - b.low_px > greatest(b.high_px - a.high_px, 0) AS is_long,
               NULL::DOUBLE AS sar, if(is_long, b.high_px, b.low_px) AS extreme,
               if(is_long, a.low_px, a.high_px) AS next_stop, b.high_px AS last_high, b.low_px AS last_low
        FROM bars a JOIN bars b ON a.symbol = b.symbol AND a.i = 0 AND b.i = 1
        UNION ALL
        SELECT symbol, i, now_long, level, peak,
               if(now_long, least(level + 0.2::DOUBLE * (peak - level), last_low, low_px),
                  greatest(level + 0.2::DOUBLE * (peak - level), last_high, high_px)), high_px, low_px
        FROM (SELECT b.symbol, b.i, high_px, low_px, last_high, last_low,
                     if(is_long, low_px > next_stop, high_px >= next_stop) AS now_long,
                     CASE WHEN now_long = is_long THEN next_stop
                          WHEN is_long THEN greatest(extreme, last_high, high_px)
                          ELSE least(extreme, last_low, low_px) END AS level,
                     CASE WHEN now_long != is_long THEN if(now_long, high_px, low_px)
                          WHEN is_long THEN greatest(extreme, high_px) ELSE least(extreme, low_px) END AS peak
              FROM walk s JOIN bars b ON b.symbol = s.symbol AND b.i = s.i + 1))
    SELECT symbol, i, sar, is_long FROM walk WHERE i > 0)"""


def _join_lagged_indicator(indicator_sql: str) -> str:
    return f"LEFT JOIN (SELECT * REPLACE (i + 1 AS i) FROM {indicator_sql}) USING (symbol, i)"


def _trailing_average(period: int) -> str:
    return f"if(i >= {period}, avg(close_px) OVER (w ROWS BETWEEN {period} PRECEDING AND 1 PRECEDING), NULL)"


def _with_signal_labels(source_sql: str) -> str:
    return f"""(
    WITH split AS MATERIALIZED (FROM {source_sql})
    SELECT *, CASE WHEN fwd_ret > high_cut + 1e-12 THEN 1 WHEN fwd_ret < low_cut - 1e-12 THEN -1 ELSE 0 END AS label
    FROM split JOIN (SELECT symbol, quantile_cont(fwd_ret, 0.34) AS low_cut, quantile_cont(fwd_ret, 0.66) AS high_cut
                     FROM split WHERE is_train GROUP BY symbol) USING (symbol))"""


_RETURN_CLASS = """CASE WHEN fwd_ret <= 0 THEN 0 WHEN fwd_ret < 0.02 THEN 1
    WHEN fwd_ret > 0.02 AND fwd_ret < 0.03 THEN 2 ELSE 3 END"""


def indicator_table(bars_sql: str) -> str:
    """Build the daily indicator table query from a subquery of row-numbered bars."""
    return f"""
    WITH bars AS MATERIALIZED {bars_sql}
    SELECT symbol, trade_date, adx, rsi, sma, fwd_ret, (fwd_ret > 0)::INT AS up_label, {_RETURN_CLASS} AS return_class
    FROM (SELECT *, avg(close_px) OVER (w ROWS 19 PRECEDING) AS sma, lead(close_px) OVER w / close_px - 1 AS fwd_ret
          FROM bars {SYMBOL_WINDOW})
    JOIN {adx(14)} USING (symbol, i) JOIN {rsi(14)} USING (symbol, i)
    WHERE i BETWEEN 27 AND n - 2"""


def momentum_table(bars_sql: str) -> str:
    """Build the momentum and volatility table query from a subquery of deduplicated bars."""
    rolling_columns = ", ".join(
        f"{agg_func}(ret1) OVER (w ROWS {period - 1} PRECEDING) AS {prefix}{period}"
        for prefix, agg_func in (("ret", "sum"), ("std", "stddev_samp"))
        for period in (5, 10, 20, 40)
    )
    date_window = "WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"
    complete_rows_sql = f"""(
        SELECT symbol, trade_date, ret1, {rolling_columns}, volume, lead(ret1) OVER w AS fwd_ret
        FROM (SELECT *, ln(price / lag(price) OVER w) AS ret1
              FROM (SELECT *, if({good("adj_close")}, adj_close, NULL) AS price FROM {bars_sql}) {date_window})
        {date_window}
        QUALIFY count(ret1) OVER (w ROWS 39 PRECEDING) = 40 AND volume IS NOT NULL AND fwd_ret IS NOT NULL)"""
    return f"SELECT * EXCLUDE (i, n, segment) FROM {numbered(complete_rows_sql, 'trade_date')}"


RELATIVE_STRENGTH_INDEX = f"""
    WITH bars AS MATERIALIZED {DAILY}
    SELECT symbol, trade_date, rsi FROM bars LEFT JOIN {rsi(14)} USING (symbol, i)"""

AVERAGE_DIRECTIONAL_INDEX = f"""
    WITH bars AS MATERIALIZED {DAILY}
    SELECT symbol, trade_date, plus_di, minus_di, adx FROM bars LEFT JOIN {adx(14)} USING (symbol, i)"""

PARABOLIC_SAR = f"""
    WITH bars AS MATERIALIZED {INTRADAY}
    SELECT symbol, bar_time, sar, is_long FROM bars {_join_lagged_indicator(SAR)}"""

MOVING_AVERAGE_CORRELATION = f"""
    SELECT symbol, bar_time, sma,
           if(i >= 20 AND max(x) OVER f - min(x) OVER f > 1e-10 * avg(x) OVER f
                      AND max(y) OVER f - min(y) OVER f > 1e-10 * avg(y) OVER f,
              greatest(-1, least(1, corr(x, y) OVER f)), NULL) AS sma_corr
    FROM (SELECT *, lag(close_px) OVER w AS x, lag(sma) OVER w AS y
          FROM (SELECT *, {_trailing_average(10)} AS sma FROM {INTRADAY} {SYMBOL_WINDOW}) {SYMBOL_WINDOW})
    WINDOW f AS (PARTITION BY symbol ORDER BY i ROWS 9 PRECEDING)"""

GAPS_AND_LAGGED_RETURNS = f"""
    SELECT symbol, bar_time, lag(close_px) OVER w AS prev_close, lag(high_px) OVER w AS prev_high,
           lag(low_px) OVER w AS prev_low, open_px - lag(open_px) OVER w AS open_change,
           open_px - lag(close_px) OVER w AS open_gap, fwd_ret,
           {", ".join(f"lag(fwd_ret, {lag}) OVER w AS ret_lag{lag}" for lag in range(1, 10))}
    FROM {INTRADAY_RETURNS} {SYMBOL_WINDOW}"""

MULTI_LOOKBACK_INDICATORS = f"WITH bars AS MATERIALIZED {INTRADAY}" + " UNION ALL ".join(
    f"""
    SELECT symbol, bar_time, {lookback} AS lookback, sma, rsi, adx
    FROM (SELECT *, {_trailing_average(lookback)} AS sma FROM bars {SYMBOL_WINDOW})
    {_join_lagged_indicator(rsi(lookback))} {_join_lagged_indicator(adx(lookback, "open_px"))}"""
    for lookback in (2, 5, 10, 50)
)

_COMPLETE_FEATURES = f"""(
    SELECT symbol, bar_time, open_px, gaps.* EXCLUDE (symbol, bar_time, fwd_ret), sma, sma_corr, sar, rsi, adx,
           fwd_ret, row_number() OVER (PARTITION BY symbol ORDER BY i) <= n * 4 // 5 AS is_train
    FROM bars JOIN ({GAPS_AND_LAGGED_RETURNS}) gaps USING (symbol, bar_time)
    JOIN ({MOVING_AVERAGE_CORRELATION}) USING (symbol, bar_time)
    {_join_lagged_indicator(SAR)} {_join_lagged_indicator(rsi(10))} {_join_lagged_indicator(adx(10, "open_px"))}
    WHERE sma_corr + sar + rsi + adx + ret_lag9 + fwd_ret IS NOT NULL)"""

INTRADAY_FEATURE_TABLE = f"""
    WITH bars AS MATERIALIZED {INTRADAY}
    SELECT * EXCLUDE (low_cut, high_cut) FROM {_with_signal_labels(_COMPLETE_FEATURES)}"""

DAILY_INDICATOR_TABLE = indicator_table(DAILY)

DAILY_DIRECTION_TABLE = f"""
    SELECT symbol, trade_date, open_px - close_px AS open_close, high_px - low_px AS high_low,
           if(lead(close_px) OVER w > close_px, 1, -1) AS label, is_train
    FROM {DAILY} {SYMBOL_WINDOW}"""

MOMENTUM_VOLATILITY_TABLE = momentum_table(CURRENT_DAILY)

DAILY_RETURNS = f"""
    SELECT *, if(log_ret IS NULL, NULL, sum(log_ret) OVER (PARTITION BY symbol ORDER BY trade_date)) AS cum_log_ret
    FROM (SELECT symbol, trade_date, ln(adjusted / lag(adjusted) OVER w) AS log_ret,
                 ln(lead(quoted) OVER w / quoted) AS fwd_log_ret, lead(quoted) OVER w / quoted - 1 AS fwd_simple_ret
          FROM (SELECT *, if({good("adj_close")}, adj_close, NULL) AS adjusted,
                       if({good("close_px")}, close_px, NULL) AS quoted FROM {CURRENT_DAILY})
          WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))"""

QUANTILE_SIGNAL_LABELS = f"""
    WITH returns AS (SELECT symbol, bar_time, fwd_ret FROM {INTRADAY_RETURNS} WHERE fwd_ret IS NOT NULL)
    SELECT symbol, bar_time, fwd_ret, is_train, low_cut, high_cut, label
    FROM {_with_signal_labels(numbered("returns", "bar_time"))}"""

RETURN_CLASS_WEIGHTS = f"""
    SELECT *, n_rows / sum(n_rows) OVER s AS class_share, sum(n_rows) OVER s / (count(*) OVER s * n_rows) AS weight
    FROM (SELECT symbol, {_RETURN_CLASS} AS return_class, count(*) AS n_rows, count(volume) AS n_with_volume
          FROM (SELECT *, lead(close_px) OVER w / close_px - 1 AS fwd_ret FROM {DAILY} {SYMBOL_WINDOW})
          WHERE fwd_ret IS NOT NULL GROUP BY ALL)
    WINDOW s AS (PARTITION BY symbol)"""
