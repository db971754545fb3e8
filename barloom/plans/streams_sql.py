"""The final results of ``barloom.plans.streams`` in DuckDB SQL, computed in one go."""

from barloom.plans.features_sql import SAR, adx, rsi
from barloom.plans.feeds_sql import (
    IS_CLEAN_BAR,
    SYMBOL_WINDOW,
    INTRADAY_RETURNS,
    INTRADAY_SIDES,
    good,
    numbered,
)
from barloom.plans.ingest_sql import DAILY_LINES


def _accepted_rows_sql(table: str, time_col: str, is_valid: str) -> str:
    preceding = "PARTITION BY symbol ORDER BY received_at, bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return numbered(
        f"(FROM {table} WHERE {is_valid} QUALIFY coalesce({time_col} > max({time_col}) OVER ({preceding}), true))",
        time_col,
    )


FILE_LEDGER = f"""
    SELECT file_id, symbol, count(line_no) AS n_lines, count(*) FILTER (reason = 'width') AS n_bad_width,
           count(*) FILTER (reason = 'date') AS n_bad_date, count(*) FILTER (reason = 'number') AS n_bad_number,
           count(line_no) FILTER (reason IS NULL) AS n_accepted,
           min(trade_date) FILTER (reason IS NULL) AS first_date, max(trade_date) FILTER (reason IS NULL) AS last_date
    FROM raw_files LEFT JOIN {DAILY_LINES} USING (file_id, symbol) WHERE feed = 'daily' GROUP BY ALL"""

HALF_HOUR_BARS = f"""
    SELECT symbol, time_bucket(INTERVAL 30 MINUTE, bar_time) AS window_start, arg_min(open_px, i) AS open_px,
           max(high_px) AS high_px, min(low_px) AS low_px, arg_max(close_px, i) AS close_px,
           sum(volume)::BIGINT AS volume, count(*) AS n_bars
    FROM {INTRADAY_RETURNS} GROUP BY ALL"""

LIVE_INDICATORS = f"""
    WITH bars AS MATERIALIZED {_accepted_rows_sql("intraday_bars", "bar_time", IS_CLEAN_BAR)}
    SELECT symbol, bar_time, bar_id, sma, rsi, adx, sar
    FROM (SELECT *, if(i >= 9, avg(close_px) OVER (w ROWS 9 PRECEDING), NULL) AS sma FROM bars {SYMBOL_WINDOW})
    LEFT JOIN {rsi(10)} USING (symbol, i) LEFT JOIN {adx(10)} USING (symbol, i) LEFT JOIN {SAR} USING (symbol, i)"""

LIVE_RULE_SIGNALS = f"""
    SELECT symbol, trade_date, bar_id, ret40, std5, side, side != lag(side, 1, 0) OVER w AS is_change
    FROM (SELECT *, sum(ret) OVER (w ROWS 39 PRECEDING) AS ret40, stddev_samp(ret) OVER (w ROWS 4 PRECEDING) AS std5,
                 (ret40 > -0.056 AND std5 > 0.015)::INT AS side
          FROM (SELECT *, ln(adj_close / lag(adj_close) OVER w) AS ret
                FROM {_accepted_rows_sql("daily_bars", "trade_date", good("adj_close"))} {SYMBOL_WINDOW}) {SYMBOL_WINDOW})
    WHERE i >= 40 {SYMBOL_WINDOW}"""

DAILY_STRATEGY_PROFITS = f"""
    SELECT strategy, symbol, bar_time::DATE AS session_date, count(*) AS n_bars, sum(side * fwd_ret) AS strategy_ret,
           sum(fwd_ret) AS market_ret
    FROM {INTRADAY_SIDES} JOIN {INTRADAY_RETURNS} USING (symbol, bar_time) WHERE fwd_ret IS NOT NULL GROUP BY ALL"""
