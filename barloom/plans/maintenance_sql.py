"""The results of ``barloom.plans.maintenance`` in DuckDB SQL."""

from barloom.plans.features_sql import DAILY_INDICATOR_TABLE
from barloom.plans.feeds_sql import (
    CURRENT_DAILY,
    HAS_VALID_PRICES,
    INTRADAY,
    latest_versions_query,
    numbered,
)

_EARLY_ARRIVALS = latest_versions_query(
    "(FROM daily_bars WHERE received_at < '2023-07-01')", "symbol, trade_date", "bar_id"
)
_PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px", "adj_close")
_FINITE_PRICES = ", ".join(
    f"if(isfinite({column}), {column}, NULL) AS {column}" for column in _PRICE_COLUMNS
)

BAR_QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, symbol, count(*) AS n_rows, count(*) - count(DISTINCT bar_id) AS n_repeats,
           count(DISTINCT bar_id) - count(DISTINCT {time_col}) AS n_replaced, count(DISTINCT {time_col}) AS n_bars,
           count(*) FILTER (newest AND volume = 0) AS n_untraded,
           count(*) FILTER (newest AND volume IS NULL) AS n_no_volume,
           count(*) FILTER (newest AND NOT priced) AS n_bad_price,
           count(*) FILTER (newest AND priced AND high_px < low_px) AS n_crossed
    FROM (SELECT *, coalesce({HAS_VALID_PRICES}, false) AS priced,
                 row_number() OVER (PARTITION BY symbol, {time_col} ORDER BY bar_id DESC) = 1 AS newest
          FROM {feed}_bars)
    GROUP BY symbol"""
    for feed, time_col in (("intraday", "bar_time"), ("daily", "trade_date"))
)

CLEAN_INTRADAY_BARS = f"SELECT symbol, bar_time, bar_id, open_px, high_px, low_px, close_px, volume FROM {INTRADAY}"

DAILY_BAR_UPSERT = f"SELECT symbol, trade_date, bar_id, {_FINITE_PRICES}, volume, received_at FROM {CURRENT_DAILY}"

INDICATOR_TABLE_REFRESH = f"""
    SELECT latest.*, early.i IS NULL AS is_new FROM ({DAILY_INDICATOR_TABLE}) latest
    LEFT JOIN (FROM {numbered(f"(FROM {_EARLY_ARRIVALS} WHERE {HAS_VALID_PRICES})", "trade_date")}
               WHERE i BETWEEN 27 AND n - 2) early USING (symbol, trade_date)"""
