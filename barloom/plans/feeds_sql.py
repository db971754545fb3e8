"""DuckDB subqueries for the deduplicated, valid rows of each feed, shared by the other ``*_sql`` modules."""


def latest_versions_query(table: str, key_cols: str, version_col: str) -> str:
    """Build a subquery that returns the latest version of each key."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY {version_col} DESC) = 1)"


def good(price_col: str) -> str:
    """Build a predicate that checks that a price is finite and positive."""
    return f"(isfinite({price_col}) AND {price_col} > 0)"


def numbered(source_sql: str, time_col: str, key_cols: str = "symbol") -> str:
    """Build a subquery that adds a zero-based row index ``i``, series length ``n`` and chronological split."""
    return f"""(
    SELECT *, i < n * 4 // 5 AS is_train, if(i < n * 4 // 5, 'train', 'test') AS segment
    FROM (SELECT *, row_number() OVER (PARTITION BY {key_cols} ORDER BY {time_col}) - 1 AS i,
                 count(*) OVER (PARTITION BY {key_cols}) AS n
          FROM {source_sql}))"""


HAS_VALID_PRICES = " AND ".join(
    good(f"{name}_px") for name in ("open", "high", "low", "close")
)
IS_CLEAN_BAR = f"{HAS_VALID_PRICES} AND volume IS DISTINCT FROM 0"
SYMBOL_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY i)"

CURRENT_DAILY = latest_versions_query("daily_bars", "symbol, trade_date", "bar_id")
CURRENT_INTRADAY = latest_versions_query("intraday_bars", "symbol, bar_time", "bar_id")
CURRENT_REVENUE = latest_versions_query(
    "quarterly_revenue", "symbol, period_date", "report_id"
)

DAILY = numbered(f"(FROM {CURRENT_DAILY} WHERE {HAS_VALID_PRICES})", "trade_date")
INTRADAY = numbered(f"(FROM {CURRENT_INTRADAY} WHERE {IS_CLEAN_BAR})", "bar_time")
REVENUE = numbered(f"(FROM {CURRENT_REVENUE} WHERE isfinite(revenue))", "period_date")

DAILY_CLOSES = f"""(
    SELECT *, ln(lead(close_px) OVER w / close_px) AS fwd_ret,
           if(lead(close_px) OVER w > close_px, 1, -1) AS label
    FROM {numbered(f"(FROM {CURRENT_DAILY} WHERE {good('close_px')})", "trade_date")} {SYMBOL_WINDOW})"""
INTRADAY_RETURNS = f"(SELECT *, ln(lead(open_px) OVER w / open_px) AS fwd_ret FROM {INTRADAY} {SYMBOL_WINDOW})"

DAILY_SIDES = f"""(
    SELECT strategy, symbol, trade_date, side
    FROM {latest_versions_query("daily_signals", "strategy, symbol, trade_date", "signal_id")} WHERE side IN (-1, 0, 1))"""
INTRADAY_SIDES = f"""(
    SELECT strategy, symbol, bar_time, side
    FROM {latest_versions_query("intraday_signals", "strategy, symbol, bar_time", "signal_id")} WHERE side IN (-1, 0, 1))"""
