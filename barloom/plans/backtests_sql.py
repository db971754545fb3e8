"""The results of ``barloom.plans.backtests`` in DuckDB SQL."""

from barloom.plans.features_sql import MOMENTUM_VOLATILITY_TABLE
from barloom.plans.feeds_sql import (
    DAILY_CLOSES,
    DAILY_SIDES,
    INTRADAY,
    INTRADAY_RETURNS,
    INTRADAY_SIDES,
)
from barloom.plans.statistics_sql import DETREND_POSITIVE


def _finite_or_null(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


def _performance_query(relation: str, group_keys: str) -> str:
    cagr_expr = "100 * (pow(1 + sum(r), 252 / count(*)) - 1)"
    return f"""
    SELECT {group_keys}, if(is_train, 'train', 'test') AS segment, count(*) AS n_days, count(*) FILTER (is_long) AS n_long,
           if(min(r) = max(r), NULL, sqrt(252) * (avg(r) - 0.05::DOUBLE / 252) / stddev_samp(r)) AS sharpe,
           if(1 + sum(r) > 0, {_finite_or_null(cagr_expr)}, NULL) AS cagr_pct
    FROM (SELECT *, if(is_long, fwd_ret, 0) AS r FROM {relation}) GROUP BY {group_keys}, is_train"""


def momentum_rule_backtest(momentum_table: str) -> str:
    """Build the performance query for the momentum and volatility rule on a momentum table."""
    return _performance_query(
        f"(SELECT *, ret40 > -0.056 AND std5 > 0.015 AS is_long FROM ({momentum_table}))",
        "symbol",
    )


_FEATURES = (
    "ret1",
    "ret5",
    "ret10",
    "ret20",
    "ret40",
    "std5",
    "std10",
    "std20",
    "std40",
    "volume",
)
_FEATURE_VALUE = (
    "CASE c.feature "
    + " ".join(f"WHEN '{name}' THEN {name}" for name in _FEATURES)
    + " END"
)
_CONDITION_HOLDS = f"""coalesce(NOT isnan(c.threshold) AND
    CASE c.op WHEN '>' THEN {_FEATURE_VALUE} > c.threshold WHEN '<=' THEN {_FEATURE_VALUE} <= c.threshold END, false)"""
DAYS_BY_RULE = f"""(
    SELECT *, coalesce(len([c FOR c IN conditions IF NOT {_CONDITION_HOLDS}]) = 0, false) AS is_long
    FROM ({MOMENTUM_VOLATILITY_TABLE}), threshold_rules)"""

SINGLE_LEAF_BACKTEST = momentum_rule_backtest(MOMENTUM_VOLATILITY_TABLE)

RULE_SWEEP_PERFORMANCE = _performance_query(DAYS_BY_RULE, "rule_id, symbol")

BEST_RULE_HOLDOUT = f"""
    WITH results AS MATERIALIZED ({RULE_SWEEP_PERFORMANCE})
    SELECT symbol, rule_id, count(*) OVER (PARTITION BY symbol) AS n_rules, a.sharpe AS train_sharpe,
           b.sharpe AS test_sharpe, a.cagr_pct AS train_cagr_pct, b.cagr_pct AS test_cagr_pct,
           b.n_days AS test_days, b.n_long AS test_long
    FROM results a JOIN results b USING (symbol, rule_id)
    WHERE a.segment = 'train' AND b.segment = 'test' AND a.sharpe IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(a.sharpe, 9) DESC, rule_id) = 1"""

STRATEGY_RETURNS = f"""
    SELECT strategy, symbol, trade_date, side, fwd_ret, side * fwd_ret AS strategy_ret
    FROM (SELECT DISTINCT strategy, symbol FROM {DAILY_SIDES}) JOIN {DAILY_CLOSES} USING (symbol)
    LEFT JOIN {DAILY_SIDES} USING (strategy, symbol, trade_date)"""

PORTFOLIO_BACKTEST = f"""
    WITH days AS (
        SELECT strategy, trade_date, count(*) AS n_symbols, count(*) FILTER (side = 1) AS n_long,
               count(*) FILTER (side = -1) AS n_short, avg(strategy_ret) AS portfolio_ret, avg(fwd_ret) AS market_ret
        FROM ({STRATEGY_RETURNS}) WHERE strategy_ret IS NOT NULL GROUP BY ALL
    ), held AS (SELECT strategy, portfolio_ret AS fwd_ret, true AS is_long, true AS is_train FROM days)
    SELECT days.*, sum(portfolio_ret) OVER w AS portfolio_curve, sum(market_ret) OVER w AS market_curve,
           sharpe, cagr_pct
    FROM days JOIN ({_performance_query("held", "strategy")}) USING (strategy)
    WINDOW w AS (PARTITION BY strategy ORDER BY trade_date)"""

CALENDAR_PERFORMANCE = f"""
    SELECT strategy, symbol, elapsed_days, first_balance, last_balance,
           if(least(elapsed_days, first_balance, last_balance) > 0,
              {_finite_or_null("pow(last_balance / first_balance, 365 / elapsed_days) - 1")}, NULL) AS cagr, sharpe
    FROM (SELECT strategy, symbol, (max(trade_date) - min(trade_date))::INT AS elapsed_days,
                 1 + arg_min(r, trade_date) AS first_balance, 1 + sum(r) AS last_balance,
                 if(min(r) = max(r), NULL, sqrt(365) * avg(r) / stddev_samp(r)) AS sharpe
          FROM (SELECT *, side * fwd_ret AS r FROM {DAILY_SIDES} JOIN {DAILY_CLOSES} USING (symbol, trade_date))
          GROUP BY ALL HAVING count(r) > 0)"""

EQUITY_CURVES = f"""
    SELECT strategy, symbol, bar_time, segment, sum(side * fwd_ret) OVER w AS strategy_curve,
           sum(fwd_ret) OVER w AS market_curve
    FROM {INTRADAY_SIDES} JOIN {INTRADAY_RETURNS} USING (symbol, bar_time) WHERE fwd_ret IS NOT NULL
    WINDOW w AS (PARTITION BY strategy, symbol, segment ORDER BY bar_time)"""

EXCESS_CURVE_RATIO = f"""
    SELECT strategy, symbol, count(*) AS n_bars, arg_max(strategy_curve, bar_time) AS strategy_total,
           arg_max(market_curve, bar_time) AS market_total, stddev_pop(strategy_curve) AS curve_std,
           if(min(strategy_curve) = max(strategy_curve), NULL, (strategy_total - market_total) / curve_std)
               AS excess_ratio
    FROM ({EQUITY_CURVES}) WHERE segment = 'test' GROUP BY strategy, symbol"""

DETRENDED_STRATEGY_RETURNS = f"""
    SELECT strategy, symbol, bar_time, side, detrended_ret, side * detrended_ret AS strategy_ret
    FROM {INTRADAY_SIDES}
    JOIN (SELECT *, ln(lead(detrended) OVER (PARTITION BY symbol ORDER BY bar_time) / detrended) AS detrended_ret
          FROM ({DETREND_POSITIVE})) USING (symbol, bar_time)"""

INTRADAY_TRADE_LEDGER = f"""
    WITH bars AS (
        SELECT *, lead(bar_time) OVER day AS next_time, lead(open_px) OVER day AS next_open
        FROM {INTRADAY} WINDOW day AS (PARTITION BY symbol, bar_time::DATE ORDER BY bar_time)
    ), held AS (
        SELECT *, i - row_number() OVER (PARTITION BY strategy, symbol, side ORDER BY i) AS run
        FROM bars JOIN {INTRADAY_SIDES} USING (symbol, bar_time) WHERE side != 0
    )
    SELECT strategy, symbol, min(bar_time) AS entry_time, last(coalesce(next_time, bar_time) ORDER BY i) AS exit_time,
           side, count(*) AS n_bars, first(open_px ORDER BY i) AS entry_px,
           last(coalesce(next_open, close_px) ORDER BY i) AS exit_px, last(next_time IS NULL ORDER BY i) AS squared_off,
           side * ln(exit_px / entry_px) AS trade_ret
    FROM held GROUP BY strategy, symbol, side, run, bar_time::DATE"""
