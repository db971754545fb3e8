"""Aggregate metrics for evaluating forecasts and trading returns."""

from __future__ import annotations

from barloom.functions.values import finite_or_null, number

TRADING_DAYS = 252
CALENDAR_DAYS = 365
RISK_FREE_RATE = 0.05


def accuracy(label: str, predicted: str) -> str:
    """Compute the fraction of correct predictions."""
    return f"avg(int({label} = {predicted}))"


def mean_absolute_error(actual: str, predicted: str) -> str:
    """Compute the mean absolute error (MAE) between actual and predicted values."""
    return f"avg(abs({actual} - ({predicted})))"


def error_ratio_pct(actual: str, predicted: str) -> str:
    """Compute the MAE as a percentage of the absolute mean of the actual values; null if that mean is 0."""
    return f"try_divide(100 * {mean_absolute_error(actual, predicted)}, abs(avg({actual})))"


def sharpe(
    ret: str, periods_per_year: int = TRADING_DAYS, risk_free: float = RISK_FREE_RATE
) -> str:
    """Compute the annualized Sharpe ratio; null if all returns are equal."""
    excess_return = f"(avg({ret}) - {number(risk_free / periods_per_year)})"
    return f"if(min({ret}) < max({ret}), try_divide(sqrt({periods_per_year}) * {excess_return}, stddev_samp({ret})), NULL)"


def annualized_growth_rate(ratio: str, periods: str, periods_per_year: int) -> str:
    """Compute the annual rate that compounds to ``ratio`` over ``periods``; null unless both are positive."""
    rate = f"(power({ratio}, {number(periods_per_year)} / {periods}) - 1)"
    return finite_or_null(f"if({ratio} > 0 AND {periods} > 0, {rate}, NULL)")


def cagr_pct(ret: str) -> str:
    """Compute the compound annual growth rate in percent, summing daily returns onto an initial balance of 1."""
    return finite_or_null(
        f"100 * {annualized_growth_rate(f'(1 + sum({ret}))', 'count(*)', TRADING_DAYS)}"
    )


def excess_ratio(strategy_ret: str, market_ret: str, equity_curve: str) -> str:
    """Divide total excess return over the market by the equity curve's standard deviation; null for a flat curve."""
    excess_return = f"sum({strategy_ret}) - sum({market_ret})"
    return f"if(min({equity_curve}) < max({equity_curve}), try_divide({excess_return}, stddev_pop({equity_curve})), NULL)"
