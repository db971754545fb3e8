"""Backtests and significance tests for trading rules and externally supplied signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.performance import cagr_pct, sharpe
from barloom.functions.values import number
from barloom.operators import backtest, bootstrap, rules
from barloom.operators.features import (
    MOMENTUM_FEATURES,
    momentum_table,
    with_forward_return,
)
from barloom.operators.frames import aggregate
from barloom.operators.series import Series
from barloom.operators.splits import split_chronologically
from barloom.operators.trend import with_detrended_return
from barloom.sources.feeds import (
    read_all_daily_bars,
    read_daily_closes,
    read_intraday_series,
    signals,
)
from barloom.sources.outputs import job
from barloom.sources.tables import DAILY_SIGNALS, INTRADAY_SIGNALS, THRESHOLD_RULES

_SEGMENT_FILTERS = {"train": "is_train", "test": "NOT is_train", "all": "true"}


def single_leaf_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the CAGR and Sharpe ratio of the momentum and volatility rule, per symbol and segment.

    Writes ``performance``.
    """
    with job(spark, output_dir) as outputs:
        positions = apply_momentum_rule(read_all_daily_bars(spark, data_dir))
        return outputs.write(
            "performance",
            backtest.trading_day_performance(positions.frame(), positions.keys),
        )


def apply_momentum_rule(bars: Series) -> Series:
    """Build the momentum table and add the ``side`` signalled by the momentum and volatility rule."""
    side_expr = rules.rule_side_expr(rules.MOMENTUM_VOLATILITY_RULE, MOMENTUM_FEATURES)
    return momentum_table(bars).with_columns(side=side_expr)


def rule_sweep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CAGR and Sharpe ratio of every threshold rule on every daily series, per segment."""
    features = momentum_table(read_all_daily_bars(spark, data_dir))
    return rules.backtest_rules(
        features.frame(),
        features.keys,
        MOMENTUM_FEATURES,
        THRESHOLD_RULES.read(spark, data_dir),
    )


def best_rule_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best threshold rule on the training set and report its test performance."""
    return rules.select_best_training_rule(
        rule_sweep_performance(spark, data_dir), ["symbol"]
    )


def data_snooping_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Test the significance of each symbol's best threshold rule, correcting for data-snooping bias.

    Writes ``results``.
    """
    with job(spark, output_dir) as outputs:
        features = momentum_table(read_all_daily_bars(spark, data_dir))
        candidate_rules = THRESHOLD_RULES.read(spark, data_dir)
        results = bootstrap.best_rule_reality_check(
            features, MOMENTUM_FEATURES, candidate_rules, resamples, seed
        )
        return outputs.write("results", results)


def intraday_trade_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each intraday strategy's signals into round-trip trades, with no overnight positions.

    Writes ``trades``.
    """
    with job(spark, output_dir) as outputs:
        bars = read_intraday_series(spark, data_dir, "open_px", "close_px")
        return outputs.write(
            "trades",
            backtest.round_trips(bars, signals(spark, data_dir, INTRADAY_SIGNALS)),
        )


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily strategy's side and return for every trading day of its symbols.

    Both are null on days without a signal.
    """
    daily_signals = signals(spark, data_dir, DAILY_SIGNALS)
    daily_returns = with_forward_return(
        read_daily_closes(spark, data_dir), "close_px"
    ).frame("fwd_ret")
    universe_returns = daily_returns.join(
        daily_signals.selectExpr("strategy", "symbol").distinct(), "symbol"
    )
    return universe_returns.join(
        daily_signals, list(DAILY_SIGNALS.key), "left"
    ).selectExpr(
        *DAILY_SIGNALS.key, "side", "fwd_ret", "side * fwd_ret AS strategy_ret"
    )


def portfolio_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each daily strategy as an equal-weighted portfolio of its symbols against a buy-and-hold benchmark.

    Writes the daily ``curves``, and each strategy's CAGR and Sharpe ratio as ``performance``.
    """
    with job(spark, output_dir) as outputs:
        daily_returns = with_forward_return(
            read_daily_closes(spark, data_dir), "close_px"
        ).frame("fwd_ret")
        trades = daily_returns.join(
            signals(spark, data_dir, DAILY_SIGNALS), ["symbol", "trade_date"]
        )
        curves = outputs.write(
            "curves", backtest.portfolio_curves(trades, ["strategy"])
        )
        metric_exprs = {
            "sharpe": sharpe("portfolio_ret"),
            "cagr_pct": cagr_pct("portfolio_ret"),
        }
        performance = outputs.write(
            "performance",
            aggregate(curves, ["strategy"], n_days="count(*)", **metric_exprs),
        )
        return curves.join(performance.drop("n_days"), "strategy")


def calendar_performance(
    spark: SparkSession, data_dir: str, segment: str = "all"
) -> DataFrame:
    """Compute each daily strategy's CAGR and Sharpe ratio per symbol, annualized over 365 days.

    ``segment`` selects which of each symbol's days to include: 'train', 'test' or 'all'.
    """
    if segment not in _SEGMENT_FILTERS:
        raise ValueError(
            f"the segment is one of {', '.join(_SEGMENT_FILTERS)}, not {segment!r}"
        )
    trades = _daily_trades(spark, data_dir)
    return backtest.calendar_performance(
        trades.frame().where(_SEGMENT_FILTERS[segment]), trades.keys
    )


def equity_curves(
    spark: SparkSession, data_dir: str, base: float = 0.0, scale: float = 1.0
) -> DataFrame:
    """Compute cumulative returns for each intraday strategy and the market, resetting at each segment.

    Each curve is ``base`` plus ``scale`` times the cumulative sum of returns.
    """
    return_exprs = {"strategy_curve": "side * fwd_ret", "market_curve": "fwd_ret"}
    cumulative_returns = backtest.with_segment_curves(
        _intraday_trades(spark, data_dir), **return_exprs
    )
    curve_exprs = (
        f"{number(base)} + {number(scale)} * {name} AS {name}" for name in return_exprs
    )
    return cumulative_returns.frame().selectExpr(
        *INTRADAY_SIGNALS.key, "segment", *curve_exprs
    )


def excess_curve_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday strategy's test-period excess return divided by its equity curve's standard deviation."""
    return backtest.gain_over_market(
        _intraday_trades(spark, data_dir).where("NOT is_train")
    )


def detrended_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday signal's return on detrended prices, so market drift isn't mistaken for skill."""
    return _detrended_trades(spark, data_dir).frame(
        "side", "detrended_ret", "strategy_ret"
    )


def strategy_reality_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Run a bootstrap significance test on each intraday strategy's mean detrended return.

    Writes ``reality_check``.
    """
    with job(spark, output_dir) as outputs:
        results = bootstrap.reality_check(
            _detrended_trades(spark, data_dir), "strategy_ret", resamples, seed
        )
        return outputs.write("reality_check", results)


def bootstrap_means(
    spark: SparkSession,
    data_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Bootstrap the mean of each daily strategy's centred returns to estimate its null distribution."""
    means = bootstrap.resample_means(
        _daily_trades(spark, data_dir), "strategy_ret", resamples, seed
    )
    means = means.selectExpr(
        "strategy",
        "symbol",
        "n_returns",
        "posexplode(means) AS (replicate, resample_mean)",
    )
    return means.selectExpr(
        "strategy", "symbol", "replicate", "n_returns", "resample_mean"
    )


def bootstrap_histogram(
    spark: SparkSession,
    data_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Build a histogram of each daily strategy's bootstrap means."""
    return bootstrap.resample_histogram(
        _daily_trades(spark, data_dir), "strategy_ret", resamples, seed
    )


def _daily_trades(spark: SparkSession, data_dir: str) -> Series:
    daily_returns = with_forward_return(
        split_chronologically(read_daily_closes(spark, data_dir)), "close_px"
    )
    trades = daily_returns.match(signals(spark, data_dir, DAILY_SIGNALS), "strategy")
    return trades.select("is_train", "side * fwd_ret AS strategy_ret")


def _intraday_trades(spark: SparkSession, data_dir: str) -> Series:
    bars = with_forward_return(
        split_chronologically(read_intraday_series(spark, data_dir, "open_px")),
        "open_px",
    )
    bars = bars.where("fwd_ret IS NOT NULL").select("fwd_ret", "is_train")
    return bars.match(signals(spark, data_dir, INTRADAY_SIGNALS), "strategy")


def _detrended_trades(spark: SparkSession, data_dir: str) -> Series:
    bars = with_detrended_return(
        read_intraday_series(spark, data_dir, "open_px"), "open_px"
    ).select("detrended_ret")
    trades = bars.match(signals(spark, data_dir, INTRADAY_SIGNALS), "strategy")
    return trades.with_columns(strategy_ret="side * detrended_ret")
