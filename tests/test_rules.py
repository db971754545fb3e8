"""Tests for threshold trading rules."""

import numpy as np
import pytest

from barloom.operators import rules
from barloom.operators.features import MOMENTUM_FEATURES, momentum_table
from barloom.plans import backtests, backtests_sql
from barloom.sources.tables import THRESHOLD_RULES
from tests.compare import assert_same_rows, run_sql


def test_rule_conditions_cannot_inject_sql():
    # Synthetic SQL injection payloads in a feature name and an operator.
    conditions = [("x) OR (true", ">", 0.0), ("x", "> 0 OR 1 >", 0.0)]
    assert (
        rules.rule_side_expr(conditions, ["x"]) == "if(true AND false AND false, 1, 0)"
    )


def test_all_rules_are_backtested_across_multiple_passes(spark, market, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PASS", 4)
    expected = run_sql(market, backtests_sql.RULE_SWEEP_PERFORMANCE)
    assert_same_rows(backtests.rule_sweep_performance(spark, market), expected)


def test_best_rule_is_compared_with_bootstrap_maximum_over_all_rules(result, sql):
    rule_days = sql(
        f"SELECT symbol, trade_date, rule_id, is_long, fwd_ret FROM {backtests_sql.DAYS_BY_RULE}"
    )
    actual = result(backtests.data_snooping_test).set_index("symbol")
    rng = np.random.default_rng(0)
    assert set(actual.index) == set(rule_days.symbol)
    for symbol, group in rule_days.groupby("symbol"):
        detrended = group.assign(
            earned=group.is_long * (group.fwd_ret - group.fwd_ret.mean())
        )
        returns = detrended.pivot(
            index="trade_date", columns="rule_id", values="earned"
        )
        means, row = returns.mean(), actual.loc[symbol]
        resample_counts = rng.multinomial(
            len(returns), np.full(len(returns), 1 / len(returns)), 20_000
        )
        maxima = (
            resample_counts @ returns.to_numpy() / len(returns) - means.to_numpy()
        ).max(axis=1)
        assert (row.n_days, row.rule_id) == (len(returns), means.round(12).idxmax())
        assert row.mean_ret == pytest.approx(means.max(), abs=1e-12)
        assert row.p_value == pytest.approx(
            (maxima > means.max() + 1e-12).mean(), abs=0.03
        )
        assert (
            np.quantile(maxima, 0.935) - 1e-12
            <= row.threshold
            <= np.quantile(maxima, 0.965) + 1e-12
        )
        assert row.rejected == (row.mean_ret > row.threshold + 1e-12)
    assert set(actual.rejected) == {True, False}
