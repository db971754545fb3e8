"""Long-or-flat trading rules defined by feature thresholds."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType

from barloom.functions.values import number
from barloom.operators.backtest import trading_day_performance
from barloom.operators.frames import aggregate, union, with_columns
from barloom.storage import materialize

Condition = tuple[str | None, str | None, float | None]

# Go long when both the 40-day return and the 5-day volatility exceed their thresholds.
MOMENTUM_VOLATILITY_RULE = (("ret40", ">", -0.056), ("std5", ">", 0.015))

OPERATORS = (">", "<=")
RULES_PER_PASS = 10_000


def rule_side_expr(
    conditions: Iterable[Condition | None] | None, features: Sequence[str]
) -> str:
    """Build a SQL expression that is 1 where all (feature, operator, threshold) conditions hold, else 0.

    A condition that is incomplete or uses an unknown feature or operator evaluates to false, which prevents
    SQL injection from a rule table. Empty ``conditions`` means always long; None means always flat.
    """

    def build_predicate(condition: Condition | None) -> str:
        feature, operator, threshold = condition or (None, None, None)
        is_valid = (
            feature in features and operator in OPERATORS and threshold is not None
        )
        return (
            f"{feature} {operator} {number(threshold)}"
            if is_valid and not math.isnan(threshold)
            else "false"
        )

    return (
        "0"
        if conditions is None
        else f"if({' AND '.join(['true', *map(build_predicate, conditions)])}, 1, 0)"
    )


def rules_to_bounds(rules: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert a (``rule_id``, ``conditions``) table to per-feature bounds, with ``rule_side_expr`` semantics.

    A rule is long where ``can_hold`` is true and each feature is above its ``low_`` bound and at or below its
    ``high_`` bound. Null means unbounded.
    """
    feature_names, operators = (
        ", ".join(map(repr, values)) for values in (features, OPERATORS)
    )
    is_valid = f"c.feature IN ({feature_names}) AND c.op IN ({operators}) AND c.threshold < double('nan')"
    bound_exprs = (
        f"{array_fn}(filter(conditions, c -> c.feature = '{name}' AND c.op = '{operator}').threshold) AS {prefix}_{name}"
        for prefix, operator, array_fn in (
            ("low", ">", "array_max"),
            ("high", "<=", "array_min"),
        )
        for name in features
    )
    return rules.selectExpr(
        "rule_id",
        f"forall(conditions, c -> {is_valid}) IS TRUE AS can_hold",
        *bound_exprs,
    )


def backtest_rules(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], rules: DataFrame
) -> DataFrame:
    """Compute ``trading_day_performance`` per key and segment for each rule in a (``rule_id``, ``conditions``) table.

    The rules are embedded in the query plan as one literal. Rows are exploded by rule and aggregated map-side, so the
    plan is the same for up to ``RULES_PER_PASS`` rules. More rules need additional passes over the materialized rows.
    """
    bounds = rules_to_bounds(rules, features)
    within_bounds = (
        f"(low_{x} IS NULL OR {x} > low_{x}) AND (high_{x} IS NULL OR {x} <= high_{x})"
        for x in features
    )
    side_expr = f"if({' AND '.join(['can_hold', *within_bounds])}, 1, 0)"

    def backtest_batch(rule_batch: Sequence[str]) -> DataFrame:
        rules_literal = from_json(
            lit(f"[{','.join(rule_batch)}]"), ArrayType(bounds.schema)
        )
        exploded = rows.selectExpr(*keys, "is_train", "fwd_ret", *features).select(
            "*", inline(rules_literal)
        )
        return trading_day_performance(
            with_columns(exploded, side=side_expr), ["rule_id", *keys]
        )

    bounds_json = bounds.selectExpr("to_json(struct(*))")
    first_batch = [rule_json for (rule_json,) in bounds_json.take(RULES_PER_PASS + 1)]
    if len(first_batch) <= RULES_PER_PASS:
        return backtest_batch(first_batch)
    rows = materialize(rows)
    rule_batches = batched(
        (rule_json for (rule_json,) in bounds_json.toLocalIterator()), RULES_PER_PASS
    )
    return union(
        [materialize(backtest_batch(rule_batch)) for rule_batch in rule_batches]
    )


def select_best_training_rule(performance: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the rule with the highest training Sharpe ratio for each key, with its training and test metrics."""

    def build_metric_expr(segment: str, column: str) -> str:
        return f"max(if(segment = '{segment}', {column}, NULL))"

    metrics = {
        "train_sharpe": build_metric_expr("train", "sharpe"),
        "test_sharpe": build_metric_expr("test", "sharpe"),
        "train_cagr_pct": build_metric_expr("train", "cagr_pct"),
        "test_cagr_pct": build_metric_expr("test", "cagr_pct"),
        "test_days": build_metric_expr("test", "n_days"),
        "test_long": build_metric_expr("test", "n_long"),
    }
    candidates = aggregate(performance, [*keys, "rule_id"], **metrics).where(
        "train_sharpe IS NOT NULL"
    )
    best_rule_expr = (
        f"min(struct(-round(train_sharpe, 9), rule_id, {', '.join(metrics)}))"
    )
    best_rules = aggregate(candidates, keys, best=best_rule_expr, n_rules="count(*)")
    return best_rules.selectExpr(
        *keys, "best.rule_id", "n_rules", *(f"best.{name}" for name in metrics)
    )
