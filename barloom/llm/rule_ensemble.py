"""A quality classifier based on a sparse ensemble of weighted rules (RuleFit, Friedman and Popescu 2008).

1. Train many shallow trees on random subsets of the labelled documents and their features.
2. Turn the path to each tree node into a candidate rule, a conjunction of threshold conditions.
3. Fit an L1-regularized (lasso) logistic regression, which shrinks most rule weights to 0.
4. Compile the remaining rules into one Spark column expression, so scoring needs no model file or shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit, when, xxhash64

from barloom.functions.values import number, deterministic_uniform
from barloom.llm.batches import from_binary
from barloom.llm.text_statistics import STATISTICS, compute_text_statistics
from barloom.models.trees import TreeSpec, fit_trees
from barloom.storage import materialize, scratch_scope

_FEATURE_FRACTION = 0.6
_MIN_SAMPLES_PER_LEAF = 3
# Multiplier applied to the penalty at each step of the regularization path.
_PENALTY_DECAY = 0.6
_MAX_PENALTY_STEPS = 20
_PATIENCE = 3
_MAX_STEPS = 50
_MAX_SWEEPS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of (feature, '<=' or '>', threshold) conditions."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, feature: str, operator: str, threshold: float) -> Rule:
        """Return the rule for a child node. The new, tighter bound replaces any with the same feature and operator."""
        other_conditions = (
            condition
            for condition in self.conditions
            if condition[:2] != (feature, operator)
        )
        return Rule(tuple(sorted([*other_conditions, (feature, operator, threshold)])))

    @property
    def sql(self) -> str:
        """The rule as a SQL predicate over the output columns of ``compute_text_statistics``."""
        return " AND ".join(
            f"{feature} {operator} {number(threshold)}"
            for feature, operator, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are ``intercept`` plus the ``weights`` of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of good quality as an expression over the ``compute_text_statistics`` columns."""
        terms = (
            f"if({rule.sql}, {number(weight)}, 0D)"
            for rule, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({' + '.join([number(self.intercept), *terms])})))")

    def objection(self) -> Column:
        """Return the SQL text of the matching rule with the most negative weight, or null if none is negative."""
        negative_rules = sorted(
            (weight, rule) for rule, weight in self.weights.items() if weight < 0
        )
        match_exprs = (when(expr(rule.sql), rule.sql) for _, rule in negative_rules)
        return coalesce(*match_exprs, lit(None).cast("string"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document (doc_id, text) in full, returning doc_id, score and objection for every input row.

        Null text is scored as empty text, with all statistics equal to 0. Rows with null or duplicate ids are scored
        independently. Extra columns are ignored, and empty input produces empty output.
        """
        output_cols = (
            self.probability().alias("score"),
            self.objection().alias("objection"),
        )
        return compute_text_statistics(docs).select("doc_id", *output_cols)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    n_trees: int = 48,
    max_depth: int = 3,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on the documents (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, quality).

    At most ``max_labelled`` examples are sampled by id hash, so the model is independent of row order. Rules have up
    to ``max_depth`` conditions. The penalty is chosen to minimize the Bayesian information criterion (BIC). Rules that
    match the same documents are deduplicated, keeping the shortest.

    Null ids and other label values are ignored. Duplicate rows count once; an id with multiple texts or both labels
    counts once for each. With no examples every score is 0.5, and with a single class all scores are biased towards it.
    """
    if min(max_labelled, n_trees, max_depth) < 1:
        raise ValueError(
            "the sample, the number of trees and their depth must be positive"
        )
    with scratch_scope():
        examples = materialize(
            _sample_training_examples(docs, labels, max_labelled, seed)
        )
        n_positive, n_examples = examples.selectExpr(
            "count_if(label = 1)", "count(*)"
        ).first()
        rules = (
            _generate_candidate_rules(examples, n_examples, n_trees, max_depth, seed)
            if 0 < n_positive < n_examples
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_examples - n_positive + 1)), {}
            )
        rule_matrix, positives, totals = _patterns(examples, rules)
    _, unique_indices = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_index=True
    )
    unique_indices.sort()
    intercept, *weights = fit_lasso_path(
        rule_matrix[unique_indices], positives, totals
    ).tolist()
    return RuleEnsemble(
        intercept,
        {rules[i]: weight for i, weight in zip(unique_indices, weights) if weight},
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` examples, each with a sampling hash (``draw``), a ``label`` and text statistics."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(xxhash64(lit(seed), "doc_id", "label"))
        .limit(max_rows)
    )
    features = compute_text_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        ["doc_id", "label"],
    )
    row_hash = xxhash64(lit(seed), *features.columns).alias("draw")
    return (
        features.select(row_hash, "label", *STATISTICS)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )


def _generate_candidate_rules(
    examples: DataFrame, n_examples: int, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Fit a forest and return its distinct paths, shortest first. Features are masked per tree by zeroing them."""
    sample_fraction = min(0.75, (500 + 25 * math.sqrt(n_examples)) / n_examples)
    replicated = examples.selectExpr("*", f"explode(sequence(1, {n_trees})) AS tree_no")
    feature_exprs = (
        f"if({deterministic_uniform(seed, ['tree_no'], stream)} < {_FEATURE_FRACTION}, {name}, 0D) AS {name}"
        for stream, name in enumerate(STATISTICS, 1)
    )
    train_df = replicated.filter(
        f"{deterministic_uniform(seed, ['tree_no', 'draw'])} < {number(sample_fraction)}"
    )
    train_df = train_df.selectExpr(
        "tree_no", "draw", "label", "true AS is_train", *feature_exprs
    )
    spec = TreeSpec(
        ["tree_no", "draw"],
        STATISTICS,
        "label",
        _MIN_SAMPLES_PER_LEAF,
        (0, 1),
        max_depth,
        keys=["tree_no"],
    )
    splits = (
        fit_trees(train_df, spec)
        .nodes.filter("feature IS NOT NULL")
        .select("tree_no", "path", "feature", "threshold")
    )
    rules: dict[tuple[int, str], Rule] = {}
    for tree_no, path, feature, threshold in sorted(splits.collect()):
        for branch, operator in (("0", "<="), ("1", ">")):
            rules[tree_no, path + branch] = rules.get((tree_no, path), Rule()).narrowed(
                feature, operator, threshold
            )
    return sorted(set(rules.values()), key=lambda rule: (len(rule.conditions), rule))


def _patterns(
    examples: DataFrame, rules: list[Rule]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group examples by matched rules. Return a rule-by-group matrix and each group's positive and total counts."""
    pattern = expr(
        f"""concat({", ".join(f"if({rule.sql}, X'01', X'00')" for rule in rules)})"""
    ).alias("pattern")
    groups = examples.groupBy(pattern).agg(
        F.sum("label").alias("good"), count("*").alias("size")
    )
    groups = groups.toArrow().sort_by("pattern")
    matches = from_binary(groups["pattern"].combine_chunks(), "?")[0].reshape(
        -1, len(rules)
    )
    return matches.T, groups["good"].to_numpy(), groups["size"].to_numpy()


def fit_lasso_path(
    rule_matrix: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the ``fit_lasso`` coefficients with the lowest BIC, decreasing the penalty until BIC stops improving."""
    coefs = np.zeros(len(rule_matrix) + 1)
    coefs[0] = math.log(positives.sum() / (totals - positives).sum())
    penalty = abs(
        _compute_gradient(
            rule_matrix, totals * positives.sum() / totals.sum() - positives
        )
    ).max()
    fits = []
    for iteration in range(_MAX_PENALTY_STEPS):
        fits.append(
            (
                2 * _log_loss(rule_matrix, positives, totals, coefs)
                + np.count_nonzero(coefs[1:]) * math.log(totals.sum()),
                coefs,
            )
        )
        best_iteration = min(range(len(fits)), key=lambda i: fits[i][0])
        if iteration - best_iteration >= _PATIENCE:
            break
        penalty *= _PENALTY_DECAY
        coefs = fit_lasso(rule_matrix, positives, totals, penalty, coefs)
    return fits[best_iteration][1]


def fit_lasso(
    rule_matrix: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    penalty: float,
    coefs: np.ndarray,
) -> np.ndarray:
    """Return the intercept and weights that minimize log loss plus ``penalty`` times the L1 norm of the weights.

    Warm-starts from ``coefs``. Each Newton step is solved by coordinate descent over the active set: rules that have
    a nonzero weight or would improve the objective with one.
    """

    def objective(candidate: np.ndarray) -> float:
        return (
            _log_loss(rule_matrix, positives, totals, candidate)
            + penalty * abs(candidate[1:]).sum()
        )

    penalties = np.append(0, np.full(len(rule_matrix), penalty))
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -_log_odds(rule_matrix, coefs)))
        gradient = _compute_gradient(rule_matrix, totals * probs - positives)
        active = np.flatnonzero((coefs != 0) | (abs(gradient) >= penalties))
        design = np.vstack(
            [np.ones(len(totals)), rule_matrix[active[1:] - 1]]
        ) * np.sqrt(totals * probs * (1 - probs))
        step = np.zeros_like(coefs)
        step[active] = (
            _coordinate_descent(
                design @ design.T, gradient[active], coefs[active], penalties[active]
            )
            - coefs[active]
        )
        prev_objective = objective(coefs)
        while objective(coefs + step) > prev_objective:
            step /= 2
        coefs = coefs + step
        if prev_objective - objective(coefs) <= _TOLERANCE * prev_objective:
            break
    return coefs


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_MAX_SWEEPS):
        improvement = 0.0
        for i, curvature in enumerate(hessian.diagonal() + _TOLERANCE):
            rho = curvature * weights[i] - gradient[i]
            delta = (
                math.copysign(max(abs(rho) - penalties[i], 0), rho) / curvature
                - weights[i]
            )
            if delta:
                weights[i] += delta
                gradient += delta * hessian[i]
                improvement += curvature * delta**2
        if improvement < _TOLERANCE:
            break
    return weights


def _log_odds(rule_matrix: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    nonzero = np.flatnonzero(coefs[1:])
    return coefs[0] + coefs[1:][nonzero] @ rule_matrix[nonzero]


def _log_loss(
    rule_matrix: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    coefs: np.ndarray,
) -> float:
    logits = _log_odds(rule_matrix, coefs)
    return totals @ np.logaddexp(0, logits) - positives @ logits


def _compute_gradient(rule_matrix: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    return np.append(residuals.sum(), np.einsum("rg,g->r", rule_matrix, residuals))
