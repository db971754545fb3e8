"""Linear and polynomial support-vector classifiers for low-dimensional data, solved to a guaranteed tolerance.

Uses the aggregate-and-disaggregate method (Park and Klabjan, 2016). Spark groups the rows into grid
cells, and the reduced problem on the weighted cell centroids is solved precisely. The hinge loss is
convex, so that minimum is a lower bound on the true one, and it is exact for cells that lie on one side
of the margin. Each further pass splits the cells along the latest margin, which yields that model's
true objective and a tighter bound, until the two converge. This takes a few passes, compared with about
a hundred for gradient methods.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.values import array, number
from barloom.models import margins
from barloom.models.feature_maps import PolynomialMap
from barloom.models.hinge import solve
from barloom.models.linear import prediction
from barloom.operators.frames import aggregate, explode_variants, with_columns
from barloom.operators.passes import PointBlocks

TOLERANCE = 5e-4
MAX_FEATURES = 12

_GRID_CELLS = 4096
_MAX_CELLS = 2_000_000
_MAX_PASSES = 60


@dataclass(frozen=True)
class Terms:
    """SQL expressions for a linear model's terms. Each coefficient's penalty is its square divided by ``slack``."""

    expressions: tuple[str, ...]
    slack: tuple[float, ...]

    def score(self, model: Sequence[float]) -> str:
        """Build the SQL decision function for ``model``, an intercept followed by one coefficient per term."""
        return prediction(self.expressions, array(map(number, model)))

    def penalty(self, model: Sequence[float]) -> float:
        """Return the L2 penalty: half the model's squared norm in the kernel's feature space."""
        return float(np.sum(np.square(model[1:]) / self.slack) / 2)


def polynomial_terms(
    features: Sequence[str], degree: int = 1, gamma: float = 1.0
) -> Terms:
    """Expand the kernel (gamma * dot product) ** degree into monomials. Defaults to the linear kernel."""
    monomials = list(combinations_with_replacement(features, degree))
    multinomial_coefs = (
        math.factorial(degree)
        / math.prod(map(math.factorial, Counter(factors).values()))
        for factors in monomials
    )
    expressions = tuple(f"({' * '.join(factors) or '1D'})" for factors in monomials)
    return Terms(expressions, tuple(coef * gamma**degree for coef in multinomial_coefs))


def fit(
    train_df: DataFrame,
    features: Sequence[str],
    problems: Mapping[int, Terms],
    cost: float = 1.0,
) -> dict[int, np.ndarray]:
    """Fit one model per set of terms over ``features``, with a ``label`` of 1 or -1. Empty input yields no models.

    Each objective is within ``TOLERANCE`` of its minimum. The data is scanned once per pass. A grid is infeasible with
    more than ``MAX_FEATURES`` features, so wider inputs fall back to the Newton solver in ``margins``.
    """
    if len(features) > MAX_FEATURES:
        return _fit_wide(train_df, problems, cost)
    cell_expr = _grid_cell_expr(train_df, features)
    if cell_expr is None:
        return {}
    # Non-nullable columns keep the generated code small enough for the JVM to compile.
    train_df = train_df.selectExpr(
        *(f"coalesce({name}, 0) AS {name}" for name in (*features, "label"))
    )
    iterates: dict[int, list[np.ndarray]] = {model_id: [] for model_id in problems}
    lower_bounds, solved = {}, {}
    for _ in range(_MAX_PASSES):
        unsolved = {
            model_id: terms
            for model_id, terms in problems.items()
            if model_id not in solved
        }
        if not unsolved:
            return {model_id: solved[model_id] for model_id in problems}
        for model_id, (centroids, labels, sizes) in _aggregate_cells(
            train_df, cell_expr, unsolved, iterates
        ).items():
            terms, costs = problems[model_id], cost * sizes

            def objective(model: np.ndarray) -> float:
                return terms.penalty(model) + costs @ np.maximum(
                    1 - labels * (model[0] + centroids @ model[1:]), 0
                )

            if (
                iterates[model_id]
                and objective(iterates[model_id][-1])
                <= (1 + TOLERANCE) * lower_bounds[model_id] + 1e-9
            ):
                solved[model_id] = iterates[model_id][-1]
                continue
            scales = np.sqrt(terms.slack)
            iterates[model_id].append(
                solve(centroids * scales, labels, costs) * np.concatenate([[1], scales])
            )
            lower_bounds[model_id] = objective(iterates[model_id][-1])
    raise ArithmeticError(
        f"no model within {TOLERANCE} of the minimum after {_MAX_PASSES} passes"
    )


def evaluate(
    df: DataFrame,
    id_col: str,
    problems: Mapping[int, Terms],
    models: Mapping[int, np.ndarray],
    cost: float = 1.0,
) -> DataFrame:
    """Return row counts, parameters, training objective and train/test accuracy per model, keyed by ``id_col``."""

    def build_metric_exprs(terms: Terms, model: np.ndarray) -> dict[str, str]:
        score = terms.score(model)
        loss = f"sum(greatest(1 - label * {score}, 0)) FILTER (WHERE is_train)"
        accuracy = f"avg(int(label = if({score} > 0, 1, -1)))"
        return {
            "n_train": "count_if(is_train)",
            "n_test": "count_if(NOT is_train)",
            "coefficients": array(map(number, model[1:])),
            "intercept": number(model[0]),
            "objective": f"{number(terms.penalty(model))} + {number(cost)} * {loss}",
            "train_accuracy": f"{accuracy} FILTER (WHERE is_train)",
            "test_accuracy": f"{accuracy} FILTER (WHERE NOT is_train)",
        }

    metrics_by_model = {
        model_id: build_metric_exprs(
            terms, models.get(model_id, np.zeros(len(terms.slack) + 1))
        )
        for model_id, terms in problems.items()
    }
    return df.selectExpr(explode_variants(id_col, metrics_by_model)).where(
        "n_train > 0"
    )


def _fit_wide(
    train_df: DataFrame, problems: Mapping[int, Terms], cost: float
) -> dict[int, np.ndarray]:
    n_rows, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()

    def fit_model(terms: Terms) -> np.ndarray:
        scales = np.sqrt(terms.slack)
        if min_label == max_label:
            return np.append(min_label, 0 * scales)
        point_expr = array(
            f"zeroifnull({term}) * {number(scale)}"
            for term, scale in zip(terms.expressions, scales)
        )
        points_df = train_df.selectExpr(
            f"{point_expr} AS _point",
            "int(label > 0) AS _class",
            "xxhash64(*) AS _draw",
        )
        problem = margins.BinaryProblem(
            PolynomialMap.along(np.eye(len(scales)), 1), 0, 1, cost
        )
        (solution,) = margins.fit(
            PointBlocks.pack(points_df, n_rows, len(scales)), [problem]
        )
        return np.append(solution.intercept, solution.weights * scales)

    return {
        model_id: fit_model(terms) for model_id, terms in problems.items() if n_rows
    }


def _grid_cell_expr(train_df: DataFrame, features: Sequence[str]) -> str | None:
    """Build a SQL expression for a row's grid cell ID. The grid is finest where the data is dense."""
    stats = train_df.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in features)
    ).first()
    if stats[0][0] is None:
        return None
    n_bins = int(_GRID_CELLS ** (1 / len(features)) + 1e-9)

    def build_bin_expr(name: str, mean: float, stddev: float) -> str:
        z_score = (
            f"({name} - {number(np.float32(mean))}) / {number(np.float32(stddev) or 1)}"
        )
        return f"floor({n_bins} * (0.5D + atan({z_score}) / pi()))"

    return " + ".join(
        f"{n_bins**i} * {build_bin_expr(name, *stats[i])}"
        for i, name in enumerate(features)
    )


def _aggregate_cells(
    train_df: DataFrame,
    cell_expr: str,
    problems: Mapping[int, Terms],
    iterates: Mapping[int, Sequence[np.ndarray]],
) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return each problem's cell centroids, labels and sizes, splitting cells along previous iterates' margins."""
    distinct_exprs = dict.fromkeys(
        expression for terms in problems.values() for expression in terms.expressions
    )
    aliases = {expression: f"term{i}" for i, expression in enumerate(distinct_exprs)}
    term_cols = {
        model_id: [aliases[expression] for expression in terms.expressions]
        for model_id, terms in problems.items()
    }

    def build_margin_bitmask(model_id: int) -> str:
        scores = (
            prediction(term_cols[model_id], array(map(number, model)))
            for model in iterates[model_id]
        )
        return (
            " + ".join(
                f"if(label * {score} < 1, {2**bit}L, 0L)"
                for bit, score in enumerate(scores)
            )
            or "0L"
        )

    terms = (f"{expression} AS {alias}" for expression, alias in aliases.items())
    bitmasks = {
        f"sides{model_id}": build_margin_bitmask(model_id) for model_id in problems
    }
    terms_df = with_columns(
        train_df.selectExpr(f"{cell_expr} AS cell", "label", *terms), **bitmasks
    )
    agg_exprs = {"size": "count(*)"} | {
        alias: f"sum({alias})" for alias in aliases.values()
    }
    cells_pdf = (
        aggregate(terms_df, ["cell", "label", *bitmasks], **agg_exprs)
        .limit(_MAX_CELLS)
        .toArrow()
        .to_pandas()
    )
    if len(cells_pdf) == _MAX_CELLS:
        raise ArithmeticError(
            f"the fit needs over {_MAX_CELLS} cells; use KernelSvc instead"
        )

    def summarize_cells(model_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = cells_pdf.groupby(
            ["cell", "label", f"sides{model_id}"], as_index=False
        )[["size", *term_cols[model_id]]].sum()
        sizes = cells["size"].to_numpy()
        return (
            cells[term_cols[model_id]].to_numpy() / sizes[:, None],
            cells["label"].to_numpy(),
            sizes,
        )

    return {model_id: summarize_cells(model_id) for model_id in problems}
