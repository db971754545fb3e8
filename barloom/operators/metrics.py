"""Evaluation metrics for predictions. Classes are declared up front, so each report needs a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.labels import SEGMENT
from barloom.functions.performance import accuracy, error_ratio_pct, mean_absolute_error
from barloom.functions.values import array
from barloom.operators.frames import aggregate, with_columns

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def aggregate_by_segment(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate by ``keys`` and ``segment`` ('train' or 'test')."""
    return aggregate(
        with_columns(rows, segment=SEGMENT), [*keys, "segment"], **aggregates
    )


def accuracy_by_segment(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``accuracy`` of ``predicted`` against ``label`` per key and segment."""
    return aggregate_by_segment(
        rows, keys, n_rows="count(*)", accuracy=accuracy("label", "predicted")
    )


def errors_by_segment(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_periods``, ``mae`` and ``error_ratio_pct`` of ``predicted`` vs. ``actual`` per key and segment."""
    return aggregate_by_segment(
        forecasts,
        keys,
        n_periods="count(*)",
        mae=mean_absolute_error("actual", "predicted"),
        error_ratio_pct=error_ratio_pct("actual", "predicted"),
    )


def class_weights(
    rows: DataFrame, keys: Sequence[str], label_col: str, **counts: str
) -> DataFrame:
    """Compute ``n_rows``, any extra ``counts``, ``class_share`` and the balanced ``weight`` per key and class."""
    class_counts = aggregate(rows, [*keys, label_col], n_rows="count(*)", **counts)
    class_cols = [label_col, "n_rows", *counts]
    classes = aggregate(
        class_counts,
        keys,
        total="sum(n_rows)",
        classes=f"collect_list(struct({', '.join(class_cols)}))",
    )
    classes = classes.selectExpr(
        *keys, "total", "size(classes) AS n_classes", "inline(classes)"
    )
    return classes.selectExpr(
        *keys,
        *class_cols,
        "n_rows / total AS class_share",
        "total / (n_classes * n_rows) AS weight",
    )


def confusion_matrix(
    rows: DataFrame,
    keys: Sequence[str],
    classes: Sequence[int],
    prediction_col: str = "predicted",
) -> DataFrame:
    """Count every combination of ``label`` and prediction per key, including zero counts.

    Each row has the cell's ``n_rows``, the label's ``support``, their ratio ``label_share`` and the key's
    ``accuracy``.
    """
    indices = range(len(classes))
    cell_counts = {
        f"n{i}_{j}": f"count_if(label = {classes[i]} AND {prediction_col} = {classes[j]})"
        for i in indices
        for j in indices
    }
    entries = array(
        f"struct({classes[i]} AS label, {classes[j]} AS {prediction_col}, n{i}_{j} AS n_rows,"
        f" {' + '.join(f'n{i}_{k}' for k in indices)} AS support)"
        for i in indices
        for j in indices
    )
    aggregated = aggregate(
        rows, keys, accuracy=accuracy("label", prediction_col), **cell_counts
    )
    return aggregated.selectExpr(*keys, f"inline({entries})", "accuracy").selectExpr(
        *keys,
        "label",
        prediction_col,
        "n_rows",
        "support",
        f"{_safe_divide('n_rows', 'support')} AS label_share",
        "accuracy",
    )


def classification_report(
    rows: DataFrame,
    keys: Sequence[str],
    classes: Sequence[int],
    prediction_col: str = "predicted",
) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, plus accuracy and macro and weighted averages."""

    def build_class_entry(label: int) -> str:
        support = f"count_if(label = {label})"
        n_predicted = f"count_if({prediction_col} = {label})"
        true_positives = f"count_if(label = {label} AND {prediction_col} = {label})"
        scores = (
            _safe_divide(true_positives, n_predicted),
            _safe_divide(true_positives, support),
            _safe_divide(f"2 * {true_positives}", f"{n_predicted} + {support}"),
        )
        return f"if({support} + {n_predicted} > 0, {build_entry(str(label), scores, support)}, NULL)"

    def build_entry(name: str, scores: Sequence[str], support: str) -> str:
        score_fields = ", ".join(
            f"{sql} AS {score}" for sql, score in zip(scores, _SCORE_COLUMNS)
        )
        return f"struct('{name}' AS entry, {score_fields}, {support} AS support)"

    def build_average_exprs(weight: str) -> list[str]:
        return [
            f"aggregate(classes, 0D, (total, c) -> total + c.{score} * {weight})"
            for score in _SCORE_COLUMNS
        ]

    aggregated = aggregate(
        rows,
        keys,
        n="count(*)",
        accuracy=accuracy("label", prediction_col),
        classes=f"array_compact({array(map(build_class_entry, classes))})",
    )
    summaries = [
        build_entry("accuracy", ["accuracy"] * 3, "n"),
        build_entry("macro avg", build_average_exprs("1 / size(classes)"), "n"),
        build_entry("weighted avg", build_average_exprs("c.support / n"), "n"),
    ]
    return aggregated.where("n > 0").selectExpr(
        *keys, f"inline(concat(classes, {array(summaries)}))"
    )
