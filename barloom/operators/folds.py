"""Cross-validation folds.

Fold membership is encoded in two columns to avoid duplicating rows per fold:
``test_fold`` is the fold whose test set contains the row (-1 if none), and bit f of ``train_folds`` is set
if the row is in the training set of fold f.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.labels import SIDES
from barloom.operators.frames import aggregate
from barloom.operators.series import Series

SCHEMES = ("expanding", "fixed", "stratified")
MAX_FOLDS = 30


def walk_forward_columns(
    n_folds: int, fixed: bool = False, length: str = "n_rows"
) -> dict[str, str]:
    """Return walk-forward fold expressions for the first ``length`` (> ``n_folds``) rows of a numbered series.

    The test sets are the last ``n_folds`` blocks of ``length // (n_folds + 1)`` rows. Each fold trains on all
    earlier rows or, if ``fixed``, on a rolling window the size of the first fold's training set.
    """
    _validate_n_folds(n_folds)
    test_size = f"nullif({length} DIV {n_folds + 1}, 0)"
    test_fold = (
        f"int(greatest({n_folds - 1} - ({length} - 1 - row_no) DIV {test_size}, -1))"
    )
    last_train_fold = (
        f"int(least(row_no DIV {test_size}, {n_folds - 1}))" if fixed else n_folds - 1
    )
    train_folds = f"shiftleft(1, {last_train_fold} + 1) - shiftleft(1, {test_fold} + 1)"
    return {"test_fold": test_fold, "train_folds": train_folds}


def with_stratified_folds(
    series: Series, n_folds: int, classes: Sequence[int], label: str = "label"
) -> Series:
    """Add unshuffled k-fold assignments stratified by ``label``; each fold trains on all the others.

    Labels are grouped by class, in order of first appearance, and allocated to the folds round-robin.
    This sets each class's quota per fold, which its rows then fill in time order. ``label`` may be any expression.
    Rows with a null label belong to no fold, and their fold columns are null.
    """
    _validate_n_folds(n_folds)
    indices = range(len(classes))

    def select_by_class(prefix: str) -> str:
        return (
            f"CASE {label} "
            + " ".join(f"WHEN {classes[i]} THEN {prefix}{i}" for i in indices)
            + " END"
        )

    def n_allocated(count: str, folds: int) -> str:
        return f"(({count}) DIV {n_folds} * {folds} + least(({count}) % {n_folds}, {folds}))"

    series = series.numbered().with_totals(
        **{f"_count{i}": f"count_if({label} = {classes[i]})" for i in indices},
        **{
            f"_first{i}": f"min(if({label} = {classes[i]}, row_no, NULL))"
            for i in indices
        },
    )
    series = series.with_running(
        **{f"_seen{i}": f"int({label} = {classes[i]})" for i in indices}
    )
    class_offset = " + ".join(
        f"if(_first{i} < {select_by_class('_first')}, _count{i}, 0)" for i in indices
    )
    series = series.with_columns(
        _laid=class_offset,
        _count=select_by_class("_count"),
        _seen=select_by_class("_seen"),
    )
    is_full = (
        f"int({n_allocated('_laid + _count', f)} - {n_allocated('_laid', f)} < _seen)"
        for f in range(1, n_folds)
    )
    series = series.with_columns(test_fold=" + ".join(is_full))
    series = series.drop(
        "_laid",
        *(
            f"{name}{i}"
            for name in ("_count", "_first", "_seen")
            for i in ("", *indices)
        ),
    )
    return series.with_columns(
        train_folds=f"{2**n_folds - 1} - shiftleft(1, test_fold)"
    )


def with_folds(
    series: Series, scheme: str, n_folds: int, classes: Sequence[int] = SIDES
) -> Series:
    """Add the fold columns using one of ``SCHEMES``, dropping series with ``n_folds`` rows or fewer."""
    if scheme not in SCHEMES:
        raise ValueError(
            f"unknown fold scheme {scheme!r}; choose from {', '.join(SCHEMES)}"
        )
    series = series.numbered().keep_series(f"n_rows > {n_folds}")
    if scheme == "stratified":
        return with_stratified_folds(series, n_folds, classes)
    return series.with_columns(**walk_forward_columns(n_folds, fixed=scheme == "fixed"))


def explode_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Explode each row into one row per fold that uses it, adding ``fold_no`` and ``in_training``."""
    exploded_df = df.selectExpr("*", f"explode(sequence(0, {n_folds - 1})) AS fold_no")
    exploded_df = exploded_df.selectExpr(
        "*", "bit_get(train_folds, fold_no) = 1 AS in_training"
    )
    return exploded_df.where("in_training OR fold_no = test_fold")


def fold_ranges(series: Series, n_folds: int) -> DataFrame:
    """Return the row counts and time ranges of the training and test sets, per series and fold."""
    (ts_col,) = series.order
    segments = series.aggregate(
        "test_fold",
        "train_folds",
        n="count(*)",
        first=f"min({ts_col})",
        last=f"max({ts_col})",
    )
    return aggregate(
        explode_folds(segments, n_folds),
        [*series.keys, "fold_no"],
        n_train="sum(n) FILTER (WHERE in_training)",
        n_test="sum(n) FILTER (WHERE NOT in_training)",
        train_start="min(first) FILTER (WHERE in_training)",
        train_end="max(last) FILTER (WHERE in_training)",
        test_start="min(first) FILTER (WHERE NOT in_training)",
        test_end="max(last) FILTER (WHERE NOT in_training)",
    )


def _validate_n_folds(n_folds: int) -> None:
    if not 2 <= n_folds <= MAX_FOLDS:
        raise ValueError(
            f"the number of folds must be from 2 to {MAX_FOLDS}, not {n_folds}"
        )
