"""Train/test splits. Each adds the column ``is_train``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barloom.functions.values import (
    ceil_fraction,
    floor_fraction,
    deterministic_uniform,
)
from barloom.operators.frames import aggregate, explode_variants, with_columns
from barloom.operators.series import Series

TRAIN_SHARE = 0.8
RANDOM_TEST_SHARE = 0.3

_N_BUCKETS = 16_384


def split_chronologically(
    series: Series, train_fraction: float = TRAIN_SHARE, of: str = "n_rows"
) -> Series:
    """Assign the first floor(``train_fraction`` * ``of``) rows of each series to the training set.

    Also adds ``row_no``, ``n_rows`` and ``n_train``.
    """
    cutoff = floor_fraction(of, train_fraction)
    return series.numbered().with_columns(
        is_train=f"row_no < {cutoff}", n_train=f"least({cutoff}, n_rows)"
    )


def split_at_random(
    series: Series,
    classes: Sequence[int],
    seed: int,
    test_fraction: float = RANDOM_TEST_SHARE,
) -> Series:
    """Sample exactly ceil(``test_fraction`` * N) test rows from each series, stratified by ``label``.

    Sampling is deterministic: it depends only on the seed and each row's identity columns.
    """
    count_cols = {label: f"_count{i}" for i, label in enumerate(classes)}
    rank_cols = {label: f"_taken{i}" for i, label in enumerate(classes)}
    shuffled = series.with_columns(
        _draw=deterministic_uniform(seed, series.identity)
    ).ordered_by("_draw", *series.order)
    shuffled = shuffled.with_totals(
        **{name: f"count_if(label = {label})" for label, name in count_cols.items()}
    )
    shuffled = shuffled.with_running(
        **{name: f"int(label = {label})" for label, name in rank_cols.items()}
    )
    cases = (
        f"WHEN {label} THEN {rank_cols[label]} > {quota}"
        for label, quota in _allocate_test_counts(count_cols, test_fraction).items()
    )
    split = shuffled.with_columns(is_train=f"CASE label {' '.join(cases)} END")
    return split.ordered_by(*series.order).drop(
        "_draw", *count_cols.values(), *rank_cols.values()
    )


def split_pooled_at_random(
    df: DataFrame,
    id_cols: Sequence[str],
    classes: Sequence[int],
    seed: int,
    test_fraction: float = RANDOM_TEST_SHARE,
) -> DataFrame:
    """Apply a stratified random split across all rows without a full shuffle. Scans the input three times.

    The test rows of each class are those with the lowest random values. The values are uniform, so a
    histogram locates the bucket containing the cutoff, and only that bucket is ranked. Both broadcast
    DataFrames have one row per class.
    """
    bucketed = with_columns(df, _draw=deterministic_uniform(seed, id_cols))
    bucketed = with_columns(
        bucketed,
        _slice=f"int(_draw * {_N_BUCKETS})",
        _place=f"struct(_draw, {', '.join(id_cols)})",
    )
    histogram = aggregate(bucketed, ["label", "_slice"], _size="count(*)")
    class_counts = {
        label: f"coalesce(sum(_size) FILTER (WHERE label = {label}), 0)"
        for label in classes
    }
    quotas = {
        label: {"_quota": quota}
        for label, quota in _allocate_test_counts(class_counts, test_fraction).items()
    }
    remaining_quota = (
        "_quota + _size - sum(_size) OVER (PARTITION BY label ORDER BY _slice)"
    )
    cutoff_buckets = with_columns(
        histogram.join(
            histogram.selectExpr(explode_variants("label", quotas)), "label"
        ),
        _wanted=remaining_quota,
    )
    cutoff_buckets = broadcast(cutoff_buckets.where("_wanted BETWEEN 1 AND _size"))
    ranked = with_columns(
        bucketed.join(cutoff_buckets, ["label", "_slice"]),
        _rank="row_number() OVER (PARTITION BY label ORDER BY _place)",
    )
    cutoffs = broadcast(
        ranked.where("_rank = _wanted").selectExpr("label", "_place AS _last")
    )
    return bucketed.join(cutoffs, "label", "left").selectExpr(
        *df.columns, "coalesce(_place > _last, true) AS is_train"
    )


def _allocate_test_counts(
    class_counts: Mapping[int, str], test_fraction: float
) -> dict[int, str]:
    """Build SQL for each class's test row count using the largest remainder method. Ties go to the smaller label."""
    total = f"greatest({' + '.join(class_counts.values())}, 1)"
    n_test = ceil_fraction(total, test_fraction)
    numerators = {
        c: f"CAST({count} AS decimal(18, 0)) * {n_test}"
        for c, count in class_counts.items()
    }
    quotients = {c: f"({numerator} DIV {total})" for c, numerator in numerators.items()}
    remainders = {c: f"({numerator} % {total})" for c, numerator in numerators.items()}
    n_unallocated = f"{n_test} - ({' + '.join(quotients.values())})"

    def remainder_rank_expr(c: int) -> str:
        return " + ".join(
            f"int({remainders[d]} {'>=' if d < c else '>'} {remainders[c]})"
            for d in class_counts
        )

    return {
        c: f"{quotients[c]} + int({remainder_rank_expr(c)} < {n_unallocated})"
        for c in class_counts
    }
