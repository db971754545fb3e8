"""Tests that landmark points are sampled without a full sort."""

import pytest

from barloom.functions.values import deterministic_uniform
from barloom.operators.frames import collect_random_sample
from tests.faults import counting_calls


@pytest.fixture
def rows(spark):
    return spark.range(5000).selectExpr(
        "id", f"{deterministic_uniform(0, ['id'])} AS _draw"
    )


@pytest.mark.parametrize("n_rows", [0, 5000, 10**9])
def test_sample_is_independent_of_row_count_estimate(rows, n_rows):
    assert (
        collect_random_sample(rows, 20, n_rows)
        == sorted(rows.collect(), key=lambda row: row["_draw"])[:20]
    )


def test_sampling_sorts_only_a_small_subset(rows):
    with counting_calls(type(rows), "orderBy") as sort_calls:
        collect_random_sample(rows, 20, 5000)
    assert sum(df.count() for df, _ in sort_calls) < 200
