"""Tests for Series and DataFrame helpers. Partitioning a group into blocks must not change the results."""

import numpy as np
import pandas as pd
import pytest

from barloom import session
from barloom.functions.recurrences import Recurrence
from barloom.functions.windows import following, previous, rolling
from barloom.operators import folds, frames, grouped
from barloom.operators.layout import SeriesAggregator
from barloom.operators.series import Series
from tests.compare import assert_same_rows, to_pandas


@pytest.fixture
def table():
    rng = np.random.default_rng(1)
    keys = np.repeat(["hot", "Hot", "short", "lone"], [300, 90, 9, 1])
    values = np.where(rng.random(400) < 0.1, np.nan, rng.integers(0, 5, 400))
    return pd.DataFrame({"key": keys, "t": np.arange(400) ** 3, "x": values})


@pytest.fixture
def series(spark, table, task_rows):
    task_rows(40)
    df = spark.createDataFrame(table.sample(frac=1, random_state=0)).selectExpr(
        "key", "t", "nanvl(x, NULL) AS x"
    )
    return Series.of(df, ["key"], ["t"])


def test_windows_span_multiple_blocks(series, table):
    stages = [
        {"next": following("x"), "total": rolling("sum", "x", 4)},
        {"old": previous("total", 22)},
    ]
    by_key = table.groupby("key").x
    total = by_key.transform(lambda x: x.rolling(4).sum())
    expected = table.assign(
        next=by_key.shift(-1), total=total, old=total.groupby(table.key).shift(22)
    )
    assert_same_rows(series.with_windows(*stages, before=25, after=1).frame(), expected)


def test_row_numbers_and_running_aggregates_exclude_filtered_rows(series, table):
    filtered = (
        series.where("x = 3")
        .numbered()
        .with_running(total="x")
        .with_running("min", include_row=False, low="-t")
    )
    by_key = (expected := table[table.x == 3]).groupby("key")
    expected = expected.assign(
        row_no=by_key.cumcount(),
        n_rows=by_key.x.transform("size"),
        total=by_key.x.cumsum(),
        low=-by_key.t.shift(),
    )
    assert_same_rows(filtered.frame(), expected)


def test_quantiles_are_exact_with_many_ties(series, table):
    levels = [0, 0.013, 0.5, 0.61, 1]
    for row in series.quantiles("x", levels).collect():
        values = table.x[table.key == row.key].dropna()
        assert (row.n_values, row.quantiles) == (
            len(values),
            pytest.approx(list(values.quantile(levels))),
        )


def test_blocks_do_not_exceed_task_row_limit(series, table):
    def finalize(vector, n_rows):
        return {"largest": [vector[0]], "n_rows": [n_rows]}

    def count_block_rows(block):
        return np.array([len(block.columns["x"])], dtype=float)

    def merge_max(partials, n_rows):
        return np.max(list(partials), axis=0)

    aggregator = SeriesAggregator(
        ["x"], count_block_rows, finalize, "largest double, n_rows bigint", merge_max
    )
    actual = to_pandas(series.summarize(aggregator))
    assert actual.largest.max() <= 40
    assert actual.n_rows.sum() == len(table)


def test_scan_is_exact_when_all_speculative_states_are_wrong(series, table):
    def step(state, columns):
        totals = state[0] + np.nancumsum(columns["x"])
        return [totals], [totals[-1]]

    scanned = series.where("t >= 50000000").scan(
        Recurrence(("x",), ("total",), (0.0,), step, memory=3)
    )
    expected = table[table.t >= 50_000_000]
    assert_same_rows(
        scanned.frame(),
        expected.assign(total=expected.x.fillna(0).groupby(expected.key).cumsum()),
    )


def test_split_by_size_handles_more_large_groups_than_broadcast_limit(
    spark, table, task_rows, monkeypatch
):
    task_rows(40)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 1)
    small_df, large_df = frames.split_by_size(spark.createDataFrame(table), ["key"])
    assert_same_rows(large_df, table[table.key.str.lower() == "hot"])
    assert_same_rows(small_df, table[table.key.str.lower() != "hot"])


def test_skewed_key_is_deduplicated_to_latest_version(spark, task_rows):
    task_rows(40)
    versions_df = spark.range(3000).selectExpr(
        "'A' AS key", "least(id, 5) AS t", "least(id, 7) AS version"
    )
    rows = (
        Series.of_versions(versions_df, ["key", "t"], "version")
        .frame()
        .orderBy("t")
        .collect()
    )
    assert [row.version for row in rows] == [0, 1, 2, 3, 4, 7]


def test_repeat_rows_handles_counts_above_task_row_limit(spark, task_rows):
    task_rows(7)
    repeated_df = frames.repeat_rows(
        spark.createDataFrame([(0,), (1,), (7,), (22,)], "n long"), "n"
    )
    assert to_pandas(repeated_df).n.value_counts().to_dict() == {1: 1, 7: 7, 22: 22}


@pytest.mark.parametrize(
    ("scheme", "starts"), [("expanding", [0, 0, 0]), ("fixed", [0, 5, 10])]
)
def test_walk_forward_folds(spark, scheme, starts):
    df = spark.range(26).selectExpr(
        "if(id < 23, 'long', 'too short') AS key", "id AS t"
    )
    ranges = folds.fold_ranges(
        folds.with_folds(Series.bounded(df, ["key"], ["t"]), scheme, 3), 3
    )
    ranges = to_pandas(ranges).sort_values("fold_no")[
        ["train_start", "train_end", "test_start", "test_end"]
    ]
    assert ranges.T.to_numpy().tolist() == [
        starts,
        [7, 12, 17],
        [8, 13, 18],
        [12, 17, 22],
    ]


def test_stratified_folds_for_long_series(spark, task_rows):
    task_rows(40)
    df = spark.range(200).selectExpr(
        "'A' AS key", "id AS t", "if(id % 25 < 14, 1, -1) AS label"
    )
    pdf = to_pandas(
        folds.with_folds(Series.of(df, ["key"], ["t"]), "stratified", 5).frame()
    ).sort_values("t")
    assert pd.crosstab(pdf.label, pdf.test_fold).to_numpy().tolist() == [
        [17, 17, 18, 18, 18],
        [23, 23, 22, 22, 22],
    ]
    assert pdf.groupby("label").test_fold.is_monotonic_increasing.all()


def test_unknown_fold_scheme_raises(spark):
    with pytest.raises(ValueError, match="unknown fold scheme"):
        folds.with_folds(Series.bounded(spark.range(1), ["id"], ["id"]), "shuffled", 3)


def test_shuffle_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    (latest_df,) = frames.deduplicate_and_split_by_size(
        spark.range(650).selectExpr("id % 50 AS key", "id"), ["key"], ["id"], "id"
    )
    assert latest_df.rdd.getNumPartitions() == 7


def test_unsorted_task_input_raises(spark, monkeypatch):
    monkeypatch.setattr(grouped, "_sorted_groups", lambda df, *_: df)
    df = spark.range(9, 0, -1, 1).selectExpr("'a' AS key", "id")
    with pytest.raises(Exception, match="out of order in id"):
        grouped.extend_groups(
            df,
            ["key"],
            ["id"],
            ["id"],
            lambda key, group: {"x": group["id"]},
            "x bigint",
        ).collect()
