"""Tests that random splits, baselines and the bootstrap are correctly distributed and reproducible."""

import numpy as np
import pandas as pd
import pytest
from barloom.operators.series import Series
from barloom.operators.splits import split_at_random, split_pooled_at_random
from barloom.plans import backtests, backtests_sql, evaluation, features_sql, validation
from tests.compare import assert_same_rows, assert_stratified, to_pandas

STRATEGY_SYMBOL_KEY = ["strategy", "symbol"]


def test_each_series_is_stratified_by_largest_remainder(result, sql):
    split = result(validation.split_stratified)
    days = sql(features_sql.DAILY_DIRECTION_TABLE)
    days = days[days.duplicated("symbol", keep="last")].assign(
        label=lambda pdf: (pdf.label + 1) // 2
    )
    assert_same_rows(
        split.drop(columns="is_train"), days[["symbol", "trade_date", "label"]]
    )
    for _, group in split.groupby("symbol"):
        assert_stratified(group)


def test_split_depends_on_seed_but_not_partitioning(spark, task_rows):
    labels = np.repeat([0, 1, 2, 3], [126, 82, 9, 3])
    df = spark.createDataFrame(
        pd.DataFrame({"symbol": "A", "t": range(220), "label": labels})
    )

    def run_pooled_split(seed):
        return to_pandas(
            split_pooled_at_random(df, ["symbol", "t"], range(5), seed)
        ).sort_values("t")

    reference = run_pooled_split(42)
    assert_stratified(reference)
    assert reference.is_train.sum() == 154
    assert list(run_pooled_split(43).is_train) != list(reference.is_train)
    task_rows(50)
    blocked_series = Series.of(df.repartition(5), ["symbol"], ["t"])
    assert_same_rows(
        split_at_random(blocked_series, range(4), 42).frame("label", "is_train"),
        reference,
    )


def test_baselines_follow_training_label_distribution(result, sql):
    labels = sql(features_sql.QUANTILE_SIGNAL_LABELS)
    predictions = result(evaluation.dummy_baselines)
    assert_same_rows(
        predictions.iloc[:, :3],
        labels[~labels.is_train][["symbol", "bar_time", "label"]],
    )
    assert (predictions.pred_constant == 1).all()
    for symbol, group in predictions.groupby("symbol"):
        priors = (
            labels[labels.is_train & (labels.symbol == symbol)]
            .label.value_counts(normalize=True)
            .sort_index()
        )
        assert (group.pred_frequent == priors.idxmax()).all()
        for label in (-1, 0, 1):
            probabilities = {
                "pred_uniform": (label in priors) / len(priors),
                "pred_stratified": priors.get(label, 0),
            }
            for column, p in probabilities.items():
                assert (
                    abs((group[column] == label).sum() - p * len(group))
                    <= 5 * (len(group) * p * (1 - p)) ** 0.5
                )


def test_std_of_bootstrap_means_matches_standard_error(result, sql):
    returns = (
        sql(backtests_sql.STRATEGY_RETURNS)
        .dropna()
        .groupby(STRATEGY_SYMBOL_KEY)
        .strategy_ret
    )
    means = result(backtests.bootstrap_means).groupby(STRATEGY_SYMBOL_KEY)
    assert means.groups.keys() == returns.groups.keys()
    for key, rets in returns:
        group = means.get_group(key)
        std_error = rets.std(ddof=0) / len(rets) ** 0.5
        assert sorted(group.replicate) == list(range(5000))
        assert (group.n_returns == len(rets)).all()
        assert group.resample_mean.between(
            rets.min() - rets.mean() - 1e-12, rets.max() - rets.mean() + 1e-12
        ).all()
        assert abs(group.resample_mean.mean()) <= 0.07 * std_error + 1e-12
        assert group.resample_mean.std() == pytest.approx(
            std_error, rel=0.06, abs=1e-12
        )


def test_histogram_matches_bootstrap_means(result):
    means = result(backtests.bootstrap_means).groupby(STRATEGY_SYMBOL_KEY).resample_mean
    histograms = (
        result(backtests.bootstrap_histogram)
        .sort_values("bin_no")
        .groupby(STRATEGY_SYMBOL_KEY)
    )
    assert histograms.groups.keys() == means.groups.keys()
    for key, bins in histograms:
        values = means.get_group(key)
        assert bins.n_means.sum() == 5000
        assert (bins.mean_value.iloc[0], bins.std_value.iloc[0]) == pytest.approx(
            (values.mean(), values.std())
        )
        if np.ptp(values) <= 1e-12:
            assert len(bins) == 1
            continue
        assert len(bins) == round(
            np.ptp(values) * 5000 ** (1 / 3) / (3.49 * values.std())
        )
        assert [*bins.bin_low, values.max()] == [values.min(), *bins.bin_high]
        assert list(bins.n_means) == list(
            np.histogram(values, [*bins.bin_low, values.max()])[0]
        )


def test_reality_check_matches_reference_bootstrap(result, sql):
    returns = (
        sql(backtests_sql.DETRENDED_STRATEGY_RETURNS)
        .dropna()
        .groupby(STRATEGY_SYMBOL_KEY)
        .strategy_ret
    )
    actual = result(backtests.strategy_reality_check)
    rng = np.random.default_rng(5)
    assert len(actual) == returns.ngroups
    for row in actual.itertuples():
        rets = returns.get_group((row.strategy, row.symbol)).to_numpy()
        means = rng.choice(rets - rets.mean(), (10_000, len(rets))).mean(axis=1)
        assert (row.n_returns, row.mean_ret) == pytest.approx(
            (len(rets), rets.mean()), abs=1e-9
        )
        assert (
            (means > rets.mean() + 1e-9).mean() - 0.04
            <= row.p_value
            <= (means > rets.mean() - 1e-9).mean() + 0.04
        )
        assert (row.p_value, row.rejected) == (
            max(row.n_above - 1, 0) / 5000,
            row.mean_ret > row.threshold,
        )
        for value, level in (
            (row.null_low, 0.025),
            (row.null_high, 0.975),
            (row.threshold, 0.95),
        ):
            assert (
                np.quantile(means, level - 0.02) - 1e-9
                <= value
                <= np.quantile(means, level + 0.02) + 1e-9
            )
