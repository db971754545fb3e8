"""Tests for the CLI, physical plan structure and empty inputs."""

import pandas as pd
import pytest

from barloom import cli
from tests import made_up_market

QUERIES = cli.discover_entry_points()


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_list_prints_every_entry_point_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_rerun_overwrites_outputs_and_preserves_other_files(spark, made_up, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for n_folds in (7, 3):
        cli.main(
            [
                "run",
                "folds_expanding",
                made_up,
                "--output",
                str(tmp_path),
                "--set",
                f"n_folds={n_folds}",
            ]
        )
    assert set(pd.read_parquet(tmp_path / "result").fold_no) == {0, 1, 2}
    assert set(pd.read_parquet(tmp_path / "too_short").symbol) == {"FEW", "ONE"}
    assert (tmp_path / "notes.txt").exists()


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "autocorrelation", "anywhere", "--set", "lags=3"])
    assert "it takes: max_lag" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("folds_stratified", 1),
        ("autocorrelation", 1),
        ("dummy_baselines", 1),
        ("best_rule_holdout", 1),
    ],
)
def test_plan_has_no_redundant_shuffles(spark, made_up, capsys, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, made_up), capsys)
    assert plan.count("+- Exchange") == shuffles
    assert not any(
        node in plan
        for node in ("SinglePartition", "Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name",
    [
        "best_rule_holdout",
        "csv_folder_sync",
        "daily_files_backtest",
        "data_snooping_test",
        "intraday_trade_ledger",
        "pooled_return_regression",
        "portfolio_backtest",
        "stream_model_scoring",
        "svc_poly",
        "svc_rbf",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, made_up_market.write(tmp_path)).count() == 0
