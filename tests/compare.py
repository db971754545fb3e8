"""Comparing results with DuckDB and with pandas."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """The result of DuckDB SQL over the tables of a data folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_pandas(rows: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Any result as a pandas frame."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pandas() if isinstance(rows, pa.Table) else rows


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Equal columns and rows in any order; numbers may differ by the tolerance, absolute or relative."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    inexact = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    order = [name for name in actual if name not in inexact] or inexact
    actual, expected = (
        frame.sort_values(order, ignore_index=True) for frame in (actual, expected)
    )
    for name in actual:
        if name in inexact:
            left = actual[name].astype(float)
            right = expected[name].astype(float)
            same = np.isclose(
                left, right, rtol=tolerance, atol=tolerance, equal_nan=True
            )
        else:
            same = (actual[name] == expected[name]) | (
                actual[name].isna() & expected[name].isna()
            )
        assert (
            same.all()
        ), f"{name} differs on {(~same).sum()} rows:\n{actual[~same][:3]}\n{expected[~same][:3]}"


def assert_stratified(rows: pd.DataFrame) -> None:
    """30% of the rows, rounded up, are test rows, shared among the labels by largest remainder."""
    wanted = -(-3 * len(rows) // 10)
    quotas, remainders = divmod(
        rows.label.value_counts().sort_index() * wanted, len(rows)
    )
    quotas[
        remainders.sort_values(ascending=False, kind="stable").index[
            : wanted - quotas.sum()
        ]
    ] += 1
    assert (~rows.is_train).groupby(rows.label).sum().to_dict() == quotas.to_dict()
