"""Test reading files across many input splits. All files are synthetic, and many lines are deliberately malformed."""

import random
import re
from datetime import date, datetime

import pandas as pd
import pytest

from barloom.plans import ingest, ingest_sql
from barloom.session import setting
from barloom.sources import landing, text_lines
from barloom.sources.file_loader import FileLoader
from barloom.sources.text_lines import ScannedLines
from barloom.sources.vendor_csv import BULK_FILES, DAILY_FILES, parse_lines
from barloom.storage import Location
from tests.compare import assert_same_rows, run_sql
from tests.faults import counting_calls

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


def make_edge_case_texts():
    rng = random.Random(1)
    tokens = ["a", "é😀", "\n", "\n", "\r\n", "\r", " ,", "x" * 50]
    bodies = ("".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(12))
    boms = ("", "\ufeff")
    line_endings = ("", "\n", "\r")
    return [
        f"{boms[n % 2]}head {n}\r\n{body}{line_endings[n % 3]}"
        for n, body in enumerate(bodies)
    ] + ["\n", "only"]


@pytest.mark.parametrize("reader", ["spark", "pyarrow"])
def test_line_numbers_and_headers_are_independent_of_splits(
    spark, tmp_path, monkeypatch, reader
):
    monkeypatch.setattr(text_lines, "SPLIT_BYTES", 7)
    expected = []
    for file_no, text in enumerate(make_edge_case_texts()):
        (tmp_path / str(file_no)).write_bytes(text.encode())
        lines = re.split("\r?\n", text.removeprefix("\ufeff"))
        expected += [
            (file_no, lines[0], *line)
            for line in enumerate(lines if lines[-1] else lines[:-1], 1)
        ]
    files_df = spark.createDataFrame(
        [
            {"path": f"file:{path}", "size": path.stat().st_size}
            for path in tmp_path.iterdir()
        ]
    )
    scanned_df = (
        text_lines.scan(spark.read, str(tmp_path))
        if reader == "spark"
        else text_lines.scan_listed_files(files_df)
    )
    with setting(spark, SPLIT_SIZE_KEY, 24):
        lines = ScannedLines.of(scanned_df)
    actual_df = lines.numbered().selectExpr(
        "int(substring_index(path, '/', -1))", "header", "line_no", "line"
    )
    assert sorted(actual_df.collect()) == expected
    assert lines.splits.count() > 2 * files_df.count()


def test_header_extraction_avoids_sort_aggregate(spark, tmp_path, capsys):
    (tmp_path / "file").write_text("head\n" + "line\n" * 100)
    with counting_calls(text_lines, "materialize") as materialize_calls:
        lines = ScannedLines.of(text_lines.scan(spark.read, str(tmp_path)))
    for (df,) in materialize_calls:
        df.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert lines.splits.select("header").collect() == [("head",)]


def test_daily_ingest_output_and_quarantine_match_sql_with_small_splits(
    spark, made_up, tmp_path
):
    with setting(spark, SPLIT_SIZE_KEY, 2496):
        df = ingest.daily_file_ingest(spark, made_up, tmp_path)
    assert_same_rows(df, run_sql(made_up, ingest_sql.DAILY_FILE_INGEST))
    lines_sql = ingest_sql.DAILY_LINES
    rejected_sql = f"SELECT file_id, line_no, 'bad_' || reason AS reason FROM {lines_sql} WHERE reason IS NOT NULL"
    quarantine_df = FileLoader(Location(spark, tmp_path), DAILY_FILES).quarantine.read()
    assert_same_rows(
        quarantine_df.drop("symbol", "line"), run_sql(made_up, rejected_sql)
    )


def test_loads_all_new_files_when_count_exceeds_scan_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "FILES_PER_SCAN", 2)
    (tmp_path / "in").mkdir()
    loader = FileLoader(Location(spark, tmp_path / "out"), DAILY_FILES)
    for symbols in ("A", "BCD"):
        for symbol in symbols:
            (tmp_path / "in" / f"{symbol}.csv").write_text("Date,Open\n1/2/2020,5\n")
        df = loader.load_folder(Location(spark, tmp_path / "in"))
    assert sorted(row.symbol for row in df.collect()) == list("ABCD")
    assert loader.ledger.finished_batches() == 3


def test_bulk_load_preserves_line_numbers(spark, tmp_path):
    path = tmp_path / "bars [all] *.csv"
    lines = [
        '\ufeffvolume,"TIME",Remark, symbol ,Close',
        '7,2023-03-12 02:30:00.25,x,"A, ""B"" ",-1.5',
        "",
        "NaN,3/12/2023 2:30,,C,",
        "1,2023-02-30 09:00:00,,C,1",
        "1,2023-02-28 09:00:00,,C,Infinity",
        "1,2023-02-28 09:00:00,,C",
        *["1,2023-02-28 09:00:00,,REPEATED,2"] * 500,
    ]
    path.write_bytes("\r\n".join(lines).encode())
    with setting(spark, SPLIT_SIZE_KEY, 2496):
        for _ in range(2):
            rows = sorted(
                ingest.load_bulk_file(spark, path, tmp_path / "out").collect(),
                key=lambda row: row.line_no,
            )
    assert rows[:2] == [
        (
            'A, "B" ',
            datetime(2023, 3, 12, 2, 30, 0, 250_000),
            None,
            None,
            None,
            -1.5,
            7,
            2,
        ),
        ("C", datetime(2023, 3, 12, 2, 30), None, None, None, None, None, 4),
    ]
    assert [row.line_no for row in rows[2:]] == list(range(8, 508))
    rejected = pd.read_parquet(tmp_path / "out" / "quarantine").sort_values("line_no")
    assert list(rejected.reason) == ["bad_date", "bad_number", "bad_width"]
    assert (list(rejected.line_no), list(rejected.line)) == ([5, 6, 7], lines[4:7])
    assert rejected.file.str.endswith(".csv").all()


def test_daily_bulk_load_decodes_percent_encoded_symbols(spark, tmp_path):
    (tmp_path / "days.csv").write_text(
        "Symbol,Date,Adj Close\nA%2CB%0A,2020-01-02,3\n%zz,2020-01-02,3"
    )
    df = ingest.load_bulk_file(
        spark, tmp_path / "days.csv", tmp_path / "out", "daily", percent_encoded=True
    )
    assert df.select("symbol", "trade_date", "adj_close").collect() == [
        ("A,B\n", date(2020, 1, 2), 3)
    ]
    assert list(pd.read_parquet(tmp_path / "out" / "quarantine").reason) == [
        "bad_symbol"
    ]


def test_scan_and_parse_avoid_python_udfs_and_shuffles(spark, tmp_path, capsys):
    (tmp_path / "1@A.csv").write_text("Symbol,Date\nA,2020-01-02\n")
    scanned_df = text_lines.scan(spark.read, str(tmp_path))
    for df in (
        scanned_df,
        parse_lines(landing.to_lines_with_metadata(scanned_df), BULK_FILES["daily"]),
    ):
        df.explain()
    plans = capsys.readouterr().out
    assert "FileScan text" in plans and not re.search(r"Python|Arrow|- Exchange", plans)
