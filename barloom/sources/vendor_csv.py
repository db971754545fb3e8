"""Parse vendor CSV files whose columns vary between files.

Spark's CSV reader binds columns by position across all files and does not expose line numbers, so this module
maps each file's header to the declared columns using built-in string functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from barloom.functions.dates import matches, parse_date, parse_time
from barloom.operators.frames import aggregate, with_columns
from barloom.sources.text_lines import ScannedLines

# Patterns for valid numbers by data type, and for null tokens.
_NUMBER_PATTERNS = {"double": "-?[0-9]+([.][0-9]+)?", "bigint": "-?[0-9]{1,18}"}
_NULL_PATTERN = "(?i)(null|nan)?"
# Matches a comma outside quotes, i.e. one followed by an even number of quote characters.
_UNQUOTED_COMMA_PATTERN = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

REJECTION_REASONS = ("bad_width", "bad_date", "bad_number")


@dataclass(frozen=True)
class Field:
    """A numeric column and its case-insensitive header aliases."""

    headers: tuple[str, ...]
    kind: str = "double"
    required: bool = False


@dataclass(frozen=True)
class FileFormat:
    """The CSV layout of a feed. Without a ``time_header``, the time is read from the first column regardless of name.

    A ``symbol_header`` indicates a bulk file, in which each line includes its symbol. Bulk files support double-quoted
    fields (but not multiline ones) and timestamps with fractional seconds.
    """

    feed: str
    time: str
    time_kind: str
    fields: Mapping[str, Field]
    time_header: str | None = None
    symbol_header: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types of an accepted row."""
        field_types = {name: field.kind for name, field in self.fields.items()}
        return (
            {"symbol": "string", self.time: self.time_kind}
            | field_types
            | {"file_id": "bigint", "line_no": "bigint"}
        )


_PRICE_FIELDS = {
    f"{name}_px": Field((name,)) for name in ("open", "high", "low", "close")
}
_VOLUME_FIELDS = {"volume": Field(("volume",), "bigint")}

DAILY_FILES = FileFormat(
    "daily",
    "trade_date",
    "date",
    _PRICE_FIELDS | {"adj_close": Field(("adj close", "adj_close"))} | _VOLUME_FIELDS,
)
INTRADAY_FILES = FileFormat(
    "intraday",
    "bar_time",
    "timestamp_ntz",
    _PRICE_FIELDS | _VOLUME_FIELDS,
    time_header="time",
)
BULK_FILES = {
    "daily": replace(DAILY_FILES, time_header="date", symbol_header="symbol"),
    "intraday": replace(INTRADAY_FILES, symbol_header="symbol"),
}
REVENUE_FILES = FileFormat(
    "revenue", "period_date", "date", {"revenue": Field(("sales",), required=True)}
)


def parse_lines(
    lines: ScannedLines, file_format: FileFormat, percent_encoded: bool = False
) -> DataFrame:
    """Parse non-empty lines into typed columns. Rejected rows also include the raw ``line`` and a ``reason``.

    The splits must provide ``file_id``, plus ``symbol`` unless the lines include it. Symbols in lines may be
    ``percent_encoded``; a missing or undecodable one is rejected as 'bad_symbol'. The header (line 1) is kept
    with a null reason so that every file appears in the output.
    """
    raw_df = _extract_fields(lines, file_format)
    time_expr = (
        parse_date(file_format.time)
        if file_format.time_kind == "date"
        else parse_time(file_format.time, bool(file_format.symbol_header))
    )
    typed_df = raw_df.selectExpr(
        *("file_id", "line_no", "line", "fits"),
        f"{'try_url_decode(symbol)' if percent_encoded else 'symbol'} AS symbol",
        f"{time_expr} AS {file_format.time}",
        *(
            f"{_parse_number_sql(name, field)} AS {name}"
            for name, field in file_format.fields.items()
        ),
        *(
            f"{_requires_value_sql(name, field)} AS {name}_expected"
            for name, field in file_format.fields.items()
        ),
    )
    reject_conditions = (
        "NOT fits",
        f"{file_format.time} IS NULL",
        " OR ".join(f"{n} IS NULL AND {n}_expected" for n in file_format.fields),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in zip(reject_conditions, REJECTION_REASONS)
    )
    reason_expr = f"CASE WHEN line_no = 1 THEN NULL {when_clauses} WHEN symbol IS NULL THEN 'bad_symbol' END"
    return typed_df.selectExpr(
        *file_format.columns,
        f"{reason_expr} AS reason",
        f"if({reason_expr} IS NULL, NULL, line) AS line",
    )


def _extract_fields(lines: ScannedLines, file_format: FileFormat) -> DataFrame:
    """Extract the declared columns as strings, parsing the header once per split.

    The ``fits`` column indicates whether a line has the same number of fields as its header.
    """
    min_index = 0 if file_format.time_header else 1

    def find_index_sql(*headers: str) -> str:
        is_match = f"place >= {min_index} AND " + matches(
            clean_field_sql("name"), f"(?i)({'|'.join(headers)})"
        )
        return f"int(array_position(transform(header, (name, place) -> {is_match}), true)) - 1"

    def split_line_sql(line: str) -> str:
        simple_split, quote_aware_split = (
            f"split({line}, r'{delimiter}')"
            for delimiter in (",", _UNQUOTED_COMMA_PATTERN)
        )
        return (
            f"""if(contains({line}, '"'), {quote_aware_split}, {simple_split})"""
            if file_format.symbol_header
            else simple_split
        )

    def clean_field_sql(expr: str) -> str:
        return (
            _unquote_sql(f"trim({expr})")
            if file_format.symbol_header
            else f"trim({expr})"
        )

    index_exprs = {
        file_format.time: (
            find_index_sql(file_format.time_header) if file_format.time_header else "0"
        )
    }
    index_exprs |= {
        name: find_index_sql(*field.headers)
        for name, field in file_format.fields.items()
    }
    index_exprs |= (
        {"symbol": find_index_sql(file_format.symbol_header)}
        if file_format.symbol_header
        else {}
    )
    splits_df = with_columns(
        with_columns(lines.splits, header=split_line_sql("header")),
        width="size(header)",
        **index_exprs,
    )
    numbered_df = (
        lines.with_splits(splits_df.drop("header"))
        .numbered()
        .where("line_no = 1 OR line != ''")
    )
    field_exprs = {name: clean_field_sql(f"get(cells, {name})") for name in index_exprs}
    return with_columns(
        with_columns(numbered_df, cells=split_line_sql("line")),
        fits="size(cells) = width",
        **field_exprs,
    )


def _unquote_sql(expr: str) -> str:
    unquoted = f"""replace(substring({expr}, 2, length({expr}) - 2), '""', '"')"""
    return f"""if({expr} LIKE '"%"', {unquoted}, {expr})"""


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed_df.where("line_no > 1 AND reason IS NULL").drop("reason", "line")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file ID, symbol, line number, reason and raw text of each rejected line."""
    return parsed_df.where("reason IS NOT NULL").selectExpr(
        "file_id", "symbol", "line_no", "reason", "line"
    )


def build_file_ledger(parsed_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Summarize line counts by outcome and the accepted date range for each file and symbol."""
    is_accepted = "line_no > 1 AND reason IS NULL"
    return aggregate(
        parsed_df,
        ["file_id", "symbol"],
        n_lines="count_if(line_no > 1)",
        **{
            f"n_{reason}": f"count_if(reason = '{reason}')"
            for reason in REJECTION_REASONS
        },
        n_accepted=f"count_if({is_accepted})",
        first_date=f"date(min({file_format.time}) FILTER (WHERE {is_accepted}))",
        last_date=f"date(max({file_format.time}) FILTER (WHERE {is_accepted}))",
    )


def _parse_number_sql(column: str, field: Field) -> str:
    return f"if({matches(column, _NUMBER_PATTERNS[field.kind])}, try_cast({column} AS {field.kind}), NULL)"


def _requires_value_sql(column: str, field: Field) -> str:
    return "true" if field.required else f"NOT {matches(column, _NULL_PATTERN)}"
