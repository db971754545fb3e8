"""The results of ``barloom.plans.ingest`` in DuckDB SQL."""

from barloom.plans.backtests_sql import momentum_rule_backtest
from barloom.plans.features_sql import momentum_table

_PRICE_HEADERS = {
    f"{name}_px": f"'{name}'" for name in ("open", "high", "low", "close")
}
_VOLUME_HEADERS = {"volume": "'volume'"}

_PARSE_DATE_EXPR = r"""CASE WHEN regexp_full_match(stamp, '\d\d?/\d\d?/\d{4}') THEN try_strptime(stamp, '%m/%d/%Y')
    WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d') THEN try_strptime(stamp, '%Y-%m-%d') END::DATE"""
_PARSE_TIMESTAMP_EXPR = r"""CASE WHEN regexp_full_match(stamp, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
    THEN try_strptime(stamp, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S') END"""


def _parse_lines(feed: str, time_col: str, header_aliases: dict[str, str]) -> str:
    """Build a subquery that parses each non-empty data line into typed columns, with a ``reason`` if it is rejected."""
    has_time_header = feed == "intraday"

    def get_field(aliases: str) -> str:
        return f"cells[[k FOR k IN range({1 if has_time_header else 2}, len(head) + 1) IF head[k] IN ({aliases})][1]]"

    def is_valid_number(column: str) -> str:
        pattern = "-?[0-9]{1,18}" if column == "volume" else "-?[0-9]+([.][0-9]+)?"
        return f"regexp_full_match({column}_text, '{pattern}')"

    def is_malformed(column: str) -> str:
        if feed == "revenue":
            return f"{is_valid_number(column)} IS NOT TRUE"
        return f"(lower({column}_text) NOT IN ('', 'null', 'nan') AND NOT {is_valid_number(column)})"

    typed_columns = ", ".join(
        f"if({is_valid_number(column)}, {column}_text, NULL)::{'BIGINT' if column == 'volume' else 'DOUBLE'} AS {column}"
        for column in header_aliases
    )
    return rf"""(
    SELECT symbol, {_PARSE_TIMESTAMP_EXPR if has_time_header else _PARSE_DATE_EXPR} AS {time_col}, {typed_columns}, file_id, line_no,
           CASE WHEN len(cells) != len(head) THEN 'width' WHEN {time_col} IS NULL THEN 'date'
                WHEN {" OR ".join(map(is_malformed, header_aliases))} THEN 'number' END AS reason
    FROM (SELECT *, {get_field("'time'") if has_time_header else "cells[1]"} AS stamp,
                 {", ".join(f"{get_field(aliases)} AS {column}_text" for column, aliases in header_aliases.items())}
          FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line, ',')] AS cells,
                       [lower(trim(x, ' ')) FOR x IN string_split(ltrim(header, chr(65279)), ',')] AS head
                FROM (SELECT file_id, symbol, lines[1] AS header, unnest(lines) AS line,
                             generate_subscripts(lines, 1)::BIGINT AS line_no
                      FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines
                            FROM raw_files WHERE feed = '{feed}'))
                WHERE line_no > 1 AND line != '')))"""


def _deduplicate_valid_lines(lines_sql: str, time_col: str) -> str:
    return f"""
    SELECT * EXCLUDE (reason) FROM {lines_sql} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, {time_col} ORDER BY file_id DESC, line_no DESC) = 1"""


DAILY_LINES = _parse_lines(
    "daily",
    "trade_date",
    _PRICE_HEADERS | {"adj_close": "'adj close', 'adj_close'"} | _VOLUME_HEADERS,
)

DAILY_FILE_INGEST = _deduplicate_valid_lines(DAILY_LINES, "trade_date")

INTRADAY_FILE_INGEST = f"""
    SELECT * EXCLUDE (line_no) FROM ({_deduplicate_valid_lines(_parse_lines("intraday", "bar_time", _PRICE_HEADERS | _VOLUME_HEADERS), "bar_time")})
    WHERE volume IS DISTINCT FROM 0"""

REVENUE_FILE_INGEST = f"""
    SELECT symbol, period_date, revenue, ln(if(revenue > 0, revenue, NULL)) AS log_revenue,
           {", ".join(f"(quarter(period_date) = {q})::INT AS quarter_{q}" for q in (1, 2, 3))},
           row_number() OVER (PARTITION BY symbol ORDER BY period_date) - 1 AS row_no, file_id
    FROM ({_deduplicate_valid_lines(_parse_lines("revenue", "period_date", {"revenue": "'sales'"}), "period_date")})"""

DAILY_FILES_BACKTEST = momentum_rule_backtest(momentum_table(f"({DAILY_FILE_INGEST})"))


def _has_header(column: str) -> str:
    header_expr = r"ltrim(regexp_split_to_array(body, '\r?\n')[1], chr(65279))"
    return f"list_contains([lower(trim(x, ' ')) FOR x IN string_split({header_expr}, ',')], '{column}')"


CSV_FOLDER_SYNC = f"""
    WITH current_files AS (FROM raw_files QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name))
    SELECT symbol AS file_name, regexp_replace(symbol, '(?i)[.]csv$', '') AS series, kind,
           coalesce(bar_time, trade_date::TIMESTAMP, period_date::TIMESTAMP) AS observed_at,
           {", ".join(_PRICE_HEADERS)}, adj_close, volume, revenue
    FROM (WITH raw_files AS (
              SELECT file_id, file_name AS symbol, body,
                     if({_has_header("time")}, 'intraday', if({_has_header("sales")}, 'revenue', 'daily')) AS feed
              FROM current_files)
          SELECT *, 'daily' AS kind FROM ({DAILY_FILE_INGEST})
          UNION ALL BY NAME SELECT *, 'intraday' AS kind FROM ({INTRADAY_FILE_INGEST})
          UNION ALL BY NAME SELECT *, 'revenue' AS kind FROM ({REVENUE_FILE_INGEST}))"""
