"""The results of ``barloom.plans.validation`` in DuckDB SQL."""

from barloom.plans.features_sql import DAILY_DIRECTION_TABLE
from barloom.plans.feeds_sql import SYMBOL_WINDOW, INTRADAY, numbered

_BARS_BY_FOLD = f"""(
    SELECT *, width + fold_no * size AS test_from, i < width + fold_no * size AS trains
    FROM (SELECT symbol, bar_time, i, n // 8 AS size, n - 7 * (n // 8) AS width, unnest(range(7))::INT AS fold_no
          FROM {INTRADAY} WHERE n >= 8)
    WHERE i < width + (fold_no + 1) * size)"""

_OPENS = f"""(
    SELECT symbol, bar_time, open_px, open_px - lag(open_px) OVER w AS change, open_px - lag(close_px) OVER w AS gap
    FROM {INTRADAY} {SYMBOL_WINDOW} QUALIFY lag(open_px) OVER w IS NOT NULL)"""


def _train_aggregate_sql(agg_func: str, column: str) -> str:
    return f"{agg_func}({column}) FILTER (WHERE is_train) OVER (PARTITION BY symbol)"


def _span(column: str) -> str:
    return f"({_train_aggregate_sql('max', column)} - {_train_aggregate_sql('min', column)})"


def _z_score_sql(column: str) -> str:
    return f"({column} - {_train_aggregate_sql('avg', column)}) / if({_span(column)} > 1e-9, {_train_aggregate_sql('stddev_pop', column)}, 1)"


def _minmax_scale_sql(column: str) -> str:
    return f"({column} - {_train_aggregate_sql('min', column)}) / if({_span(column)} > 1e-9, {_span(column)}, 1)"


SPLIT_CHRONOLOGICAL = (
    f"SELECT symbol, bar_time, i AS row_no, n AS n_bars, is_train FROM {INTRADAY}"
)

FOLDS_EXPANDING = f"""
    SELECT symbol, fold_no, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
           min(bar_time) FILTER (trains) AS train_start, max(bar_time) FILTER (trains) AS train_end,
           min(bar_time) FILTER (NOT trains) AS test_start, max(bar_time) FILTER (NOT trains) AS test_end
    FROM {_BARS_BY_FOLD} GROUP BY ALL"""

FOLDS_FIXED_WINDOW = f"""
    SELECT symbol, fold_no, bar_time, trains AS is_train FROM {_BARS_BY_FOLD} WHERE i >= test_from - width"""

FOLDS_STRATIFIED = f"""
    WITH days AS (
        SELECT *, row_number() OVER c AS place, min(trade_date) OVER c AS class_start
        FROM ({DAILY_DIRECTION_TABLE}) WHERE is_train WINDOW c AS (PARTITION BY symbol, label ORDER BY trade_date)),
    dealt AS (
        SELECT symbol, label,
               ((row_number() OVER (PARTITION BY symbol ORDER BY class_start, place) - 1) % 5)::INT AS fold_no
        FROM days)
    SELECT symbol, trade_date, label, fold_no
    FROM days JOIN (SELECT *, row_number() OVER (PARTITION BY symbol, label ORDER BY fold_no) AS place FROM dealt)
    USING (symbol, label, place)"""

SCALE_STANDARD = f"""
    SELECT symbol, bar_time, is_train, {_z_score_sql("open_px")} AS open_z, {_z_score_sql("change")} AS change_z,
           {_z_score_sql("gap")} AS gap_z
    FROM {numbered(_OPENS, "bar_time")} WHERE n > 1"""

SCALE_MINMAX = f"""
    SELECT symbol, trade_date, is_train, {_minmax_scale_sql("open_close")} AS open_close_scaled,
           {_minmax_scale_sql("high_low")} AS high_low_scaled
    FROM ({DAILY_DIRECTION_TABLE}) QUALIFY {_train_aggregate_sql("count", "label")} > 0"""
