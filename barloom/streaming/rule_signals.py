"""Append-only signals from the momentum and volatility rule, published as daily bars arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barloom.functions.dates import epoch_microseconds
from barloom.functions.values import ddl, positive_or_null
from barloom.operators.frames import N_SALT_BUCKETS
from barloom.operators.grouped import Columns
from barloom.operators.rules import MOMENTUM_VOLATILITY_RULE, rule_side_expr
from barloom.storage import Location

MOMENTUM_DAYS = 40
VOLATILITY_DAYS = 5

_FEATURES = ("ret40", "std5")
_STATE_SCHEMA = "last_day int, prices array<double>"
_FEATURE_ROW_COLUMNS = {
    "symbol": "string",
    "day": "int",
    "bar_id": "bigint",
    "reason": "string",
    "ret40": "double",
    "std5": "double",
    "last_ret40": "double",
    "last_std5": "double",
}
_STORED_SCHEMA = (
    "symbol string, trade_date date, bar_id bigint, ret40 double, std5 double, side int, is_change boolean,"
    " reason string, outcome string"
)
_BEFORE_ALL_DAYS = -(2**31)
_AFTER_ALL_DAYS = 2**31


class LiveRuleSignals:
    """Signals and rejected rows, stored as two partitions of one table so that a batch commits both atomically.

    Rows are processed in order of ``received_at`` and ``bar_id``. A row is accepted if it has a valid adjusted close
    and its date is later than every date already accepted for its symbol.
    """

    def __init__(self, base_dir: Location):
        self._folder = base_dir
        self._table = (base_dir / "rule_signals").make_folder()

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        """Return a stream writer that computes signals from daily bars."""
        events = bars.selectExpr(
            "symbol",
            "unix_date(trade_date) AS day",
            "bar_id",
            f"{epoch_microseconds('received_at')} AS received_at",
            f"{positive_or_null('adj_close')} AS price",
        )
        # Salt rows already rejected within their chunk, such as bursts of duplicates, to avoid skewing a symbol's task.
        prevalidated = events.mapInPandas(
            _prevalidate_chunks, f"{ddl(dict(events.dtypes))}, may_count boolean"
        )
        salted = prevalidated.selectExpr(
            "*",
            f"if(may_count, 0, 1 + spark_partition_id() % {N_SALT_BUCKETS}) AS lane",
        )
        features = salted.groupBy("symbol", "lane").applyInPandasWithState(
            _update_symbol_state,
            ddl(_FEATURE_ROW_COLUMNS),
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        side_expr = rule_side_expr(MOMENTUM_VOLATILITY_RULE, _FEATURES)
        lagged_rule = [
            (f"last_{name}", operator, threshold)
            for name, operator, threshold in MOMENTUM_VOLATILITY_RULE
        ]
        output_df = features.selectExpr(
            "symbol",
            "date_from_unix_date(day) AS trade_date",
            "bar_id",
            *_FEATURES,
            f"{side_expr} AS side",
            f"{side_expr} != {rule_side_expr(lagged_rule, list(_FEATURE_ROW_COLUMNS))} AS is_change",
            "reason",
            "if(reason = '', 'published', 'set_aside') AS outcome",
        )
        sink_options = {
            "path": self._table.path,
            "checkpointLocation": (self._folder / "checkpoint").path,
        }
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .options(**sink_options)
        )

    def published(self) -> DataFrame:
        """Return one signal per accepted bar that has a full momentum window."""
        return self._read("published").drop("reason", "outcome")

    def set_aside(self) -> DataFrame:
        """Return the rejected rows with their rejection reasons."""
        return self._read("set_aside").selectExpr(
            "symbol", "trade_date", "bar_id", "reason"
        )

    def _read(self, outcome: str) -> DataFrame:
        return (
            self._folder.spark.read.schema(_STORED_SCHEMA)
            .parquet(self._table.path)
            .where(f"outcome = '{outcome}'")
        )


def _prevalidate_chunks(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in chunks:
        rows = chunk.sort_values(["received_at", "bar_id"])
        days = rows.day.where(rows.price.notna(), _BEFORE_ALL_DAYS)
        prev_max_day = (
            days.groupby(rows.symbol)
            .cummax()
            .groupby(rows.symbol)
            .shift(fill_value=_BEFORE_ALL_DAYS)
        )
        yield rows.assign(may_count=days > prev_max_day)


def _update_symbol_state(
    key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Validate one symbol's micro-batch, update its state, and emit features and rejected rows.

    Later chunks can never make a rejected row valid, so at most one row per date is buffered.
    """
    symbol, salt = key

    def build_output(
        rows: Columns, reason: np.ndarray | str, *features: np.ndarray | float
    ) -> pd.DataFrame:
        return pd.DataFrame(
            dict(
                zip(
                    _FEATURE_ROW_COLUMNS,
                    (symbol, rows["day"], rows["bar_id"], reason, *features),
                )
            )
        )

    last_day, prices = (
        state.get
        if state.exists
        else (_AFTER_ALL_DAYS if salt else _BEFORE_ALL_DAYS, [])
    )
    buffer: Columns = {}
    for chunk in chunks:
        rows = {
            name: chunk[name].to_numpy()
            for name in ("day", "bar_id", "received_at", "price")
        }
        rows = {
            name: np.concatenate([buffer.get(name, values[:0]), values])
            for name, values in rows.items()
        }
        rows = _select_rows(rows, np.lexsort((rows["bar_id"], rows["received_at"])))
        days = np.where(np.isnan(rows["price"]), _BEFORE_ALL_DAYS, rows["day"])
        is_accepted = days > np.maximum.accumulate(np.append(last_day, days))[:-1]
        buffer, rejected = _select_rows(rows, is_accepted), _select_rows(
            rows, ~is_accepted
        )
        if not is_accepted.all():
            yield build_output(
                rejected,
                np.where(np.isnan(rejected["price"]), "bad price", "not later"),
                0.0,
                0.0,
                0.0,
                0.0,
            )
    if n_accepted := len(buffer["day"]):
        prices = np.append(prices, buffer["price"])
        state.update((int(buffer["day"][-1]), prices[-MOMENTUM_DAYS - 1 :].tolist()))
        features = np.array(_compute_features(prices))[:, -n_accepted - 1 :]
        mask = ~np.isnan(features[0, 1:])
        if mask.any():
            yield build_output(
                _select_rows(buffer, mask),
                "",
                *features[:, 1:][:, mask],
                *features[:, :-1][:, mask],
            )


def _select_rows(rows: Columns, indexer: np.ndarray) -> Columns:
    return {name: values[indexer] for name, values in rows.items()}


def _compute_features(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute momentum and volatility before the first price and at each price; NaN for incomplete windows."""
    returns = np.append(
        np.full(MOMENTUM_DAYS + 1, np.nan), np.log(prices[1:] / prices[:-1])
    )
    windows = np.lib.stride_tricks.sliding_window_view(returns, MOMENTUM_DAYS)
    return windows.sum(axis=1), windows[:, -VOLATILITY_DAYS:].std(axis=1, ddof=1)
