"""Streaming inference on daily bars with a saved linear classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.bars import HAS_PRICES
from barloom.functions.labels import side_from_forecast
from barloom.models import linear_svc
from barloom.operators.features import SPREADS, direction_table
from barloom.operators.frames import get_latest_versions, with_columns
from barloom.sources.feeds import to_daily_series
from barloom.sources.stored import BatchLog
from barloom.sources.tables import DAILY_BARS
from barloom.storage import Location, materialize, scratch_scope
from barloom.streaming.batches import for_each_batch

_TERMS = linear_svc.polynomial_terms(tuple(SPREADS))
_PREDICTION_COLUMNS = {
    "bar_id": "bigint",
    "symbol": "string",
    "trade_date": "date",
    "score": "double",
    "predicted": "int",
}


class LiveScoring:
    """Trains a direction classifier once and stores its ``predictions``, one per bar version."""

    def __init__(self, base_dir: Location):
        self._folder = base_dir
        self._model = base_dir / "model.json"
        self._log = BatchLog(
            base_dir / "predictions",
            _PREDICTION_COLUMNS | {"received_at": "timestamp_ntz"},
        )

    def train(self, history: DataFrame) -> None:
        """Fit the model on raw daily bars and save it, unless one exists. With no training rows, it always scores 0."""
        if self._model.exists():
            return
        bars = to_daily_series(
            get_latest_versions(history, DAILY_BARS.key, "bar_id").where(HAS_PRICES)
        )
        with scratch_scope():
            train_df = materialize(
                direction_table(bars).where("is_train").frame(*SPREADS, "label")
            )
            intercept, *weights = linear_svc.fit(
                train_df, list(SPREADS), {0: _TERMS}
            ).get(0, [0.0, 0.0, 0.0])
        self._model.create_json(
            {"intercept": intercept, "weights": dict(zip(SPREADS, weights))}
        )

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        """Return a stream writer that scores daily bars with the saved model."""
        model = self._model.read_json()
        score_expr = _TERMS.score(
            [model["intercept"], *(model["weights"][name] for name in SPREADS)]
        )
        scored = with_columns(
            with_columns(bars.where(HAS_PRICES), **SPREADS), score=score_expr
        )
        scored = with_columns(scored, predicted=side_from_forecast("score"))
        return for_each_batch(
            scored.selectExpr(*_PREDICTION_COLUMNS, "received_at"),
            self._folder,
            self._append_new,
        )

    def predictions(self) -> DataFrame:
        """Return all predictions written so far."""
        return self._log.read().drop("received_at")

    def _append_new(self, scored: DataFrame, batch_id: int) -> None:
        """Append a batch, deduplicating against stored rows because no watermark bounds how late redeliveries arrive.

        A duplicate has the same ``received_at`` as its original, so Parquet statistics can prune all older files.
        """
        (min_received_at,) = scored.selectExpr("string(min(received_at))").collect()[0]
        if min_received_at is not None:
            existing = self._log.read(before=batch_id).where(
                f"received_at >= TIMESTAMP_NTZ '{min_received_at}'"
            )
            self._log.write(
                batch_id, scored.distinct().join(existing, "bar_id", "left_anti")
            )
