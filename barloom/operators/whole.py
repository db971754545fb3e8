"""Layout for series that fit in one task. All window and grouped operations share the same partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame

from barloom.functions.recurrences import Recurrence
from barloom.functions.values import array, number
from barloom.functions.windows import ALL_ROWS, PRECEDING_ROWS, CUMULATIVE_ROWS, window
from barloom.operators.decay import with_decaying_sums
from barloom.operators.frames import aggregate, with_columns
from barloom.operators.grouped import extend_groups, reduce_groups
from barloom.operators.layout import (
    NO_STATE,
    Block,
    Layout,
    SeriesAggregator,
    apply_stages,
)
from barloom.storage import materialize


class WindowLayout(Layout):
    """Layout that processes each series as a single window partition."""

    @property
    def _window(self) -> str:
        return window(self.keys, self.order)

    def _over(self, frame: str, aggregates: Mapping[str, str]) -> dict[str, str]:
        return {
            name: f"{sql} OVER ({self._window} {frame})"
            for name, sql in aggregates.items()
        }

    def attach(self, per_series_df: DataFrame, how: str = "inner") -> Self:
        return self.projected(self.rows.join(per_series_df, list(self.keys), how))

    def stored(self) -> Self:
        return self.projected(materialize(self.rows))

    def numbered(self) -> Self:
        row_count = self._over(ALL_ROWS, {"n_rows": "count(*)"})
        return self.projected(
            with_columns(
                self.rows,
                row_no=f"row_number() OVER ({self._window}) - 1L",
                **row_count,
            )
        )

    def with_windows(
        self, stages: Sequence[Mapping[str, str]], before: int, after: int
    ) -> Self:
        return self.projected(apply_stages(self.rows, stages, self._window))

    def with_running(
        self, agg_func: str, include_row: bool, values: Mapping[str, str]
    ) -> Self:
        aggregates = {name: f"{agg_func}({sql})" for name, sql in values.items()}
        running_exprs = self._over(
            CUMULATIVE_ROWS if include_row else PRECEDING_ROWS, aggregates
        )
        return self.projected(with_columns(self.rows, **running_exprs))

    def with_decaying_sums(
        self, decay_factor: float, values: Mapping[str, str]
    ) -> Self:
        return self.projected(
            with_decaying_sums(self.rows, self.keys, "row_no", decay_factor, values)
        )

    def with_totals(self, aggregates: Mapping[str, str]) -> Self:
        return self.projected(
            with_columns(self.rows, **self._over(ALL_ROWS, aggregates))
        )

    def quantiles(self, value: str, probabilities: Sequence[float]) -> DataFrame:
        quantiles_df = aggregate(
            self.rows,
            self.keys,
            n_values=f"count({value})",
            quantiles=_percentiles_expr(value, probabilities),
        )
        return quantiles_df.where("n_values > 0")

    def with_quantiles(self, value: str, probabilities: Mapping[str, float]) -> Self:
        df = self.with_totals(
            {"_cuts": _percentiles_expr(value, list(probabilities.values()))}
        ).rows
        quantile_exprs = {name: f"_cuts[{i}]" for i, name in enumerate(probabilities)}
        return self.projected(
            with_columns(df.where("_cuts IS NOT NULL"), **quantile_exprs).drop("_cuts")
        )

    def summarize(self, aggregator: SeriesAggregator) -> DataFrame:
        def aggregate_series(key, columns):
            n_rows = len(columns[aggregator.inputs[0]])
            return aggregator.finish(
                aggregator.partial(Block(key, columns, 0, 0, n_rows, n_rows)), n_rows
            )

        return reduce_groups(
            self.rows,
            self.keys,
            self.order,
            aggregator.inputs,
            aggregate_series,
            aggregator.result,
            aggregator.tasks_per_core,
        )

    def scan(self, recurrence: Recurrence, states: DataFrame | None) -> Self:
        def scan_from_initial_state(key, columns):
            return dict(
                zip(recurrence.outputs, recurrence.step(recurrence.start, columns)[0])
            )

        def scan_from_saved_state(key, columns):
            saved_states = columns["_saved"]
            outputs, state = recurrence.step(
                saved_states[0] if len(saved_states[0]) else recurrence.start, columns
            )
            return dict(
                zip(recurrence.outputs, outputs),
                state=[None] * (len(saved_states) - 1) + [list(state)],
            )

        added_schema = ", ".join(f"{name} double" for name in recurrence.outputs)
        if states is None:
            df = extend_groups(
                self.rows,
                self.keys,
                self.order,
                recurrence.inputs,
                scan_from_initial_state,
                added_schema,
            )
            return self.projected(df)
        df = self.rows.join(states, list(self.keys), "left")
        saved_state_expr = f"if(row_number() OVER ({self._window}) = 1 AND state IS NOT NULL, state, {NO_STATE})"
        df = with_columns(df, _saved=saved_state_expr).drop("state")
        input_cols = [*recurrence.inputs, "_saved"]
        added_schema = f"{added_schema}, state array<double>"
        return self.projected(
            extend_groups(
                df,
                self.keys,
                self.order,
                input_cols,
                scan_from_saved_state,
                added_schema,
            ).drop("_saved")
        )


def _percentiles_expr(value: str, probabilities: Sequence[float]) -> str:
    return f"percentile({value}, {array(map(number, probabilities))})"
