"""Layout for series too long for one task, partitioned into blocks of consecutive rows.

Tasks process blocks. Context from the rest of the series comes either from a few rows that overlap with
adjacent blocks or from a table with one row per block, joined on series and block, so no shuffle has a
hot key. Those tables are materialized first and Spark broadcasts them only if they are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.recurrences import Recurrence
from barloom.functions.values import array, number
from barloom.functions.windows import ALL_ROWS, PRECEDING_ROWS, CUMULATIVE_ROWS, window
from barloom.operators.decay import with_decaying_sums
from barloom.operators.frames import aggregate, with_columns
from barloom.operators.grouped import GroupFunction, extend_groups, reduce_groups
from barloom.operators.layout import (
    NO_STATE,
    Block,
    Layout,
    SeriesAggregator,
    apply_stages,
)
from barloom.session import get_block_rows
from barloom.storage import materialize

_INTERNAL_COLUMNS = ("_block", "_row", "_rows")

# SQL templates that combine a running aggregate with that of the preceding blocks; either operand may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

# Partial aggregates are merged in two levels; this is the number of blocks per first-level merge.
_MERGE_WIDTH = 1024

# Each repair pass of a scan adds a join to the query plan, so the result is materialized at this interval.
_REPAIRS_PER_TABLE = 4


@dataclass(frozen=True)
class BlockedLayout(Layout):
    """Layout in which each row has a block index ``_block``, a position ``_row`` and the series length ``_rows``.

    After filtering, blocks are still ordered and bounded in size but positions are stale
    (``is_dense`` is false). ``is_stored`` indicates that the rows are cheap to read again.
    """

    size: int
    is_dense: bool = True
    is_stored: bool = True

    @classmethod
    def cut(cls, df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> Self:
        """Assign row numbers and blocks with one range-partitioned sort, avoiding skew from uneven time spacing."""
        id_exprs = (
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _place",
        )
        sorted_df = materialize(df.orderBy(*keys, *order).selectExpr("*", *id_exprs))
        partition_stats = aggregate(
            sorted_df, [*keys, "_run"], _first="min(_place)", _count="count(*)"
        )
        over = window(keys, ["_run"])
        offsets = partition_stats.selectExpr(
            *keys,
            "_run",
            f"sum(_count) OVER ({over} {CUMULATIVE_ROWS}) - _count - _first AS _shift",
            f"sum(_count) OVER ({over} {ALL_ROWS}) AS _rows",
        )
        size = get_block_rows(df.sparkSession)
        sorted_df = sorted_df.join(materialize(offsets), [*keys, "_run"])
        sorted_df = with_columns(
            sorted_df, _row="_place + _shift", _block=f"(_place + _shift) DIV {size}"
        )
        return cls(sorted_df.drop("_run", "_place", "_shift"), keys, order, size)

    @property
    def _block_key(self) -> list[str]:
        return [*self.keys, "_block"]

    @property
    def _across_blocks(self) -> str:
        return window(self.keys, ["_block"])

    @property
    def _within_block(self) -> str:
        return window(self._block_key, self.order)

    def _computed(self, df: DataFrame) -> Self:
        return replace(self, rows=df, is_stored=False)

    def _join_blocks(self, per_block: DataFrame) -> DataFrame:
        return self.rows.join(materialize(per_block), self._block_key)

    def _dense(self) -> Self:
        """Renumber rows without gaps and make every block but the last exactly ``size`` rows."""
        if self.is_dense:
            return self
        base = self._computed(
            with_columns(
                self.rows, _row=f"row_number() OVER ({self._within_block}) - 1L"
            )
        ).stored()
        offsets = aggregate(base.rows, self._block_key, _count="count(*)").selectExpr(
            *self._block_key,
            f"sum(_count) OVER ({self._across_blocks} {CUMULATIVE_ROWS}) - _count AS _start",
            f"sum(_count) OVER ({self._across_blocks} {ALL_ROWS}) AS _length",
        )
        df = with_columns(
            base._join_blocks(offsets),
            _row="_start + _row",
            _rows="_length",
            _block=f"(_start + _row) DIV {self.size}",
        )
        return replace(base, rows=df.drop("_start", "_length"), is_dense=True)

    def _overlapping(self, before: int, after: int) -> DataFrame:
        """Replicate each row into every block whose window frames include it. Requires dense positions."""
        first_block = f"greatest(_row - {after}, 0) DIV {self.size}"
        last_block = f"least(_row + {before}, _rows - 1) DIV {self.size}"
        return self.rows.drop("_block").selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS _block"
        )

    def _without_borrowed(self, df: DataFrame) -> DataFrame:
        return df.where(f"_row DIV {self.size} = _block")

    def visible_rows(self) -> DataFrame:
        return self.rows.drop(*_INTERNAL_COLUMNS)

    def filtered(self, df: DataFrame) -> Self:
        return replace(self, rows=df, is_dense=False)

    def rekeyed(self, df: DataFrame, keys: tuple[str, ...]) -> Self:
        return replace(self, rows=df, keys=keys, is_dense=False, is_stored=False)

    def ordered_by(self, order: tuple[str, ...]) -> Self:
        return self.cut(self.visible_rows(), self.keys, order)

    def select(self, columns: Sequence[str]) -> Self:
        return super().select([*columns, *_INTERNAL_COLUMNS])

    def stored(self) -> Self:
        return (
            self
            if self.is_stored
            else replace(self, rows=materialize(self.rows), is_stored=True)
        )

    def attach(self, per_series: DataFrame, how: str = "inner") -> Self:
        base = self.stored()
        blocks = base.rows.selectExpr(*self._block_key).distinct()
        return base.projected(
            base._join_blocks(blocks.join(per_series, list(self.keys), how))
        )

    def numbered(self) -> Self:
        dense = self._dense()
        return dense.projected(with_columns(dense.rows, row_no="_row", n_rows="_rows"))

    def with_windows(
        self, stages: Sequence[Mapping[str, str]], before: int, after: int
    ) -> Self:
        dense = self._dense()
        df = apply_stages(dense._overlapping(before, after), stages, self._within_block)
        return dense._computed(self._without_borrowed(df))

    def with_running(
        self, function: str, include_row: bool, values: Mapping[str, str]
    ) -> Self:
        over = f"OVER ({self._within_block} {CUMULATIVE_ROWS if include_row else PRECEDING_ROWS})"
        running = {
            f"_within_{name}": f"{function}({sql}) {over}"
            for name, sql in values.items()
        }
        totals = {
            f"_before_{name}": f"{function}({sql})" for name, sql in values.items()
        }
        base = self._computed(with_columns(self.rows, **running)).stored()
        carry_df = aggregate(base.rows, self._block_key, **totals).selectExpr(
            *self._block_key,
            *(
                f"{function}({name}) OVER ({self._across_blocks} {PRECEDING_ROWS}) AS {name}"
                for name in totals
            ),
        )
        combined = {
            name: _COMBINE_TEMPLATES[function].format(*parts)
            for name, *parts in zip(values, totals, running)
        }
        return base.projected(
            with_columns(base._join_blocks(carry_df), **combined).drop(
                *totals, *running
            )
        )

    def with_decaying_sums(self, decay: float, values: Mapping[str, str]) -> Self:
        """Compute decaying sums from 0 in each block, then scan the final sums to get each block's carry-in."""
        position = f"_row % {self.size}"
        base = self._computed(
            with_decaying_sums(self.rows, self._block_key, position, decay, values)
        ).stored()
        carry_df = base.rows.where(f"{position} = {self.size - 1}").selectExpr(
            *self._block_key, *values
        )
        carries = {f"_before_{name}": name for name in values}
        carry_df = with_decaying_sums(
            carry_df, self.keys, "_block", decay**self.size, carries
        )
        carry_df = materialize(
            carry_df.selectExpr(*self.keys, "_block + 1 AS _block", *carries)
        )
        carry_weight = f"power({number(decay)}, {position} + 1)"
        sums = {
            name: f"{name} + {carry_weight} * zeroifnull({carry_col})"
            for carry_col, name in carries.items()
        }
        return base.projected(
            with_columns(
                base.rows.join(carry_df, self._block_key, "left"), **sums
            ).drop(*carries)
        )

    def with_totals(self, aggregates: Mapping[str, str]) -> Self:
        base = self.stored()
        return base.projected(base.rows.drop(*aggregates)).attach(
            aggregate(base.rows, self.keys, **aggregates)
        )

    def quantiles(self, value: str, levels: Sequence[float]) -> DataFrame:
        """Compute exact quantiles with a distributed sort, interpolating between the two nearest ranks."""
        values = self.rows.selectExpr(
            *self.keys, *self.order, f"{value} AS _value"
        ).where("_value IS NOT NULL")
        ranked_df = self.cut(values, self.keys, ("_value", *self.order)).rows
        positions = [f"({number(level)} * (_rows - 1))" for level in levels]

        def interpolate(position: str) -> str:
            lower, upper = (
                f"max(if(_row = {round_fn}({position}), _value, NULL))"
                for round_fn in ("floor", "ceil")
            )
            return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

        nearest_df = ranked_df.where(
            " OR ".join(f"abs(_row - {position}) < 1" for position in positions)
        )
        quantiles_df = aggregate(
            nearest_df,
            [*self.keys, "_rows"],
            quantiles=array(map(interpolate, positions)),
        )
        return quantiles_df.withColumnRenamed("_rows", "n_values")

    def with_quantiles(self, value: str, levels: Mapping[str, float]) -> Self:
        base = self.stored()
        quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(levels))
        return base.attach(
            base.quantiles(value, list(levels.values())).selectExpr(
                *self.keys, *quantile_exprs
            )
        )

    def summarize(self, agg: SeriesAggregator) -> DataFrame:
        size = self.size

        def aggregate_block(key, columns):
            index, n_rows = key[-1], int(columns["_rows"][0])
            block = Block(
                key[:-1], columns, min(agg.before, index * size), index, size, n_rows
            )
            return {"_rows": [n_rows], "_vector": [agg.partial(block)]}

        def merge(key, columns):
            n_rows = int(columns["_rows"][0])
            return {
                "_rows": [n_rows],
                "_vector": [agg.merge(columns["_vector"], n_rows)],
            }

        def finalize(key, columns):
            n_rows = int(columns["_rows"][0])
            return agg.finish(agg.merge(columns["_vector"], n_rows), n_rows)

        partial_cols = ["_rows", "_vector"]
        schema = "_rows bigint, _vector array<double>"
        df = self._dense()._overlapping(agg.before, 0)
        inputs = [*agg.inputs, "_rows"]
        partials = reduce_groups(
            df,
            self._block_key,
            self.order,
            inputs,
            aggregate_block,
            schema,
            agg.tasks_per_core,
        )
        partials = with_columns(partials, _span=f"_block DIV {_MERGE_WIDTH}")
        partials = reduce_groups(
            partials, [*self.keys, "_span"], ["_block"], partial_cols, merge, schema
        )
        return reduce_groups(
            partials, self.keys, ["_span"], partial_cols, finalize, agg.result
        )

    def scan(self, recurrence: Recurrence, states: DataFrame | None) -> Self:
        """Run all blocks in parallel from estimated entry states, then recompute those with a wrong estimate.

        Each block estimates its entry state by warming up on overlap rows. The recurrences converge regardless
        of initial state, so the estimate normally matches the previous block's exit state bit for bit, which
        proves that the result equals a single sequential pass. On a mismatch, e.g. after a long run of constant
        values, the block is rerun from that exit state; each repair pass fixes at least one more block per series.
        """
        dense = self._dense()
        df = dense._overlapping(recurrence.memory, 0)
        if states is None:
            df = with_columns(df, _given="NULL")
        else:
            series_keys = dense.rows.where("_row = 0").selectExpr(*self.keys)
            saved_states = states.join(series_keys, list(self.keys), "left_semi")
            initial_states = materialize(
                saved_states.selectExpr(*self.keys, "0L AS _row", "state AS _given")
            )
            df = df.join(initial_states, [*self.keys, "_row"], "left")
        scanned_df = self._run_blocks(df, recurrence)
        n_repairs = 0
        while not (mismatched_blocks := self._wrong_entries(scanned_df)).isEmpty():
            mismatched_blocks = materialize(mismatched_blocks)
            rerun_df = dense.rows.join(mismatched_blocks, self._block_key)
            rerun_df = with_columns(
                rerun_df, _given=f"if(_row = _block * {self.size}, _given, NULL)"
            )
            unchanged_df = scanned_df.join(
                mismatched_blocks, self._block_key, "left_anti"
            )
            scanned_df = unchanged_df.unionByName(
                self._run_blocks(rerun_df, recurrence)
            )
            n_repairs = n_repairs + 1
            if n_repairs % _REPAIRS_PER_TABLE == 0:
                scanned_df = materialize(scanned_df)
        if states is not None:
            scanned_df = with_columns(
                scanned_df, state="if(_row = _rows - 1, _exit, NULL)"
            )
        return dense.projected(scanned_df.drop("_entry", "_exit"))

    def _run_blocks(self, df: DataFrame, recurrence: Recurrence) -> DataFrame:
        output_fields = ", ".join(f"{name} double" for name in recurrence.outputs)
        schema = f"{output_fields}, _entry array<double>, _exit array<double>"
        df = with_columns(df, _given=f"coalesce(_given, {NO_STATE})")
        inputs = [*recurrence.inputs, "_row", "_given"]
        df = extend_groups(
            df,
            self._block_key,
            self.order,
            inputs,
            _make_block_runner(recurrence, self.size),
            schema,
        )
        return materialize(self._without_borrowed(df).drop("_given"))

    def _wrong_entries(self, scanned_df: DataFrame) -> DataFrame:
        """Return blocks whose entry state differs from the preceding exit state, along with the expected state.

        Blocks that leave the state unchanged are skipped in the lookup, so consecutive ones are repaired in one pass.
        """
        changed_state = "if(_entry != _exit OR _block = 0, _exit, NULL)"
        expected_state = f"last({changed_state}, true) OVER ({self._across_blocks} {PRECEDING_ROWS}) AS _given"
        block_states = scanned_df.where("_exit IS NOT NULL").selectExpr(
            *self._block_key, "_entry", expected_state
        )
        return block_states.where("_entry != _given").drop("_entry")


def _make_block_runner(recurrence: Recurrence, size: int) -> GroupFunction:
    """Build a function that scans one block and records its entry (post-warm-up) and exit states on the last row."""

    def run_block(key, columns):
        initial_state = columns["_given"][0]
        n_rows = len(columns["_row"])
        n_overlap = int(key[-1] * size - columns["_row"][0])
        entry = initial_state if len(initial_state) else recurrence.start
        if n_overlap:
            _, entry = recurrence.step(
                entry, {name: values[:n_overlap] for name, values in columns.items()}
            )
        outputs, exit_state = recurrence.step(
            entry, {name: values[n_overlap:] for name, values in columns.items()}
        )
        padded = (
            np.concatenate([np.full(n_overlap, np.nan), values]) for values in outputs
        )
        nulls = [None] * (n_rows - 1)
        return dict(
            zip(recurrence.outputs, padded),
            _entry=[*nulls, list(entry)],
            _exit=[*nulls, list(exit_state)],
        )

    return run_block
