"""Common interface for the two partitioning strategies used by ``Series``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.recurrences import Recurrence
from barloom.functions.windows import SERIES
from barloom.operators.frames import with_columns
from barloom.operators.grouped import Columns

# Placeholder for rows with no initial scan state. Spark converts null arrays to Arrow far more slowly than empty ones.
NO_STATE = "CAST(array() AS array<double>)"


@dataclass(frozen=True)
class Block:
    """Consecutive rows of one series. The first ``borrowed`` rows are lookback rows from earlier blocks.

    The series has ``n_rows`` rows, split into blocks of ``size`` rows. ``index`` is the position of this block.
    """

    key: tuple
    columns: Columns
    borrowed: int
    index: int
    size: int
    n_rows: int


def _sum_partials(partials: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    return np.sum(list(partials), axis=0)


@dataclass(frozen=True)
class SeriesAggregator:
    """An aggregation over a series, implemented in NumPy.

    ``partial`` reduces a block, with ``before`` lookback rows, to a vector. ``merge`` combines these vectors
    (by summing them, by default). ``finish`` converts the merged vector to columns of the schema
    ``result``, or returns None. ``merge`` and ``finish`` also receive the length of the series.
    """

    inputs: Sequence[str]
    partial: Callable[[Block], np.ndarray]
    finish: Callable[[np.ndarray, int], dict[str, Sequence] | None]
    result: str
    merge: Callable[[Sequence[np.ndarray], int], np.ndarray] = _sum_partials
    before: int = 0
    tasks_per_core: int = 1


def apply_stages(
    rows: DataFrame, stages: Sequence[Mapping[str, str]], window_spec: str
) -> DataFrame:
    """Add each stage's columns, replacing the ``SERIES`` placeholder with ``window_spec``."""
    for stage in stages:
        rows = with_columns(
            rows,
            **{name: sql.replace(SERIES, window_spec) for name, sql in stage.items()},
        )
    return rows


@dataclass(frozen=True)
class Layout(ABC):
    """A subset of series that share a partitioning strategy. See ``Series`` for the methods of the same name."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def visible_rows(self) -> DataFrame:
        """Return the rows without the layout's internal columns."""
        return self.rows

    def projected(self, rows: DataFrame) -> Self:
        """Return a layout for the same rows with different columns."""
        return replace(self, rows=rows)

    def filtered(self, rows: DataFrame) -> Self:
        """Return a layout for a subset of the rows."""
        return replace(self, rows=rows)

    def rekeyed(self, rows: DataFrame, keys: tuple[str, ...]) -> Self:
        """Return a layout with additional keys, where each new series is a subset of an existing one."""
        return replace(self, rows=rows, keys=keys)

    def ordered_by(self, order: tuple[str, ...]) -> Self:
        return replace(self, order=order)

    def select(self, columns: Sequence[str]) -> Self:
        return self.projected(self.rows.selectExpr(*self.keys, *self.order, *columns))

    @abstractmethod
    def attach(self, lookup: DataFrame, how: str = "inner") -> Self: ...

    @abstractmethod
    def stored(self) -> Self: ...

    @abstractmethod
    def numbered(self) -> Self: ...

    @abstractmethod
    def with_windows(
        self, stages: Sequence[Mapping[str, str]], before: int, after: int
    ) -> Self: ...

    @abstractmethod
    def with_running(
        self, function: str, include_row: bool, values: Mapping[str, str]
    ) -> Self: ...

    @abstractmethod
    def with_decaying_sums(
        self, decay_factor: float, values: Mapping[str, str]
    ) -> Self: ...

    @abstractmethod
    def with_totals(self, aggregates: Mapping[str, str]) -> Self: ...

    @abstractmethod
    def quantiles(self, value: str, probabilities: Sequence[float]) -> DataFrame: ...

    @abstractmethod
    def with_quantiles(
        self, value: str, probabilities: Mapping[str, float]
    ) -> Self: ...

    @abstractmethod
    def summarize(self, aggregator: SeriesAggregator) -> DataFrame: ...

    @abstractmethod
    def scan(self, recurrence: Recurrence, states: DataFrame | None) -> Self: ...
