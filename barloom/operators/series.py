"""Operations on many ordered series in one DataFrame, with exact results for series of any length."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions.recurrences import Recurrence
from barloom.operators.blocked import BlockedLayout
from barloom.operators.frames import (
    aggregate,
    deduplicate_and_split_by_size,
    split_by_size,
    union,
    with_columns,
)
from barloom.operators.layout import Layout, SeriesAggregator
from barloom.operators.whole import WindowLayout
from barloom.storage import materialize


class Series:
    """Rows grouped by non-null ``keys`` and ordered by ``order``, which is unique within a group.

    A window partitioned by symbol sends all rows of a hot symbol to one task. To avoid this skew, a ``Series``
    uses plain windows for groups that fit in one task, splits the rest into blocks distributed across tasks, and
    applies every operation to both layouts. Expressions are SQL strings; see ``barloom.functions``.
    """

    def __init__(self, layouts: Sequence[Layout]):
        self._parts = tuple(layouts)
        self.keys = layouts[0].keys
        self.order = layouts[0].order

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Series:
        """Create series of any length. Eagerly counts rows per key, using the cheaper ``sized_by`` if given.

        If rows may have duplicates, ``condense`` must deduplicate the long series, or the duplicates go to one task.
        """
        small_groups, large_groups = split_by_size(rows, keys, sized_by)
        layouts: list[Layout] = [WindowLayout(small_groups, tuple(keys), tuple(order))]
        if large_groups is not None:
            layouts.append(
                BlockedLayout.cut(
                    condense(large_groups) if condense else large_groups,
                    tuple(keys),
                    tuple(order),
                )
            )
        return cls(layouts)

    @classmethod
    def bounded(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Create series that are each known to fit in one task, such as those with one row per date."""
        return cls([WindowLayout(rows, tuple(keys), tuple(order))])

    @classmethod
    def of_versions(
        cls,
        raw_rows: DataFrame,
        key: Sequence[str],
        version_col: str,
        condition: str = "true",
        columns: Sequence[str] = (),
        bounded: bool = False,
    ) -> Series:
        """Create series from the latest version of each row in a feed, then filter them by ``condition``.

        ``key`` ends with the time column. Long series are split into blocks unless their times are ``bounded`` in number.
        """
        keys, order = tuple(key[:-1]), (key[-1],)
        small_groups, *large_groups = (
            rows.where(condition).selectExpr(
                *([*key, *columns] if columns else raw_rows.columns)
            )
            for rows in deduplicate_and_split_by_size(
                raw_rows, keys, order, version_col
            )
        )
        create_layout = WindowLayout if bounded else BlockedLayout.cut
        return cls(
            [
                WindowLayout(small_groups, keys, order),
                *(create_layout(rows, keys, order) for rows in large_groups),
            ]
        )

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return self.keys + self.order

    def frame(self, *columns: str) -> DataFrame:
        """Return a DataFrame of the ``identity`` columns and the given expressions, or all columns by default."""
        rows = union(layout.visible_rows() for layout in self._parts)
        return rows.selectExpr(*self.identity, *columns) if columns else rows

    def aggregate(self, *extra_keys: str, **aggregates: str) -> DataFrame:
        """Aggregate by the series keys and any ``extra_keys``."""
        return aggregate(self.frame(), [*self.keys, *extra_keys], **aggregates)

    def longest_in_blocks(self) -> int:
        """Return the length of the longest blocked series, or 0 without running a job if there are none."""
        blocked_layouts = (
            layout for layout in self._parts if isinstance(layout, BlockedLayout)
        )
        sizes = (
            aggregate(layout.visible_rows(), self.keys, n="count(*)")
            for layout in blocked_layouts
        )
        return max(
            (rows.selectExpr("zeroifnull(max(n))").first()[0] for rows in sizes),
            default=0,
        )

    def _each(self, transform: Callable[[Layout], Layout]) -> Series:
        return Series([transform(layout) for layout in self._parts])

    def with_columns(self, **expressions: str) -> Series:
        """Add or replace columns using row-level expressions."""
        return self._each(
            lambda layout: layout.projected(with_columns(layout.rows, **expressions))
        )

    def select(self, *columns: str) -> Series:
        """Select the ``identity`` columns and the given expressions."""
        return self._each(lambda layout: layout.select(columns))

    def drop(self, *columns: str) -> Series:
        """Drop columns, ignoring any that do not exist."""
        return self._each(lambda layout: layout.projected(layout.rows.drop(*columns)))

    def where(self, condition: str) -> Series:
        """Filter rows. Later operations treat the remaining rows as consecutive."""
        return self._each(lambda layout: layout.filtered(layout.rows.where(condition)))

    def keep_series(self, condition: str) -> Series:
        """Filter entire series. ``condition`` must be constant within each series."""
        return self._each(lambda layout: layout.projected(layout.rows.where(condition)))

    def ordered_by(self, *order: str) -> Series:
        """Return the same series with a different sort order."""
        return self._each(lambda layout: layout.ordered_by(order))

    def fan_out(self, key: str, generator: str) -> Series:
        """Explode each series into several, using a SQL generator that yields the new ``key`` column."""
        return self._each(
            lambda layout: layout.rekeyed(
                layout.rows.selectExpr("*", generator), (*self.keys, key)
            )
        )

    def split_on(self, key: str) -> Series:
        """Split each series into one series per value of the ``key`` column."""
        return self._each(lambda layout: layout.rekeyed(layout.rows, (*self.keys, key)))

    def match(self, other: DataFrame, key: str) -> Series:
        """Inner join ``other`` on the ``identity`` columns and add its ``key`` column to the series keys."""
        join_keys = list(self.identity)
        return self._each(
            lambda layout: layout.rekeyed(
                layout.rows.join(other, join_keys), (key, *self.keys)
            )
        )

    def attach(self, lookup: DataFrame, how: str = "inner") -> Series:
        """Inner or left join a lookup table with one row per series."""
        shared_lookup = materialize(lookup) if len(self._parts) > 1 else lookup
        return self._each(lambda layout: layout.attach(shared_lookup, how))

    def stored(self) -> Series:
        """Materialize the rows to avoid recomputing a series that is read several times."""
        return self._each(lambda layout: layout.stored())

    def numbered(self) -> Series:
        """Add a consecutive, zero-based ``row_no`` and the series length ``n_rows``."""
        return self._each(lambda layout: layout.numbered())

    def with_windows(
        self, *stages: Mapping[str, str], before: int = 0, after: int = 0
    ) -> Series:
        """Add columns from ``barloom.functions.windows``; a stage may read the columns of earlier ones.

        Taken together, the stages may look at most ``before`` rows back and ``after`` rows ahead.
        """
        return self._each(lambda layout: layout.with_windows(stages, before, after))

    def with_running(
        self, function: str = "sum", include_row: bool = True, **values: str
    ) -> Series:
        """Add the running ``sum``, ``min`` or ``max`` of each value, skipping nulls."""
        return self._each(
            lambda layout: layout.with_running(function, include_row, values)
        )

    def with_decaying_sums(self, decay_factor: float, **values: str) -> Series:
        """Add exponentially decaying sums: ``decay_factor`` times the previous sum, plus the value (0 if null).

        The series must be ``numbered``. Values should be 0 or have a magnitude between 1e-220 and 1e220.
        """
        return self._each(
            lambda layout: layout.with_decaying_sums(decay_factor, values)
        )

    def with_totals(self, **aggregates: str) -> Series:
        """Add whole-series aggregates to every row. Each expression must be a single aggregate function call."""
        return self._each(lambda layout: layout.with_totals(aggregates))

    def quantiles(self, value: str, probabilities: Sequence[float]) -> DataFrame:
        """Return ``n_values`` and the exact, interpolated ``quantiles`` for each series with a non-null value."""
        return union(layout.quantiles(value, probabilities) for layout in self._parts)

    def with_quantiles(self, value: str, **probabilities: float) -> Series:
        """Add exact quantiles of ``value`` to each row, dropping series whose values are all null."""
        return self._each(lambda layout: layout.with_quantiles(value, probabilities))

    def summarize(self, aggregator: SeriesAggregator) -> DataFrame:
        """Apply a NumPy aggregator to each series and return the keys and result columns."""
        return union(layout.summarize(aggregator) for layout in self._parts)

    def scan(self, recurrence: Recurrence, states: DataFrame | None = None) -> Series:
        """Run a recurrence over each entire series and add its output columns.

        If ``states`` (a table of keys and ``state`` arrays) is given, each series resumes from its saved state,
        and its last row holds the updated ``state``.
        """
        return self._each(lambda layout: layout.scan(recurrence, states))
