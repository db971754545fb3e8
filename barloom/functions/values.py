"""SQL literals, and guards that replace invalid numbers with null."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from fractions import Fraction


def number(value: float) -> str:
    """Format a double literal; a bare ``0.05`` would be parsed as a decimal in SQL."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[object]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(map(str, items))})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def is_finite(x: str) -> str:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return f"(abs({x}) < double('inf'))"


def is_positive(x: str) -> str:
    """Check whether a value is finite and positive, as a valid price must be."""
    return f"({x} > 0 AND {x} < double('inf'))"


def finite_or_null(x: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(x)}, {x}, NULL)"


def positive_or_null(x: str) -> str:
    """Return the value if it is finite and positive, else null."""
    return f"if({is_positive(x)}, {x}, NULL)"


def all_present(columns: Iterable[str]) -> str:
    """Check that all columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def clip(x: str, low: float, high: float) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower_bound = number(low)
    upper_bound = number(high)
    return f"CASE WHEN {x} < {lower_bound} THEN {lower_bound} WHEN {x} > {upper_bound} THEN {upper_bound} ELSE {x} END"


def floor_fraction(count: str, fraction: float) -> str:
    """Compute floor(fraction * count) using integer arithmetic, so that it is exact for any count."""
    ratio = Fraction(str(fraction))
    return f"(({count}) * {ratio.numerator}L DIV {ratio.denominator})"


def ceil_fraction(count: str, fraction: float) -> str:
    """Compute ceil(fraction * count) using integer arithmetic."""
    ratio = Fraction(str(fraction))
    return f"((({count}) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"


def deterministic_uniform(
    seed: int | str, key_columns: Iterable[str], stream: int = 0
) -> str:
    """Hash the seed and row key to a uniform value in [0, 1), independent of partitioning.

    Different ``stream`` numbers give independent draws for the same row.
    """
    row_hash = f"xxhash64(bigint({seed}), {stream}, {', '.join(key_columns)})"
    return f"(shiftrightunsigned({row_hash}, 11) / {number(2**53)})"


def sorted_quantile(values: str, quantile: float) -> str:
    """Compute a quantile of a sorted array using linear interpolation."""
    position = f"({number(quantile)} * (size({values}) - 1))"
    lower = f"{values}[int(floor({position}))]"
    upper = f"{values}[int(ceil({position}))]"
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"
