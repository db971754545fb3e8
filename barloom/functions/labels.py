"""Class labels and trading sides."""

from __future__ import annotations

from collections.abc import Mapping

from barloom.functions.values import number

SIDES = (-1, 0, 1)
SEGMENT = "if(is_train, 'train', 'test')"

# Daily return thresholds between the small, medium and large gain classes.
MEDIUM_GAIN = 0.02
LARGE_GAIN = 0.03

# A return within this tolerance of a threshold is treated as equal to it.
CUT_TOLERANCE = 1e-12


def direction(price: str, next_price: str, down_label: int = -1) -> str:
    """Return 1 if the next price is higher, else ``down_label``, including when the next price is null."""
    return f"if({next_price} > {price}, 1, {down_label})"


def up_label(ret: str) -> str:
    """Label a positive return as 1, else 0."""
    return f"int({ret} > 0)"


def return_class(ret: str) -> str:
    """Classify a return as 0 (no gain), 1 (small), 2 (medium) or 3 (large).

    The medium class excludes both bounds, so a gain of exactly ``MEDIUM_GAIN`` is class 3.
    """
    medium = number(MEDIUM_GAIN)
    large = number(LARGE_GAIN)
    return (
        f"CASE WHEN {ret} <= 0 THEN 0 WHEN {ret} < {medium} THEN 1"
        f" WHEN {ret} > {medium} AND {ret} < {large} THEN 2 WHEN {ret} IS NOT NULL THEN 3 END"
    )


def three_way_label(ret: str, lower_threshold: str, upper_threshold: str) -> str:
    """Label a return as buy (1) above the upper threshold, sell (-1) below the lower one, else hold (0)."""
    return (
        f"CASE WHEN {ret} > {upper_threshold} + {CUT_TOLERANCE} THEN 1"
        f" WHEN {ret} < {lower_threshold} - {CUT_TOLERANCE} THEN -1 ELSE 0 END"
    )


def side_from_forecast(forecast: str, above: float = 0.0) -> str:
    """Return long (1) if the forecast exceeds the threshold ``above``, else short (-1)."""
    return f"if({forecast} > {number(above)}, 1, -1)"


def most_frequent_label(counts: Mapping[int, str]) -> str:
    """Return the label with the highest count, breaking ties by smallest label."""
    max_count = f"greatest({', '.join(counts.values())})"
    return (
        "CASE "
        + " ".join(
            f"WHEN {counts[label]} = {max_count} THEN {label}"
            for label in sorted(counts)
        )
        + " END"
    )
