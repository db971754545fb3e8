"""Strict parsing of vendor dates, and calendar features."""

from __future__ import annotations

QUARTER_FLAGS = ("quarter_1", "quarter_2", "quarter_3")

# Accepted formats: yyyy-MM-dd [HH:mm:ss] and M/d/yyyy [H:mm].
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_ISO_CLOCK = " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION = "([.][0-9]{1,6})?"
_US_DATE = "([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR + ")"
_US_CLOCK = " ([01]?[0-9]|2[0-3]):[0-5][0-9]"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    return rf"({text} RLIKE r'\A{pattern}\z')"


def parse_date(text: str) -> str:
    """Parse a US (month-first) or ISO date; null for other formats and invalid dates."""
    return _parse_temporal(text, _ISO_DATE, _US_DATE, "DATE")


def parse_time(text: str, allow_fractional: bool = False) -> str:
    """Parse a US or ISO timestamp as ``TIMESTAMP_NTZ``, optionally with ISO microseconds; null if invalid."""
    return _parse_temporal(
        text,
        _ISO_DATE + _ISO_CLOCK + _FRACTION * allow_fractional,
        _US_DATE + _US_CLOCK,
        "TIMESTAMP_NTZ",
    )


def _parse_temporal(
    text: str, iso_pattern: str, us_pattern: str, data_type: str
) -> str:
    reordered = f"regexp_replace({text}, '{_US_DATE}', '$3-$1-$2')"
    return (
        f"try_cast(CASE WHEN {matches(text, iso_pattern)} THEN {text}"
        f" WHEN {matches(text, us_pattern)} THEN {reordered} END AS {data_type})"
    )


def quarter_flags(date: str) -> dict[str, str]:
    """One-hot encode the calendar quarter, omitting Q4 as the reference category."""
    return {
        name: f"int(quarter({date}) = {quarter})"
        for quarter, name in enumerate(QUARTER_FLAGS, 1)
    }


def half_hour_start(timestamp: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to the half hour, regardless of the session time zone."""
    since_midnight = (
        f"make_dt_interval(0, hour({timestamp}), int(minute({timestamp}) DIV 30) * 30)"
    )
    return f"(CAST(date({timestamp}) AS TIMESTAMP_NTZ) + {since_midnight})"


def epoch_microseconds(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the epoch, regardless of the session time zone."""
    return f"bigint(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6)) * 1000000)"
