"""Data quality checks and reporting for a raw bar feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.bars import HAS_PRICES, IS_TRADED
from barloom.functions.windows import window
from barloom.operators.frames import aggregate, repeat_rows, split_by_size, with_columns

# The reason a bar is invalid regardless of its version; null for a valid bar.
FAULT_REASON_EXPR = f"CASE WHEN NOT {IS_TRADED} THEN 'untraded' WHEN {HAS_PRICES} THEN NULL ELSE 'bad price' END"


def deduplicate_versions(raw_bars: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per ``bar_id``, with its number of occurrences in ``copies``."""
    first_exprs = {
        name: f"first({name})"
        for name in raw_bars.columns
        if name not in ("bar_id", *key)
    }
    return aggregate(raw_bars, ["bar_id", *key], **first_exprs, copies="count(*)")


def with_removal_reason(raw_bars: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a removal ``reason`` to the raw bars. Each output row represents ``copies`` identical input rows.

    The reason is 'repeated', 'replaced', 'untraded' or 'bad price', or null for a current, valid bar.
    """
    small_groups, large_groups = split_by_size(raw_bars, ["symbol"])
    newer_id_expr = f"lag(bar_id) OVER ({window(key, ['bar_id DESC'])})"
    versions = with_columns(small_groups, copies="1L", newer=newer_id_expr)
    if large_groups is not None:
        # A single bar in a long series may have too many duplicates and versions for one window partition.
        deduplicated = deduplicate_versions(large_groups, key)
        corrections = aggregate(
            deduplicated, key, newer="nullif(max(bar_id), min(bar_id))"
        ).where("newer IS NOT NULL")
        large_group_versions = with_columns(
            deduplicated.join(corrections, list(key), "left"),
            newer="nullif(newer, bar_id)",
        )
        versions = versions.unionByName(large_group_versions)
    reason_expr = f"CASE WHEN newer = bar_id THEN 'repeated' WHEN newer > bar_id THEN 'replaced' ELSE {FAULT_REASON_EXPR} END"
    return with_columns(versions, reason=reason_expr).drop("newer")


def get_removed_rows(flagged_bars: DataFrame) -> DataFrame:
    """Return all removed rows: versions with a ``reason``, plus every extra duplicate marked as 'repeated'."""
    duplicates = with_columns(
        repeat_rows(flagged_bars, "copies - 1"), reason="'repeated'"
    )
    return (
        flagged_bars.where("reason IS NOT NULL").unionByName(duplicates).drop("copies")
    )


def build_quality_report(raw_bars: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicate rows, superseded versions and quality issues in the current bars for each symbol."""
    is_current = "(reason IN ('repeated', 'replaced')) IS NOT TRUE"
    return aggregate(
        with_removal_reason(raw_bars, key),
        ["symbol"],
        n_rows="sum(copies)",
        n_repeats="sum(copies - 1) + count_if(reason = 'repeated')",
        n_replaced="count_if(reason = 'replaced')",
        n_bars=f"count_if({is_current})",
        n_untraded="count_if(reason = 'untraded')",
        n_no_volume=f"count_if({is_current} AND volume IS NULL)",
        n_bad_price=f"count_if({is_current} AND {HAS_PRICES} IS NOT TRUE)",
        n_crossed=f"count_if({is_current} AND {HAS_PRICES} AND high_px < low_px)",
    )
