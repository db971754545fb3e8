"""SQL predicates for validating price bars."""

from __future__ import annotations

from barloom.functions.values import is_positive

PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")

HAS_PRICES = "(" + " AND ".join(map(is_positive, PRICE_COLUMNS)) + ")"

# A null volume does not mean that nothing was traded, so those bars are kept.
IS_TRADED = "(NOT volume <=> 0)"

IS_CLEAN_BAR = f"({HAS_PRICES} AND {IS_TRADED})"
