"""Column-level functions (fuel categories, period parsing, guarded arithmetic)."""

from gridpanel.functions.columns import (
    FOSSIL_FUELS,
    INDICATOR_NAMES,
    LEAF_FUELS,
    NUCLEAR_FUELS,
    RENEWABLE_FUELS,
    SUBTOTAL_SERIES,
    contains_any,
    fuel_category,
    indicator_name,
    iso_seconds,
    leading_year,
    month_index,
    month_label,
    parse_month,
    parse_year,
    pct_change,
    safe_div,
)

__all__ = [
    "FOSSIL_FUELS",
    "INDICATOR_NAMES",
    "LEAF_FUELS",
    "NUCLEAR_FUELS",
    "RENEWABLE_FUELS",
    "SUBTOTAL_SERIES",
    "contains_any",
    "fuel_category",
    "indicator_name",
    "iso_seconds",
    "leading_year",
    "month_index",
    "month_label",
    "parse_month",
    "parse_year",
    "pct_change",
    "safe_div",
]
