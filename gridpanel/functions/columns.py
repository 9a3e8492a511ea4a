"""Column expressions shared by every layer.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaf fuels of the energy feed and the category each one belongs to.
RENEWABLE_FUELS = ("Solar", "Wind", "Hydro", "Bioenergy", "Other renewables")
FOSSIL_FUELS = ("Coal", "Gas", "Other fossil")
NUCLEAR_FUELS = ("Nuclear",)
LEAF_FUELS = RENEWABLE_FUELS + FOSSIL_FUELS + NUCLEAR_FUELS

# Subtotal series the energy feed sends beside its leaf fuels.
SUBTOTAL_SERIES = ("Total generation", "Renewables", "Fossil", "Clean")

# Indicator codes of the economic feed and the short names used downstream.
INDICATOR_NAMES = {
    "EG.ELC.ACCS.ZS": "electricity_access",
    "EG.USE.PCAP.KG.OE": "energy_use_per_capita",
    "EG.FEC.RNEW.ZS": "renewables_share",
    "NY.GDP.MKTP.CD": "gdp",
    "NY.GDP.PCAP.CD": "gdp_per_capita",
    "SP.POP.TOTL": "population",
}

_WHOLE_NUMBER = r"^[0-9]+\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_MONTH = r"^[0-9]{4}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fuel_category(series: str | Column) -> Column:
    """'renewables', 'fossil', 'nuclear' or 'other' by exact, case-sensitive series text."""
    s = col_of(series)
    return (
        F.when(s.isin(*RENEWABLE_FUELS), F.lit("renewables"))
        .when(s.isin(*FOSSIL_FUELS), F.lit("fossil"))
        .when(s.isin(*NUCLEAR_FUELS), F.lit("nuclear"))
        .otherwise(F.lit("other"))
    )


def parse_year(text: str | Column) -> Column:
    """Period text as an INT year when the whole text is a whole number, else null."""
    t = col_of(text)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("int"))


def parse_month(text: str | Column) -> Column:
    """Period text as a DATE: ``yyyy-MM-dd``, or ``yyyy-MM`` meaning its first day; else null.

    The shape is checked with a strict pattern, then the text is cast, which
    rejects impossible dates (month 13, February 30) and is much cheaper than
    a formatter-based parse; the optimizer may copy this expression into
    inferred filters, so its cost counts several times per row.
    """
    t = col_of(text)
    return (
        F.when(t.rlike(_ISO_DAY), t.try_cast("date"))
        .when(t.rlike(_ISO_MONTH), F.concat(t, F.lit("-01")).try_cast("date"))
    )


def leading_year(text: str | Column) -> Column:
    """Year from the first four characters when the text starts with four digits, else null."""
    t = col_of(text)
    return F.when(t.rlike(r"^[0-9]{4}"), F.substring(t, 1, 4).try_cast("int"))


def month_index(date: str | Column) -> Column:
    """Months since year 0, so calendar-month offsets become integer differences."""
    d = col_of(date)
    return F.year(d) * 12 + F.month(d) - 1


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null for a null or zero divisor instead of failing."""
    return F.try_divide(num, den)


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; null when previous is null or 0."""
    return F.try_divide(current - previous, previous) * F.lit(100.0)


def indicator_name(code: str | Column) -> Column:
    """Short indicator name for an indicator code; null for unknown codes."""
    pairs = []
    for k, v in INDICATOR_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(code))


def month_label(ts: str | Column) -> Column:
    """A date as ``yyyy-MM`` text (the energy API's month bound)."""
    return F.date_format(col_of(ts), "yyyy-MM")


def iso_seconds(ts: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss`` UTC text, whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(col_of(ts), F.current_timezone())
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss")


def contains_any(groups: str | Column, names: tuple[str, ...]) -> Column:
    """True when the array holds one of ``names``; null arrays and null elements grant nothing."""
    g = col_of(groups)
    hit = F.exists(g, lambda x: F.coalesce(x.isin(*names), F.lit(False)))
    return F.coalesce(hit, F.lit(False))
