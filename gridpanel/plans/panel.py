"""Canonical country keys and the wide country-by-year panel.

The published marts join the two feeds on country *name*, so a country
spelled differently by the indicator source disappears. Here every
spelling is mapped through the alias table to the energy feed's country
code, and all metrics meet on ``(country_code, year)``.

The panel is built as one union of narrow rows followed by a single
``groupBy`` (partial aggregation, one shuffle) instead of a chain of full
outer joins, each of which would shuffle every input again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.conform import countries_only
from gridpanel.plans import silver
from gridpanel.sources.tables import ENERGY_FEEDS, read_table

CY_METRICS = ["co2_intensity_gco2_per_kwh", "demand_twh", "demand_mwh_per_capita", "total_emissions_mtco2"]
SHARE_METRICS = ["renewable_share_pct", "fossil_share_pct", "coal_share_pct"]
INDICATOR_METRICS = [
    "electricity_access",
    "energy_use_per_capita",
    "renewables_share",
    "gdp",
    "gdp_per_capita",
    "population",
]
PANEL_METRICS = CY_METRICS + SHARE_METRICS + INDICATOR_METRICS


def normalize_name(c: str | Column) -> Column:
    """Spelling key: surrounding white space removed, letters lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """``name_key, country_code, country_name``: one canonical country per spelling key.

    Repeated alias rows count once; if one key reaches several countries the
    smallest code wins.
    """
    best = F.min(F.struct("country_code", "country_name")).alias("best")
    return (
        aliases.select(normalize_name("alias").alias("name_key"), "country_code", "country_name")
        .groupBy("name_key")
        .agg(best)
        .select("name_key", "best.country_code", "best.country_name")
    )


def canonical_names(aliases: DataFrame) -> DataFrame:
    """``country_code, canonical_name`` from the alias table."""
    return aliases.groupBy("country_code").agg(F.min("country_name").alias("canonical_name"))


def standardize(raw_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map ``feed, raw_name`` rows to canonical codes and names; unmatched rows are kept and flagged."""
    lookup = alias_lookup(aliases)
    return (
        raw_names.withColumn("name_key", normalize_name("raw_name"))
        .join(lookup, "name_key", "left")
        .select(
            "feed",
            "raw_name",
            "country_code",
            "country_name",
            F.col("country_code").isNotNull().alias("matched"),
        )
    )


def raw_country_names(landing: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``feed, raw_name`` spellings of both feeds (country rows of the energy feeds only)."""
    names = landing.filter(F.col("country").isNotNull()).select(
        F.lit("indicator").alias("feed"), F.col("country").alias("raw_name")
    )
    for df in feeds.values():
        names = names.unionByName(
            countries_only(df)
            .filter(F.col("entity").isNotNull())
            .select(F.lit("energy").alias("feed"), F.col("entity").alias("raw_name"))
        )
    return names.distinct()


def category_shares(gen: DataFrame) -> DataFrame:
    """One row per country code and year: renewable, fossil, coal and non-renewable shares."""
    share = F.col("share_of_generation_pct")
    renew = F.coalesce(F.sum(F.when(F.col("energy_category") == "renewables", share)), F.lit(0.0))
    return (
        gen.filter(F.col("country_code").isNotNull() & F.col("year").isNotNull())
        .groupBy("country_code", "year")
        .agg(
            F.min("country_name").alias("country_name"),
            renew.alias("renewable_share_pct"),
            F.coalesce(F.sum(F.when(F.col("energy_category") == "fossil", share)), F.lit(0.0)).alias(
                "fossil_share_pct"
            ),
            F.coalesce(F.sum(F.when(F.col("energy_source") == "Coal", share)), F.lit(0.0)).alias(
                "coal_share_pct"
            ),
        )
        .withColumn("non_renewable_share_pct", F.lit(100.0) - F.col("renewable_share_pct"))
    )


def _indicator_rows(ind: DataFrame, aliases: DataFrame, metrics: list[str]) -> DataFrame:
    """Matched indicator rows on the canonical code, one column per indicator (null elsewhere)."""
    lookup = alias_lookup(aliases).select("name_key", F.col("country_code").alias("__code"))
    return (
        ind.withColumn("name_key", normalize_name("country_name"))
        .join(lookup, "name_key", "inner")
        .select(
            F.col("__code").alias("country_code"),
            "year",
            F.try_to_timestamp("ingested_at", F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("__ts"),
            *[F.when(F.col("indicator") == m, F.col("value")).alias(m) for m in metrics],
        )
    )


def _cell(m: str) -> Column:
    """The panel's cell rule: among rows with a value, the latest load wins, then the larger value."""
    return F.max(F.when(F.col(m).isNotNull(), F.struct(F.col("__ts"), F.col(m).alias("v")))).alias(m)


def indicator_cells(ind: DataFrame, aliases: DataFrame, metrics: list[str]) -> DataFrame:
    """``country_code, year`` and the given indicators, exactly as the panel's cells hold them.

    For lookups that need a few indicators, this avoids building the whole
    panel (and scanning the energy feeds behind it).
    """
    rows = _indicator_rows(ind.filter(F.col("indicator").isin(*metrics)), aliases, metrics)
    return rows.groupBy("country_code", "year").agg(*[_cell(m) for m in metrics]).select(
        "country_code", "year", *[F.col(f"{m}.v").alias(m) for m in metrics]
    )


def country_year_panel(cy: DataFrame, shares: DataFrame, ind: DataFrame, aliases: DataFrame) -> DataFrame:
    """Wide country-by-year table on the energy country code.

    When several rows feed one cell (two spellings, two names sharing a
    code), the latest load wins, then the larger value.
    """
    c = cy.filter(F.col("country_code").isNotNull() & F.col("year").isNotNull()).select(
        "country_code", "year", F.col("_ingested_at").alias("__ts"), *CY_METRICS
    )
    s = shares.select("country_code", "year", F.col("country_name").alias("__share_name"), *SHARE_METRICS)
    i = _indicator_rows(ind, aliases, INDICATOR_METRICS)
    rows = c.unionByName(s, allowMissingColumns=True).unionByName(i, allowMissingColumns=True)
    cells = [_cell(m) for m in PANEL_METRICS]
    wide = rows.groupBy("country_code", "year").agg(F.max("__share_name").alias("__share_name"), *cells)
    named = wide.join(canonical_names(aliases), "country_code", "left")
    return named.select(
        "country_code",
        "year",
        F.coalesce("canonical_name", "__share_name").alias("country_name"),
        *[F.col(f"{m}.v").alias(m) for m in PANEL_METRICS],
    )


# Query entry points over a base folder of raw tables.


def country_standardize(spark: SparkSession, base: str) -> DataFrame:
    feeds = {name: read_table(spark, base, name) for name in ENERGY_FEEDS}
    names = raw_country_names(read_table(spark, base, "indicator_landing"), feeds)
    return standardize(names, read_table(spark, base, "country_aliases"))


def renewable_share(spark: SparkSession, base: str) -> DataFrame:
    return category_shares(silver.generation_yearly_from(spark, base)).select(
        "country_code",
        "year",
        "country_name",
        "renewable_share_pct",
        "fossil_share_pct",
        "coal_share_pct",
        "non_renewable_share_pct",
    )


def indicator_cells_from(spark: SparkSession, base: str, metrics: list[str]) -> DataFrame:
    return indicator_cells(silver.indicators_from(spark, base), read_table(spark, base, "country_aliases"), metrics)


def panel_from(spark: SparkSession, base: str) -> DataFrame:
    return country_year_panel(
        silver.country_yearly_from(spark, base),
        category_shares(silver.generation_yearly_from(spark, base)),
        silver.indicators_from(spark, base),
        read_table(spark, base, "country_aliases"),
    )


# Reference SQL (DuckDB dialect).

NAME_KEY_SQL = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

ALIAS_LOOKUP_SQL = f"""
SELECT name_key, country_code, country_name FROM (
  SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY country_code, country_name) AS rn
  FROM (SELECT {NAME_KEY_SQL.format(c="alias")} AS name_key, country_code, country_name FROM country_aliases))
WHERE rn = 1
"""

COUNTRY_STANDARDIZE_SQL = f"""
WITH raw AS (
  SELECT DISTINCT feed, raw_name FROM (
    SELECT 'indicator' AS feed, country AS raw_name FROM indicator_landing WHERE country IS NOT NULL
    {"".join(f" UNION ALL SELECT 'energy', entity FROM {t} WHERE is_aggregate_entity = false AND entity IS NOT NULL" for t in ENERGY_FEEDS)})),
lookup AS ({ALIAS_LOOKUP_SQL})
SELECT r.feed, r.raw_name, l.country_code, l.country_name, l.country_code IS NOT NULL AS matched
FROM raw r LEFT JOIN lookup l ON l.name_key = {NAME_KEY_SQL.format(c="r.raw_name")}
"""

RENEWABLE_SHARE_SQL = f"""
SELECT country_code, year, min(country_name) AS country_name,
       coalesce(sum(CASE WHEN energy_category = 'renewables' THEN share_of_generation_pct END), 0)
         AS renewable_share_pct,
       coalesce(sum(CASE WHEN energy_category = 'fossil' THEN share_of_generation_pct END), 0) AS fossil_share_pct,
       coalesce(sum(CASE WHEN energy_source = 'Coal' THEN share_of_generation_pct END), 0) AS coal_share_pct,
       100 - coalesce(sum(CASE WHEN energy_category = 'renewables' THEN share_of_generation_pct END), 0)
         AS non_renewable_share_pct
FROM ({silver.SILVER_GENERATION_YEARLY_SQL})
WHERE country_code IS NOT NULL AND year IS NOT NULL
GROUP BY country_code, year
"""


def _cell_union_sql() -> str:
    parts = [
        f"SELECT country_code, year, '{m}' AS metric, {m} AS value, CAST(_ingested_at AS VARCHAR) AS ts "
        f"FROM c WHERE country_code IS NOT NULL AND year IS NOT NULL"
        for m in CY_METRICS
    ]
    parts += [f"SELECT country_code, year, '{m}', {m}, NULL FROM s" for m in SHARE_METRICS]
    parts.append("SELECT l.country_code, i.year, i.indicator, i.value, i.ingested_at FROM i "
                 f"JOIN lookup l ON l.name_key = {NAME_KEY_SQL.format(c='i.country_name')}")
    return "\n  UNION ALL ".join(parts)


COUNTRY_YEAR_PANEL_SQL = f"""
WITH c AS ({silver.SILVER_COUNTRY_YEARLY_SQL}),
s AS ({RENEWABLE_SHARE_SQL}),
i AS ({silver.SILVER_INDICATORS_SQL}),
lookup AS ({ALIAS_LOOKUP_SQL}),
cells AS ({_cell_union_sql()}),
best AS (
  SELECT country_code, year, metric, value FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, year, metric ORDER BY ts DESC NULLS LAST, value DESC) rn
    FROM cells WHERE value IS NOT NULL) WHERE rn = 1),
keys AS (
  SELECT DISTINCT country_code, year FROM cells),
names AS (SELECT country_code, min(country_name) AS canonical_name FROM country_aliases GROUP BY country_code)
SELECT k.country_code, k.year, coalesce(n.canonical_name, s.country_name) AS country_name,
  {", ".join(f"max(CASE WHEN b.metric = '{m}' THEN b.value END) AS {m}" for m in PANEL_METRICS)}
FROM keys k
LEFT JOIN best b ON b.country_code = k.country_code AND b.year = k.year
LEFT JOIN s ON s.country_code = k.country_code AND s.year = k.year
LEFT JOIN names n ON n.country_code = k.country_code
GROUP BY k.country_code, k.year, n.canonical_name, s.country_name
"""
