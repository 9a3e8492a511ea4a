"""Silver layer: conform raw feeds to one typed row per business key.

Each builder takes the raw DataFrames it needs and returns the conformed
one; ``*_from`` helpers read the raw tables from a base folder. Every
builder filters and projects first (both reach the Parquet scan), then
reduces to the latest load per key with one partially aggregated shuffle.
Rows that fail quality rules are kept; ``silver_quality_report`` counts
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions import fuel_category, parse_month, parse_year
from gridpanel.operators.conform import countries_only, latest_per_key, leaf_series
from gridpanel.sources.tables import read_table

GENERATION_YEARLY_COLUMNS = [
    "country_name",
    "country_code",
    "year",
    "energy_source",
    "energy_category",
    "generation_twh",
    "share_of_generation_pct",
    "_ingested_at",
]


def generation_yearly(raw: DataFrame) -> DataFrame:
    """Yearly generation per country, year and leaf fuel, latest load winning."""
    rows = leaf_series(countries_only(raw)).select(
        F.col("entity").alias("country_name"),
        F.col("entity_code").alias("country_code"),
        parse_year("date").alias("year"),
        F.col("series").alias("energy_source"),
        fuel_category("series").alias("energy_category"),
        "generation_twh",
        "share_of_generation_pct",
        "_ingested_at",
    )
    return latest_per_key(rows, ["country_name", "year", "energy_source"], ["_ingested_at"])


def generation_monthly_rows(raw: DataFrame) -> DataFrame:
    """Conformed monthly generation rows before key reduction (also used on streams)."""
    return leaf_series(countries_only(raw)).select(
        F.col("entity").alias("country_name"),
        F.col("entity_code").alias("country_code"),
        parse_month("date").alias("date"),
        F.col("series").alias("energy_source"),
        fuel_category("series").alias("energy_category"),
        "generation_twh",
        "share_of_generation_pct",
        "_ingested_at",
    )


MONTHLY_GENERATION_KEY = ["country_name", "date", "energy_source"]


def generation_monthly(raw: DataFrame) -> DataFrame:
    """Monthly generation per country, month and leaf fuel, latest load winning."""
    return latest_per_key(generation_monthly_rows(raw), MONTHLY_GENERATION_KEY, ["_ingested_at"])


def capacity_monthly(raw: DataFrame) -> DataFrame:
    """Monthly installed capacity per country, month and leaf fuel, latest load winning."""
    rows = leaf_series(countries_only(raw)).select(
        F.col("entity").alias("country_name"),
        F.col("entity_code").alias("country_code"),
        parse_month("date").alias("date"),
        F.col("series").alias("energy_source"),
        "capacity_gw",
        "capacity_w_per_capita",
        "_ingested_at",
    )
    return latest_per_key(rows, ["country_name", "date", "energy_source"], ["_ingested_at"])


def _latest_yearly(raw: DataFrame, *measures: str) -> DataFrame:
    rows = raw.select(
        F.col("entity").alias("country_name"),
        F.col("entity_code").alias("country_code"),
        parse_year("date").alias("year"),
        *measures,
        "_ingested_at",
    )
    return latest_per_key(rows, ["country_name", "year"], ["_ingested_at"])


def country_yearly(intensity: DataFrame, demand: DataFrame, emissions: DataFrame) -> DataFrame:
    """Carbon intensity per country and year with demand and total emissions attached.

    Intensity drives the result: a country-year with demand or emissions but
    no intensity has no row. Demand and emissions are reduced to one row per
    name and year first, so the left joins never multiply rows.
    """
    carbon = _latest_yearly(countries_only(intensity), "emissions_intensity_gco2_per_kwh")
    need = _latest_yearly(countries_only(demand), "demand_twh", "demand_mwh_per_capita").select(
        "country_name", "year", "demand_twh", "demand_mwh_per_capita"
    )
    totals = countries_only(emissions).filter(
        (F.col("series") == F.lit("Total generation")) & (F.col("is_aggregate_series") == F.lit(True))
    )
    co2 = _latest_yearly(totals, "emissions_mtco2").select(
        "country_name", "year", F.col("emissions_mtco2").alias("total_emissions_mtco2")
    )
    joined = carbon.join(need, ["country_name", "year"], "left").join(co2, ["country_name", "year"], "left")
    return joined.select(
        "country_name",
        "year",
        "country_code",
        F.col("emissions_intensity_gco2_per_kwh").alias("co2_intensity_gco2_per_kwh"),
        "_ingested_at",
        "demand_twh",
        "demand_mwh_per_capita",
        "total_emissions_mtco2",
    )


def indicator_rows(landing: DataFrame) -> DataFrame:
    """Conformed indicator rows before key reduction (also used on streams)."""
    return landing.filter(F.col("value").isNotNull() & (F.col("year") >= 2015)).select(
        F.col("country").alias("country_name"),
        "country_code",
        "indicator",
        "indicator_code",
        "year",
        "value",
        "ingested_at",
    )


INDICATOR_KEY = ["country_name", "year", "indicator"]


def indicators(landing: DataFrame) -> DataFrame:
    """Typed non-null indicator values from 2015 on, latest producer run winning per key.

    The null and year filters run before the reduction, so a later null
    never hides an earlier value.
    """
    return latest_per_key(indicator_rows(landing), INDICATOR_KEY, ["ingested_at"])


# Readers over a base folder of raw tables.


def generation_yearly_from(spark: SparkSession, base: str) -> DataFrame:
    return generation_yearly(read_table(spark, base, "generation_yearly"))


def generation_monthly_from(spark: SparkSession, base: str) -> DataFrame:
    return generation_monthly(read_table(spark, base, "generation_monthly"))


def capacity_monthly_from(spark: SparkSession, base: str) -> DataFrame:
    return capacity_monthly(read_table(spark, base, "capacity_monthly"))


def country_yearly_from(spark: SparkSession, base: str) -> DataFrame:
    return country_yearly(
        read_table(spark, base, "intensity_yearly"),
        read_table(spark, base, "demand_yearly"),
        read_table(spark, base, "emissions_yearly"),
    )


def indicators_from(spark: SparkSession, base: str) -> DataFrame:
    return indicators(read_table(spark, base, "indicator_landing"))


SILVER_BUILDERS = {
    "silver_country_yearly": country_yearly_from,
    "silver_generation_yearly": generation_yearly_from,
    "silver_generation_monthly": generation_monthly_from,
    "silver_capacity_monthly": capacity_monthly_from,
    "silver_indicators": indicators_from,
}


# Reference SQL (DuckDB dialect) stating what each silver dataset returns.
# Views carry the raw table names. Latest load wins per key; ties fall to
# the remaining columns, greatest first, as in ``latest_per_key``.

_YEAR_SQL = "CASE WHEN regexp_full_match(date, '[0-9]+') THEN TRY_CAST(date AS INTEGER) END"
_MONTH_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) "
    "WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(date || '-01' AS DATE) END"
)
_CATEGORY_SQL = (
    "CASE WHEN series IN ('Solar', 'Wind', 'Hydro', 'Bioenergy', 'Other renewables') THEN 'renewables' "
    "WHEN series IN ('Coal', 'Gas', 'Other fossil') THEN 'fossil' "
    "WHEN series = 'Nuclear' THEN 'nuclear' ELSE 'other' END"
)

SILVER_GENERATION_YEARLY_SQL = f"""
SELECT country_name, country_code, year, energy_source, energy_category,
       generation_twh, share_of_generation_pct, _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country_name, year, energy_source
    ORDER BY _ingested_at DESC, country_code DESC NULLS LAST,
             generation_twh DESC NULLS LAST, share_of_generation_pct DESC NULLS LAST) AS rn
  FROM (
    SELECT entity AS country_name, entity_code AS country_code, {_YEAR_SQL} AS year,
           series AS energy_source, {_CATEGORY_SQL} AS energy_category,
           generation_twh, share_of_generation_pct, _ingested_at
    FROM generation_yearly
    WHERE is_aggregate_entity = false AND is_aggregate_series = false))
WHERE rn = 1
"""

SILVER_GENERATION_MONTHLY_SQL = f"""
SELECT country_name, country_code, date, energy_source, energy_category,
       generation_twh, share_of_generation_pct, _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country_name, date, energy_source
    ORDER BY _ingested_at DESC, country_code DESC NULLS LAST,
             generation_twh DESC NULLS LAST, share_of_generation_pct DESC NULLS LAST) AS rn
  FROM (
    SELECT entity AS country_name, entity_code AS country_code, {_MONTH_SQL} AS date,
           series AS energy_source, {_CATEGORY_SQL} AS energy_category,
           generation_twh, share_of_generation_pct, _ingested_at
    FROM generation_monthly
    WHERE is_aggregate_entity = false AND is_aggregate_series = false))
WHERE rn = 1
"""

SILVER_CAPACITY_MONTHLY_SQL = f"""
SELECT country_name, country_code, date, energy_source, capacity_gw, capacity_w_per_capita, _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country_name, date, energy_source
    ORDER BY _ingested_at DESC, country_code DESC NULLS LAST,
             capacity_gw DESC NULLS LAST, capacity_w_per_capita DESC NULLS LAST) AS rn
  FROM (
    SELECT entity AS country_name, entity_code AS country_code, {_MONTH_SQL} AS date,
           series AS energy_source, capacity_gw, capacity_w_per_capita, _ingested_at
    FROM capacity_monthly
    WHERE is_aggregate_entity = false AND is_aggregate_series = false))
WHERE rn = 1
"""


def _latest_yearly_sql(table: str, measures: str, where: str = "") -> str:
    order = ", ".join(f"{m.strip()} DESC NULLS LAST" for m in measures.split(","))
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country_name, year
    ORDER BY _ingested_at DESC, country_code DESC NULLS LAST, {order}) AS rn
  FROM (
    SELECT entity AS country_name, entity_code AS country_code, {_YEAR_SQL} AS year,
           {measures}, _ingested_at
    FROM {table} WHERE is_aggregate_entity = false {where}))
WHERE rn = 1
"""


SILVER_COUNTRY_YEARLY_SQL = f"""
WITH carbon AS ({_latest_yearly_sql("intensity_yearly", "emissions_intensity_gco2_per_kwh")}),
need AS ({_latest_yearly_sql("demand_yearly", "demand_twh, demand_mwh_per_capita")}),
co2 AS ({_latest_yearly_sql(
    "emissions_yearly", "emissions_mtco2",
    "AND series = 'Total generation' AND is_aggregate_series = true")})
SELECT c.country_name, c.year, c.country_code,
       c.emissions_intensity_gco2_per_kwh AS co2_intensity_gco2_per_kwh, c._ingested_at,
       d.demand_twh, d.demand_mwh_per_capita, e.emissions_mtco2 AS total_emissions_mtco2
FROM carbon c
LEFT JOIN need d ON d.country_name = c.country_name AND d.year = c.year
LEFT JOIN co2 e ON e.country_name = c.country_name AND e.year = c.year
"""

SILVER_INDICATORS_SQL = """
SELECT country_name, country_code, indicator, indicator_code, year, value, ingested_at
FROM (
  SELECT country AS country_name, country_code, indicator, indicator_code, year, value, ingested_at,
         row_number() OVER (
           PARTITION BY country, year, indicator
           ORDER BY ingested_at DESC, country_code DESC NULLS LAST,
                    indicator_code DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM indicator_landing
  WHERE value IS NOT NULL AND year >= 2015)
WHERE rn = 1
"""
