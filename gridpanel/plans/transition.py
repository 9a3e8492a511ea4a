"""Answers on the energy transition, per country and for the world, from the country-year panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.operators import ranking
from gridpanel.plans import panel as panel_plan

_KEYS = ["country_code", "year"]


def _pct(first: Column, last: Column) -> Column:
    return F.round(F.when(first != 0, (last - first) / first * 100), 6)


def transition_scorecard(panel: DataFrame, first_year: int = 2016, last_year: int = 2023) -> DataFrame:
    """Per country, how wealth, renewables, coal and emissions changed between its first and last usable years.

    A year is usable with a GDP per person, a renewable share and emissions;
    a country needs two. ``balanced`` marks those that grew richer with more
    renewables and less emissions.
    """
    needed = ["gdp_per_capita", "renewable_share_pct", "total_emissions_mtco2"]
    cells = F.struct("year", *needed, "coal_share_pct", "co2_intensity_gco2_per_kwh")
    usable = panel.filter(F.col("year").between(first_year, last_year)).dropna(subset=needed)
    ends = usable.groupBy("country_code").agg(F.min(cells).alias("a"), F.max(cells).alias("b")).filter("a.year < b.year")
    a, b = F.col("a"), F.col("b")
    renewables = F.round(b["renewable_share_pct"] - a["renewable_share_pct"], 6)
    balanced = (b["gdp_per_capita"] > a["gdp_per_capita"]) & (b["total_emissions_mtco2"] < a["total_emissions_mtco2"])
    return ends.select(
        "country_code",
        a["year"].alias("first_year"),
        b["year"].alias("last_year"),
        _pct(a["gdp_per_capita"], b["gdp_per_capita"]).alias("gdp_per_capita_change_pct"),
        renewables.alias("renewable_share_change_pp"),
        F.round(b["coal_share_pct"] - a["coal_share_pct"], 6).alias("coal_share_change_pp"),
        _pct(a["total_emissions_mtco2"], b["total_emissions_mtco2"]).alias("emissions_change_pct"),
        _pct(a["co2_intensity_gco2_per_kwh"], b["co2_intensity_gco2_per_kwh"]).alias("intensity_change_pct"),
        (balanced & (renewables > 0)).alias("balanced"),
    )


def emission_drivers(panel: DataFrame) -> DataFrame:
    """Each yearly change in power-sector emissions, split into four effects that add up to it.

    Emissions are the product of population, GDP per person, demand per GDP
    and emissions per demand. The logarithm of their growth is weighted with
    the logarithmic mean of both years' emissions (the LMDI method), which
    leaves no rest. Missing years are not bridged.
    """
    p, g, d, e = (F.col(c) for c in ("population", "gdp", "demand_twh", "total_emissions_mtco2"))
    factors = {"population": p, "wealth": g / p, "electricity_use": d / g, "carbon": e / d}
    rows = panel.filter((p > 0) & (g > 0) & (d > 0) & (e > 0)).select(
        *_KEYS, e.alias("emissions"), *[F.ln(f).alias(name) for name, f in factors.items()]
    )
    before = F.lag(F.struct("year", "emissions", *factors)).over(Window.partitionBy("country_code").orderBy("year"))
    pairs = rows.withColumn("old", before).filter(F.col("old.year") == F.col("year") - 1)
    now, old = F.col("emissions"), F.col("old.emissions")
    weight = F.when(now == old, now).otherwise((now - old) / (F.ln(now) - F.ln(old)))
    effects = [F.round(weight * (F.col(f) - F.col(f"old.{f}")), 6).alias(f"{f}_effect") for f in factors]
    return pairs.select(*_KEYS, F.round(now - old, 6).alias("emissions_change"), *effects)


def electricity_inequality(panel: DataFrame) -> DataFrame:
    """Per year, people without electricity and the Gini coefficient of demand per person between countries.

    With countries in order of demand per person, the differences of all
    pairs follow from sums over the earlier countries, so no pairs are made.
    """
    p, demand = F.col("population"), F.col("demand_twh")
    rows = panel.filter((p > 0) & demand.isNotNull() & F.col("electricity_access").isNotNull()).select(
        "year", "population", "demand_twh", (demand / p).alias("per_person"),
        (p * (100 - F.col("electricity_access")) / 100).alias("without"),
    )
    earlier = ranking.sums_before(
        rows, ["year"], [("per_person", True)], {"people_before": "population", "demand_before": "demand_twh"}
    )
    apart = p * (F.col("per_person") * F.col("people_before") - F.col("demand_before"))
    people, total = F.sum("population"), F.sum("demand_twh")
    # The mean demand per person is total / people, so people cancel once.
    gini = F.when(total != 0, F.round(F.abs(F.sum(apart)) / (people * total), 6))
    return earlier.groupBy("year").agg(
        F.count("*").alias("countries"),
        people.alias("population"),
        F.sum("without").alias("people_without_access"),
        gini.alias("demand_gini"),
    )


def transition_scorecard_query(spark: SparkSession, base: str) -> DataFrame:
    return transition_scorecard(panel_plan.panel_from(spark, base))


def emission_drivers_query(spark: SparkSession, base: str) -> DataFrame:
    return emission_drivers(panel_plan.panel_from(spark, base))


def electricity_inequality_query(spark: SparkSession, base: str) -> DataFrame:
    return electricity_inequality(panel_plan.panel_from(spark, base))


# Reference SQL (DuckDB dialect).

TRANSITION_SCORECARD_SQL = f"""
WITH u AS (
  SELECT * FROM ({panel_plan.COUNTRY_YEAR_PANEL_SQL}) WHERE year BETWEEN 2016 AND 2023
    AND gdp_per_capita IS NOT NULL AND renewable_share_pct IS NOT NULL AND total_emissions_mtco2 IS NOT NULL),
s AS (SELECT country_code, min(year) AS y0, max(year) AS y1 FROM u GROUP BY country_code HAVING count(*) > 1)
SELECT s.country_code, y0 AS first_year, y1 AS last_year,
  round((b.gdp_per_capita - a.gdp_per_capita) / nullif(a.gdp_per_capita, 0) * 100, 6) AS gdp_per_capita_change_pct,
  round(b.renewable_share_pct - a.renewable_share_pct, 6) AS renewable_share_change_pp,
  round(b.coal_share_pct - a.coal_share_pct, 6) AS coal_share_change_pp,
  round((b.total_emissions_mtco2 - a.total_emissions_mtco2) / nullif(a.total_emissions_mtco2, 0) * 100, 6)
    AS emissions_change_pct,
  round((b.co2_intensity_gco2_per_kwh - a.co2_intensity_gco2_per_kwh)
    / nullif(a.co2_intensity_gco2_per_kwh, 0) * 100, 6) AS intensity_change_pct,
  b.gdp_per_capita > a.gdp_per_capita AND b.total_emissions_mtco2 < a.total_emissions_mtco2
    AND round(b.renewable_share_pct - a.renewable_share_pct, 6) > 0 AS balanced
FROM s JOIN u a ON a.country_code = s.country_code AND a.year = y0
JOIN u b ON b.country_code = s.country_code AND b.year = y1
"""

EMISSION_DRIVERS_SQL = f"""
WITH u AS (
  SELECT country_code, year, population AS p, gdp AS g, demand_twh AS d, total_emissions_mtco2 AS e
  FROM ({panel_plan.COUNTRY_YEAR_PANEL_SQL})
  WHERE population > 0 AND gdp > 0 AND demand_twh > 0 AND total_emissions_mtco2 > 0),
w AS (
  SELECT b.country_code, b.year, b.e - a.e AS change,
    CASE WHEN b.e = a.e THEN b.e ELSE (b.e - a.e) / (ln(b.e) - ln(a.e)) END AS l,
    ln(b.p / a.p) AS rp, ln((b.g / b.p) / (a.g / a.p)) AS rg, ln((b.d / b.g) / (a.d / a.g)) AS rd,
    ln((b.e / b.d) / (a.e / a.d)) AS re
  FROM u a JOIN u b ON b.country_code = a.country_code AND b.year = a.year + 1)
SELECT country_code, year, round(change, 6) AS emissions_change, round(l * rp, 6) AS population_effect,
  round(l * rg, 6) AS wealth_effect, round(l * rd, 6) AS electricity_use_effect, round(l * re, 6) AS carbon_effect
FROM w
"""

ELECTRICITY_INEQUALITY_SQL = f"""
WITH u AS (
  SELECT year, country_code, population AS p, demand_twh AS d, demand_twh / population AS x, electricity_access AS a
  FROM ({panel_plan.COUNTRY_YEAR_PANEL_SQL})
  WHERE population > 0 AND demand_twh IS NOT NULL AND electricity_access IS NOT NULL),
pairs AS (SELECT i.year, sum(i.p * j.p * abs(i.x - j.x)) AS s FROM u i JOIN u j ON i.year = j.year GROUP BY i.year),
t AS (
  SELECT year, count(*) AS countries, sum(p) AS population, sum(p * (100 - a) / 100) AS people_without_access,
         sum(d) AS demand FROM u GROUP BY year)
SELECT t.year, countries, population, people_without_access,
  CASE WHEN demand <> 0 THEN round(s / (2 * population * demand), 6) END AS demand_gini
FROM t JOIN pairs USING (year)
"""
