"""The six gold marts, with their established definitions.

The marts keep their long-standing semantics, quirks included: renewable
shares are kept per fuel without a fuel column (up to five rows per
country-year), feeds are matched on country *name*, capacity is summed
over months, and year-over-year means "previous reported row". The
analysis module holds the corrected, canonical-key versions.

Joins are plain equi-joins; adaptive execution picks broadcast or
sort-merge at run time from measured sizes, and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions import pct_change, safe_div
from gridpanel.operators import ranking
from gridpanel.operators.conform import computed_once, fill_zero
from gridpanel.operators.ordering import with_position
from gridpanel.operators.timeseries import previous_row
from gridpanel.plans import silver


def _indicator(ind: DataFrame, name: str) -> DataFrame:
    return ind.filter(F.col("indicator") == F.lit(name))


def energy_profile(gen: DataFrame, ind: DataFrame, cy: DataFrame) -> DataFrame:
    """Each renewable fuel's share beside GDP per capita and carbon intensity."""
    g = gen.filter(F.col("energy_category") == F.lit("renewables")).select(
        "country_name", "country_code", "year", "share_of_generation_pct"
    )
    gdp = _indicator(ind, "gdp_per_capita").select("country_name", "year", "value")
    c = cy.select(
        F.col("country_code").alias("c_code"), F.col("year").alias("c_year"), "co2_intensity_gco2_per_kwh"
    )
    joined = g.join(gdp, ["country_name", "year"], "inner").join(
        c, (F.col("country_code") == F.col("c_code")) & (F.col("year") == F.col("c_year")), "inner"
    )
    return joined.select(
        "country_name", "country_code", "year", "value", "co2_intensity_gco2_per_kwh", "share_of_generation_pct"
    )


def access_gap(gen: DataFrame, ind: DataFrame) -> DataFrame:
    """Each renewable fuel's share beside the electricity access rate (no gap is computed)."""
    g = gen.filter(F.col("energy_category") == F.lit("renewables")).select(
        "country_name", "country_code", "year", "share_of_generation_pct"
    )
    acc = _indicator(ind, "electricity_access").select("country_name", "year", "value")
    return g.join(acc, ["country_name", "year"], "inner").select(
        "country_name", "country_code", "year", "value", "share_of_generation_pct"
    )


def generation_share(gen_monthly: DataFrame) -> DataFrame:
    """Monthly share of every fuel: a projection of silver monthly generation."""
    return gen_monthly.select(
        "country_name", "country_code", "date", "energy_source", "energy_category", "share_of_generation_pct"
    )


def capacity_per_capita(cap: DataFrame, ind: DataFrame) -> DataFrame:
    """Capacity summed over every month and fuel of a year, divided by population.

    Aggregating before the join fixes the grain at one row per country-year
    and shrinks the monthly table before it meets the indicators.
    """
    yearly = cap.groupBy("country_name", "country_code", F.year("date").alias("year")).agg(
        F.sum("capacity_gw").alias("capacity_gw")
    )
    pop = _indicator(ind, "population").select("country_name", "year", "value")
    return yearly.join(pop, ["country_name", "year"], "inner").select(
        "country_name",
        "country_code",
        "year",
        "capacity_gw",
        "value",
        safe_div(F.col("capacity_gw"), F.col("value")).alias("capacity_per_capita"),
    )


def coal_shares(gen: DataFrame) -> DataFrame:
    return gen.filter(F.col("energy_source") == F.lit("Coal")).select(
        "country_code", "country_name", "year", "share_of_generation_pct"
    )


def coal_decline_rate(gen: DataFrame) -> DataFrame:
    """Coal share per country code and year, the previous reported share and the difference.

    Rows without a code form one group of unbounded size, so that group is
    numbered with a distributed sort; coded countries, whose groups hold a
    handful of years, use an ordinary window.
    """
    coal = computed_once(coal_shares(gen))
    coded = previous_row(
        coal.filter(F.col("country_code").isNotNull()),
        ["country_code"],
        [F.col("year").asc_nulls_first(), F.col("country_name")],
        "share_of_generation_pct",
        "prev_share_pct",
    )
    uncoded = ranking.previous_in_group(
        coal.filter(F.col("country_code").isNull()),
        ["country_code"],
        [("year", True), ("country_name", True)],
        "share_of_generation_pct",
        "prev_share_pct",
    )
    with_prev = coded.unionByName(uncoded)
    return with_prev.withColumn("coal_yoy_delta", F.col("share_of_generation_pct") - F.col("prev_share_pct"))


def growth_transition(ind: DataFrame, gen: DataFrame) -> DataFrame:
    """GDP-per-capita growth beside the change in renewable fuel shares, nulls set to 0.

    As in the published mart, the renewable change is taken row to row over
    all renewable fuels of a country ordered by year and fuel, so it mixes
    fuels; ``growth_vs_transition`` is the per-country-year version.
    """
    p = _indicator(ind, "gdp_per_capita").select("country_name", "year", "value")
    p = previous_row(p, ["country_name"], ["year"], "value", "prev_gdp").withColumn(
        "gdp_growth_pct", pct_change(F.col("value"), F.col("prev_gdp"))
    )
    r = gen.filter(F.col("energy_category") == F.lit("renewables")).select(
        "country_name", "year", "energy_source", "share_of_generation_pct"
    )
    r = previous_row(
        r,
        ["country_name"],
        [F.col("year").asc_nulls_first(), F.col("energy_source")],
        "share_of_generation_pct",
        "__prev_share",
    ).withColumn("renewable_yoy_delta", F.col("share_of_generation_pct") - F.col("__prev_share"))
    joined = p.join(r, ["country_name", "year"], "inner").select(
        "country_name",
        "year",
        "value",
        "prev_gdp",
        "gdp_growth_pct",
        "renewable_yoy_delta",
        "share_of_generation_pct",
    )
    return fill_zero(
        joined, ["value", "prev_gdp", "gdp_growth_pct", "renewable_yoy_delta", "share_of_generation_pct"]
    )


def coal_decline_ranking(rate: DataFrame) -> DataFrame:
    """The coal decline mart numbered from the largest cut to the largest rise, null deltas last."""
    order = [
        F.col("coal_yoy_delta").asc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    ]
    ranked = with_position(rate, order)
    return ranked.select(
        "position",
        "country_code",
        "country_name",
        "year",
        "share_of_generation_pct",
        "prev_share_pct",
        "coal_yoy_delta",
    )


# Query entry points over a base folder of raw tables.


def gold_energy_profile(spark: SparkSession, base: str) -> DataFrame:
    return energy_profile(
        silver.generation_yearly_from(spark, base),
        silver.indicators_from(spark, base),
        silver.country_yearly_from(spark, base),
    )


def gold_access_gap(spark: SparkSession, base: str) -> DataFrame:
    return access_gap(silver.generation_yearly_from(spark, base), silver.indicators_from(spark, base))


def gold_generation_share(spark: SparkSession, base: str) -> DataFrame:
    return generation_share(silver.generation_monthly_from(spark, base))


def gold_capacity_per_capita(spark: SparkSession, base: str) -> DataFrame:
    return capacity_per_capita(silver.capacity_monthly_from(spark, base), silver.indicators_from(spark, base))


def gold_coal_decline_rate(spark: SparkSession, base: str) -> DataFrame:
    return coal_decline_rate(silver.generation_yearly_from(spark, base))


def gold_growth_transition(spark: SparkSession, base: str) -> DataFrame:
    return growth_transition(silver.indicators_from(spark, base), silver.generation_yearly_from(spark, base))


def coal_decline_ranking_query(spark: SparkSession, base: str) -> DataFrame:
    return coal_decline_ranking(gold_coal_decline_rate(spark, base))


GOLD_BUILDERS = {
    "gold_energy_profile": gold_energy_profile,
    "gold_access_gap": gold_access_gap,
    "gold_generation_share": gold_generation_share,
    "gold_capacity_per_capita": gold_capacity_per_capita,
    "gold_coal_decline_rate": gold_coal_decline_rate,
    "gold_growth_transition": gold_growth_transition,
}


# Reference SQL (DuckDB dialect) stating what each mart returns.

_G = silver.SILVER_GENERATION_YEARLY_SQL
_I = silver.SILVER_INDICATORS_SQL

GOLD_ENERGY_PROFILE_SQL = f"""
WITH g AS ({_G}), i AS ({_I}), c AS ({silver.SILVER_COUNTRY_YEARLY_SQL})
SELECT g.country_name, g.country_code, g.year, i.value, c.co2_intensity_gco2_per_kwh, g.share_of_generation_pct
FROM g
JOIN i ON i.country_name = g.country_name AND i.year = g.year AND i.indicator = 'gdp_per_capita'
JOIN c ON c.country_code = g.country_code AND c.year = g.year
WHERE g.energy_category = 'renewables'
"""

GOLD_ACCESS_GAP_SQL = f"""
WITH g AS ({_G}), i AS ({_I})
SELECT g.country_name, g.country_code, g.year, i.value, g.share_of_generation_pct
FROM g
JOIN i ON i.country_name = g.country_name AND i.year = g.year AND i.indicator = 'electricity_access'
WHERE g.energy_category = 'renewables'
"""

GOLD_GENERATION_SHARE_SQL = f"""
SELECT country_name, country_code, date, energy_source, energy_category, share_of_generation_pct
FROM ({silver.SILVER_GENERATION_MONTHLY_SQL})
"""

GOLD_CAPACITY_PER_CAPITA_SQL = f"""
WITH k AS (
  SELECT country_name, country_code, year(date) AS year, sum(capacity_gw) AS capacity_gw
  FROM ({silver.SILVER_CAPACITY_MONTHLY_SQL})
  GROUP BY country_name, country_code, year(date)),
i AS ({_I})
SELECT k.country_name, k.country_code, k.year, k.capacity_gw, i.value,
       k.capacity_gw / NULLIF(i.value, 0) AS capacity_per_capita
FROM k JOIN i ON i.country_name = k.country_name AND i.year = k.year AND i.indicator = 'population'
"""

GOLD_COAL_DECLINE_RATE_SQL = f"""
SELECT country_code, country_name, year, share_of_generation_pct, prev_share_pct,
       share_of_generation_pct - prev_share_pct AS coal_yoy_delta
FROM (
  SELECT country_code, country_name, year, share_of_generation_pct,
         lag(share_of_generation_pct) OVER (
           PARTITION BY country_code ORDER BY year ASC NULLS FIRST, country_name) AS prev_share_pct
  FROM ({_G}) WHERE energy_source = 'Coal')
"""

GOLD_GROWTH_TRANSITION_SQL = f"""
WITH p AS (
  SELECT country_name, year, value, prev_gdp,
         (value - prev_gdp) / NULLIF(prev_gdp, 0) * 100 AS gdp_growth_pct
  FROM (SELECT country_name, year, value,
               lag(value) OVER (PARTITION BY country_name ORDER BY year) AS prev_gdp
        FROM ({_I}) WHERE indicator = 'gdp_per_capita')),
r AS (
  SELECT country_name, year, share_of_generation_pct,
         share_of_generation_pct - lag(share_of_generation_pct) OVER (
           PARTITION BY country_name ORDER BY year ASC NULLS FIRST, energy_source) AS renewable_yoy_delta
  FROM ({_G}) WHERE energy_category = 'renewables')
SELECT p.country_name, p.year, coalesce(p.value, 0) AS value, coalesce(p.prev_gdp, 0) AS prev_gdp,
       coalesce(p.gdp_growth_pct, 0) AS gdp_growth_pct,
       coalesce(r.renewable_yoy_delta, 0) AS renewable_yoy_delta,
       coalesce(r.share_of_generation_pct, 0) AS share_of_generation_pct
FROM p JOIN r ON r.country_name = p.country_name AND r.year = p.year
"""

COAL_DECLINE_RANKING_SQL = f"""
SELECT row_number() OVER (
         ORDER BY coal_yoy_delta ASC NULLS LAST, country_code ASC NULLS LAST,
                  year ASC NULLS LAST, country_name ASC NULLS LAST) AS position,
       country_code, country_name, year, share_of_generation_pct, prev_share_pct, coal_yoy_delta
FROM ({GOLD_COAL_DECLINE_RATE_SQL})
"""
