"""Cross-feed reconciliations, consistency checks and feed monitoring.

These expose where feeds disagree with each other or with themselves
(monthly versus yearly totals, reported versus recomputed shares,
subtotals versus their parts, resent and revised keys), and measure how
the feeds arrive (duplicates, coverage, distinct reporters). Every check
is a grouped aggregation or a window over a bounded per-entity partition;
revision and duplicate counts pre-aggregate on the map side so a key that
is resent by many loads never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions import (
    FOSSIL_FUELS,
    LEAF_FUELS,
    RENEWABLE_FUELS,
    leading_year,
    month_index,
    parse_month,
    parse_year,
    pct_change,
    safe_div,
)
from gridpanel.operators.conform import countries_only, latest_per_key, leaf_series
from gridpanel.operators.timeseries import trailing_sum, value_at_offset
from gridpanel.plans import panel as panel_plan
from gridpanel.plans import silver
from gridpanel.sources.tables import ENERGY_FEEDS, MONTHLY_FEEDS, read_table


def monthly_yearly_reconciliation(monthly: DataFrame, yearly: DataFrame) -> DataFrame:
    """Monthly generation summed per year beside the yearly feed's figure, per country and fuel."""
    keys = ["country_code", "year", "energy_source"]
    m = (
        monthly.filter(F.col("country_code").isNotNull() & F.col("energy_source").isNotNull() & F.col("date").isNotNull())
        .groupBy("country_code", F.year("date").alias("year"), "energy_source")
        .agg(F.sum("generation_twh").alias("monthly_sum_twh"), F.count("generation_twh").alias("months_reported"))
    )
    y = (
        yearly.filter(F.col("country_code").isNotNull() & F.col("energy_source").isNotNull() & F.col("year").isNotNull())
        .groupBy(*keys)
        .agg(F.min("generation_twh").alias("yearly_twh"))
    )
    return m.join(y, keys, "full").select(
        *keys,
        "monthly_sum_twh",
        F.coalesce("months_reported", F.lit(0)).cast("bigint").alias("months_reported"),
        "yearly_twh",
        (F.col("yearly_twh") - F.col("monthly_sum_twh")).alias("difference"),
    )


def share_consistency_check(yearly: DataFrame) -> DataFrame:
    """Each yearly fuel share recomputed from generation beside the share the feed reports."""
    rows = yearly.filter(
        F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col("generation_twh").isNotNull()
    )
    total = F.sum("generation_twh").over(Window.partitionBy("country_name", "country_code", "year"))
    return rows.withColumn("country_total_twh", total).select(
        "country_name",
        "country_code",
        "year",
        "energy_source",
        "country_total_twh",
        F.col("share_of_generation_pct").alias("reported_share_pct"),
        safe_div(F.lit(100.0) * F.col("generation_twh"), F.col("country_total_twh")).alias("recomputed_share_pct"),
    ).withColumn("difference", F.col("reported_share_pct") - F.col("recomputed_share_pct"))


# Leaf fuels summed by each subtotal series; None means every leaf series.
SUBTOTAL_PARTS = {
    "Total generation": None,
    "Renewables": RENEWABLE_FUELS,
    "Fossil": FOSSIL_FUELS,
    "Clean": RENEWABLE_FUELS + ("Nuclear",),
}


def subtotal_consistency(raw_yearly: DataFrame) -> DataFrame:
    """The yearly feed's subtotal series against the sum of their leaf fuels."""
    rows = (
        countries_only(raw_yearly)
        .select("entity", parse_year("date").alias("year"), "series", "is_aggregate_series",
                "generation_twh", "_ingested_at")
        .filter(F.col("year").isNotNull())
    )
    latest = latest_per_key(rows, ["entity", "year", "series"], ["_ingested_at"],
                            tiebreak=[-F.col("generation_twh")])
    leaves = latest.filter(F.col("is_aggregate_series") == F.lit(False))

    def part_sum(fuels):
        picked = F.col("generation_twh") if fuels is None else F.when(
            F.col("series").isin(*fuels), F.col("generation_twh"))
        return F.coalesce(F.sum(picked), F.lit(0.0))

    parts = leaves.groupBy("entity", "year").agg(
        *[part_sum(fuels).alias(f"__p{i}") for i, fuels in enumerate(SUBTOTAL_PARTS.values())]
    )
    subtotals = latest.filter(
        (F.col("is_aggregate_series") == F.lit(True)) & F.col("series").isin(*SUBTOTAL_PARTS)
    ).select("entity", "year", F.col("series").alias("subtotal"), F.col("generation_twh").alias("subtotal_twh"))
    pick = F.lit(None)
    for i, name in enumerate(SUBTOTAL_PARTS):
        pick = F.when(F.col("subtotal") == name, F.col(f"__p{i}")).otherwise(pick)
    return subtotals.join(parts, ["entity", "year"], "left").select(
        "entity",
        "year",
        "subtotal",
        "subtotal_twh",
        F.coalesce(pick, F.lit(0.0)).alias("parts_twh"),
    ).withColumn("difference", F.col("subtotal_twh") - F.col("parts_twh"))


def _leaf_generation(yearly: DataFrame) -> DataFrame:
    return (
        yearly.filter(F.col("energy_source").isin(*LEAF_FUELS))
        .groupBy("country_name", "year")
        .agg(F.sum("generation_twh").alias("generation_twh"))
    )


def intensity_reconciliation(cy: DataFrame, yearly: DataFrame) -> DataFrame:
    """Reported carbon intensity beside the intensity implied by emissions over generation."""
    c = cy.filter(F.col("year").isNotNull()).select(
        "country_name", "year", "co2_intensity_gco2_per_kwh", "total_emissions_mtco2"
    )
    implied = safe_div(F.col("total_emissions_mtco2"), F.col("generation_twh")) * F.lit(1000.0)
    return (
        c.join(_leaf_generation(yearly), ["country_name", "year"], "left")
        .withColumn("implied_intensity", implied)
        .withColumn("difference", F.col("co2_intensity_gco2_per_kwh") - F.col("implied_intensity"))
    )


def net_import_estimate(cy: DataFrame, yearly: DataFrame) -> DataFrame:
    """Net electricity imports as demand minus domestic generation, and the import dependence."""
    c = cy.filter(F.col("year").isNotNull() & F.col("demand_twh").isNotNull()).select(
        "country_name", "year", "demand_twh"
    )
    net = F.col("demand_twh") - F.col("generation_twh")
    return (
        c.join(_leaf_generation(yearly), ["country_name", "year"], "inner")
        .withColumn("net_imports_twh", net)
        .withColumn(
            "import_dependence_pct", safe_div(F.lit(100.0) * F.col("net_imports_twh"), F.col("demand_twh"))
        )
    )


def capacity_factor(monthly: DataFrame, capacity: DataFrame) -> DataFrame:
    """Monthly generation as a fraction of what installed capacity could produce running all month."""
    keys = ["country_code", "date", "energy_source"]
    present = F.col("country_code").isNotNull() & F.col("date").isNotNull() & F.col("energy_source").isNotNull()
    g = monthly.filter(present & F.col("generation_twh").isNotNull()).groupBy(*keys).agg(
        F.min("generation_twh").alias("generation_twh")
    )
    k = capacity.filter(present & F.col("capacity_gw").isNotNull()).groupBy(*keys).agg(
        F.min("capacity_gw").alias("capacity_gw")
    )
    hours = F.dayofmonth(F.last_day("date")) * F.lit(24)
    factor = safe_div(F.col("generation_twh") * F.lit(1000.0), F.col("capacity_gw") * hours)
    return g.join(k, keys).select(*keys, "generation_twh", "capacity_gw", factor.alias("capacity_factor"))


def rolling_12m_generation(monthly: DataFrame) -> DataFrame:
    """Trailing twelve-calendar-month generation per country and fuel at every reported month."""
    keys = ["country_name", "country_code", "energy_source"]
    rows = monthly.filter(
        F.col("country_code").isNotNull() & F.col("date").isNotNull() & F.col("energy_source").isNotNull()
    ).withColumn("__m", month_index("date"))
    total, months = trailing_sum(keys, "__m", "generation_twh", 12)
    return rows.select(
        "country_name", "country_code", "date", "energy_source", "generation_twh",
        total.alias("trailing_12m_twh"), months.alias("months_in_window"),
    )


def generation_yoy_by_fuel(yearly: DataFrame) -> DataFrame:
    """Change of each fuel's yearly generation from the previous calendar year, in TWh and percent."""
    keys = ["country_name", "country_code", "energy_source"]
    rows = yearly.filter(
        F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col("energy_source").isNotNull()
    )
    prev = value_at_offset(keys, "year", "generation_twh", 1)
    return rows.select(
        "country_name", "country_code", "year", "energy_source", "generation_twh", prev.alias("prev_twh")
    ).select(
        "*",
        (F.col("generation_twh") - F.col("prev_twh")).alias("delta_twh"),
        pct_change(F.col("generation_twh"), F.col("prev_twh")).alias("growth_pct"),
    )


def peak_generation_month(monthly: DataFrame) -> DataFrame:
    """For each country, year and fuel: the month of highest generation (earliest on ties)."""
    rows = monthly.filter(F.col("date").isNotNull() & F.col("generation_twh").isNotNull())
    best = F.min(F.struct((-F.col("generation_twh")).alias("neg"), F.col("date"))).alias("__best")
    return rows.groupBy("country_name", F.year("date").alias("year"), "energy_source").agg(
        F.min("country_code").alias("country_code"), best, F.count(F.lit(1)).alias("months")
    ).select(
        "country_name", "year", "energy_source", "country_code",
        F.col("__best.date").alias("peak_month"), (-F.col("__best.neg")).alias("peak_twh"), "months",
    )


def global_generation_rollup(yearly: DataFrame) -> DataFrame:
    """Generation by year, fuel category and fuel with subtotals per year and category and a grand total."""
    rows = yearly.filter(F.col("year").isNotNull() & F.col("country_code").isNotNull())
    rolled = rows.rollup("year", "energy_category", "energy_source").agg(
        F.coalesce(F.sum("generation_twh"), F.lit(0.0)).alias("total_twh"),
        F.count_distinct("country_code").alias("countries"),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, "source")
        .when(F.col("__gid") == 1, "category")
        .when(F.col("__gid") == 3, "year")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "year", "energy_category", "energy_source", "total_twh", "countries")


def name_join_losses(ind: DataFrame, yearly: DataFrame, standardized: DataFrame) -> DataFrame:
    """Indicator spellings that never equal an energy country name, with their canonical match."""
    counts = ind.filter(F.col("country_name").isNotNull()).groupBy("country_name").agg(
        F.count(F.lit(1)).alias("indicator_rows")
    )
    energy_names = yearly.select("country_name").filter(F.col("country_name").isNotNull()).distinct()
    lost = counts.join(energy_names, "country_name", "left_anti")
    std = standardized.filter(F.col("feed") == "indicator").select(
        F.col("raw_name").alias("country_name"), "country_code", F.col("country_name").alias("canonical"), "matched"
    )
    return lost.join(std, "country_name", "left").select(
        F.col("country_name").alias("indicator_name"),
        "indicator_rows",
        "country_code",
        F.col("canonical").alias("country_name"),
        "matched",
    )


def revision_history(raw_monthly: DataFrame) -> DataFrame:
    """Monthly generation keys sent by more than one load: loads, first and latest values, revised or not."""
    keys = ["entity", "date", "series"]
    rows = leaf_series(countries_only(raw_monthly))
    per_load = rows.groupBy(*keys, "_ingested_at").agg(
        F.min("generation_twh").alias("__min"),
        F.max("generation_twh").alias("__max"),
        F.max(F.col("generation_twh").isNull().cast("int")).alias("__null"),
    )
    per_key = per_load.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("_ingested_at").alias("first_loaded_at"),
        F.max("_ingested_at").alias("last_loaded_at"),
        F.min_by("__min", "_ingested_at").alias("first_twh"),
        F.max_by("__min", "_ingested_at").alias("latest_twh"),
        F.min("__min").alias("__lo"),
        F.max("__max").alias("__hi"),
        F.max("__null").alias("__anynull"),
        F.count("__min").alias("__nonnull"),
    )
    revised = (F.col("__lo") < F.col("__hi")) | ((F.col("__anynull") == 1) & (F.col("__nonnull") > 0))
    return per_key.filter(F.col("loads") >= 2).select(
        *keys, "loads", "first_loaded_at", "last_loaded_at", "first_twh", "latest_twh",
        F.coalesce(revised, F.lit(False)).alias("revised"),
    )


def indicator_revisions(landing: DataFrame) -> DataFrame:
    """Indicator values resent by several producer runs: first and latest values and the revision."""
    keys = ["country", "year", "indicator"]
    per_run = landing.filter(F.col("value").isNotNull()).groupBy(*keys, "ingested_at").agg(
        F.min("value").alias("__v")
    )
    per_key = per_run.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by("__v", "ingested_at").alias("first_value"),
        F.max_by("__v", "ingested_at").alias("latest_value"),
    )
    return per_key.filter(F.col("runs") >= 2).withColumn(
        "revision_pct", pct_change(F.col("latest_value"), F.col("first_value"))
    )


# Business key of each raw feed table.
BUSINESS_KEYS = {
    "generation_monthly": ["entity", "date", "series"],
    "generation_yearly": ["entity", "date", "series"],
    "capacity_monthly": ["entity", "date", "series"],
    "emissions_yearly": ["entity", "date", "series"],
    "intensity_yearly": ["entity", "date"],
    "demand_yearly": ["entity", "date"],
    "indicator_landing": ["country", "year", "indicator"],
}


def duplicate_counts(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """``table_name, total_rows, distinct_rows, distinct_keys`` from two pre-aggregated passes."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    distinct_keys = distinct_rows.groupBy(*keys).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    return distinct_keys.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows", "distinct_keys")


def _feed_periods(name: str, df: DataFrame) -> DataFrame:
    """``dataset, country_code, period`` with the period as an integer year or month index."""
    monthly = name in MONTHLY_FEEDS
    period = month_index(parse_month("date")) if monthly else parse_year("date")
    return (
        countries_only(df)
        .filter(F.col("entity_code").isNotNull())
        .select(F.lit(name).alias("dataset"), F.col("entity_code").alias("country_code"), period.alias("period"),
                F.lit(monthly).alias("monthly"))
        .filter(F.col("period").isNotNull())
    )


def reporting_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and country: first and last period, periods reported and gaps inside that range."""
    rows = None
    for name, df in feeds.items():
        part = _feed_periods(name, df)
        rows = part if rows is None else rows.unionByName(part)
    per = rows.groupBy("dataset", "country_code").agg(
        F.first("monthly").alias("__monthly"),
        F.min("period").alias("__first"),
        F.max("period").alias("__last"),
        F.count_distinct("period").alias("periods_reported"),
    )

    def label(c):
        month = F.format_string("%04d-%02d", F.floor(c / 12), c % 12 + 1)
        return F.when(F.col("__monthly"), month).otherwise(F.format_string("%04d", c))

    return per.select(
        "dataset", "country_code", label(F.col("__first")).alias("first_period"),
        label(F.col("__last")).alias("last_period"), "periods_reported",
        (F.col("__last") - F.col("__first") + 1 - F.col("periods_reported")).cast("bigint").alias("periods_missing"),
    )


def approx_reporting_entities(feeds: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting countries per dataset and year (HyperLogLog++, mergeable)."""
    rows = None
    for name, df in feeds.items():
        part = (
            countries_only(df)
            .filter(F.col("entity_code").isNotNull())
            .select(F.lit(name).alias("dataset"), leading_year("date").alias("year"), "entity_code")
            .filter(F.col("year").isNotNull())
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("dataset", "year").agg(
        F.approx_count_distinct("entity_code", rsd).alias("approx_countries")
    )


# Query entry points over a base folder of raw tables.


def _feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in ENERGY_FEEDS}


def monthly_yearly_reconciliation_query(spark: SparkSession, base: str) -> DataFrame:
    return monthly_yearly_reconciliation(
        silver.generation_monthly_from(spark, base), silver.generation_yearly_from(spark, base)
    )


def share_consistency_check_query(spark: SparkSession, base: str) -> DataFrame:
    return share_consistency_check(silver.generation_yearly_from(spark, base))


def subtotal_consistency_query(spark: SparkSession, base: str) -> DataFrame:
    return subtotal_consistency(read_table(spark, base, "generation_yearly"))


def intensity_reconciliation_query(spark: SparkSession, base: str) -> DataFrame:
    return intensity_reconciliation(
        silver.country_yearly_from(spark, base), silver.generation_yearly_from(spark, base)
    )


def net_import_estimate_query(spark: SparkSession, base: str) -> DataFrame:
    return net_import_estimate(silver.country_yearly_from(spark, base), silver.generation_yearly_from(spark, base))


def capacity_factor_query(spark: SparkSession, base: str) -> DataFrame:
    return capacity_factor(silver.generation_monthly_from(spark, base), silver.capacity_monthly_from(spark, base))


def rolling_12m_generation_query(spark: SparkSession, base: str) -> DataFrame:
    return rolling_12m_generation(silver.generation_monthly_from(spark, base))


def generation_yoy_by_fuel_query(spark: SparkSession, base: str) -> DataFrame:
    return generation_yoy_by_fuel(silver.generation_yearly_from(spark, base))


def peak_generation_month_query(spark: SparkSession, base: str) -> DataFrame:
    return peak_generation_month(silver.generation_monthly_from(spark, base))


def global_generation_rollup_query(spark: SparkSession, base: str) -> DataFrame:
    return global_generation_rollup(silver.generation_yearly_from(spark, base))


def name_join_losses_query(spark: SparkSession, base: str) -> DataFrame:
    return name_join_losses(
        silver.indicators_from(spark, base),
        silver.generation_yearly_from(spark, base),
        panel_plan.country_standardize(spark, base),
    )


def revision_history_query(spark: SparkSession, base: str) -> DataFrame:
    return revision_history(read_table(spark, base, "generation_monthly"))


def indicator_revisions_query(spark: SparkSession, base: str) -> DataFrame:
    return indicator_revisions(read_table(spark, base, "indicator_landing"))


def duplicate_rows_report_query(spark: SparkSession, base: str) -> DataFrame:
    out = None
    for name, keys in BUSINESS_KEYS.items():
        part = duplicate_counts(read_table(spark, base, name), name, keys)
        out = part if out is None else out.unionByName(part)
    return out


def reporting_coverage_query(spark: SparkSession, base: str) -> DataFrame:
    return reporting_coverage(_feeds(spark, base))


def approx_reporting_entities_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_reporting_entities(_feeds(spark, base))


# Reference SQL (DuckDB dialect).

_GY = silver.SILVER_GENERATION_YEARLY_SQL
_GM = silver.SILVER_GENERATION_MONTHLY_SQL
_LEAF_SQL = ", ".join(f"'{f}'" for f in LEAF_FUELS)

MONTHLY_YEARLY_RECONCILIATION_SQL = f"""
WITH m AS (
  SELECT country_code, CAST(year(date) AS INTEGER) AS year, energy_source,
         sum(generation_twh) AS monthly_sum_twh, count(generation_twh) AS months_reported
  FROM ({_GM}) WHERE country_code IS NOT NULL AND energy_source IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2, 3),
y AS (
  SELECT country_code, year, energy_source, min(generation_twh) AS yearly_twh
  FROM ({_GY}) WHERE country_code IS NOT NULL AND energy_source IS NOT NULL AND year IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT coalesce(m.country_code, y.country_code) AS country_code, coalesce(m.year, y.year) AS year,
       coalesce(m.energy_source, y.energy_source) AS energy_source, m.monthly_sum_twh,
       coalesce(m.months_reported, 0) AS months_reported, y.yearly_twh,
       y.yearly_twh - m.monthly_sum_twh AS difference
FROM m FULL OUTER JOIN y ON m.country_code = y.country_code AND m.year = y.year
  AND m.energy_source = y.energy_source
"""

SHARE_CONSISTENCY_CHECK_SQL = f"""
WITH g AS (SELECT *, sum(generation_twh) OVER (PARTITION BY country_name, country_code, year) AS t
           FROM ({_GY}) WHERE country_code IS NOT NULL AND year IS NOT NULL AND generation_twh IS NOT NULL)
SELECT country_name, country_code, year, energy_source, t AS country_total_twh,
       share_of_generation_pct AS reported_share_pct,
       100 * generation_twh / NULLIF(t, 0) AS recomputed_share_pct,
       share_of_generation_pct - 100 * generation_twh / NULLIF(t, 0) AS difference
FROM g
"""


def _in_list(fuels) -> str:
    return ", ".join(f"'{f}'" for f in fuels)


SUBTOTAL_CONSISTENCY_SQL = f"""
WITH r AS (
  SELECT * FROM (
    SELECT entity, year, series, is_aggregate_series, generation_twh,
           row_number() OVER (PARTITION BY entity, year, series
                              ORDER BY _ingested_at DESC, generation_twh ASC NULLS LAST) AS rn
    FROM (SELECT *, {"CASE WHEN regexp_full_match(date, '[0-9]+') THEN TRY_CAST(date AS INTEGER) END"} AS year
          FROM generation_yearly WHERE is_aggregate_entity = false)
    WHERE year IS NOT NULL) WHERE rn = 1),
leaf AS (SELECT * FROM r WHERE is_aggregate_series = false),
s AS (SELECT * FROM r WHERE is_aggregate_series = true
        AND series IN ('Total generation', 'Renewables', 'Fossil', 'Clean'))
SELECT s.entity, s.year, s.series AS subtotal, s.generation_twh AS subtotal_twh,
  coalesce((SELECT sum(l.generation_twh) FROM leaf l WHERE l.entity = s.entity AND l.year = s.year
            AND (s.series = 'Total generation'
                 OR (s.series = 'Renewables' AND l.series IN ({_in_list(RENEWABLE_FUELS)}))
                 OR (s.series = 'Fossil' AND l.series IN ({_in_list(FOSSIL_FUELS)}))
                 OR (s.series = 'Clean' AND l.series IN ({_in_list(RENEWABLE_FUELS + ("Nuclear",))})))), 0)
    AS parts_twh,
  s.generation_twh - coalesce((SELECT sum(l.generation_twh) FROM leaf l WHERE l.entity = s.entity
            AND l.year = s.year
            AND (s.series = 'Total generation'
                 OR (s.series = 'Renewables' AND l.series IN ({_in_list(RENEWABLE_FUELS)}))
                 OR (s.series = 'Fossil' AND l.series IN ({_in_list(FOSSIL_FUELS)}))
                 OR (s.series = 'Clean' AND l.series IN ({_in_list(RENEWABLE_FUELS + ("Nuclear",))})))), 0)
    AS difference
FROM s
"""

_LEAF_GEN_SQL = f"""
SELECT country_name, year, sum(generation_twh) AS generation_twh FROM ({_GY})
WHERE energy_source IN ({_LEAF_SQL}) GROUP BY country_name, year
"""

INTENSITY_RECONCILIATION_SQL = f"""
WITH c AS ({silver.SILVER_COUNTRY_YEARLY_SQL}), g AS ({_LEAF_GEN_SQL})
SELECT c.country_name, c.year, c.co2_intensity_gco2_per_kwh, c.total_emissions_mtco2, g.generation_twh,
       c.total_emissions_mtco2 / NULLIF(g.generation_twh, 0) * 1000 AS implied_intensity,
       c.co2_intensity_gco2_per_kwh - c.total_emissions_mtco2 / NULLIF(g.generation_twh, 0) * 1000 AS difference
FROM c LEFT JOIN g ON g.country_name = c.country_name AND g.year = c.year
WHERE c.year IS NOT NULL
"""

NET_IMPORT_ESTIMATE_SQL = f"""
WITH c AS ({silver.SILVER_COUNTRY_YEARLY_SQL}), g AS ({_LEAF_GEN_SQL})
SELECT c.country_name, c.year, c.demand_twh, g.generation_twh, c.demand_twh - g.generation_twh AS net_imports_twh,
       100 * (c.demand_twh - g.generation_twh) / NULLIF(c.demand_twh, 0) AS import_dependence_pct
FROM c JOIN g ON g.country_name = c.country_name AND g.year = c.year
WHERE c.year IS NOT NULL AND c.demand_twh IS NOT NULL
"""

CAPACITY_FACTOR_SQL = f"""
WITH g AS (SELECT country_code, date, energy_source, min(generation_twh) AS generation_twh FROM ({_GM})
           WHERE country_code IS NOT NULL AND date IS NOT NULL AND energy_source IS NOT NULL
             AND generation_twh IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT country_code, date, energy_source, min(capacity_gw) AS capacity_gw
      FROM ({silver.SILVER_CAPACITY_MONTHLY_SQL})
      WHERE country_code IS NOT NULL AND date IS NOT NULL AND energy_source IS NOT NULL
        AND capacity_gw IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.country_code, g.date, g.energy_source, g.generation_twh, k.capacity_gw,
       g.generation_twh * 1000 / NULLIF(k.capacity_gw * (day(last_day(g.date)) * 24), 0) AS capacity_factor
FROM g JOIN k USING (country_code, date, energy_source)
"""

ROLLING_12M_GENERATION_SQL = f"""
WITH m AS (SELECT *, year(date) * 12 + month(date) - 1 AS mi FROM ({_GM})
           WHERE country_code IS NOT NULL AND date IS NOT NULL AND energy_source IS NOT NULL)
SELECT country_name, country_code, date, energy_source, generation_twh,
       sum(generation_twh) OVER w AS trailing_12m_twh, count(generation_twh) OVER w AS months_in_window
FROM m
WINDOW w AS (PARTITION BY country_name, country_code, energy_source ORDER BY mi
             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

GENERATION_YOY_BY_FUEL_SQL = f"""
WITH g AS (SELECT * FROM ({_GY}) WHERE country_code IS NOT NULL AND year IS NOT NULL AND energy_source IS NOT NULL)
SELECT g.country_name, g.country_code, g.year, g.energy_source, g.generation_twh, p.generation_twh AS prev_twh,
       g.generation_twh - p.generation_twh AS delta_twh,
       (g.generation_twh - p.generation_twh) / NULLIF(p.generation_twh, 0) * 100 AS growth_pct
FROM g LEFT JOIN g p ON p.country_name = g.country_name AND p.country_code = g.country_code
  AND p.energy_source = g.energy_source AND p.year = g.year - 1
"""

PEAK_GENERATION_MONTH_SQL = f"""
WITH m AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM ({_GM})
           WHERE date IS NOT NULL AND generation_twh IS NOT NULL),
a AS (SELECT country_name, year, energy_source, min(country_code) AS country_code, count(*) AS months
      FROM m GROUP BY country_name, year, energy_source),
b AS (SELECT country_name, year, energy_source, date AS peak_month, generation_twh AS peak_twh FROM (
        SELECT *, row_number() OVER (PARTITION BY country_name, year, energy_source
                                     ORDER BY generation_twh DESC, date ASC) AS rn FROM m) WHERE rn = 1)
SELECT a.country_name, a.year, a.energy_source, a.country_code, b.peak_month, b.peak_twh, a.months
FROM a JOIN b ON a.country_name = b.country_name AND a.year = b.year
  AND a.energy_source IS NOT DISTINCT FROM b.energy_source
"""

GLOBAL_GENERATION_ROLLUP_SQL = f"""
WITH g AS (SELECT * FROM ({_GY}) WHERE year IS NOT NULL AND country_code IS NOT NULL)
SELECT CASE grouping(year, energy_category, energy_source) WHEN 0 THEN 'source' WHEN 1 THEN 'category'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, energy_category, energy_source, coalesce(sum(generation_twh), 0) AS total_twh,
       count(DISTINCT country_code) AS countries
FROM g GROUP BY ROLLUP (year, energy_category, energy_source)
"""

NAME_JOIN_LOSSES_SQL = f"""
WITH i AS ({silver.SILVER_INDICATORS_SQL}), g AS ({_GY}), s AS ({panel_plan.COUNTRY_STANDARDIZE_SQL})
SELECT i.country_name AS indicator_name, count(*) AS indicator_rows, s.country_code, s.country_name, s.matched
FROM i LEFT JOIN s ON s.feed = 'indicator' AND s.raw_name = i.country_name
WHERE i.country_name IS NOT NULL
  AND i.country_name NOT IN (SELECT country_name FROM g WHERE country_name IS NOT NULL)
GROUP BY i.country_name, s.country_code, s.country_name, s.matched
"""

REVISION_HISTORY_SQL = """
WITH r AS (SELECT * FROM generation_monthly WHERE is_aggregate_entity = false AND is_aggregate_series = false),
k AS (
  SELECT entity, date, series, count(DISTINCT _ingested_at) AS loads, min(_ingested_at) AS first_loaded_at,
         max(_ingested_at) AS last_loaded_at,
         count(DISTINCT generation_twh) + max(CASE WHEN generation_twh IS NULL THEN 1 ELSE 0 END) >= 2 AS revised
  FROM r GROUP BY entity, date, series HAVING count(DISTINCT _ingested_at) >= 2)
SELECT k.entity, k.date, k.series, k.loads, k.first_loaded_at, k.last_loaded_at,
       (SELECT min(generation_twh) FROM r WHERE r.entity IS NOT DISTINCT FROM k.entity
          AND r.date IS NOT DISTINCT FROM k.date AND r.series IS NOT DISTINCT FROM k.series
          AND r._ingested_at = k.first_loaded_at) AS first_twh,
       (SELECT min(generation_twh) FROM r WHERE r.entity IS NOT DISTINCT FROM k.entity
          AND r.date IS NOT DISTINCT FROM k.date AND r.series IS NOT DISTINCT FROM k.series
          AND r._ingested_at = k.last_loaded_at) AS latest_twh,
       k.revised
FROM k
"""

INDICATOR_REVISIONS_SQL = """
WITH r AS (SELECT * FROM indicator_landing WHERE value IS NOT NULL),
k AS (SELECT country, year, indicator, count(DISTINCT ingested_at) AS runs, min(ingested_at) AS f,
             max(ingested_at) AS l
      FROM r GROUP BY country, year, indicator HAVING count(DISTINCT ingested_at) >= 2),
v AS (
  SELECT k.country, k.year, k.indicator, k.runs,
         (SELECT min(value) FROM r WHERE r.country IS NOT DISTINCT FROM k.country AND r.year = k.year
            AND r.indicator = k.indicator AND r.ingested_at = k.f) AS first_value,
         (SELECT min(value) FROM r WHERE r.country IS NOT DISTINCT FROM k.country AND r.year = k.year
            AND r.indicator = k.indicator AND r.ingested_at = k.l) AS latest_value
  FROM k)
SELECT *, (latest_value - first_value) / NULLIF(first_value, 0) * 100 AS revision_pct FROM v
"""

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {t})) AS distinct_keys"""
    for t, k in BUSINESS_KEYS.items()
)

_MONTH_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) "
    "WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(date || '-01' AS DATE) END"
)
_YEAR_SQL = "CASE WHEN regexp_full_match(date, '[0-9]+') THEN TRY_CAST(date AS INTEGER) END"


def _period_sql(name: str) -> str:
    if name in MONTHLY_FEEDS:
        return f"year({_MONTH_SQL}) * 12 + month({_MONTH_SQL}) - 1"
    return _YEAR_SQL


REPORTING_COVERAGE_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, entity_code AS country_code, {_period_sql(n)} AS period, "
    f"{'true' if n in MONTHLY_FEEDS else 'false'} AS monthly "
    f"FROM {n} WHERE is_aggregate_entity = false AND entity_code IS NOT NULL"
    for n in ENERGY_FEEDS
) + """)
SELECT dataset, country_code,
       CASE WHEN any_value(monthly) THEN printf('%04d-%02d', min(period) // 12, min(period) % 12 + 1)
            ELSE printf('%04d', min(period)) END AS first_period,
       CASE WHEN any_value(monthly) THEN printf('%04d-%02d', max(period) // 12, max(period) % 12 + 1)
            ELSE printf('%04d', max(period)) END AS last_period,
       count(DISTINCT period) AS periods_reported,
       max(period) - min(period) + 1 - count(DISTINCT period) AS periods_missing
FROM p WHERE period IS NOT NULL
GROUP BY dataset, country_code
"""
