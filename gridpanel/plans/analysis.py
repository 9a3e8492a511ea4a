"""Analyses over the canonical country-year panel and the silver tables.

The panel has one row per country code and year, so windows partitioned
by country hold one country's years, and per-year statistics are
``groupBy(year)`` aggregations with partial aggregation whose results (one
row per year) are joined back. Global top-N lists use ``orderBy().limit``,
which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions import FOSSIL_FUELS, LEAF_FUELS, month_index, parse_year, pct_change, safe_div
from gridpanel.operators import ranking
from gridpanel.operators.conform import computed_once, countries_only, latest_per_key, leaf_series
from gridpanel.operators.stats import ols_slope, pearson, r_squared
from gridpanel.operators.timeseries import value_at_offset
from gridpanel.plans import panel as panel_plan
from gridpanel.plans import silver
from gridpanel.sources.tables import read_table

_CODE = ["country_code"]


def _prev_year(col: str) -> F.Column:
    return value_at_offset(_CODE, "year", col, 1)


def _long(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` to ``metric, value`` rows, dropping null values."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    ).alias("cell")
    return df.select(*keys, cells).select(*keys, "cell.metric", "cell.value").filter(F.col("value").isNotNull())


def analysis_window(p: DataFrame, first: int = 2016, last: int = 2023) -> DataFrame:
    """Panel rows of ``first``..``last`` with their previous-year baselines.

    Baselines are taken before the year filter, so the first analysed year
    keeps the year before it.
    """
    metrics = ["gdp_per_capita", "renewable_share_pct", "coal_share_pct"]
    with_prev = p.select(
        "country_code", "year", *metrics, *[_prev_year(m).alias(f"prev_{m}") for m in metrics]
    )
    return with_prev.filter(F.col("year").between(first, last))


def missing_values_fill(p: DataFrame) -> DataFrame:
    """Each metric's yearly series completed by carrying the last known value forward.

    Each known value is expanded over the years up to the next known value
    (or the country's last panel year), so no grid join is needed.
    """
    last_year = F.max("year").over(Window.partitionBy("country_code"))
    known = _long(p.withColumn("__last", last_year), ["country_code", "year", "__last"], panel_plan.PANEL_METRICS)
    w = Window.partitionBy("country_code", "metric").orderBy("year")
    until = F.coalesce(F.lead("year").over(w) - 1, F.col("__last"))
    spans = known.withColumn("__until", until)
    return spans.select(
        "country_code",
        "metric",
        F.explode(F.sequence(F.col("year"), F.col("__until"))).alias("__y"),
        F.col("year").alias("__known"),
        "value",
    ).select(
        "country_code",
        "metric",
        F.col("__y").alias("year"),
        "value",
        (F.col("__y") != F.col("__known")).alias("filled"),
    )


def wealth_quadrants(p: DataFrame) -> DataFrame:
    """High or low income by high or low renewable share against each year's medians."""
    rows = computed_once(
        p.filter(F.col("gdp_per_capita").isNotNull() & F.col("renewable_share_pct").isNotNull())
        .select("country_code", "year", "gdp_per_capita", "renewable_share_pct")
    )
    med = ranking.median(rows, ["year"], "gdp_per_capita", "__mg").join(
        ranking.median(rows, ["year"], "renewable_share_pct", "__mr"), "year"
    )
    income = F.when(F.col("gdp_per_capita") >= F.col("__mg"), "high").otherwise("low")
    renew = F.when(F.col("renewable_share_pct") >= F.col("__mr"), "high").otherwise("low")
    return rows.join(med, "year").select(
        "country_code",
        "year",
        "gdp_per_capita",
        "renewable_share_pct",
        F.concat(income, F.lit("_income_"), renew, F.lit("_renewables")).alias("quadrant"),
    )


def wealth_vs_renewables(p: DataFrame) -> DataFrame:
    """Per year: count, correlation and slope of renewable share on GDP per capita."""
    rows = p.filter(F.col("gdp_per_capita").isNotNull() & F.col("renewable_share_pct").isNotNull())
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("gdp_per_capita", "renewable_share_pct").alias("correlation"),
        ols_slope("renewable_share_pct", "gdp_per_capita").alias("slope"),
    )


def access_gap_ranking(p: DataFrame) -> DataFrame:
    """Countries ranked each year by the share of people without electricity."""
    p = computed_once(p.select("country_code", "year", "electricity_access", "renewable_share_pct"))
    med = ranking.median(p, ["year"], "renewable_share_pct", "__med")
    rows = p.filter(F.col("electricity_access").isNotNull()).withColumn(
        "access_gap", F.lit(100.0) - F.col("electricity_access")
    )
    ranked = ranking.rank(rows, ["year"], [("access_gap", False)], "gap_rank")
    flag = F.coalesce(
        (F.col("access_gap") > 0) & (F.col("renewable_share_pct") > F.col("__med")), F.lit(False)
    )
    return ranked.join(med, "year", "left").select(
        "country_code",
        "year",
        "electricity_access",
        "access_gap",
        "gap_rank",
        "renewable_share_pct",
        flag.alias("gap_with_high_renewables"),
    )


def coal_top_bottom(p: DataFrame, n: int = 10, first: int = 2016, last: int = 2023) -> DataFrame:
    """The ``n`` fastest coal-share decliners and the ``n`` slowest or growing, with GDP per capita."""
    rows = p.filter(F.col("year").between(first, last) & F.col("coal_share_pct").isNotNull())
    per = (
        rows.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("coal_share_pct", "year").alias("first_share"),
            F.max_by("coal_share_pct", "year").alias("last_share"),
            F.max_by("gdp_per_capita", "year").alias("gdp_per_capita"),
        )
        .filter(F.col("__n") >= 2)
        .withColumn("change", F.col("last_share") - F.col("first_share"))
    )
    cols = ["country_code", "first_year", "last_year", "first_share", "last_share", "change", "gdp_per_capita"]

    def pick(group: str, order: list) -> DataFrame:
        top = per.orderBy(*order).limit(n)
        pos = F.row_number().over(Window.orderBy(*order))
        return top.select(F.lit(group).alias("group"), pos.alias("position"), *cols)

    code = F.col("country_code").asc()
    return pick("fastest_decline", [F.col("change").asc(), code]).unionByName(
        pick("slowest_or_growing", [F.col("change").desc(), code])
    )


def growth_vs_transition(p: DataFrame) -> DataFrame:
    """GDP-per-capita growth beside the change in renewable, fossil and coal shares."""
    return p.select(
        "country_code",
        "year",
        "gdp_per_capita",
        pct_change(F.col("gdp_per_capita"), _prev_year("gdp_per_capita")).alias("gdp_growth_pct"),
        "renewable_share_pct",
        (F.col("renewable_share_pct") - _prev_year("renewable_share_pct")).alias("renewable_share_delta"),
        (F.col("fossil_share_pct") - _prev_year("fossil_share_pct")).alias("fossil_share_delta"),
        (F.col("coal_share_pct") - _prev_year("coal_share_pct")).alias("coal_share_delta"),
    )


def demand_vs_emissions(p: DataFrame) -> DataFrame:
    """Demand, power-sector CO2 and CO2 per person, with each year's demand-emissions correlation."""
    rows = p.filter(F.col("demand_twh").isNotNull() & F.col("total_emissions_mtco2").isNotNull())
    per_year = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("year_n"),
        pearson("demand_twh", "total_emissions_mtco2").alias("year_correlation"),
    )
    # One row per calendar year, so the broadcast stays small.
    return rows.join(F.broadcast(per_year), "year").select(
        "country_code",
        "year",
        "demand_twh",
        "total_emissions_mtco2",
        "population",
        safe_div(F.col("total_emissions_mtco2") * F.lit(1e6), F.col("population")).alias("co2_tonnes_per_person"),
        "year_n",
        "year_correlation",
    )


def carbon_efficiency(p: DataFrame) -> DataFrame:
    """GDP per tonne of power-sector CO2 and per unit of energy used, ranked per year."""
    rows = p.filter(F.col("gdp").isNotNull() & (F.col("total_emissions_mtco2") > 0))
    per_tonne = F.col("gdp") / (F.col("total_emissions_mtco2") * F.lit(1e6))
    rows = rows.select(
        "country_code",
        "year",
        per_tonne.alias("gdp_per_tonne_co2"),
        safe_div(F.col("gdp_per_capita"), F.col("energy_use_per_capita")).alias("gdp_per_kgoe"),
        "co2_intensity_gco2_per_kwh",
    )
    ranked = ranking.dense_rank(computed_once(rows), ["year"], [("gdp_per_tonne_co2", False)], "efficiency_rank")
    return ranked.select(
        "country_code", "year", "gdp_per_tonne_co2", "gdp_per_kgoe", "efficiency_rank", "co2_intensity_gco2_per_kwh"
    )


def population_vs_demand(p: DataFrame) -> DataFrame:
    """Per year: log-log slope of demand on population and its coefficient of determination."""
    rows = p.filter((F.col("population") > 0) & (F.col("demand_twh") > 0)).select(
        "year", F.ln("population").alias("x"), F.ln("demand_twh").alias("y")
    )
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        ols_slope("y", "x").alias("slope"),
        r_squared("y", "x").alias("r2"),
    )


def growth_decoupling(p: DataFrame) -> DataFrame:
    """Growth years labelled absolute, relative or coupled by power-sector emissions growth."""
    rows = p.select(
        "country_code",
        "year",
        pct_change(F.col("gdp"), _prev_year("gdp")).alias("gdp_growth_pct"),
        pct_change(F.col("total_emissions_mtco2"), _prev_year("total_emissions_mtco2")).alias(
            "emissions_growth_pct"
        ),
    ).filter(
        F.col("gdp_growth_pct").isNotNull()
        & F.col("emissions_growth_pct").isNotNull()
        & (F.col("gdp_growth_pct") > 0)
    )
    label = (
        F.when(F.col("emissions_growth_pct") < 0, "absolute")
        .when(F.col("emissions_growth_pct") < F.col("gdp_growth_pct"), "relative")
        .otherwise("coupled")
    )
    return rows.withColumn("decoupling", label)


def income_transition_profile(growth: DataFrame, tiers: int = 4) -> DataFrame:
    """Per year and GDP-per-capita tier: count, GDP range, mean renewable share and mean change."""
    rows = growth.filter(F.col("gdp_per_capita").isNotNull() & F.col("renewable_share_pct").isNotNull())
    order = [("gdp_per_capita", True), ("country_code", True)]
    return (
        ranking.ntile(rows, ["year"], order, tiers, "tier")
        .groupBy("year", "tier")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("gdp_per_capita").alias("min_gdp_per_capita"),
            F.max("gdp_per_capita").alias("max_gdp_per_capita"),
            F.avg("renewable_share_pct").alias("mean_renewable_share_pct"),
            F.avg("renewable_share_delta").alias("mean_renewable_share_delta"),
        )
    )


TREND_METRICS = ["renewable_share_pct", "coal_share_pct", "co2_intensity_gco2_per_kwh", "gdp_per_capita"]


def country_trends(p: DataFrame) -> DataFrame:
    """Each country's least-squares yearly trend of four metrics, ranked within each metric."""
    long = _long(p, ["country_code", "year"], TREND_METRICS)
    per = (
        long.groupBy("metric", "country_code")
        .agg(F.count(F.lit(1)).alias("n"), ols_slope("value", F.col("year").cast("double")).alias("slope"))
        .filter(F.col("n") >= 2)
    )
    ranked = ranking.rank(per, ["metric"], [("slope", False)], "slope_rank")
    return ranked.select("metric", "country_code", "n", "slope", "slope_rank")


def derived_indicators(p: DataFrame) -> DataFrame:
    """GDP growth and power-sector CO2 (total, per person) in the long indicator layout."""
    total = F.col("total_emissions_mtco2") * F.lit(1e6)
    wide = p.select(
        "country_code",
        "year",
        pct_change(F.col("gdp"), _prev_year("gdp")).alias("gdp_growth"),
        total.alias("power_co2_total"),
        safe_div(total, F.col("population")).alias("power_co2_per_capita"),
    )
    return _long(wide, ["country_code", "year"], ["gdp_growth", "power_co2_total", "power_co2_per_capita"]).select(
        "country_code", "year", F.col("metric").alias("indicator"), "value"
    )


def latest_country_snapshot(p: DataFrame) -> DataFrame:
    """Per country and metric: the latest year with a value, that value and the years reported."""
    long = _long(p, ["country_code", "year"], panel_plan.PANEL_METRICS)
    return long.groupBy("country_code", "metric").agg(
        F.max("year").alias("latest_year"),
        F.max_by("value", "year").alias("value"),
        F.count(F.lit(1)).alias("years_reported"),
    )


def renewable_share_leaders(p: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest renewable share of generation in each year."""
    w = Window.partitionBy("year").orderBy(F.col("renewable_share_pct").desc(), F.col("country_code").asc())
    return (
        p.filter(F.col("renewable_share_pct").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select(
            "year",
            "position",
            "country_code",
            "country_name",
            "renewable_share_pct",
            "gdp_per_capita",
            "co2_intensity_gco2_per_kwh",
        )
    )


# Fuel groups of the fuel mix, in output order.
FUEL_MIX = [
    ("coal_pct", ("Coal",)),
    ("gas_pct", ("Gas",)),
    ("hydro_pct", ("Hydro",)),
    ("solar_pct", ("Solar",)),
    ("wind_pct", ("Wind",)),
    ("nuclear_pct", ("Nuclear",)),
    ("other_renewables_pct", ("Other renewables", "Bioenergy")),
    ("other_fossil_pct", ("Other fossil",)),
]


def fuel_mix(gen: DataFrame) -> DataFrame:
    """Percent of each country's yearly generation from each fuel group."""
    rows = gen.filter(
        F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col("energy_source").isin(*LEAF_FUELS)
    )
    sums = [
        F.coalesce(F.sum(F.when(F.col("energy_source").isin(*fuels), F.col("generation_twh"))), F.lit(0.0)).alias(
            name
        )
        for name, fuels in FUEL_MIX
    ]
    agg = rows.groupBy("country_code", "year").agg(F.sum("generation_twh").alias("total_twh"), *sums)
    return agg.select(
        "country_code",
        "year",
        "total_twh",
        *[safe_div(F.lit(100.0) * F.col(name), F.col("total_twh")).alias(name) for name, _ in FUEL_MIX],
    )


def capacity_year_end(cap: DataFrame, p: DataFrame) -> DataFrame:
    """Each fuel's capacity at its last reported month of the year, in watts per person, plus a total.

    ``p`` needs ``country_code, year, population``: the panel, or just its
    population cells.
    """
    rows = cap.filter(
        F.col("country_code").isNotNull() & F.col("date").isNotNull() & F.col("capacity_gw").isNotNull()
    )
    last = F.max(F.struct(F.col("date"), (-F.col("capacity_gw")).alias("neg"))).alias("__last")
    per_fuel = rows.groupBy("country_code", F.year("date").alias("year"), "energy_source").agg(last).select(
        "country_code",
        "year",
        "energy_source",
        F.col("__last.date").alias("last_month"),
        (-F.col("__last.neg")).alias("capacity_gw"),
    )
    totals = per_fuel.groupBy("country_code", "year").agg(F.sum("capacity_gw").alias("capacity_gw")).select(
        "country_code", "year", F.lit("All").alias("energy_source"), F.lit(None).cast("date").alias("last_month"),
        "capacity_gw",
    )
    pop = p.select("country_code", "year", "population")
    return per_fuel.unionByName(totals).join(pop, ["country_code", "year"], "left").select(
        "country_code",
        "year",
        "energy_source",
        "last_month",
        "capacity_gw",
        "population",
        safe_div(F.col("capacity_gw") * F.lit(1e9), F.col("population")).alias("watts_per_person"),
    )


def coal_monthly_change(gen_monthly: DataFrame, p: DataFrame) -> DataFrame:
    """Monthly coal generation and share with changes from the same day one and twelve months before.

    ``p`` needs ``country_code, year, gdp_per_capita``: the panel, or just its
    GDP-per-capita cells.
    """
    keys = ["country_name", "country_code"]
    rows = gen_monthly.filter(
        (F.col("energy_source") == F.lit("Coal")) & F.col("country_code").isNotNull() & F.col("date").isNotNull()
    ).select(*keys, "date", F.col("generation_twh").alias("coal_twh"),
             F.col("share_of_generation_pct").alias("coal_share_pct"), (month_index("date") * 31 + F.day("date")).alias("__day"))
    out = rows.select(
        *keys,
        "date",
        "coal_twh",
        "coal_share_pct",
        (F.col("coal_twh") - value_at_offset(keys, "__day", "coal_twh", 31)).alias("mom_delta_twh"),
        (F.col("coal_share_pct") - value_at_offset(keys, "__day", "coal_share_pct", 31)).alias("mom_delta_pct"),
        (F.col("coal_twh") - value_at_offset(keys, "__day", "coal_twh", 12 * 31)).alias("yoy_delta_twh"),
        (F.col("coal_share_pct") - value_at_offset(keys, "__day", "coal_share_pct", 12 * 31)).alias("yoy_delta_pct"),
        F.year("date").alias("year"),
    )
    gdp = p.select("country_code", "year", "gdp_per_capita")
    return out.join(gdp, ["country_code", "year"], "left").select(
        "country_name", "country_code", "date", "coal_twh", "coal_share_pct", "mom_delta_twh", "mom_delta_pct",
        "yoy_delta_twh", "yoy_delta_pct", "gdp_per_capita",
    )


def approx_share_quantiles(shares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of coal and renewable shares per year."""
    long = _long(shares, ["year"], ["coal_share_pct", "renewable_share_pct"])
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return long.groupBy("year", "metric").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "year", "metric", "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p90"),
    )


def emissions_fuel_split(raw_emissions: DataFrame) -> DataFrame:
    """Each country-year's power-sector emissions per fossil fuel and its share of the fossil total.

    Fuel rows are conformed like silver (country rows, leaf series, latest
    load per name, year and fuel), then a window over the country-year,
    which holds at most three fuels, gives the total.
    """
    rows = leaf_series(countries_only(raw_emissions)).filter(F.col("series").isin(*FOSSIL_FUELS)).select(
        F.col("entity").alias("country_name"),
        F.col("entity_code").alias("country_code"),
        parse_year("date").alias("year"),
        F.col("series").alias("energy_source"),
        "emissions_mtco2",
        "_ingested_at",
    ).filter(F.col("year").isNotNull())
    latest = latest_per_key(rows, ["country_name", "year", "energy_source"], ["_ingested_at"])
    total = F.sum("emissions_mtco2").over(Window.partitionBy("country_name", "year"))
    return latest.select(
        "country_name", "country_code", "year", "energy_source", "emissions_mtco2",
        total.alias("fossil_total_mtco2"),
    ).withColumn("share_pct", safe_div(F.lit(100.0) * F.col("emissions_mtco2"), F.col("fossil_total_mtco2")))


def capacity_additions(year_end: DataFrame) -> DataFrame:
    """Net capacity added per country, fuel and year: year-end capacity minus the previous year-end."""
    prev = value_at_offset(["country_code", "energy_source"], "year", "capacity_gw", 1)
    return year_end.select(
        "country_code", "year", "energy_source", "capacity_gw", prev.alias("prev_capacity_gw")
    ).withColumn("added_gw", F.col("capacity_gw") - F.col("prev_capacity_gw"))


def indicator_coverage(p: DataFrame) -> DataFrame:
    """Per indicator and year: panel countries with a value, panel countries, and the percentage covered."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(m).alias("indicator"), F.col(m).alias("value")) for m in panel_plan.INDICATOR_METRICS])
    ).alias("c")
    return (
        p.select("year", cells)
        .groupBy(F.col("c.indicator").alias("indicator"), "year")
        .agg(F.count("c.value").alias("countries"), F.count(F.lit(1)).alias("panel_countries"))
        .withColumn("coverage_pct", F.lit(100.0) * F.col("countries") / F.col("panel_countries"))
    )


# Query entry points over a base folder of raw tables.


def _panel(spark: SparkSession, base: str) -> DataFrame:
    return panel_plan.panel_from(spark, base)


def analysis_window_query(spark: SparkSession, base: str) -> DataFrame:
    return analysis_window(_panel(spark, base))


def missing_values_fill_query(spark: SparkSession, base: str) -> DataFrame:
    return missing_values_fill(_panel(spark, base))


def wealth_quadrants_query(spark: SparkSession, base: str) -> DataFrame:
    return wealth_quadrants(_panel(spark, base))


def wealth_vs_renewables_query(spark: SparkSession, base: str) -> DataFrame:
    return wealth_vs_renewables(_panel(spark, base))


def access_gap_ranking_query(spark: SparkSession, base: str) -> DataFrame:
    return access_gap_ranking(_panel(spark, base))


def coal_top_bottom_query(spark: SparkSession, base: str) -> DataFrame:
    return coal_top_bottom(_panel(spark, base))


def growth_vs_transition_query(spark: SparkSession, base: str) -> DataFrame:
    return growth_vs_transition(_panel(spark, base))


def demand_vs_emissions_query(spark: SparkSession, base: str) -> DataFrame:
    return demand_vs_emissions(_panel(spark, base))


def carbon_efficiency_query(spark: SparkSession, base: str) -> DataFrame:
    return carbon_efficiency(_panel(spark, base))


def population_vs_demand_query(spark: SparkSession, base: str) -> DataFrame:
    return population_vs_demand(_panel(spark, base))


def growth_decoupling_query(spark: SparkSession, base: str) -> DataFrame:
    return growth_decoupling(_panel(spark, base))


def income_transition_profile_query(spark: SparkSession, base: str) -> DataFrame:
    return income_transition_profile(growth_vs_transition(_panel(spark, base)))


def country_trends_query(spark: SparkSession, base: str) -> DataFrame:
    return country_trends(_panel(spark, base))


def derived_indicators_query(spark: SparkSession, base: str) -> DataFrame:
    return derived_indicators(_panel(spark, base))


def latest_country_snapshot_query(spark: SparkSession, base: str) -> DataFrame:
    return latest_country_snapshot(_panel(spark, base))


def renewable_share_leaders_query(spark: SparkSession, base: str) -> DataFrame:
    return renewable_share_leaders(_panel(spark, base))


def fuel_mix_query(spark: SparkSession, base: str) -> DataFrame:
    return fuel_mix(silver.generation_yearly_from(spark, base))


def capacity_year_end_query(spark: SparkSession, base: str) -> DataFrame:
    population = panel_plan.indicator_cells_from(spark, base, ["population"])
    return capacity_year_end(silver.capacity_monthly_from(spark, base), population)


def coal_monthly_change_query(spark: SparkSession, base: str) -> DataFrame:
    gdp = panel_plan.indicator_cells_from(spark, base, ["gdp_per_capita"])
    return coal_monthly_change(silver.generation_monthly_from(spark, base), gdp)


def approx_share_quantiles_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_share_quantiles(panel_plan.renewable_share(spark, base))


def emissions_fuel_split_query(spark: SparkSession, base: str) -> DataFrame:
    return emissions_fuel_split(read_table(spark, base, "emissions_yearly"))


def capacity_additions_query(spark: SparkSession, base: str) -> DataFrame:
    return capacity_additions(capacity_year_end_query(spark, base))


def indicator_coverage_query(spark: SparkSession, base: str) -> DataFrame:
    return indicator_coverage(_panel(spark, base))


# Reference SQL (DuckDB dialect), each over the panel's own reference SQL.

_P = f"p AS ({panel_plan.COUNTRY_YEAR_PANEL_SQL})"


def _prev_sql(c: str) -> str:
    return f"(SELECT q.{c} FROM p q WHERE q.country_code = p.country_code AND q.year = p.year - 1)"


ANALYSIS_WINDOW_SQL = f"""
WITH {_P}
SELECT country_code, year, gdp_per_capita, renewable_share_pct, coal_share_pct,
       {_prev_sql("gdp_per_capita")} AS prev_gdp_per_capita,
       {_prev_sql("renewable_share_pct")} AS prev_renewable_share_pct,
       {_prev_sql("coal_share_pct")} AS prev_coal_share_pct
FROM p WHERE year BETWEEN 2016 AND 2023
"""

_UNPIVOT_PANEL = " UNION ALL ".join(
    f"SELECT country_code, year, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM p WHERE {m} IS NOT NULL"
    for m in panel_plan.PANEL_METRICS
)

MISSING_VALUES_FILL_SQL = f"""
WITH {_P},
known AS ({_UNPIVOT_PANEL}),
last AS (SELECT country_code, max(year) AS last_year FROM p GROUP BY country_code),
firsts AS (SELECT country_code, metric, min(year) AS first_year FROM known GROUP BY country_code, metric),
grid AS (
  SELECT f.country_code, f.metric, CAST(g.y AS INTEGER) AS year
  FROM firsts f JOIN last l ON l.country_code = f.country_code,
       generate_series(f.first_year, l.last_year) AS g(y))
SELECT g.country_code, g.metric, g.year,
       (SELECT k.value FROM known k WHERE k.country_code = g.country_code AND k.metric = g.metric
          AND k.year <= g.year ORDER BY k.year DESC LIMIT 1) AS value,
       NOT EXISTS (SELECT 1 FROM known k WHERE k.country_code = g.country_code AND k.metric = g.metric
          AND k.year = g.year) AS filled
FROM grid g
"""

WEALTH_QUADRANTS_SQL = f"""
WITH {_P},
r AS (SELECT * FROM p WHERE gdp_per_capita IS NOT NULL AND renewable_share_pct IS NOT NULL),
m AS (SELECT year, median(gdp_per_capita) AS mg, median(renewable_share_pct) AS mr FROM r GROUP BY year)
SELECT r.country_code, r.year, r.gdp_per_capita, r.renewable_share_pct,
       CASE WHEN r.gdp_per_capita >= m.mg THEN 'high' ELSE 'low' END || '_income_' ||
       CASE WHEN r.renewable_share_pct >= m.mr THEN 'high' ELSE 'low' END || '_renewables' AS quadrant
FROM r JOIN m USING (year)
"""

WEALTH_VS_RENEWABLES_SQL = f"""
WITH {_P}
SELECT year, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(gdp_per_capita) > 0 AND stddev_samp(renewable_share_pct) > 0
            THEN corr(gdp_per_capita, renewable_share_pct) END AS correlation,
       CASE WHEN var_pop(gdp_per_capita) > 0 THEN regr_slope(renewable_share_pct, gdp_per_capita) END AS slope
FROM p WHERE gdp_per_capita IS NOT NULL AND renewable_share_pct IS NOT NULL
GROUP BY year
"""

ACCESS_GAP_RANKING_SQL = f"""
WITH {_P},
m AS (SELECT year, median(renewable_share_pct) AS med FROM p WHERE renewable_share_pct IS NOT NULL GROUP BY year)
SELECT p.country_code, p.year, p.electricity_access, 100 - p.electricity_access AS access_gap,
       CAST(rank() OVER (PARTITION BY p.year ORDER BY 100 - p.electricity_access DESC) AS INTEGER) AS gap_rank,
       p.renewable_share_pct,
       coalesce(100 - p.electricity_access > 0 AND p.renewable_share_pct > m.med, false) AS gap_with_high_renewables
FROM p LEFT JOIN m USING (year)
WHERE p.electricity_access IS NOT NULL
"""

COAL_TOP_BOTTOM_SQL = f"""
WITH {_P},
r AS (SELECT * FROM p WHERE year BETWEEN 2016 AND 2023 AND coal_share_pct IS NOT NULL),
per AS (
  SELECT country_code, min(year) AS first_year, max(year) AS last_year,
         arg_min(coal_share_pct, year) AS first_share, arg_max(coal_share_pct, year) AS last_share,
         arg_max(gdp_per_capita, year) AS gdp_per_capita
  FROM r GROUP BY country_code HAVING count(*) >= 2),
c AS (SELECT *, last_share - first_share AS change FROM per)
SELECT * FROM (
  SELECT 'fastest_decline' AS "group",
         CAST(row_number() OVER (ORDER BY change ASC, country_code ASC) AS INTEGER) AS position,
         country_code, first_year, last_year, first_share, last_share, change, gdp_per_capita FROM c)
WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'slowest_or_growing' AS "group",
         CAST(row_number() OVER (ORDER BY change DESC, country_code ASC) AS INTEGER) AS position, country_code, first_year, last_year, first_share, last_share, change, gdp_per_capita FROM c)
WHERE position <= 10
"""

GROWTH_VS_TRANSITION_SQL = f"""
WITH {_P}
SELECT country_code, year, gdp_per_capita,
       (gdp_per_capita - {_prev_sql("gdp_per_capita")}) / NULLIF({_prev_sql("gdp_per_capita")}, 0) * 100
         AS gdp_growth_pct,
       renewable_share_pct,
       renewable_share_pct - {_prev_sql("renewable_share_pct")} AS renewable_share_delta,
       fossil_share_pct - {_prev_sql("fossil_share_pct")} AS fossil_share_delta,
       coal_share_pct - {_prev_sql("coal_share_pct")} AS coal_share_delta
FROM p
"""

DEMAND_VS_EMISSIONS_SQL = f"""
WITH {_P},
r AS (SELECT * FROM p WHERE demand_twh IS NOT NULL AND total_emissions_mtco2 IS NOT NULL),
y AS (
  SELECT year, count(*) AS year_n,
         CASE WHEN count(*) >= 2 AND stddev_samp(demand_twh) > 0 AND stddev_samp(total_emissions_mtco2) > 0
              THEN corr(demand_twh, total_emissions_mtco2) END AS year_correlation
  FROM r GROUP BY year)
SELECT r.country_code, r.year, r.demand_twh, r.total_emissions_mtco2, r.population,
       r.total_emissions_mtco2 * 1e6 / NULLIF(r.population, 0) AS co2_tonnes_per_person,
       y.year_n, y.year_correlation
FROM r JOIN y USING (year)
"""

CARBON_EFFICIENCY_SQL = f"""
WITH {_P},
r AS (SELECT *, gdp / (total_emissions_mtco2 * 1e6) AS gdp_per_tonne_co2
      FROM p WHERE gdp IS NOT NULL AND total_emissions_mtco2 > 0)
SELECT country_code, year, gdp_per_tonne_co2,
       gdp_per_capita / NULLIF(energy_use_per_capita, 0) AS gdp_per_kgoe,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY gdp_per_tonne_co2 DESC) AS INTEGER) AS efficiency_rank,
       co2_intensity_gco2_per_kwh
FROM r
"""

POPULATION_VS_DEMAND_SQL = f"""
WITH {_P},
r AS (SELECT year, ln(population) AS x, ln(demand_twh) AS y FROM p WHERE population > 0 AND demand_twh > 0)
SELECT year, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM r GROUP BY year
"""

GROWTH_DECOUPLING_SQL = f"""
WITH {_P},
g AS (
  SELECT country_code, year,
         (gdp - {_prev_sql("gdp")}) / NULLIF({_prev_sql("gdp")}, 0) * 100 AS gdp_growth_pct,
         (total_emissions_mtco2 - {_prev_sql("total_emissions_mtco2")})
           / NULLIF({_prev_sql("total_emissions_mtco2")}, 0) * 100 AS emissions_growth_pct
  FROM p)
SELECT country_code, year, gdp_growth_pct, emissions_growth_pct,
       CASE WHEN emissions_growth_pct < 0 THEN 'absolute'
            WHEN emissions_growth_pct < gdp_growth_pct THEN 'relative' ELSE 'coupled' END AS decoupling
FROM g
WHERE gdp_growth_pct IS NOT NULL AND emissions_growth_pct IS NOT NULL AND gdp_growth_pct > 0
"""

INCOME_TRANSITION_PROFILE_SQL = f"""
WITH g AS ({GROWTH_VS_TRANSITION_SQL}),
t AS (
  SELECT *, ntile(4) OVER (PARTITION BY year ORDER BY gdp_per_capita ASC, country_code ASC) AS tier
  FROM g WHERE gdp_per_capita IS NOT NULL AND renewable_share_pct IS NOT NULL)
SELECT year, CAST(tier AS INTEGER) AS tier, count(*) AS n, min(gdp_per_capita) AS min_gdp_per_capita,
       max(gdp_per_capita) AS max_gdp_per_capita, avg(renewable_share_pct) AS mean_renewable_share_pct,
       avg(renewable_share_delta) AS mean_renewable_share_delta
FROM t GROUP BY year, tier
"""

_UNPIVOT_TRENDS = " UNION ALL ".join(
    f"SELECT country_code, year, '{m}' AS metric, {m} AS value FROM p WHERE {m} IS NOT NULL"
    for m in TREND_METRICS
)

COUNTRY_TRENDS_SQL = f"""
WITH {_P},
l AS ({_UNPIVOT_TRENDS}),
s AS (SELECT metric, country_code, count(*) AS n, regr_slope(value, year) AS slope
      FROM l GROUP BY metric, country_code HAVING count(*) >= 2)
SELECT metric, country_code, n, slope,
       CAST(rank() OVER (PARTITION BY metric ORDER BY slope DESC) AS INTEGER) AS slope_rank
FROM s
"""

DERIVED_INDICATORS_SQL = f"""
WITH {_P},
w AS (
  SELECT country_code, year,
         (gdp - {_prev_sql("gdp")}) / NULLIF({_prev_sql("gdp")}, 0) * 100 AS gdp_growth,
         total_emissions_mtco2 * 1e6 AS power_co2_total,
         total_emissions_mtco2 * 1e6 / NULLIF(population, 0) AS power_co2_per_capita
  FROM p)
SELECT country_code, year, 'gdp_growth' AS indicator, gdp_growth AS value FROM w WHERE gdp_growth IS NOT NULL
UNION ALL SELECT country_code, year, 'power_co2_total', power_co2_total FROM w WHERE power_co2_total IS NOT NULL
UNION ALL SELECT country_code, year, 'power_co2_per_capita', power_co2_per_capita FROM w
  WHERE power_co2_per_capita IS NOT NULL
"""

LATEST_COUNTRY_SNAPSHOT_SQL = f"""
WITH {_P},
l AS ({_UNPIVOT_PANEL})
SELECT country_code, metric, max(year) AS latest_year, arg_max(value, year) AS value, count(*) AS years_reported
FROM l GROUP BY country_code, metric
"""

RENEWABLE_SHARE_LEADERS_SQL = f"""
WITH {_P}
SELECT year, position, country_code, country_name, renewable_share_pct, gdp_per_capita, co2_intensity_gco2_per_kwh
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY renewable_share_pct DESC, country_code ASC)
                 AS INTEGER) AS position
  FROM p WHERE renewable_share_pct IS NOT NULL)
WHERE position <= 10
"""


def _fuel_sum_sql(fuels: tuple[str, ...]) -> str:
    names = ", ".join(f"'{f}'" for f in fuels)
    return f"coalesce(sum(CASE WHEN energy_source IN ({names}) THEN generation_twh END), 0)"


FUEL_MIX_SQL = f"""
WITH g AS ({silver.SILVER_GENERATION_YEARLY_SQL}),
a AS (
  SELECT country_code, year, sum(generation_twh) AS total_twh,
         {", ".join(f"{_fuel_sum_sql(fuels)} AS {name}" for name, fuels in FUEL_MIX)}
  FROM g
  WHERE country_code IS NOT NULL AND year IS NOT NULL
    AND energy_source IN ({", ".join(f"'{f}'" for f in LEAF_FUELS)})
  GROUP BY country_code, year)
SELECT country_code, year, total_twh,
       {", ".join(f"100 * {name} / NULLIF(total_twh, 0) AS {name}" for name, _ in FUEL_MIX)}
FROM a
"""

CAPACITY_YEAR_END_SQL = f"""
WITH {_P},
k AS (SELECT * FROM ({silver.SILVER_CAPACITY_MONTHLY_SQL})
      WHERE country_code IS NOT NULL AND date IS NOT NULL AND capacity_gw IS NOT NULL),
f AS (
  SELECT country_code, year, energy_source, last_month, capacity_gw FROM (
    SELECT country_code, CAST(year(date) AS INTEGER) AS year, energy_source, date AS last_month, capacity_gw,
           row_number() OVER (PARTITION BY country_code, year(date), energy_source
                              ORDER BY date DESC, capacity_gw ASC) AS rn
    FROM k) WHERE rn = 1),
a AS (
  SELECT * FROM f
  UNION ALL
  SELECT country_code, year, 'All', CAST(NULL AS DATE), sum(capacity_gw) FROM f GROUP BY country_code, year)
SELECT a.country_code, a.year, a.energy_source, a.last_month, a.capacity_gw, p.population,
       a.capacity_gw * 1e9 / NULLIF(p.population, 0) AS watts_per_person
FROM a LEFT JOIN p ON p.country_code = a.country_code AND p.year = a.year
"""

COAL_MONTHLY_CHANGE_SQL = f"""
WITH {_P},
m AS (SELECT * FROM ({silver.SILVER_GENERATION_MONTHLY_SQL})
      WHERE energy_source = 'Coal' AND country_code IS NOT NULL AND date IS NOT NULL)
SELECT m.country_name, m.country_code, m.date, m.generation_twh AS coal_twh,
       m.share_of_generation_pct AS coal_share_pct,
       m.generation_twh - m1.generation_twh AS mom_delta_twh,
       m.share_of_generation_pct - m1.share_of_generation_pct AS mom_delta_pct,
       m.generation_twh - m12.generation_twh AS yoy_delta_twh,
       m.share_of_generation_pct - m12.share_of_generation_pct AS yoy_delta_pct,
       p.gdp_per_capita
FROM m
LEFT JOIN m m1 ON m1.country_name = m.country_name AND m1.country_code = m.country_code
  AND m1.date = CAST(m.date - INTERVAL 1 MONTH AS DATE)
LEFT JOIN m m12 ON m12.country_name = m.country_name AND m12.country_code = m.country_code
  AND m12.date = CAST(m.date - INTERVAL 12 MONTH AS DATE)
LEFT JOIN p ON p.country_code = m.country_code AND p.year = year(m.date)
"""

EMISSIONS_FUEL_SPLIT_SQL = """
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name, year, energy_source
                                 ORDER BY _ingested_at DESC, country_code DESC NULLS LAST,
                                          emissions_mtco2 DESC NULLS LAST) AS rn
    FROM (SELECT entity AS country_name, entity_code AS country_code,
                 CASE WHEN regexp_full_match(date, '[0-9]+') THEN TRY_CAST(date AS INTEGER) END AS year,
                 series AS energy_source, emissions_mtco2, _ingested_at
          FROM emissions_yearly
          WHERE is_aggregate_entity = false AND is_aggregate_series = false
            AND series IN ('Coal', 'Gas', 'Other fossil'))
    WHERE year IS NOT NULL) WHERE rn = 1)
SELECT country_name, country_code, year, energy_source, emissions_mtco2,
       sum(emissions_mtco2) OVER (PARTITION BY country_name, year) AS fossil_total_mtco2,
       100 * emissions_mtco2 / NULLIF(sum(emissions_mtco2) OVER (PARTITION BY country_name, year), 0) AS share_pct
FROM r
"""

CAPACITY_ADDITIONS_SQL = f"""
WITH e AS ({CAPACITY_YEAR_END_SQL})
SELECT e.country_code, e.year, e.energy_source, e.capacity_gw, p.capacity_gw AS prev_capacity_gw,
       e.capacity_gw - p.capacity_gw AS added_gw
FROM e LEFT JOIN e p ON p.country_code = e.country_code AND p.energy_source IS NOT DISTINCT FROM e.energy_source
  AND p.year = e.year - 1
"""

INDICATOR_COVERAGE_SQL = f"""
WITH {_P}
""" + " UNION ALL ".join(
    f"SELECT '{m}' AS indicator, year, count({m}) AS countries, count(*) AS panel_countries, "
    f"100.0 * count({m}) / count(*) AS coverage_pct FROM p GROUP BY year"
    for m in panel_plan.INDICATOR_METRICS
)
