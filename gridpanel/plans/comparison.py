"""Countries compared with each other: the world's carbon intensity, the best balanced ones, and similar paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.operators.conform import computed_once
from gridpanel.plans import analysis, silver
from gridpanel.plans import panel as panel_plan


def global_carbon_intensity(panel: DataFrame, mix: DataFrame) -> DataFrame:
    """Per year, the carbon intensity of the world's electricity and why it changed.

    Countries count with an intensity and a generation above 0. Over those
    that count in both years, the change is split into cleaner generation
    within countries and generation shifting between them; what is left
    comes from countries that count in one of the years only.
    """
    i, g = F.col("co2_intensity_gco2_per_kwh"), F.col("total_twh")
    counted = panel.select("country_code", "year", i).join(mix.select("country_code", "year", g), ["country_code", "year"])
    counted = counted.filter(i.isNotNull() & (g > 0))
    # Every row also stands for the year before in the next year's comparison.
    none = F.lit(None).cast("double")
    now = F.struct("year", g.alias("g"), i.alias("i"), none.alias("g0"), none.alias("i0"))
    later = F.struct((F.col("year") + 1).alias("year"), none.alias("g"), none.alias("i"), g.alias("g0"), i.alias("i0"))
    columns = ["g", "i", "g0", "i0"]
    rows = counted.select("country_code", F.inline(F.array(now, later))).groupBy("country_code", "year").agg(
        *[F.max(c).alias(c) for c in columns]
    )
    g, i, g0, i0 = map(F.col, columns)
    sums = {
        "generation_twh": g, "weighted": g * i, "generation_before": g0, "weighted_before": g0 * i0,
        "shared": F.when(g0.isNotNull(), g), "shared_before": F.when(g.isNotNull(), g0),
        "cleaner": g * (i - i0), "cleaner_before": g0 * (i - i0), "level": g * (i + i0), "level_before": g0 * (i + i0),
    }
    years = rows.groupBy("year").agg(F.count("g").alias("countries"), *[F.sum(c).alias(name) for name, c in sums.items()])
    years = years.filter(F.col("countries") > 0)

    def mean(name: str, suffix: str = "", of: str = "shared") -> F.Column:
        return F.col(name + suffix) / F.col(of + suffix)

    intensity = mean("weighted", of="generation_twh")
    change = intensity - F.col("weighted_before") / F.col("generation_before")
    cleaner = F.coalesce((mean("cleaner") + mean("cleaner", "_before")) / 2, F.lit(0.0))
    shift = F.coalesce((mean("level") - mean("level", "_before")) / 2, F.lit(0.0))
    parts = {"cleaner_effect": cleaner, "shift_effect": shift, "coverage_effect": change - cleaner - shift}
    return years.select(
        "year", "countries", "generation_twh", F.round(intensity, 6).alias("intensity"), F.round(change, 6).alias("change"),
        *[F.when(change.isNotNull(), F.round(part, 6)).alias(name) for name, part in parts.items()],
    )


# What makes a country better: more of the first two, less of the last.
GOALS = {"gdp_per_capita": 1, "renewable_share_pct": 1, "tonnes_per_person": -1}


def unbeaten(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of one year that no other is better than in one goal without being worse in another."""
    points = rows[list(GOALS)].to_numpy(float) * list(GOALS.values())
    best_first = np.lexsort(-points.T[::-1])
    front, size, kept = np.empty_like(points), 0, []
    # Whatever beats a row comes before it, and so does an unbeaten row that beats it too.
    for at in best_first:
        others = front[:size]
        if not ((others >= points[at]).all(axis=1) & (others > points[at]).any(axis=1)).any():
            front[size] = points[at]
            size += 1
            kept.append(at)
    return rows.iloc[kept]


def balance_frontier(panel: DataFrame, first_year: int = 2016, last_year: int = 2023) -> DataFrame:
    """Every country and year with the three goals, and whether no country of that year beats it.

    Each task first drops what its own rows beat, so only the candidates
    that are left of a year meet in one place. Countries equal in all
    goals don't beat each other.
    """
    tonnes = (F.col("total_emissions_mtco2") * 1e6 / F.col("population")).alias("tonnes_per_person")
    usable = panel.filter(F.col("year").between(first_year, last_year) & (F.col("population") > 0))
    rows = usable.select("country_code", "year", "gdp_per_capita", "renewable_share_pct", tonnes).dropna(subset=list(GOALS))
    rows = computed_once(rows)

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, year in batch.groupby("year"):
                yield unbeaten(year)

    candidates = rows.mapInPandas(of_batch, rows.schema)
    best = candidates.groupBy("year").applyInPandas(unbeaten, rows.schema)
    found = best.select("country_code", "year", F.lit(True).alias("found"))
    return rows.join(found, ["country_code", "year"], "left").select(
        *rows.columns, F.coalesce("found", F.lit(False)).alias("on_frontier")
    )


FEATURES = ["log_gdp", "renewable_share_pct", "renewable_share_change_pp", "coal_share_change_pp"]


def transition_groups(
    panel: DataFrame, first_year: int = 2016, last_year: int = 2023, groups: int = 4, starts: int = 10
) -> DataFrame:
    """Countries in groups of similar wealth and transition, numbered from the poorest group to the richest.

    Groups are the best of ``starts`` k-means runs over scaled features.
    With no more different countries than groups, each forms its own.
    """

    def at(year: int, column: str) -> F.Column:
        return F.max(F.when(F.col("year") == year, F.col(column)))

    shares = {"renewable": "renewable_share_pct", "coal": "coal_share_pct"}
    ends = panel.filter(F.col("year").isin(first_year, last_year)).groupBy("country_code").agg(
        at(last_year, "gdp_per_capita").alias("gdp_per_capita"),
        *[at(last_year, c).alias(c) for c in shares.values()],
        *[(at(last_year, c) - at(first_year, c)).alias(f"{name}_share_change_pp") for name, c in shares.items()],
    )
    kept = ["country_code", "gdp_per_capita", *FEATURES[1:]]
    rows = computed_once(
        ends.filter(F.col("gdp_per_capita") > 0).dropna(subset=kept[1:]).select(*kept, F.ln("gdp_per_capita").alias("log_gdp"))
    )
    different = rows.select(*FEATURES).distinct()
    if different.limit(groups + 1).count() <= groups:
        numbered = different.withColumn("group_id", F.row_number().over(Window.orderBy(*FEATURES)))
        return rows.join(numbered, FEATURES).select(*kept, "group_id")

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(rows)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    scaled = computed_once(scaled.select(*kept, "features"))
    models = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-9).fit(scaled) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    wealth = [center[0] for center in best.clusterCenters()]
    number = F.array(*[F.lit(1 + sum(other < w for other in wealth)) for w in wealth])
    return best.transform(scaled).select(*kept, F.get(number, F.col("prediction")).alias("group_id"))


def global_carbon_intensity_query(spark: SparkSession, base: str) -> DataFrame:
    return global_carbon_intensity(
        panel_plan.panel_from(spark, base), analysis.fuel_mix(silver.generation_yearly_from(spark, base))
    )


def balance_frontier_query(spark: SparkSession, base: str) -> DataFrame:
    return balance_frontier(panel_plan.panel_from(spark, base))


def transition_groups_query(spark: SparkSession, base: str) -> DataFrame:
    return transition_groups(panel_plan.panel_from(spark, base))


# Reference SQL (DuckDB dialect).

GLOBAL_CARBON_INTENSITY_SQL = f"""
WITH c AS (
  SELECT p.country_code, p.year, co2_intensity_gco2_per_kwh AS i, total_twh AS g
  FROM ({panel_plan.COUNTRY_YEAR_PANEL_SQL}) p JOIN ({analysis.FUEL_MIX_SQL}) m
    ON p.country_code = m.country_code AND p.year = m.year
  WHERE co2_intensity_gco2_per_kwh IS NOT NULL AND total_twh > 0),
t AS (SELECT year, count(*) AS countries, sum(g) AS generation_twh, sum(g * i) / sum(g) AS x FROM c GROUP BY year),
b AS (
  SELECT n.year, n.i, o.i AS i0, n.g / sum(n.g) OVER (PARTITION BY n.year) AS w, o.g / sum(o.g) OVER (PARTITION BY n.year) AS w0
  FROM c n JOIN c o ON n.country_code = o.country_code AND n.year = o.year + 1),
e AS (SELECT year, sum((w + w0) / 2 * (i - i0)) AS cleaner, sum((w - w0) * (i + i0) / 2) AS shift FROM b GROUP BY year)
SELECT t.year, t.countries, t.generation_twh, round(t.x, 6) AS intensity, round(t.x - o.x, 6) AS change,
  CASE WHEN o.x IS NOT NULL THEN round(coalesce(cleaner, 0), 6) END AS cleaner_effect,
  CASE WHEN o.x IS NOT NULL THEN round(coalesce(shift, 0), 6) END AS shift_effect,
  round(t.x - o.x - coalesce(cleaner, 0) - coalesce(shift, 0), 6) AS coverage_effect
FROM t LEFT JOIN t o ON t.year = o.year + 1 LEFT JOIN e ON e.year = t.year
"""

BALANCE_FRONTIER_SQL = f"""
WITH r AS (
  SELECT country_code, year, gdp_per_capita, renewable_share_pct, total_emissions_mtco2 * 1e6 / population AS tonnes_per_person
  FROM ({panel_plan.COUNTRY_YEAR_PANEL_SQL})
  WHERE year BETWEEN 2016 AND 2023 AND population > 0 AND gdp_per_capita IS NOT NULL AND renewable_share_pct IS NOT NULL
    AND total_emissions_mtco2 IS NOT NULL)
SELECT *, NOT EXISTS (
  SELECT 1 FROM r o WHERE o.year = r.year AND o.gdp_per_capita >= r.gdp_per_capita
    AND o.renewable_share_pct >= r.renewable_share_pct AND o.tonnes_per_person <= r.tonnes_per_person
    AND (o.gdp_per_capita > r.gdp_per_capita OR o.renewable_share_pct > r.renewable_share_pct
      OR o.tonnes_per_person < r.tonnes_per_person)) AS on_frontier
FROM r
"""
