"""Past states of the figures: every version of each energy figure, and what changed in the panel.

A figure's versions come from one pass over the loads in order. For the
country-year panel, two states are computed, one of them from the rows
loaded before a given time, and compared cell by cell.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.plans import panel, silver
from gridpanel.session import work_dir
from gridpanel.sinks import write_snapshot
from gridpanel.sources.tables import read_table

CUT_OFF = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)

# The measure of each energy feed whose versions are kept.
FIGURES = {
    "generation_monthly": "generation_twh",
    "generation_yearly": "generation_twh",
    "capacity_monthly": "capacity_gw",
    "emissions_yearly": "emissions_mtco2",
    "intensity_yearly": "emissions_intensity_gco2_per_kwh",
    "demand_yearly": "demand_twh",
}
FIGURE_KEY = ["dataset", "entity", "date", "series"]


def loaded_before(spark: SparkSession, base: str, table: str, moment: dt.datetime | None) -> DataFrame:
    """Rows of a raw table loaded before ``moment``, or all of them. Landing times are texts in UTC."""
    rows = read_table(spark, base, table)
    if moment is None:
        return rows
    if table == "indicator_landing":
        return rows.filter(F.col("ingested_at") < moment.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%S"))
    return rows.filter(F.col("_ingested_at") < F.timestamp_seconds(F.lit(int(moment.timestamp()))))


def panel_as_of(spark: SparkSession, base: str, moment: dt.datetime | None = None) -> DataFrame:
    """The country-year panel as it was known at ``moment``."""
    feeds = ("intensity_yearly", "demand_yearly", "emissions_yearly")
    return panel.country_year_panel(
        silver.country_yearly(*(loaded_before(spark, base, t, moment) for t in feeds)),
        panel.category_shares(silver.generation_yearly(loaded_before(spark, base, "generation_yearly", moment))),
        silver.indicators(loaded_before(spark, base, "indicator_landing", moment)),
        read_table(spark, base, "country_aliases"),
    )


def changed_cells(old: DataFrame, new: DataFrame, metrics: list[str]) -> DataFrame:
    """``country_code, year, metric, change, old_value, new_value`` of every cell that differs.

    A cell is added, removed, or revised by more than one part in a billion.
    """
    before = old.select("country_code", "year", F.struct(*metrics).alias("o"))
    after = new.select("country_code", "year", F.struct(*metrics).alias("n"))
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col("o")[m].alias("old_value"), F.col("n")[m].alias("new_value")) for m in metrics]
    )
    rows = before.join(after, ["country_code", "year"], "full").select("country_code", "year", F.inline(cells))
    was, now = F.col("old_value"), F.col("new_value")
    change = (
        F.when(was.isNull() & now.isNotNull(), "added")
        .when(was.isNotNull() & now.isNull(), "removed")
        .when(F.abs(now - was) > 1e-9 * F.greatest(F.abs(now), F.abs(was)), "revised")
    )
    changed = rows.withColumn("change", change).filter(F.col("change").isNotNull())
    return changed.select("country_code", "year", "metric", "change", "old_value", "new_value")


def panel_vintage_changes(spark: SparkSession, base: str) -> DataFrame:
    """Figures of the panel that changed since the publication of 2025."""
    return changed_cells(panel_as_of(spark, base, CUT_OFF), panel_as_of(spark, base), panel.PANEL_METRICS)


def sent_figures(feeds: dict[str, DataFrame]) -> DataFrame:
    """All rows of the energy feeds as ``dataset, entity, date, series, value, _ingested_at``."""

    def narrow(name: str, rows: DataFrame) -> DataFrame:
        series = F.col("series") if "series" in rows.columns else F.lit(None).cast("string")
        value = F.col(FIGURES[name]).alias("value")
        return rows.select(F.lit(name).alias("dataset"), "entity", "date", series.alias("series"), value, "_ingested_at")

    return reduce(DataFrame.unionByName, (narrow(name, rows) for name, rows in feeds.items()))


def figure_versions(sent: DataFrame) -> DataFrame:
    """One row per figure and version: its value and the load times it was current from and to.

    A load that sends a figure several times counts with the largest value.
    Loads that repeat the value before them start no version. The current
    version has no end.
    """
    loads = sent.groupBy(*FIGURE_KEY, "_ingested_at").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy(*FIGURE_KEY).orderBy("_ingested_at")
    before = F.lag(F.struct("value")).over(in_order)
    starts = loads.withColumn("before", before).filter(
        F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))
    )
    valid_to = F.lead("_ingested_at").over(in_order)
    return starts.select(*FIGURE_KEY, "value", F.col("_ingested_at").alias("valid_from"), valid_to.alias("valid_to"))


def figure_versions_from(spark: SparkSession, base: str) -> DataFrame:
    """The version table of all six energy feeds, written to the work folder."""
    versions = figure_versions(sent_figures({name: read_table(spark, base, name) for name in FIGURES}))
    path = work_dir(spark, "figure_versions")
    write_snapshot(versions, path)
    return spark.read.schema(versions.schema).parquet(path)


# Reference SQL (DuckDB dialect).

_SENT_FIGURES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, entity, date, {'NULL' if name in ('intensity_yearly', 'demand_yearly') else 'series'} "
    f"AS series, {value} AS value, _ingested_at AS t FROM {name}"
    for name, value in FIGURES.items()
)

FIGURE_VERSIONS_SQL = f"""
WITH loads AS (
  SELECT dataset, entity, date, series, t, max(value) AS value FROM ({_SENT_FIGURES_SQL}) GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before FROM loads
  WINDOW w AS (PARTITION BY dataset, entity, date, series ORDER BY t))
SELECT dataset, entity, date, series, value, t AS valid_from,
       lead(t) OVER (PARTITION BY dataset, entity, date, series ORDER BY t) AS valid_to
FROM numbered WHERE n = 1 OR value IS DISTINCT FROM before
"""

_OLD_FEEDS_SQL = ", ".join(
    [
        f"{t} AS (SELECT * FROM main.{t} WHERE _ingested_at < '2025-01-01 00:00:00')"
        for t in ("intensity_yearly", "demand_yearly", "emissions_yearly", "generation_yearly")
    ]
    + ["indicator_landing AS (SELECT * FROM main.indicator_landing WHERE ingested_at < '2025-01-01T00:00:00')"]
)

PANEL_VINTAGE_CHANGES_SQL = f"""
WITH o AS (WITH {_OLD_FEEDS_SQL} SELECT * FROM ({panel.COUNTRY_YEAR_PANEL_SQL})),
n AS ({panel.COUNTRY_YEAR_PANEL_SQL}),
cells AS ({" UNION ALL ".join(
    f"SELECT coalesce(o.country_code, n.country_code) AS country_code, coalesce(o.year, n.year) AS year, "
    f"'{m}' AS metric, o.{m} AS old_value, n.{m} AS new_value "
    f"FROM o FULL JOIN n ON o.country_code = n.country_code AND o.year = n.year" for m in panel.PANEL_METRICS)})
SELECT country_code, year, metric,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old_value, new_value
FROM cells
WHERE (old_value IS NULL) <> (new_value IS NULL)
   OR abs(new_value - old_value) > 1e-9 * greatest(abs(new_value), abs(old_value))
"""
