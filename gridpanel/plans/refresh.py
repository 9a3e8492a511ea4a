"""The whole refresh in dependency order: land, conform with quality counts, derive marts.

1. Land: decode stored energy responses into the nine bronze tables; copy
   the indicator landing table, append the decoded indicator records, and
   stamp the indicator bronze copy with the load time.
2. Conform: build the five silver tables from the energy feed tables and
   the indicator bronze copy, counting rule failures while each is written
   (``observe``), so checking costs no extra pass; yearly tables are
   partitioned by year so readers filtering years prune whole folders;
   write the quality report and the quarantine side table.
3. Derive: read the written silver tables once and write the six gold
   marts from them, so no mart recomputes silver.

Every layer goes to its own folder under ``out_dir``, replacing earlier
content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.conform import stamp
from gridpanel.operators.quality import DATASET_RULES, observe_rules
from gridpanel.plans import gold, ingest, panel, quality, silver
from gridpanel.session import work_dir
from gridpanel.sinks import append_rows, write_snapshot
from gridpanel.sources import payloads
from gridpanel.sources.tables import read_table


# Energy feeds that arrive as tables, and the bronze table that collects each with the decoded responses.
FEED_TABLES = {
    "generation_monthly": "bronze_electricity_generation_monthly",
    "generation_yearly": "bronze_electricity_generation_yearly",
    "capacity_monthly": "bronze_installed_capacity_monthly",
    "emissions_yearly": "bronze_power_sector_emissions_yearly",
    "intensity_yearly": "bronze_carbon_intensity_yearly",
    "demand_yearly": "bronze_electricity_demand_yearly",
}


def _count(spark: SparkSession, layer: str, table: str, path: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table"), "rows"
    )


def refresh(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Run the three layers; return ``layer, table, rows`` for every table written."""
    out = out_dir.rstrip("/")
    written: list[tuple[str, str, str]] = []

    # Land.
    energy = ingest.land_energy_bronze(
        payloads.decode_energy(read_table(spark, base, "energy_responses")), f"{out}/bronze"
    )
    for feed, table in FEED_TABLES.items():
        rows = read_table(spark, base, feed)
        append_rows(rows.select(*spark.read.parquet(energy[table]).columns), energy[table])
    feeds = {feed: spark.read.parquet(energy[table]) for feed, table in FEED_TABLES.items()}
    written += [("bronze", t, p) for t, p in energy.items()]
    landing_path = f"{out}/bronze/indicator_landing"
    write_snapshot(read_table(spark, base, "indicator_landing"), landing_path)
    ingest.land_indicator_records(
        payloads.decode_indicators(read_table(spark, base, "indicator_responses")), landing_path
    )
    raw_path = f"{out}/bronze/bronze_indicator_raw"
    landing = spark.read.schema(read_table(spark, base, "indicator_landing").schema).parquet(landing_path)
    write_snapshot(stamp(landing, "dlt_ingested_at"), raw_path)
    written += [("bronze", "indicator_landing", landing_path), ("bronze", "bronze_indicator_raw", raw_path)]

    # Conform.
    bronze_raw = spark.read.parquet(raw_path).drop("dlt_ingested_at")
    conformed = {
        "silver_country_yearly": silver.country_yearly(
            feeds["intensity_yearly"], feeds["demand_yearly"], feeds["emissions_yearly"]
        ),
        "silver_generation_yearly": silver.generation_yearly(feeds["generation_yearly"]),
        "silver_generation_monthly": silver.generation_monthly(feeds["generation_monthly"]),
        "silver_capacity_monthly": silver.capacity_monthly(feeds["capacity_monthly"]),
        "silver_indicators": silver.indicators(bronze_raw),
    }
    counts = []
    silver_paths = {}
    for name, df in conformed.items():
        obs = Observation(name)
        silver_paths[name] = f"{out}/silver/{name}"
        by_year = ["year"] if "year" in df.columns else None
        write_snapshot(observe_rules(df, obs, DATASET_RULES[name]), silver_paths[name], partition_by=by_year)
        metrics = obs.get
        for rule in DATASET_RULES[name]:
            counts.append((name, rule, metrics["rows"] - metrics[rule], metrics[rule]))
        written.append(("silver", name, silver_paths[name]))
    report_path = f"{out}/silver/silver_quality_report"
    write_snapshot(
        spark.createDataFrame(counts, "dataset string, rule string, passed bigint, failed bigint"), report_path
    )
    stored = {
        name: spark.read.parquet(path).select(*conformed[name].columns) for name, path in silver_paths.items()
    }
    quarantine_path = f"{out}/silver/quarantine_invalid_rows"
    write_snapshot(quality.quarantine(stored), quarantine_path)
    written += [("silver", "silver_quality_report", report_path), ("silver", "quarantine_invalid_rows",
                                                                    quarantine_path)]

    # Derive.
    gen = stored["silver_generation_yearly"]
    ind = stored["silver_indicators"]
    marts = {
        "gold_energy_profile": gold.energy_profile(gen, ind, stored["silver_country_yearly"]),
        "gold_access_gap": gold.access_gap(gen, ind),
        "gold_generation_share": gold.generation_share(stored["silver_generation_monthly"]),
        "gold_capacity_per_capita": gold.capacity_per_capita(stored["silver_capacity_monthly"], ind),
        "gold_coal_decline_rate": gold.coal_decline_rate(gen),
        "gold_growth_transition": gold.growth_transition(ind, gen),
        "country_year_panel": panel.country_year_panel(
            stored["silver_country_yearly"], panel.category_shares(gen), ind, read_table(spark, base, "country_aliases")
        ),
    }
    for name, df in marts.items():
        path = f"{out}/gold/{name}"
        write_snapshot(df, path)
        written.append(("gold", name, path))

    summary = None
    for layer, table, path in written:
        part = _count(spark, layer, table, path)
        summary = part if summary is None else summary.unionByName(part)
    return summary


def refresh_all_layers(spark: SparkSession, base: str) -> DataFrame:
    """Run the refresh into a fresh folder under the session's checkpoint root."""
    return refresh(spark, base, work_dir(spark, "refresh"))
