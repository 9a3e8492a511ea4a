"""Streaming queries over a base folder: run the stream to completion, return what it wrote.

Targets and checkpoints live in a fresh folder under the session's
checkpoint root, so every run starts clean and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.plans import silver
from gridpanel.session import work_dir
from gridpanel.sources.tables import ENERGY_FEEDS, SCHEMAS
from gridpanel.streaming import jobs
from gridpanel.streaming.runner import stream_table


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = work_dir(spark, purpose)
    return f"{root}/table", f"{root}/_checkpoint"


def stream_indicator_landing(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _paths(spark, "indicator_landing")
    schema = SCHEMAS["indicator_landing"]
    jobs.append_landing(stream_table(spark, base, "indicator_landing", schema), table, checkpoint)
    return jobs.read_landing(spark, table, schema)


def stream_energy_responses(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _paths(spark, "energy_bronze_stream")
    jobs.decode_to_bronze(stream_table(spark, base, "energy_responses", SCHEMAS["energy_responses"]), table, checkpoint)
    return jobs.read_bronze(spark, table)


def stream_upsert_generation_monthly(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _paths(spark, "silver_generation_monthly")
    raw = stream_table(spark, base, "generation_monthly", SCHEMAS["generation_monthly"])
    jobs.upsert_generation_monthly(raw, table, checkpoint)
    schema = silver.generation_monthly_rows(spark.createDataFrame([], SCHEMAS["generation_monthly"])).schema
    return jobs.read_upserted(spark, table, schema, silver.MONTHLY_GENERATION_KEY, "_ingested_at")


def stream_upsert_indicators(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _paths(spark, "silver_indicators")
    landing = stream_table(spark, base, "indicator_landing", SCHEMAS["indicator_landing"])
    jobs.upsert_indicators(landing, table, checkpoint)
    schema = silver.indicator_rows(spark.createDataFrame([], SCHEMAS["indicator_landing"])).schema
    return jobs.read_upserted(spark, table, schema, silver.INDICATOR_KEY, "ingested_at")


def stream_quality_counts(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _paths(spark, "landing_quality")
    landing = stream_table(spark, base, "indicator_landing", SCHEMAS["indicator_landing"])
    jobs.running_quality_counts(landing, table, checkpoint)
    return jobs.read_quality_counts(spark, table)


def ingest_volume_by_hour(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _paths(spark, "ingest_volume")
    feeds = {name: stream_table(spark, base, name, schema) for name, schema in ENERGY_FEEDS.items()}
    jobs.hourly_volume(feeds, table, checkpoint)
    return jobs.read_hourly_volume(spark, table)


# Reference SQL (DuckDB dialect) for the final state of each stream.

STREAM_INDICATOR_LANDING_SQL = "SELECT * FROM indicator_landing"

STREAM_UPSERT_GENERATION_MONTHLY_SQL = silver.SILVER_GENERATION_MONTHLY_SQL

STREAM_UPSERT_INDICATORS_SQL = silver.SILVER_INDICATORS_SQL

STREAM_QUALITY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT indicator, '{rule}' AS rule, count(*) FILTER (WHERE coalesce({pred}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS failed "
    f"FROM indicator_landing WHERE indicator IS NOT NULL GROUP BY indicator"
    for rule, pred in jobs.LANDING_RULES.items()
)

INGEST_VOLUME_BY_HOUR_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, date_trunc('hour', _ingested_at) AS window_start, count(*) AS rows, "
    f"count(DISTINCT entity) AS distinct_entities FROM {name} GROUP BY 2"
    for name in ENERGY_FEEDS
)
