"""Structured Streaming jobs: landing appends, bronze decoding, silver upserts, running counts.

Each job is a function of a streaming DataFrame plus a target table and a
checkpoint folder; it runs until everything available is processed
(``availableNow``) and can be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpanel.operators.conform import latest_per_key
from gridpanel.operators.quality import passes
from gridpanel.plans import silver
from gridpanel.sources import payloads
from gridpanel.sources.tables import INDICATOR_LANDING
from gridpanel.streaming.runner import (
    Receipt,
    batch_writer,
    latest_batch_rows,
    read_batches,
    run_available_now,
    write_batch,
)

# Landing ---------------------------------------------------------------


def append_landing(records: DataFrame, table: str, checkpoint: str) -> Receipt:
    """Append streamed landing records to ``table`` exactly once; report rows and final offsets."""
    return run_available_now(records, checkpoint, batch_writer(table))


def read_landing(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, table, schema).drop("batch_id")


def land_json_lines(lines: DataFrame, table: str, aside: str, checkpoint: str) -> Receipt:
    """Append streamed lines of JSON (column ``value``) to the landing table ``table``, malformed ones to ``aside``.

    A line is good if it is one complete object whose year is a whole number
    and whose value is a number. Others keep their whole text for repair.
    Both tables get a batch under its id, replaced on replay, so a restart
    neither loses nor repeats a line.
    """
    record = payloads.whole_body(F.col("value"), INDICATOR_LANDING, "{}")
    parsed = lines.select("value", record.alias("record"))

    def sink(df: DataFrame, batch_id: int) -> int:
        good = F.coalesce(F.col("record.year").isNotNull() & F.col("record.value").isNotNull(), F.lit(False))
        df.persist()
        try:
            return write_batch(df.filter(good).select("record.*"), table, batch_id) + write_batch(
                df.filter(~good).select(F.col("value").alias("bad_line")), aside, batch_id
            )
        finally:
            df.unpersist()

    return run_available_now(parsed, checkpoint, sink)


def read_json_lines(spark: SparkSession, table: str, aside: str) -> DataFrame:
    """One row per line that ``land_json_lines`` has read: ``landed``, the record's columns, and ``bad_line``."""
    good = read_landing(spark, table, INDICATOR_LANDING)
    bad = read_landing(spark, aside, T.StructType([T.StructField("bad_line", T.StringType())]))
    both = good.withColumn("landed", F.lit(True)).unionByName(bad.withColumn("landed", F.lit(False)), allowMissingColumns=True)
    return both.select("landed", *INDICATOR_LANDING.fieldNames(), "bad_line")


# Energy responses to bronze -------------------------------------------------


def decode_to_bronze(responses: DataFrame, bronze: str, checkpoint: str) -> Receipt:
    """Decode streamed energy responses and append their records to ``bronze``, one folder per dataset.

    Each batch is decoded and written in one pass and replaced on replay, so restarts add nothing.
    """

    def sink(df: DataFrame, batch_id: int) -> int:
        return write_batch(df, bronze, batch_id, ["dataset"])

    return run_available_now(payloads.decode_energy(responses), checkpoint, sink)


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Every decoded record appended by ``decode_to_bronze``; a filter on ``dataset`` reads that dataset's folders only."""
    texts = T.StructType([T.StructField(c, T.StringType()) for c in ("dataset", "_source")])
    schema = T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("record_index", T.IntegerType()), texts["dataset"]]
        + payloads.ENERGY_RECORD.fields
        + [T.StructField("_ingested_at", T.TimestampType()), texts["_source"]]
    )
    return read_batches(spark, bronze, schema).select(*schema.fieldNames())


# Indicator pages from the live API -------------------------------------------


def land_indicator_pages(pages: DataFrame, raw: str, table: str, checkpoint: str) -> Receipt:
    """Store streamed indicator responses in ``raw``, then append their records to the landing table ``table``.

    A stopped run goes on with the next page. The receipt counts landed records.
    """

    def sink(df: DataFrame, batch_id: int) -> int:
        write_batch(df, raw, batch_id)
        stored = df.sparkSession.read.schema(df.schema).parquet(f"{raw.rstrip('/')}/batch_id={batch_id}")
        return write_batch(payloads.decode_indicators(stored).select(*INDICATOR_LANDING.fieldNames()), table, batch_id)

    return run_available_now(pages, checkpoint, sink, step_by_step=True)


# Upserts into silver ---------------------------------------------------------


def upsert_latest(rows: DataFrame, keys: list[str], order: str, table: str, checkpoint: str) -> Receipt:
    """Merge streamed rows into ``table`` by key, the greatest ``order`` winning.

    Each batch is first reduced to one row per key, then recorded under its
    batch id. Because "greatest load wins" is associative and commutative,
    the merged table (``read_upserted``) is the same whatever the arrival
    order, and a late older load never replaces a newer one.
    """

    def sink(df: DataFrame, batch_id: int) -> int:
        return write_batch(latest_per_key(df, keys, [order]), table, batch_id)

    return run_available_now(rows, checkpoint, sink)


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}/_snapshots"


def _latest_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot of ``table`` and the last batch id it covers (-1 if none)."""
    full = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType())])
    try:
        snaps = spark.read.schema(full).parquet(_snapshots(table))
        upto = snaps.agg(F.max("upto")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, -1
    if upto is None:
        return None, -1
    return snaps.filter(F.col("upto") == upto).drop("upto"), int(upto)


def read_upserted(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], order: str) -> DataFrame:
    """The merged silver table: the winning row per key over the newest snapshot and later batches.

    Batches already folded into a snapshot are skipped by partition pruning
    on ``batch_id``, so reading costs the snapshot plus recent batches, not
    the whole history.
    """
    snapshot, upto = _latest_snapshot(spark, table, schema)
    rows = read_batches(spark, table, schema).filter(F.col("batch_id") > upto).drop("batch_id")
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    return latest_per_key(rows, keys, [order])


def compact_upserted(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], order: str) -> int:
    """Write the merged table as a snapshot covering every batch so far; return that batch id.

    Run it between stream runs. Nothing is deleted: older batches stay as
    the log, and readers simply start from the newest snapshot.
    """
    upto = read_batches(spark, table, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    merged = read_upserted(spark, table, schema, keys, order)
    merged.write.mode("overwrite").parquet(f"{_snapshots(table)}/upto={int(upto)}")
    return int(upto)


def upsert_generation_monthly(raw: DataFrame, table: str, checkpoint: str) -> Receipt:
    return upsert_latest(
        silver.generation_monthly_rows(raw), silver.MONTHLY_GENERATION_KEY, "_ingested_at", table, checkpoint
    )


def upsert_indicators(landing: DataFrame, table: str, checkpoint: str) -> Receipt:
    return upsert_latest(silver.indicator_rows(landing), silver.INDICATOR_KEY, "ingested_at", table, checkpoint)


# Running counts ----------------------------------------------------------------

LANDING_RULES = {
    "valid_year": "year IS NOT NULL AND year >= 2015",
    "valid_country": "country IS NOT NULL",
    "valid_value": "value IS NOT NULL",
}


def running_quality_counts(landing: DataFrame, table: str, checkpoint: str) -> Receipt:
    """Keep per-indicator pass and fail counts of the landing rules as a stateful aggregation."""
    checks = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), passes(r, LANDING_RULES).alias("ok")) for r in LANDING_RULES])
    ).alias("c")
    counted = (
        landing.filter(F.col("indicator").isNotNull())
        .select("indicator", checks)
        .groupBy("indicator", F.col("c.rule").alias("rule"))
        .agg(
            F.count_if(F.col("c.ok")).alias("passed"),
            F.count_if(~F.col("c.ok")).alias("failed"),
        )
    )
    return run_available_now(counted, checkpoint, batch_writer(table), "update")


QUALITY_COUNTS = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def read_quality_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_batch_rows(read_batches(spark, table, QUALITY_COUNTS), ["indicator", "rule"])


def hourly_volume(feeds: dict[str, DataFrame], table: str, checkpoint: str) -> Receipt:
    """Store every batch's row counts per dataset, load hour and entity.

    No state is kept between batches: late or out-of-order rows add to their
    own hour when ``read_hourly_volume`` sums the batches.
    """
    seconds = F.unix_seconds("_ingested_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))  # UTC hours, whatever the session's zone
    rows = None
    for name, df in feeds.items():
        part = df.select(F.lit(name).alias("dataset"), hour.alias("window_start"), "entity")
        rows = part if rows is None else rows.unionByName(part)

    def sink(df: DataFrame, batch_id: int) -> int:
        return write_batch(df.groupBy("dataset", "window_start", "entity").agg(F.count(F.lit(1)).alias("rows")), table, batch_id)

    return run_available_now(rows, checkpoint, sink)


HOURLY_COUNTS = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("entity", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def read_hourly_volume(spark: SparkSession, table: str) -> DataFrame:
    per_entity = (
        read_batches(spark, table, HOURLY_COUNTS).groupBy("dataset", "window_start", "entity").agg(F.sum("rows").alias("rows"))
    )
    return per_entity.groupBy("dataset", "window_start").agg(
        F.sum("rows").alias("rows"), F.count("entity").alias("distinct_entities")
    )
