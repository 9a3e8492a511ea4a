"""Stream sources, a run-to-completion helper and idempotent per-batch sinks.

Every streaming job here keeps its progress in a checkpoint on shared
storage and writes each micro-batch to a folder named by its batch id,
replacing that folder if the batch is replayed. A restart after a stop or
a lost executor therefore resumes from the last committed offsets and
never duplicates or loses rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_files(
    spark: SparkSession,
    schema: T.StructType,
    directory: str,
    glob: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``directory`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(directory)


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType, **kw) -> DataFrame:
    """Stream table ``name`` stored under ``base`` either as a folder or as one ``<name>.parquet`` file.

    The path is a pattern that only this name matches, so Spark's own file
    system resolves it to a folder or a file, wherever ``base`` lies.
    """
    return stream_files(spark, schema, f"{base.rstrip('/')}/{name}[.]parquet", **kw)


@dataclass(frozen=True)
class Receipt:
    """What one run of a stream wrote: rows over all its batches and the final source offsets."""

    rows: int
    batches: int
    end_offsets: list


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> int:
    """Write one micro-batch to ``<table>/batch_id=<id>``, replacing it if replayed; return its rows.

    The rows are counted while they are written.
    """
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table.rstrip('/')}/batch_id={batch_id}")
    return written.get["rows"]


def batch_writer(table: str) -> Callable[[DataFrame, int], int]:
    def write(df: DataFrame, batch_id: int) -> int:
        return write_batch(df, table, batch_id)

    return write


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], int],
    output_mode: str = "append",
    step_by_step: bool = False,
) -> Receipt:
    """Run ``stream`` into ``sink`` until everything available is processed.

    ``step_by_step`` is for sources that learn only from one batch whether
    there is another, such as a paged API.

    ``sink`` gets every micro-batch and returns the rows it wrote. They are
    counted per batch here, since a query's progress reports only reach back
    a limited number of batches.
    """
    written: dict[int, int] = {}

    def counted(df: DataFrame, batch_id: int) -> None:
        written[batch_id] = sink(df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(counted)
    query = writer.start() if step_by_step else writer.trigger(availableNow=True).start()
    try:
        if step_by_step:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    last = query.lastProgress
    ends = [s.get("endOffset") for s in last["sources"]] if last else []
    return Receipt(rows=sum(written.values()), batches=sum(1 for n in written.values() if n), end_offsets=ends)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` to ``table``, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(table)


def latest_batch_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the greatest batch id (the newest running value)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return updates.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn", "batch_id")
