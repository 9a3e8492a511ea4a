"""Sinks: overwrite snapshots and per-caller extracts.

Each layer is written to its own location (Spark refuses to overwrite a
path it is reading), and a snapshot replaces the previous content of its
target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridpanel.session import setting

OPEN_FILES = 100  # callers that a task writes at once; it sorts the rows of any further ones


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with the current result of ``df``.

    Rows of a partitioned table are brought together by partition first, so
    each task writes few folders; adaptive execution splits large partitions
    over as many tasks as their measured size needs.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, name: str, comment: str | None = None,
                partition_by: list[str] | None = None) -> None:
    """Replace catalog table ``name`` with the current result of ``df`` and set its comment."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if comment is not None:
        escaped = comment.replace("\\", "\\\\").replace("'", "\\'")
        df.sparkSession.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")


def append_rows(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def publish_per_caller(secured: DataFrame, path: str) -> None:
    """Write a governed result as one folder per caller (``principal=<name>``).

    Each caller's folder is a separate extract; storage permissions on those
    folders, granted by the platform, make each one readable only by its
    caller.

    The copies are many times larger than their table, so they are neither
    shuffled nor sorted by caller: a task keeps a file open for each caller.
    Small row groups bound what the open files hold in memory.
    """
    with setting(secured.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        secured.write.mode("overwrite").option("parquet.block.size", 16 * 1024**2).partitionBy("principal").parquet(path)
