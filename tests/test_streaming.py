"""Streaming jobs: final state equals the batch definition, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import tempfile

import pytest
from conftest import duck
from helpers import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridpanel.plans import streams
from gridpanel.sources.tables import SCHEMAS, read_table
from gridpanel.streaming import jobs
from gridpanel.streaming.runner import stream_files


def _split_into_files(spark, base, name, parts):
    """Write table ``name`` as ``parts`` files, newest loads first (late data arrives last)."""
    src = tempfile.mkdtemp(prefix="gridpanel-stream-src-")
    df = read_table(spark, base, name)
    order = "ingested_at" if name == "indicator_landing" else "_ingested_at"
    ranked = df.withColumn("__b", F.ntile(parts).over(Window.orderBy(F.col(order).desc())))
    folders = []
    for b in range(1, parts + 1):
        path = f"{src}/part{b}"
        ranked.filter(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(path)
        folders.append(path)
    return src, folders


def test_restarts_add_nothing_and_lose_nothing(spark, odd):
    import glob
    import shutil

    src, folders = _split_into_files(spark, odd, "indicator_landing", 3)
    inbox = tempfile.mkdtemp(prefix="gridpanel-stream-inbox-")
    work = tempfile.mkdtemp(prefix="gridpanel-stream-work-")
    table, ck = f"{work}/table", f"{work}/ck"
    schema = SCHEMAS["indicator_landing"]
    silver_table, silver_ck = f"{work}/silver", f"{work}/silver_ck"
    for i, folder in enumerate(folders):
        for f in glob.glob(f"{folder}/*.parquet"):
            shutil.copy(f, f"{inbox}/f{i}.parquet")
        receipt = jobs.append_landing(stream_files(spark, schema, inbox), table, ck)
        assert receipt.rows > 0
        jobs.upsert_indicators(stream_files(spark, schema, inbox), silver_table, silver_ck)
    again = jobs.append_landing(stream_files(spark, schema, inbox), table, ck)
    assert again.rows == 0
    con = duck(odd)
    assert_same(jobs.read_landing(spark, table, schema), con, streams.STREAM_INDICATOR_LANDING_SQL)
    from gridpanel.plans import silver

    merged = jobs.read_upserted(spark, silver_table, silver.indicator_rows(
        spark.createDataFrame([], schema)).schema, silver.INDICATOR_KEY, "ingested_at")
    assert_same(merged, con, silver.SILVER_INDICATORS_SQL)


def test_compaction_keeps_the_merged_table(spark, odd):
    import glob
    import shutil

    from gridpanel.plans import silver

    _, folders = _split_into_files(spark, odd, "indicator_landing", 3)
    inbox = tempfile.mkdtemp(prefix="gridpanel-compact-inbox-")
    work = tempfile.mkdtemp(prefix="gridpanel-compact-work-")
    table, ck = f"{work}/silver", f"{work}/ck"
    schema = SCHEMAS["indicator_landing"]
    rows_schema = silver.indicator_rows(spark.createDataFrame([], schema)).schema
    for i, folder in enumerate(folders):
        for f in glob.glob(f"{folder}/*.parquet"):
            shutil.copy(f, f"{inbox}/f{i}.parquet")
        jobs.upsert_indicators(stream_files(spark, schema, inbox), table, ck)
        if i == 1:
            assert jobs.compact_upserted(spark, table, rows_schema, silver.INDICATOR_KEY, "ingested_at") >= 0
    merged = jobs.read_upserted(spark, table, rows_schema, silver.INDICATOR_KEY, "ingested_at")
    assert_same(merged, duck(odd), silver.SILVER_INDICATORS_SQL)


def test_stream_table_reads_folder_tables(spark, odd):
    from gridpanel.streaming.runner import stream_table

    root = tempfile.mkdtemp(prefix="gridpanel-folder-tables-")
    read_table(spark, odd, "indicator_landing").repartition(3).write.parquet(f"{root}/indicator_landing.parquet")
    work = tempfile.mkdtemp(prefix="gridpanel-folder-work-")
    schema = SCHEMAS["indicator_landing"]
    receipt = jobs.append_landing(stream_table(spark, root, "indicator_landing", schema), f"{work}/t", f"{work}/ck")
    assert receipt.rows == read_table(spark, odd, "indicator_landing").count()
    assert_same(jobs.read_landing(spark, f"{work}/t", schema), duck(odd), streams.STREAM_INDICATOR_LANDING_SQL)


def test_malformed_lines_are_kept_aside_and_a_restart_adds_nothing(spark, tmp_path):
    good = '{"country":"A","country_code":"AA","indicator":"gdp","indicator_code":"G","year":2020,"value":1.5,"source":"s","ingested_at":"t"}'
    # Made-up faults: cut short, a text for a number, no whole year, two values, no JSON, an empty line.
    bad = [good[:-1], good.replace("1.5", '"n/a"'), good.replace("2020", "2020.5"), good + good, "oops", ""]
    (tmp_path / "lines").mkdir()
    table, aside, checkpoint = (str(tmp_path / d) for d in ("table", "aside", "checkpoint"))
    for name, lines in (("a", [good, *bad]), ("b", [good]), (None, [])):
        if name:
            (tmp_path / "lines" / f"{name}.txt").write_text("".join(line + "\n" for line in lines))
        receipt = jobs.land_json_lines(spark.readStream.text(str(tmp_path / "lines")), table, aside, checkpoint)
        assert receipt.rows == len(lines)
    found = jobs.read_json_lines(spark, table, aside).collect()
    assert sorted(r.bad_line for r in found if not r.landed) == sorted(bad)
    assert [tuple(r)[1:9] for r in found if r.landed] == [("A", "AA", "gdp", "G", 2020, 1.5, "s", "t")] * 2
