"""The whole refresh writes every layer and its quality counts agree with the report query."""

from __future__ import annotations

import json
import os
from datetime import datetime

from gridpanel.operators.quality import passes
from gridpanel.plans import gold, refresh, silver


def test_refresh_writes_every_layer(spark, odd):
    rows = {(r.layer, r.table): r.rows for r in refresh.refresh_all_layers(spark, odd).collect()}
    layers = {layer for layer, _ in rows}
    assert layers == {"bronze", "silver", "gold"}
    assert sum(1 for layer, _ in rows if layer == "gold") == 7
    assert sum(1 for layer, t in rows if layer == "bronze" and t.startswith("bronze_")) == 10
    for name in ("silver_country_yearly", "silver_generation_yearly", "silver_generation_monthly",
                 "silver_capacity_monthly"):
        assert rows[("silver", name)] > 0
    assert rows[("silver", "silver_quality_report")] == 15


def test_observed_counts_match_the_written_tables(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    refresh.refresh(spark, odd, out)
    for r in spark.read.parquet(f"{out}/silver/silver_quality_report").collect():
        table = spark.read.parquet(f"{out}/silver/{r.dataset}")
        passed = table.filter(passes(r.rule)).count()
        assert (r.passed, r.failed) == (passed, table.count() - passed)


def test_silver_and_gold_are_built_from_the_landed_bronze(spark, odd, tmp_path):
    out = str(tmp_path / "lake")
    refresh.refresh(spark, odd, out)
    bronze = spark.read.parquet(f"{out}/bronze/bronze_electricity_generation_monthly")
    monthly = silver.generation_monthly(bronze)
    for path, direct in {
        "silver/silver_generation_monthly": monthly,
        "gold/gold_generation_share": gold.generation_share(monthly),
    }.items():
        written = spark.read.parquet(f"{out}/{path}").select(*direct.columns)
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr), path


def test_a_record_found_only_in_responses_reaches_gold(spark, odd, tmp_path):
    base, out = tmp_path / "base", str(tmp_path / "lake")
    base.mkdir()
    for name in os.listdir(odd):
        if name != "energy_responses.parquet":
            (base / name).symlink_to(os.path.join(odd, name))
    # Made up for the test.
    record = {
        "entity": "Onlyland", "entity_code": "ONL", "is_aggregate_entity": False, "date": "2020-01-01",
        "series": "Wind", "is_aggregate_series": False, "generation_twh": 1.5, "share_of_generation_pct": 40.0,
    }
    schema = spark.read.parquet(os.path.join(odd, "energy_responses.parquet")).schema
    row = (1, "electricity-generation/monthly", "/x", 200, datetime(2025, 1, 1), json.dumps({"data": [record]}))
    spark.createDataFrame([row], schema).write.parquet(str(base / "energy_responses.parquet"))
    refresh.refresh(spark, str(base), out)
    for path in ("silver/silver_generation_monthly", "gold/gold_generation_share"):
        assert spark.read.parquet(f"{out}/{path}").filter("country_name = 'Onlyland'").count() == 1
