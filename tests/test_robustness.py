"""Inputs that look valid at first sight, and runs longer than a progress history."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridpanel.functions import parse_month, parse_year
from gridpanel.functions.sql_policy import publish_secured_view, register_policy_functions
from gridpanel.operators.policy import secure
from gridpanel.plans import analysis, gold, governance
from gridpanel.sources.tables import SCHEMAS, read_table
from gridpanel.streaming import jobs
from gridpanel.streaming.runner import stream_table

# Bodies made up for the test: (body, decoded values, reason if none).
ENERGY = [
    ('{"data": [{"entity": "A", "demand_twh": 1}]}', 1, None),
    ("{'data': [{'entity': 'A'}]}", 0, "invalid_json"),
    ('{"data": [{"entity": "A", "demand_twh": NaN}]}', 0, "invalid_json"),
    ('{"data": [{"entity": "A"}]} trailing', 0, "invalid_json"),
    ('{"data": [{"entity": "A"}]}]', 0, "invalid_json"),
    ('{"data": []}', 0, "empty"),
    ('{"other": 1}', 0, "bad_shape"),
    (None, 0, "invalid_json"),
]
INDICATOR = [
    ('[{}, [{"country": {"id": "X", "value": "Xland"}, "date": "2020", "value": 7}]]', [7.0], None),
    ('[{}, [{"date": "2020", "value": "7.5"}]]', [7.5], None),
    ('[{}, {"date": "2020", "value": 7}]', [], "bad_shape"),
    ('[{}, [{"date": "2020", "value": null}]]', [], "empty"),
    ('[{}, [{"date": "2020", "value": 7}]] x', [], "invalid_json"),
    ("[{}, null]", [], "empty"),
]


def test_a_line_end_after_a_period_makes_it_invalid(spark):
    df = spark.createDataFrame([("2020\n", "2020-01\n", "2020-01-01\n")], "y string, m string, d string")
    assert df.select(parse_year("y"), parse_month("m"), parse_month("d")).first() == (None, None, None)


def test_a_quote_in_a_group_name_grants_nothing(spark):
    table = spark.createDataFrame([("AAA", 1234.0), ("BBB", 5.0)], "country_code string, value double")
    register_policy_functions(spark, spark.createDataFrame([("AAA", "europe_analysts")], "country_code string, analyst_group string"))
    seen = lambda *groups: publish_secured_view(spark, table, "seen_by", groups, masks={"value": "mask_gdp_double"}).collect()
    assert seen("nobody', 'senior_analysts") == []
    assert seen() == []
    assert [tuple(r) for r in seen("europe_analysts")] == [("AAA", 1234.0)]


def test_profile_by_group_equals_the_policy_for_a_member(spark, odd):
    callers = spark.createDataFrame(
        [(g, [g]) for g in ("americas_analysts", "europe_analysts", "external_clients", "senior_analysts")],
        "principal string, groups array<string>",
    )
    expected = secure(
        gold.gold_energy_profile(spark, odd), governance.BINDINGS["gold_energy_profile"], callers,
        read_table(spark, odd, "entitlements"),
    )
    got = governance.energy_profile_by_group(spark, odd)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_streams_read_every_row_of_a_folder_and_count_it(spark, sf001, tmp_path, scheme):
    rows = read_table(spark, sf001, "indicator_landing")
    rows.repartition(5).write.parquet(str(tmp_path / "base/indicator_landing.parquet"))
    before = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        stream = stream_table(
            spark, f"{scheme}{tmp_path}/base", "indicator_landing", SCHEMAS["indicator_landing"], max_files_per_trigger=1
        )
        receipt = jobs.append_landing(stream, str(tmp_path / "t"), str(tmp_path / "c"))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)
    assert (receipt.rows, receipt.batches) == (rows.count(), 5)


def test_streams_read_a_table_stored_as_one_file(spark, sf001, tmp_path):
    stream = stream_table(spark, sf001, "indicator_landing", SCHEMAS["indicator_landing"])
    receipt = jobs.append_landing(stream, str(tmp_path / "t"), str(tmp_path / "c"))
    assert os.path.isfile(f"{sf001}/indicator_landing.parquet")
    assert receipt.rows == read_table(spark, sf001, "indicator_landing").count()


def test_monthly_change_needs_the_same_day(spark):
    days = [(date(2020, 1, 1), 1.0), (date(2020, 2, 1), 3.0), (date(2020, 3, 15), 9.0)]
    monthly = spark.createDataFrame(
        [("A", "AAA", d, "Coal", v, v) for d, v in days],
        "country_name string, country_code string, date date, energy_source string, generation_twh double, "
        "share_of_generation_pct double",
    )
    gdp = spark.createDataFrame([], "country_code string, year int, gdp_per_capita double")
    changes = {r.date: r.mom_delta_twh for r in analysis.coal_monthly_change(monthly, gdp).orderBy(F.col("date")).collect()}
    assert changes == {days[0][0]: None, days[1][0]: 2.0, days[2][0]: None}
