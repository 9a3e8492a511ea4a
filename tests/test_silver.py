"""Silver datasets against their reference SQL, plus key-uniqueness laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import duck
from helpers import assert_same
from pyspark.sql import functions as F

from gridpanel.plans import silver

CASES = [
    ("generation_yearly_from", silver.SILVER_GENERATION_YEARLY_SQL, ["country_name", "year", "energy_source"]),
    ("generation_monthly_from", silver.SILVER_GENERATION_MONTHLY_SQL, ["country_name", "date", "energy_source"]),
    ("capacity_monthly_from", silver.SILVER_CAPACITY_MONTHLY_SQL, ["country_name", "date", "energy_source"]),
    ("country_yearly_from", silver.SILVER_COUNTRY_YEARLY_SQL, ["country_name", "year"]),
    ("indicators_from", silver.SILVER_INDICATORS_SQL, ["country_name", "year", "indicator"]),
]


@pytest.mark.parametrize("builder,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_silver_matches_reference(spark, request, which, builder, sql, key):
    base = request.getfixturevalue(which)
    df = getattr(silver, builder)(spark, base)
    assert_same(df, duck(base), sql)
    dupes = df.groupBy(*key).count().filter(F.col("count") > 1).count()
    assert dupes == 0


def test_latest_load_wins_and_failures_are_kept(spark):
    # Made-up rows: one key loaded three times, a 2014 row, a malformed year.
    from gridpanel.sources.tables import ENERGY_FEEDS

    t0 = "2024-01-01 00:00:00"
    t1 = "2024-06-01 00:00:00"
    rows = [
        ("Aland", "ALD", False, "2020", "Coal", False, 1.0, 10.0, t0, "energy_api"),
        ("Aland", "ALD", False, "2020", "Coal", False, 2.0, 20.0, t1, "energy_api"),
        ("Aland", "ALD", False, "2014", "Solar", False, 3.0, 30.0, t0, "energy_api"),
        ("Aland", "ALD", False, "2020-01", "Wind", False, 4.0, 40.0, t0, "energy_api"),
        ("Aland", "ALD", None, "2020", "Gas", False, 5.0, 50.0, t0, "energy_api"),
        ("Aland", "ALD", False, "2020", "solar", False, 6.0, 60.0, t0, "energy_api"),
    ]
    schema = ENERGY_FEEDS["generation_yearly"]
    raw = spark.createDataFrame(
        [r[:8] + (datetime.fromisoformat(r[8]), r[9]) for r in rows], schema
    )
    out = {(r.year, r.energy_source): r for r in silver.generation_yearly(raw).collect()}
    assert out[(2020, "Coal")].generation_twh == 2.0
    assert (2014, "Solar") in out
    assert out[(None, "Wind")].year is None
    assert (2020, "Gas") not in out
    assert out[(2020, "solar")].energy_category == "other"
