"""Governed views against reference SQL, and the policy cases worked by hand."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import assert_same

from gridpanel.operators.policy import Policy, secure
from gridpanel.plans import governance as g

CASES = [
    ("caller_membership", g.CALLER_MEMBERSHIP_SQL),
    ("entitled_countries", g.ENTITLED_COUNTRIES_SQL),
    ("secured_energy_profile", g.SECURED_ENERGY_PROFILE_SQL),
    ("secured_access_gap", g.SECURED_ACCESS_GAP_SQL),
    ("secured_generation_share", g.SECURED_GENERATION_SHARE_SQL),
    ("secured_capacity_per_capita", g.SECURED_CAPACITY_PER_CAPITA_SQL),
    ("secured_coal_decline", g.SECURED_COAL_DECLINE_SQL),
    ("secured_growth_transition", g.SECURED_GROWTH_TRANSITION_SQL),
    ("masked_profile_unfiltered", g.MASKED_PROFILE_UNFILTERED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_governance_matches_reference(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(g, fn)(spark, base), duck(base), sql)


@pytest.fixture()
def profile_rows(spark):
    return spark.createDataFrame(
        [("Europa", "EUR", 2020, 42500.0, 310.4, 12.5), ("Amerigo", "AMR", 2020, 42500.0, 310.4, 12.5),
         ("Nowhere", "NOW", 2020, 42500.0, 310.4, 12.5)],
        "country_name string, country_code string, year int, value double, "
        "co2_intensity_gco2_per_kwh double, share_of_generation_pct double",
    )


def test_policy_cases(spark, profile_rows):
    callers = spark.createDataFrame(
        [("senior", ["senior_analysts"]), ("eu", ["europe_analysts"]), ("am", ["americas_analysts"]),
         ("ext", ["external_clients"]), ("ext_eu", ["external_clients", "europe_analysts"]), ("none", None),
         ("empty", []), ("dup", ["europe_analysts", "europe_analysts", None])],
        "principal string, groups array<string>",
    )
    grants = spark.createDataFrame(
        [("EUR", "europe_analysts"), ("EUR", "europe_analysts"), ("AMR", "americas_analysts")],
        "country_code string, analyst_group string",
    )
    out = secure(profile_rows, g.BINDINGS["gold_energy_profile"], callers, grants).collect()
    seen = {}
    for r in out:
        seen.setdefault(r.principal, []).append(r)
    assert sorted(r.country_code for r in seen["senior"]) == ["AMR", "EUR", "NOW"]
    assert [r.country_code for r in seen["eu"]] == ["EUR"]
    assert [r.country_code for r in seen["am"]] == ["AMR"]
    assert [r.country_code for r in seen["dup"]] == ["EUR"]
    assert "none" not in seen and "empty" not in seen
    assert {(r.value, r.co2_intensity_gco2_per_kwh, r.share_of_generation_pct) for r in seen["ext"]} == {
        (43000.0, None, 13.0)}
    assert {(r.value, r.co2_intensity_gco2_per_kwh) for r in seen["ext_eu"]} == {(42500.0, 310.4)}
    assert len(seen["ext_eu"]) == 3


def test_name_keyed_filter_needs_name_grants(spark):
    mart = spark.createDataFrame([("Europa", 2020, 1.0)], "country_name string, year int, value double")
    callers = spark.createDataFrame([("eu", ["europe_analysts"])], "principal string, groups array<string>")
    code_only = spark.createDataFrame([("EUR", "europe_analysts")], "country_code string, analyst_group string")
    with_name = spark.createDataFrame(
        [("EUR", "europe_analysts"), ("Europa", "europe_analysts")], "country_code string, analyst_group string")
    assert secure(mart, Policy("country_name"), callers, code_only).count() == 0
    assert secure(mart, Policy("country_name"), callers, with_name).count() == 1


def test_audience_extracts_publish_every_mart(spark, sf001):
    manifest = g.audience_extracts(spark, sf001)
    marts = {r.mart for r in manifest.collect()}
    assert marts == set(g.BINDINGS)
    assert_same(manifest, duck(sf001), g.AUDIENCE_EXTRACTS_SQL)


def test_result_does_not_depend_on_the_salt(spark, sf01):
    from gridpanel.plans import gold
    from gridpanel.sources.tables import read_table

    mart = gold.gold_energy_profile(spark, sf01)
    callers, grants = read_table(spark, sf01, "callers"), read_table(spark, sf01, "entitlements")
    policy = g.BINDINGS["gold_energy_profile"]
    small = sorted(map(tuple, secure(mart, policy, callers, grants).collect()), key=repr)
    salted = sorted(map(tuple, secure(mart, policy, callers, grants, salt_buckets=3).collect()), key=repr)
    assert small == salted


def test_extracts_round_trip_to_the_secured_views(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    out = tempfile.mkdtemp(prefix="gridpanel-extracts-")
    g.publish_audience_extracts(spark, sf001, out)
    written = spark.read.parquet(f"{out}/gold_energy_profile")
    expected = g.secured_energy_profile(spark, sf001)
    cols = expected.columns
    assert sorted(map(tuple, written.select(*cols).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr)
    assert written.select(F.countDistinct("principal")).first()[0] == expected.select("principal").distinct().count()


def _two_kinds_of_callers(spark):
    mart = spark.range(2000).selectExpr("concat('C', id % 3) AS country_code", "id AS value")
    callers = [(f"all{i}", ["external_clients"]) for i in range(5)] + [("asia", ["asia_analysts"])]
    grants = spark.createDataFrame([("C1", "asia_analysts")], "country_code string, analyst_group string")
    return mart, spark.createDataFrame(callers, "principal string, groups array<string>"), grants


def test_rows_of_a_caller_follow_each_other(spark):
    mart, callers, grants = _two_kinds_of_callers(spark)
    rows = secure(mart, Policy(), callers, grants, salt_buckets=4).collect()
    assert len(rows) == 5 * 2000 + 667
    changes = sum(a.principal != b.principal for a, b in zip(rows, rows[1:], strict=False))
    assert changes <= 5 * 4 + 1


def test_more_callers_than_open_files_are_published(spark, monkeypatch, tmp_path):
    from gridpanel import sinks

    monkeypatch.setattr(sinks, "OPEN_FILES", 2)
    mart, callers, grants = _two_kinds_of_callers(spark)
    sinks.publish_per_caller(secure(mart, Policy(), callers, grants), f"{tmp_path}/extracts")
    found = {r.principal: r["count"] for r in spark.read.parquet(f"{tmp_path}/extracts").groupBy("principal").count().collect()}
    assert found == {f"all{i}": 2000 for i in range(5)} | {"asia": 667}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
