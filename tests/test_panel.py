"""Canonical keys, category shares and the country-year panel against reference SQL."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import assert_same
from pyspark.sql import functions as F

from gridpanel.plans import panel

CASES = [
    ("country_standardize", panel.COUNTRY_STANDARDIZE_SQL),
    ("renewable_share", panel.RENEWABLE_SHARE_SQL),
    ("panel_from", panel.COUNTRY_YEAR_PANEL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_panel_matches_reference(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(panel, fn)(spark, base), duck(base), sql)


def test_standardize_ignores_case_and_spaces(spark):
    aliases = spark.createDataFrame(
        [("Aland", "ALD", "Aland"), ("aland, rep.", "ALD", "Aland"), ("Aland", "ALD", "Aland")],
        "alias string, country_code string, country_name string",
    )
    raw = spark.createDataFrame(
        [("indicator", "  ALAND, Rep. "), ("energy", "Aland"), ("energy", "Borduria")], "feed string, raw_name string"
    )
    out = {r.raw_name: (r.country_code, r.matched) for r in panel.standardize(raw, aliases).collect()}
    assert out == {"  ALAND, Rep. ": ("ALD", True), "Aland": ("ALD", True), "Borduria": (None, False)}


def test_category_shares_example(spark):
    gen = spark.createDataFrame(
        [("A", "AAA", 2020, s, c, 1.0, v, None) for s, c, v in
         [("Solar", "renewables", 10.0), ("Wind", "renewables", 10.0), ("Coal", "fossil", 80.0)]],
        "country_name string, country_code string, year int, energy_source string, energy_category string, "
        "generation_twh double, share_of_generation_pct double, _ingested_at timestamp",
    )
    r = panel.category_shares(gen).collect()[0]
    assert (r.renewable_share_pct, r.fossil_share_pct, r.coal_share_pct, r.non_renewable_share_pct) == (
        20.0, 80.0, 80.0, 80.0)


def test_panel_keys_unique(spark, sf01):
    df = panel.panel_from(spark, sf01)
    assert df.groupBy("country_code", "year").count().filter(F.col("count") > 1).count() == 0
