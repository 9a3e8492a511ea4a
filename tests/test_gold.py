"""Gold marts and the coal ranking against their reference SQL, plus hand-computed cases."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import assert_same

from gridpanel.plans import gold

CASES = [
    ("gold_energy_profile", gold.GOLD_ENERGY_PROFILE_SQL),
    ("gold_access_gap", gold.GOLD_ACCESS_GAP_SQL),
    ("gold_generation_share", gold.GOLD_GENERATION_SHARE_SQL),
    ("gold_capacity_per_capita", gold.GOLD_CAPACITY_PER_CAPITA_SQL),
    ("gold_coal_decline_rate", gold.GOLD_COAL_DECLINE_RATE_SQL),
    ("gold_growth_transition", gold.GOLD_GROWTH_TRANSITION_SQL),
    ("coal_decline_ranking_query", gold.COAL_DECLINE_RANKING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_gold_matches_reference(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(gold, fn)(spark, base), duck(base), sql)


def test_growth_transition_zero_fills(spark):
    ind = spark.createDataFrame(
        [("A", "A1", "gdp_per_capita", "NY", y, v, "2024-01-01T00:00:00") for y, v in
         [(2017, 100.0), (2018, 150.0), (2019, 0.0), (2020, 50.0)]],
        "country_name string, country_code string, indicator string, indicator_code string, "
        "year int, value double, ingested_at string",
    )
    gen = spark.createDataFrame(
        [("A", "AAA", y, "Solar", "renewables", 1.0, 5.0, None) for y in (2017, 2018, 2019, 2020)],
        "country_name string, country_code string, year int, energy_source string, energy_category string, "
        "generation_twh double, share_of_generation_pct double, _ingested_at timestamp",
    )
    out = {r.year: r.gdp_growth_pct for r in gold.growth_transition(ind, gen).collect()}
    assert out == {2017: 0.0, 2018: 50.0, 2019: -100.0, 2020: 0.0}


def test_coal_decline_skips_missing_years(spark):
    gen = spark.createDataFrame(
        [("A", "AAA", 2016, "Coal", "fossil", 1.0, 40.0, None), ("A", "AAA", 2019, "Coal", "fossil", 1.0, 30.0, None)],
        "country_name string, country_code string, year int, energy_source string, energy_category string, "
        "generation_twh double, share_of_generation_pct double, _ingested_at timestamp",
    )
    rows = sorted(gold.coal_decline_rate(gen).collect(), key=lambda r: r.year)
    assert [r.coal_yoy_delta for r in rows] == [None, -10.0]
