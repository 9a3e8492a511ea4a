"""Panel analyses against their reference SQL, plus hand-computed cases and laws."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import assert_same
from pyspark.sql import functions as F

from gridpanel.plans import analysis as a

CASES = [
    ("analysis_window_query", a.ANALYSIS_WINDOW_SQL),
    ("missing_values_fill_query", a.MISSING_VALUES_FILL_SQL),
    ("wealth_quadrants_query", a.WEALTH_QUADRANTS_SQL),
    ("wealth_vs_renewables_query", a.WEALTH_VS_RENEWABLES_SQL),
    ("access_gap_ranking_query", a.ACCESS_GAP_RANKING_SQL),
    ("coal_top_bottom_query", a.COAL_TOP_BOTTOM_SQL),
    ("growth_vs_transition_query", a.GROWTH_VS_TRANSITION_SQL),
    ("demand_vs_emissions_query", a.DEMAND_VS_EMISSIONS_SQL),
    ("carbon_efficiency_query", a.CARBON_EFFICIENCY_SQL),
    ("population_vs_demand_query", a.POPULATION_VS_DEMAND_SQL),
    ("growth_decoupling_query", a.GROWTH_DECOUPLING_SQL),
    ("income_transition_profile_query", a.INCOME_TRANSITION_PROFILE_SQL),
    ("country_trends_query", a.COUNTRY_TRENDS_SQL),
    ("derived_indicators_query", a.DERIVED_INDICATORS_SQL),
    ("latest_country_snapshot_query", a.LATEST_COUNTRY_SNAPSHOT_SQL),
    ("renewable_share_leaders_query", a.RENEWABLE_SHARE_LEADERS_SQL),
    ("fuel_mix_query", a.FUEL_MIX_SQL),
    ("capacity_year_end_query", a.CAPACITY_YEAR_END_SQL),
    ("coal_monthly_change_query", a.COAL_MONTHLY_CHANGE_SQL),
    ("emissions_fuel_split_query", a.EMISSIONS_FUEL_SPLIT_SQL),
    ("capacity_additions_query", a.CAPACITY_ADDITIONS_SQL),
    ("indicator_coverage_query", a.INDICATOR_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_analysis_matches_reference(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(a, fn)(spark, base), duck(base), sql)


def test_share_quantiles_within_rank_tolerance(spark, sf01):
    from gridpanel.plans import panel

    shares = panel.renewable_share(spark, sf01)
    got = {(r.year, r.metric): r for r in a.approx_share_quantiles(shares).collect()}
    values = {}
    for r in shares.collect():
        for m in ("coal_share_pct", "renewable_share_pct"):
            values.setdefault((r.year, m), []).append(getattr(r, m))
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, v in ((0.1, got[key].p10), (0.5, got[key].p50), (0.9, got[key].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a value of {key}"
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_missing_values_fill_carries_forward(spark):
    p = spark.createDataFrame(
        [("AAA", 2016, 1.0), ("AAA", 2017, None), ("AAA", 2018, 3.0), ("AAA", 2019, None)],
        "country_code string, year int, gdp double",
    )
    from gridpanel.plans import panel

    for m in panel.PANEL_METRICS:
        if m != "gdp":
            p = p.withColumn(m, F.lit(None).cast("double"))
    rows = sorted((r.year, r.value, r.filled) for r in a.missing_values_fill(p).collect())
    assert rows == [(2016, 1.0, False), (2017, 1.0, True), (2018, 3.0, False), (2019, 3.0, True)]


def test_coal_top_bottom_sizes(spark, sf01):
    df = a.coal_top_bottom_query(spark, sf01)
    counts = {r["group"]: r["count"] for r in df.groupBy("group").count().collect()}
    assert all(c <= 10 for c in counts.values())
