"""Hand-worked cases for the marts' and analyses' particular semantics, and general laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridpanel.operators.policy import Policy, secure
from gridpanel.plans import analysis, gold, panel, silver
from gridpanel.sources.tables import ENERGY_FEEDS, INDICATOR_LANDING

GEN = ("country_name string, country_code string, year int, energy_source string, energy_category string, "
       "generation_twh double, share_of_generation_pct double, _ingested_at timestamp")
IND = ("country_name string, country_code string, indicator string, indicator_code string, year int, "
       "value double, ingested_at string")
T0 = dt.datetime(2024, 1, 2)


def _gen(spark, rows):
    return spark.createDataFrame([(n, c, y, s, cat, 1.0, v, T0) for n, c, y, s, cat, v in rows], GEN)


def _ind(spark, rows):
    return spark.createDataFrame(
        [(n, c, i, "X", y, v, "2024-01-02T00:00:00") for n, c, i, y, v in rows], IND)


def test_profile_keeps_one_row_per_renewable_fuel(spark):
    # Made-up country: Solar 10, Wind 10, Coal 80 with matching GDP and intensity.
    gen = _gen(spark, [("Aland", "ALD", 2020, "Solar", "renewables", 10.0),
                       ("Aland", "ALD", 2020, "Wind", "renewables", 10.0),
                       ("Aland", "ALD", 2020, "Coal", "fossil", 80.0)])
    ind = _ind(spark, [("Aland", "AL", "gdp_per_capita", 2020, 5000.0)])
    cy = spark.createDataFrame([("Aland", 2020, "ALD", 300.0, T0, None, None, None)],
                               "country_name string, year int, country_code string, co2_intensity_gco2_per_kwh double, "
                               "_ingested_at timestamp, demand_twh double, demand_mwh_per_capita double, "
                               "total_emissions_mtco2 double")
    rows = gold.energy_profile(gen, ind, cy).collect()
    assert sorted(r.share_of_generation_pct for r in rows) == [10.0, 10.0]
    assert panel.category_shares(gen).first().renewable_share_pct == 20.0


def test_growth_mart_mixes_fuels_but_growth_view_does_not(spark):
    gen = _gen(spark, [("Aland", "ALD", 2019, "Solar", "renewables", 5.0),
                       ("Aland", "ALD", 2019, "Wind", "renewables", 20.0),
                       ("Aland", "ALD", 2020, "Solar", "renewables", 8.0),
                       ("Aland", "ALD", 2020, "Wind", "renewables", 22.0)])
    ind = _ind(spark, [("Aland", "AL", "gdp_per_capita", 2019, 100.0), ("Aland", "AL", "gdp_per_capita", 2020, 110.0)])
    deltas = sorted((r.year, r.share_of_generation_pct, r.renewable_yoy_delta)
                    for r in gold.growth_transition(ind, gen).collect())
    assert [d for *_, d in deltas] == [0.0, 15.0, -12.0, 14.0]
    shares = panel.category_shares(gen).withColumn("gdp_per_capita", F.lit(1.0))
    for m in ("fossil_share_pct", "coal_share_pct"):
        shares = shares.withColumn(m, F.lit(0.0))
    view = {r.year: r.renewable_share_delta for r in analysis.growth_vs_transition(shares).collect()}
    assert view == {2019: None, 2020: 5.0}


def test_capacity_sum_and_year_end(spark):
    cap = spark.createDataFrame(
        [("Aland", "ALD", dt.date(2020, m, 1), "Solar", 10.0, None, T0) for m in range(1, 13)],
        "country_name string, country_code string, date date, energy_source string, capacity_gw double, "
        "capacity_w_per_capita double, _ingested_at timestamp")
    ind = _ind(spark, [("Aland", "AL", "population", 2020, 1_000_000.0)])
    row = gold.capacity_per_capita(cap, ind).first()
    assert (row.capacity_gw, row.capacity_per_capita) == (120.0, 0.00012)
    p = spark.createDataFrame([("ALD", 2020, 1_000_000.0)], "country_code string, year int, population double")
    year_end = {r.energy_source: r.watts_per_person for r in analysis.capacity_year_end(cap, p).collect()}
    assert year_end == {"Solar": 10_000.0, "All": 10_000.0}


def test_latest_run_wins_and_nulls_never_replace_values(spark):
    landing = spark.createDataFrame(
        [("Aland", "AL", "gdp", "NY", 2020, v, "worldbank", ts) for v, ts in
         [(1.0, "2024-01-01T00:00:00"), (2.0, "2024-02-01T00:00:00"), (None, "2024-03-01T00:00:00")]]
        + [("Aland", "AL", "gdp", "NY", 2014, 9.0, "worldbank", "2024-01-01T00:00:00")],
        INDICATOR_LANDING)
    rows = silver.indicators(landing).collect()
    assert [(r.year, r.value) for r in rows] == [(2020, 2.0)]


def test_intensity_drives_country_rows(spark):
    schema = ENERGY_FEEDS
    inten = spark.createDataFrame([("Aland", "ALD", False, "2020", 300.0, T0, "energy_api")],
                                  schema["intensity_yearly"])
    demand = spark.createDataFrame([("Aland", "ALD", False, "2021", 50.0, 5.0, T0, "energy_api")],
                                   schema["demand_yearly"])
    emis = spark.createDataFrame([], schema["emissions_yearly"])
    rows = silver.country_yearly(inten, demand, emis).collect()
    assert [(r.year, r.demand_twh) for r in rows] == [(2020, None)]


def test_analysis_window_keeps_baselines(spark, sf01):
    p = panel.panel_from(spark, sf01)
    w = analysis.analysis_window(p)
    assert w.agg(F.min("year"), F.max("year")).first() == (2016, 2023)
    base = {(r.country_code, r.year): r.gdp_per_capita for r in p.collect()}
    for r in w.filter(F.col("year") == 2016).collect():
        assert r.prev_gdp_per_capita == base.get((r.country_code, 2015))


def test_results_ignore_input_order_and_partitioning(spark, odd):
    from gridpanel.sources.tables import read_table

    raw = read_table(spark, odd, "generation_yearly")
    shuffled = raw.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a = sorted(map(tuple, silver.generation_yearly(raw).collect()), key=repr)
    b = sorted(map(tuple, silver.generation_yearly(shuffled).collect()), key=repr)
    assert a == b


def test_coal_deltas_telescope(spark, sf01):
    rate = gold.gold_coal_decline_rate(spark, sf01).filter(F.col("country_code").isNotNull())
    per = {}
    for r in rate.collect():
        per.setdefault(r.country_code, []).append(r)
    for rows in per.values():
        rows.sort(key=lambda r: (r.year is not None, r.year or 0, r.country_name))
        shares = [r.share_of_generation_pct for r in rows]
        if len(rows) > 1 and all(s is not None for s in shares):
            total = sum(r.coal_yoy_delta for r in rows[1:])
            assert abs(total - (shares[-1] - shares[0])) < 1e-6


def test_row_filter_never_adds_rows(spark, sf01):
    from gridpanel.sources.tables import read_table

    mart = gold.gold_access_gap(spark, sf01)
    n = mart.count()
    secured = secure(mart, Policy("country_code"), read_table(spark, sf01, "callers"),
                     read_table(spark, sf01, "entitlements"))
    for r in secured.groupBy("principal").count().collect():
        assert r["count"] <= n
