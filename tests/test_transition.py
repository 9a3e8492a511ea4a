"""Transition analyses, panel vintages, open requests and the access audit: reference SQL and cases worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from gridpanel.plans import governance, transition, vintages


PANEL = (
    "country_code string, year int, population double, gdp double, gdp_per_capita double, demand_twh double, "
    "total_emissions_mtco2 double, renewable_share_pct double, coal_share_pct double, co2_intensity_gco2_per_kwh double, "
    "electricity_access double"
)


def test_scorecard_compares_first_and_last_usable_years(spark):
    rows = [
        ("A", 2015, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("A", 2017, 1.0, 1.0, 100.0, 1.0, 50.0, 20.0, None, 0.0, 1.0),
        ("A", 2019, 1.0, 1.0, None, 1.0, 70.0, 90.0, 1.0, 5.0, 1.0),
        ("A", 2023, 1.0, 1.0, 120.0, 1.0, 40.0, 30.0, 5.0, 5.0, 1.0),
        ("B", 2018, 1.0, 1.0, 100.0, 1.0, 50.0, 20.0, 1.0, 1.0, 1.0),
    ]
    found = transition.transition_scorecard(spark.createDataFrame(rows, PANEL)).collect()
    assert list(map(tuple, found)) == [("A", 2017, 2023, 20.0, 10.0, None, -20.0, None, True)]


def test_effects_add_up_and_only_population_moves_when_the_rest_is_constant(spark):
    double = [("A", y, p, 10 * p, 10.0, 5 * p, 2 * p, 0.0, 0.0, 0.0, 0.0) for y, p in ((2020, 1.0), (2021, 2.0), (2023, 4.0))]
    other = [("B", 2020, 1.0, 7.0, 7.0, 3.0, 4.0, 0.0, 0.0, 0.0, 0.0), ("B", 2021, 1.5, 6.0, 4.0, 4.0, 3.0, 0.0, 0.0, 0.0, 0.0)]
    found = {r.country_code: r for r in transition.emission_drivers(spark.createDataFrame(double + other, PANEL)).collect()}
    assert tuple(found["A"]) == ("A", 2021, 2.0, 2.0, 0.0, 0.0, 0.0)
    assert abs(sum(found["B"][3:]) - found["B"].emissions_change) < 3e-6 and found["B"].emissions_change == -1.0


def test_inequality_of_two_equal_countries_and_of_many(spark):
    row = lambda code, year, people, demand, access: (code, year, people, 1.0, 1.0, demand, 1.0, 1.0, 1.0, 1.0, access)
    rows = [row("A", 2020, 10.0, 1.0, 50.0), row("B", 2020, 10.0, 3.0, 101.0), row("A", 2021, 3.0, 5.0, 100.0)]
    rows += [row(str(i), 2022, 2.0, 4.0, 100.0) for i in range(50)] + [row("A", 2023, 3.0, 0.0, 100.0), row("B", 2020, None, 1.0, 1.0)]
    found = {r.year: tuple(r)[1:] for r in transition.electricity_inequality(spark.createDataFrame(rows, PANEL)).collect()}
    assert found == {2020: (2, 20.0, 4.9, 0.25), 2021: (1, 3.0, 0.0, 0.0), 2022: (50, 100.0, 0.0, 0.0), 2023: (1, 3.0, 0.0, None)}


def test_changed_cells(spark):
    schema = "country_code string, year int, a double, b double"
    old = spark.createDataFrame([("A", 2020, 1.0, None), ("A", 2021, 5.0, 2.0), ("B", 2020, 7.0, None)], schema)
    new = spark.createDataFrame([("A", 2020, 1.0 + 1e-12, 4.0), ("A", 2021, 6.0, 2.0), ("C", 2020, None, 0.0)], schema)
    assert {tuple(r) for r in vintages.changed_cells(old, new, ["a", "b"]).collect()} == {
        ("A", 2020, "b", "added", None, 4.0), ("A", 2021, "a", "revised", 5.0, 6.0),
        ("B", 2020, "a", "removed", 7.0, None), ("C", 2020, "b", "added", None, 0.0)}
    assert vintages.changed_cells(new, new, ["a", "b"]).count() == 0


def test_audit_counts_rows_and_changed_values(spark):
    profile = spark.createDataFrame(
        [("Europa", "EUR", 2020, 42500.0, 310.4, 12.5), ("Europa", "EUR", 2021, 42000.0, None, 12.0), ("X", None, 2020, 1.0, 1.0, 1.0)],
        "country_name string, country_code string, year int, value double, co2_intensity_gco2_per_kwh double, share_of_generation_pct double",
    )
    quoted = "x' OR '1'='1"  # made up: a group name that must stay plain text
    callers = spark.createDataFrame(
        [("eu", ["europe_analysts", None, "europe_analysts"]), ("asia", ["asia_analysts"]), ("ext", ["external_clients"]),
         ("none", None), ("quote", [quoted])], "principal string, groups array<string>")
    grants = spark.createDataFrame(
        [("EUR", "europe_analysts"), ("EUR", "europe_analysts"), ("EUR", "asia_analysts"), (None, "asia_analysts")],
        "country_code string, analyst_group string")
    marts = {"gold_energy_profile": profile, "gold_growth_transition": profile.select("country_name", "year")}
    found = {(r.principal, r.mart[5:11]): tuple(r)[2:] for r in governance.access_audit(marts, callers, grants).collect()}
    assert found == {
        ("eu", "energy"): (3, 2, 0), ("asia", "energy"): (3, 2, 3), ("ext", "energy"): (3, 3, 5),
        ("none", "energy"): (3, 0, 0), ("quote", "energy"): (3, 0, 0),
        **{(who, "growth"): (3, 3 if who == "ext" else 0, 0) for who in ("eu", "asia", "ext", "none", "quote")}}
