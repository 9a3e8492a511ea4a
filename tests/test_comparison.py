"""Comparisons between countries, versions of figures and the code crosswalk: reference SQL and cases worked by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from conftest import duck
from helpers import assert_same

from gridpanel.plans import comparison, crosswalk, vintages

CASES = [
    (comparison.global_carbon_intensity_query, comparison.GLOBAL_CARBON_INTENSITY_SQL),
    (comparison.balance_frontier_query, comparison.BALANCE_FRONTIER_SQL),
    (vintages.figure_versions_from, vintages.FIGURE_VERSIONS_SQL),
    (crosswalk.country_code_crosswalk, crosswalk.COUNTRY_CODE_CROSSWALK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


def test_a_version_is_a_run_of_equal_values(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    sent = [("d", "A", "2020", None, v, day(n)) for n, v in enumerate([5.0, 5.0, 7.0, 5.0, None, None, 1.0], 1)]
    sent += [("d", "A", "2020", None, 4.0, day(1)), ("d", "A", "2020", None, None, day(7)), ("d", "A", "2021", "s", None, day(2))]
    schema = "dataset string, entity string, date string, series string, value double, _ingested_at timestamp"
    found = vintages.figure_versions(spark.createDataFrame(sent, schema)).collect()
    assert {tuple(r)[2:] for r in found} == {
        ("2020", None, 5.0, day(1), day(3)), ("2020", None, 7.0, day(3), day(4)), ("2020", None, 5.0, day(4), day(5)),
        ("2020", None, None, day(5), day(7)), ("2020", None, 1.0, day(7), None), ("2021", "s", None, day(2), None)}


def test_parts_of_the_change_in_carbon_intensity(spark):
    # A gets cleaner, B's share grows, C is new in 2021; nothing stands before 2023.
    figures = [("A", 2020, 400.0, 6.0), ("B", 2020, 100.0, 2.0), ("A", 2021, 300.0, 4.0), ("B", 2021, 100.0, 4.0),
               ("C", 2021, 1000.0, 2.0), ("C", 2023, 1.0, 1.0), ("A", 2023, None, 1.0), ("B", 2023, 1.0, 0.0), ("D", 2024, 5.0, 1.0)]
    panel = spark.createDataFrame([f[:3] for f in figures], "country_code string, year int, co2_intensity_gco2_per_kwh double")
    mix = spark.createDataFrame([(c, y, g) for c, y, _, g in figures], "country_code string, year int, total_twh double")
    found = {r.year: tuple(r)[1:] for r in comparison.global_carbon_intensity(panel, mix).collect()}
    assert found == {
        2020: (2, 8.0, 325.0, None, None, None, None),
        2021: (3, 10.0, 360.0, 35.0, -62.5, -62.5, 160.0),
        2023: (1, 1.0, 1.0, None, None, None, None),
        2024: (1, 1.0, 5.0, 4.0, 0.0, 0.0, 4.0)}


PANEL = "country_code string, year int, population double, gdp_per_capita double, renewable_share_pct double, " \
        "total_emissions_mtco2 double, coal_share_pct double"


def test_frontier_equals_comparing_all_pairs(spark):
    draw = random.Random(3)
    rows = [("a", 2016, 1e6, 100.0, 50.0, 2.0, None), ("b", 2016, 1e6, 90.0, 50.0, 2.0, None), ("c", 2016, 1e6, 80.0, 60.0, 3.0, None),
            ("d", 2016, 1e6, 100.0, 50.0, 2.0, None), ("e", 2016, 0.0, 900.0, 90.0, 0.0, None), ("f", 2015, 1e6, 1.0, 1.0, 1.0, None)]
    rows += [(str(n), 2020, 1e6, *(float(draw.randrange(9)) for _ in range(3)), None) for n in range(300)]
    found = {(r.country_code, r.year): r.on_frontier for r in comparison.balance_frontier(spark.createDataFrame(rows, PANEL)).collect()}
    assert [found[c, 2016] for c in "abcd"] == [True, False, True, True] and len(found) == 304
    points = {r[0]: (r[3], r[4], -r[5]) for r in rows if r[1] == 2020}
    beats = lambda a, b: a != b and all(x >= y for x, y in zip(a, b, strict=True))
    assert all(found[c, 2020] != any(beats(q, p) for q in points.values()) for c, p in points.items())


def _two_years(code, wealth, renewables, gain, coal):
    return [(code, 2016, 1.0, None, renewables - gain, 1.0, 0.0), (code, 2023, 1.0, wealth, renewables, 1.0, coal)]


def test_groups_are_close_to_the_best_grouping(spark):
    draw = random.Random(5)
    countries = {str(n): (draw.uniform(500, 90000), draw.uniform(0, 90), draw.uniform(-9, 30), draw.uniform(-30, 3)) for n in range(9)}
    countries["copy"] = countries["0"]
    rows = [r for code, values in countries.items() for r in _two_years(code, *values)]
    rows += [("x", 2023, 1.0, 5.0, 5.0, 1.0, 1.0), *_two_years("y", 0.0, 1.0, 1.0, 1.0)]
    found = {r.country_code: r for r in comparison.transition_groups(spark.createDataFrame(rows, PANEL)).collect()}
    assert set(found) == set(countries) and found["copy"].group_id == found["0"].group_id

    features = np.array([[np.log(found[c].gdp_per_capita), *found[c][2:5]] for c in countries])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)

    def spread(groups):
        parts = [scaled[np.array(groups) == g] for g in set(groups)]
        return sum(((p - p.mean(axis=0)) ** 2).sum() for p in parts)

    mine = [found[c].group_id for c in countries]
    assert spread(mine) <= 1.1 * min(spread((*g, g[0])) for g in itertools.product(range(4), repeat=9))
    wealth = [features[np.array(mine) == g, 0].mean() for g in (1, 2, 3, 4)]
    assert wealth == sorted(wealth)


def test_few_different_countries_form_a_group_each(spark):
    rows = [*_two_years("rich", 900.0, 5.0, 1.0, 1.0), *_two_years("poor", 90.0, 5.0, 1.0, 1.0), *_two_years("poor too", 90.0, 5.0, 1.0, 1.0)]
    found = comparison.transition_groups(spark.createDataFrame(rows, PANEL))
    assert {r.country_code: r.group_id for r in found.collect()} == {"rich": 2, "poor": 1, "poor too": 1}
    assert comparison.transition_groups(spark.createDataFrame([], PANEL)).count() == 0
