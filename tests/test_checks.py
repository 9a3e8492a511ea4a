"""Reconciliations, consistency checks and feed monitoring against reference SQL and laws."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import assert_same

from gridpanel.plans import checks as c

CASES = [
    ("monthly_yearly_reconciliation_query", c.MONTHLY_YEARLY_RECONCILIATION_SQL),
    ("share_consistency_check_query", c.SHARE_CONSISTENCY_CHECK_SQL),
    ("subtotal_consistency_query", c.SUBTOTAL_CONSISTENCY_SQL),
    ("intensity_reconciliation_query", c.INTENSITY_RECONCILIATION_SQL),
    ("net_import_estimate_query", c.NET_IMPORT_ESTIMATE_SQL),
    ("capacity_factor_query", c.CAPACITY_FACTOR_SQL),
    ("rolling_12m_generation_query", c.ROLLING_12M_GENERATION_SQL),
    ("generation_yoy_by_fuel_query", c.GENERATION_YOY_BY_FUEL_SQL),
    ("peak_generation_month_query", c.PEAK_GENERATION_MONTH_SQL),
    ("global_generation_rollup_query", c.GLOBAL_GENERATION_ROLLUP_SQL),
    ("name_join_losses_query", c.NAME_JOIN_LOSSES_SQL),
    ("revision_history_query", c.REVISION_HISTORY_SQL),
    ("indicator_revisions_query", c.INDICATOR_REVISIONS_SQL),
    ("duplicate_rows_report_query", c.DUPLICATE_ROWS_REPORT_SQL),
    ("reporting_coverage_query", c.REPORTING_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_checks_match_reference(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(c, fn)(spark, base), duck(base), sql)


def test_approx_reporting_entities_within_five_percent(spark, sf01):
    con = duck(sf01)
    from gridpanel.sources.tables import ENERGY_FEEDS

    exact = {}
    for t in ENERGY_FEEDS:
        for year, n in con.execute(
            f"SELECT CAST(substr(date, 1, 4) AS INTEGER), count(DISTINCT entity_code) FROM {t} "
            "WHERE is_aggregate_entity = false AND entity_code IS NOT NULL AND regexp_matches(date, '^[0-9]{4}') "
            "GROUP BY 1"
        ).fetchall():
            exact[(t, year)] = n
    got = {(r.dataset, r.year): r.approx_countries for r in c.approx_reporting_entities_query(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_duplicate_report_laws(spark, odd):
    for r in c.duplicate_rows_report_query(spark, odd).collect():
        assert r.distinct_keys <= r.distinct_rows <= r.total_rows
