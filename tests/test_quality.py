"""Quality report and quarantine against reference SQL, and their counting laws."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import assert_same

from gridpanel.plans import quality as q


@pytest.mark.parametrize("fn,sql", [("silver_quality_report", q.SILVER_QUALITY_REPORT_SQL),
                                    ("quarantine_invalid_rows", q.QUARANTINE_INVALID_ROWS_SQL)])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_reference(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(q, fn)(spark, base), duck(base), sql)


def test_report_has_fifteen_rows_that_add_up(spark, odd):
    from gridpanel.plans import silver

    rows = q.silver_quality_report(spark, odd).collect()
    assert len(rows) == 15
    sizes = {name: build(spark, odd).count() for name, build in silver.SILVER_BUILDERS.items()}
    for r in rows:
        assert r.passed + r.failed == sizes[r.dataset]
