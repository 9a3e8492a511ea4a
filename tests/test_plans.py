"""Physical-plan checks: no Cartesian products, no Python evaluation, no unbounded single-task steps."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from gridpanel.plans import analysis, checks, gold, governance, panel, quality, silver, transition, vintages

QUERIES = {
    **{f"silver.{k}": v for k, v in silver.SILVER_BUILDERS.items()},
    **{f"gold.{k}": v for k, v in gold.GOLD_BUILDERS.items()},
    "gold.coal_decline_ranking_query": gold.coal_decline_ranking_query,
    "panel.country_standardize": panel.country_standardize,
    "panel.panel_from": panel.panel_from,
    **{f"analysis.{k}": getattr(analysis, k) for k in dir(analysis) if k.endswith("_query")},
    **{f"transition.{k}": getattr(transition, k) for k in dir(transition) if k.endswith("_query")},
    "vintages.panel_vintage_changes": vintages.panel_vintage_changes,
    **{f"checks.{k}": getattr(checks, k) for k in dir(checks) if k.endswith("_query")},
    **{f"governance.{k}": getattr(governance, k) for k in (
        "caller_membership", "entitled_countries", "secured_energy_profile", "secured_access_gap",
        "secured_generation_share", "secured_capacity_per_capita", "secured_coal_decline",
        "secured_growth_transition", "masked_profile_unfiltered", "policy_access_audit")},
    "quality.silver_quality_report": quality.silver_quality_report,
    "quality.quarantine_invalid_rows": quality.quarantine_invalid_rows,
}

# Steps that gather into one partition but only over bounded inputs: global
# aggregates after partial aggregation (one row per partition) and the
# per-partition offsets of a global numbering.
BOUNDED_SINGLE_PARTITION = {
    "gold.coal_decline_ranking_query",
    "checks.duplicate_rows_report_query",
    "quality.silver_quality_report",
}
# Windows without a partition key, over inputs of at most a few rows per
# partition or per list (top-10 lists).
BOUNDED_GLOBAL_WINDOW = {"gold.coal_decline_ranking_query", "analysis.coal_top_bottom_query"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, sf001, name):
    plan = _plan(QUERIES[name](spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
    if name not in BOUNDED_GLOBAL_WINDOW:
        assert not re.search(r"Window \[.*?\], \[\], \[", plan), f"{name} has a window without partition key"
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(gold.coal_shares(silver.generation_yearly_from(spark, sf001)))
    assert "PushedFilters: [IsNotNull(is_aggregate_entity), IsNotNull(is_aggregate_series)" in plan
    scanned = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scanned and all("_source" not in cols for cols in scanned)
