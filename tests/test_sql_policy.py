"""SQL-bodied policy functions agree with the DataFrame policy; snapshots carry comments."""

from __future__ import annotations

from pyspark.sql import functions as F
from gridpanel.functions.sql_policy import publish_secured_view, register_policy_functions
from gridpanel.operators.policy import secure
from gridpanel.plans import gold, governance
from gridpanel.sinks import write_table
from gridpanel.sources.tables import read_table


def test_sql_functions_match_dataframe_policy(spark, sf01):
    mart = gold.gold_energy_profile(spark, sf01)
    grants = read_table(spark, sf01, "entitlements")
    register_policy_functions(spark, grants)
    callers = read_table(spark, sf01, "callers").collect()
    policy = governance.BINDINGS["gold_energy_profile"]
    masks = {"value": "mask_gdp_double", "co2_intensity_gco2_per_kwh": "mask_sensitive_double",
             "share_of_generation_pct": "mask_share_pct_double"}
    frame = secure(mart, policy, read_table(spark, sf01, "callers"), grants)
    for caller in callers[:12]:
        groups = [g for g in (caller.groups or []) if g is not None]
        view = publish_secured_view(spark, mart, f"profile_{caller.principal}", groups, "country_code", masks)
        want = sorted(map(tuple, frame.filter(F.col("principal") == caller.principal).drop("principal").collect()),
                      key=repr)
        got = sorted(map(tuple, view.collect()), key=repr)
        assert got == want, caller.principal


def test_unbound_row_filter_keeps_masks(spark, sf001):
    mart = gold.gold_energy_profile(spark, sf001)
    register_policy_functions(spark, read_table(spark, sf001, "entitlements"))
    masks = {"co2_intensity_gco2_per_kwh": "mask_sensitive_double"}
    view = publish_secured_view(spark, mart, "profile_open", ["external_clients"], None, masks, row_filter=False)
    assert view.count() == mart.count()
    assert view.filter(F.col("co2_intensity_gco2_per_kwh").isNotNull()).count() == 0


def test_table_comment(spark):
    df = spark.createDataFrame([(1,)], "x int")
    write_table(df, "gridpanel_comment_check", comment="Country's yearly metrics")
    rows = spark.sql("DESCRIBE TABLE EXTENDED gridpanel_comment_check").collect()
    assert any(r.col_name == "Comment" and r.data_type == "Country's yearly metrics" for r in rows)
