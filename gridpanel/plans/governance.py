"""Governed views of the gold marts, per caller.

Every mart is row-filtered by region entitlements on ``country_code``, except the growth
transition mart, which has no code column and is filtered on
``country_name`` (so only grants that hold a name reveal its rows). Only
the energy profile mart is masked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.sql_policy import MASK_FUNCTIONS, publish_secured_view, register_policy_functions
from gridpanel.operators.conform import computed_once
from gridpanel.operators.policy import ANALYST_GROUPS, BYPASS_GROUPS, Policy, caller_flags, caller_grants, secure
from gridpanel.plans import gold
from gridpanel.sinks import publish_per_caller
from gridpanel.session import work_dir
from gridpanel.sources.tables import read_table

# Policy bound to each gold mart.
BINDINGS: dict[str, Policy] = {
    "gold_energy_profile": Policy(
        "country_code",
        {"value": "thousands", "co2_intensity_gco2_per_kwh": "null", "share_of_generation_pct": "whole"},
    ),
    "gold_access_gap": Policy("country_code"),
    "gold_generation_share": Policy("country_code"),
    "gold_capacity_per_capita": Policy("country_code"),
    "gold_coal_decline_rate": Policy("country_code"),
    "gold_growth_transition": Policy("country_name"),
}


def _secured(spark: SparkSession, base: str, mart: str, policy: Policy | None = None) -> DataFrame:
    table = gold.GOLD_BUILDERS[mart](spark, base)
    return secure(
        table,
        policy or BINDINGS[mart],
        read_table(spark, base, "callers"),
        read_table(spark, base, "entitlements"),
    )


def caller_membership(spark: SparkSession, base: str) -> DataFrame:
    return caller_flags(read_table(spark, base, "callers"))


def entitled_countries(spark: SparkSession, base: str) -> DataFrame:
    return caller_grants(read_table(spark, base, "callers"), read_table(spark, base, "entitlements"))


def secured_energy_profile(spark: SparkSession, base: str) -> DataFrame:
    return _secured(spark, base, "gold_energy_profile")


def secured_access_gap(spark: SparkSession, base: str) -> DataFrame:
    return _secured(spark, base, "gold_access_gap")


def secured_generation_share(spark: SparkSession, base: str) -> DataFrame:
    return _secured(spark, base, "gold_generation_share")


def secured_capacity_per_capita(spark: SparkSession, base: str) -> DataFrame:
    return _secured(spark, base, "gold_capacity_per_capita")


def secured_coal_decline(spark: SparkSession, base: str) -> DataFrame:
    return _secured(spark, base, "gold_coal_decline_rate")


def secured_growth_transition(spark: SparkSession, base: str) -> DataFrame:
    return _secured(spark, base, "gold_growth_transition")


def energy_profile_by_group(spark: SparkSession, base: str) -> DataFrame:
    """The energy profile as each group with special rights sees it through the SQL policy functions."""
    register_policy_functions(spark, read_table(spark, base, "entitlements"))
    profile = gold.gold_energy_profile(spark, base)
    policy = BINDINGS["gold_energy_profile"]
    masks = {c: MASK_FUNCTIONS[kind] for c, kind in policy.masks.items()}
    seen = [
        publish_secured_view(spark, profile, f"energy_profile_{group}", [group], policy.row_key, masks)
        .select(F.lit(group).alias("analyst_group"), "*")
        for group in sorted({*ANALYST_GROUPS, *BYPASS_GROUPS})
    ]
    return reduce(DataFrame.unionByName, seen)


def masked_profile_unfiltered(spark: SparkSession, base: str) -> DataFrame:
    policy = BINDINGS["gold_energy_profile"].without_row_filter()
    return _secured(spark, base, "gold_energy_profile", policy)


def publish_audience_extracts(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write every caller's governed copy of all six marts; return ``mart, principal, rows``."""
    manifests = []
    for mart in BINDINGS:
        path = f"{out_dir.rstrip('/')}/{mart}"
        secured = _secured(spark, base, mart)
        publish_per_caller(secured, path)
        written = spark.read.schema(secured.schema).parquet(path)  # callers named 007 and 7 stay apart
        manifests.append(
            written.groupBy("principal").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(mart).alias("mart"), "principal", "rows"
            )
        )
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


def audience_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Publish the extracts under the session's work folder and return their manifest."""
    return publish_audience_extracts(spark, base, work_dir(spark, "audience_extracts"))


def access_audit(marts: dict[str, DataFrame], callers: DataFrame, entitlements: DataFrame) -> DataFrame:
    """How many rows of each mart every caller sees, and how many of their values are masked.

    Visibility and masked values come from the SQL policy functions. Each
    mart is reduced to one row per key of its row filter first, so the
    functions judge callers against keys, never against single rows. A
    caller who sees everything takes the mart's totals; the others are
    joined only to the keys granted to one of their groups.
    """
    register_policy_functions(callers.sparkSession, entitlements)
    none = F.array().cast("array<string>")
    summaries = []
    for mart, table in marts.items():
        policy = BINDINGS[mart]
        changed = [
            (~F.call_function(MASK_FUNCTIONS[kind], F.col(c), none).eqNullSafe(F.col(c))).cast("long")
            for c, kind in policy.masks.items()
        ]
        altered = F.sum(reduce(lambda a, b: a + b, changed, F.lit(0).cast("long")))
        by_key = table.groupBy(F.col(policy.row_key).alias("key")).agg(F.count("*").alias("rows"), altered.alias("altered"))
        summaries.append(by_key.select(F.lit(mart).alias("mart"), "*"))
    keys = computed_once(reduce(DataFrame.unionByName, summaries))
    totals = keys.groupBy("mart").agg(F.sum("rows").alias("total_rows"), F.sum("altered").alias("all_altered"))

    held = callers.select(
        "principal",
        "groups",
        F.call_function("sees_all_rows", F.col("groups")).alias("sees_all"),
        F.call_function("mask_sensitive_double", F.lit(0.0), F.col("groups")).isNull().alias("masked"),
    )
    granted = caller_grants(callers, entitlements).join(held.filter(~F.col("sees_all")), "principal")
    seen = granted.join(keys, F.col("country_code") == F.col("key"))
    seen = seen.filter(F.call_function("rls_region_filter", F.col("key"), F.col("groups")))
    seen = seen.groupBy("principal", "mart").agg(F.sum("rows").alias("rows"), F.sum("altered").alias("altered"))

    every = held.withColumn("mart", F.explode(F.array(*map(F.lit, marts))))
    joined = every.join(totals, "mart", "left").join(seen, ["principal", "mart"], "left")
    visible = F.when(F.col("sees_all"), F.col("total_rows")).otherwise(F.col("rows"))
    altered = F.when(F.col("sees_all"), F.col("all_altered")).otherwise(F.col("altered"))
    return joined.select(
        "principal",
        "mart",
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        F.coalesce(visible, F.lit(0)).alias("visible_rows"),
        F.when(F.col("masked"), F.coalesce(altered, F.lit(0))).otherwise(0).cast("long").alias("altered_values"),
    )


def policy_access_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit what each caller would see of the six gold marts, before they are published."""
    marts = {mart: gold.GOLD_BUILDERS[mart](spark, base) for mart in BINDINGS}
    return access_audit(marts, read_table(spark, base, "callers"), read_table(spark, base, "entitlements"))


# Reference SQL (DuckDB dialect).

_FLAGS_SQL = """
SELECT principal,
       coalesce(list_has_any(groups, ['senior_analysts', 'europe_analysts', 'americas_analysts']), false)
         AS is_analyst,
       coalesce(list_has_any(groups, ['senior_analysts', 'external_clients']), false) AS sees_all_rows
FROM callers
"""

CALLER_MEMBERSHIP_SQL = _FLAGS_SQL

ENTITLED_COUNTRIES_SQL = """
SELECT DISTINCT c.principal, e.country_code
FROM (SELECT principal, unnest(groups) AS g FROM callers) c
JOIN entitlements e ON e.analyst_group = c.g
"""


def _secured_sql(mart_sql: str, cols: list[str], key: str | None, masks: dict[str, str] | None = None) -> str:
    masks = masks or {}
    kinds = {
        "thousands": "round({c}, -3)",
        "null": "CAST(NULL AS DOUBLE)",
        "whole": "round({c}, 0)",
    }
    out = ", ".join(
        f"CASE WHEN f.is_analyst THEN m.{c} ELSE {kinds[masks[c]].format(c='m.' + c)} END AS {c}"
        if c in masks
        else f"m.{c}"
        for c in cols
    )
    bypass = "f.sees_all_rows" if key is not None else "true"
    sql = f"""
WITH m AS ({mart_sql}), f AS ({_FLAGS_SQL}), g AS ({ENTITLED_COUNTRIES_SQL})
SELECT f.principal, {out} FROM m JOIN f ON {bypass}
"""
    if key is not None:
        sql += f"""UNION ALL
SELECT f.principal, {out} FROM m JOIN f ON NOT f.sees_all_rows
JOIN g ON g.principal = f.principal AND g.country_code = m.{key}
"""
    return sql


_PROFILE_COLS = ["country_name", "country_code", "year", "value", "co2_intensity_gco2_per_kwh",
                 "share_of_generation_pct"]
_PROFILE_MASKS = {"value": "thousands", "co2_intensity_gco2_per_kwh": "null", "share_of_generation_pct": "whole"}

SECURED_ENERGY_PROFILE_SQL = _secured_sql(gold.GOLD_ENERGY_PROFILE_SQL, _PROFILE_COLS, "country_code",
                                          _PROFILE_MASKS)
MASKED_PROFILE_UNFILTERED_SQL = _secured_sql(gold.GOLD_ENERGY_PROFILE_SQL, _PROFILE_COLS, None, _PROFILE_MASKS)
SECURED_ACCESS_GAP_SQL = _secured_sql(
    gold.GOLD_ACCESS_GAP_SQL, ["country_name", "country_code", "year", "value", "share_of_generation_pct"],
    "country_code")
SECURED_GENERATION_SHARE_SQL = _secured_sql(
    gold.GOLD_GENERATION_SHARE_SQL,
    ["country_name", "country_code", "date", "energy_source", "energy_category", "share_of_generation_pct"],
    "country_code")
SECURED_CAPACITY_PER_CAPITA_SQL = _secured_sql(
    gold.GOLD_CAPACITY_PER_CAPITA_SQL,
    ["country_name", "country_code", "year", "capacity_gw", "value", "capacity_per_capita"], "country_code")
SECURED_COAL_DECLINE_SQL = _secured_sql(
    gold.GOLD_COAL_DECLINE_RATE_SQL,
    ["country_code", "country_name", "year", "share_of_generation_pct", "prev_share_pct", "coal_yoy_delta"],
    "country_code")
SECURED_GROWTH_TRANSITION_SQL = _secured_sql(
    gold.GOLD_GROWTH_TRANSITION_SQL,
    ["country_name", "year", "value", "prev_gdp", "gdp_growth_pct", "renewable_yoy_delta",
     "share_of_generation_pct"],
    "country_name")

_SECURED_SQL = {
    "gold_energy_profile": SECURED_ENERGY_PROFILE_SQL,
    "gold_access_gap": SECURED_ACCESS_GAP_SQL,
    "gold_generation_share": SECURED_GENERATION_SHARE_SQL,
    "gold_capacity_per_capita": SECURED_CAPACITY_PER_CAPITA_SQL,
    "gold_coal_decline_rate": SECURED_COAL_DECLINE_SQL,
    "gold_growth_transition": SECURED_GROWTH_TRANSITION_SQL,
}

_MART_SQL = {
    "gold_energy_profile": gold.GOLD_ENERGY_PROFILE_SQL,
    "gold_access_gap": gold.GOLD_ACCESS_GAP_SQL,
    "gold_generation_share": gold.GOLD_GENERATION_SHARE_SQL,
    "gold_capacity_per_capita": gold.GOLD_CAPACITY_PER_CAPITA_SQL,
    "gold_coal_decline_rate": gold.GOLD_COAL_DECLINE_RATE_SQL,
    "gold_growth_transition": gold.GOLD_GROWTH_TRANSITION_SQL,
}

POLICY_ACCESS_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT c.principal, '{mart}' AS mart, (SELECT count(*) FROM ({sql})) AS total_rows,
       (SELECT count(*) FROM ({_SECURED_SQL[mart]}) s WHERE s.principal = c.principal) AS visible_rows,
       """
    + (
        f"""(SELECT count(*) FILTER (WHERE round(m.value, -3) <> m.value)
                 + count(m.co2_intensity_gco2_per_kwh)
                 + count(*) FILTER (WHERE round(m.share_of_generation_pct, 0) <> m.share_of_generation_pct)
        FROM ({sql}) m JOIN ({_FLAGS_SQL}) f ON f.principal = c.principal AND NOT f.is_analyst
        WHERE f.sees_all_rows OR m.country_code IN (
          SELECT g.country_code FROM ({ENTITLED_COUNTRIES_SQL}) g WHERE g.principal = c.principal))"""
        if mart == "gold_energy_profile"
        else "0"
    )
    + " AS altered_values FROM callers c"
    for mart, sql in _MART_SQL.items()
)

AUDIENCE_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{mart}' AS mart, principal, count(*) AS rows FROM ({sql}) GROUP BY principal"
    for mart, sql in _SECURED_SQL.items()
)
