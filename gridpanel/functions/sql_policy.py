"""Policy functions as SQL-bodied temporary functions, for readers who query in SQL.

``register_policy_functions`` installs three typed mask functions with a
``CASE`` body and a row-filter predicate whose body holds a correlated
``EXISTS`` over the entitlement view. Catalyst inlines them, so no Python
worker runs, and the ``EXISTS`` is decorrelated into a semi join. Open
source Spark has no group-membership function, so the caller's groups are
an explicit ``ARRAY<STRING>`` argument.

``publish_secured_view`` composes them into a governed temporary view of a
table; re-publishing with ``row_filter=False`` removes the filter and keeps
the masks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.policy import ANALYST_GROUPS, BYPASS_GROUPS


# The registered function for each kind of mask.
MASK_FUNCTIONS = {"null": "mask_sensitive_double", "thousands": "mask_gdp_double", "whole": "mask_share_pct_double"}


def _in_groups(names: Sequence[str]) -> str:
    return " OR ".join(f"coalesce(array_contains(groups, '{g}'), false)" for g in names)


def register_policy_functions(spark: SparkSession, entitlements: DataFrame, view: str = "policy_entitlements") -> None:
    """Create or replace the mask and row-filter functions for this session."""
    entitlements.createOrReplaceTempView(view)
    analyst = _in_groups(ANALYST_GROUPS)
    bypass = _in_groups(BYPASS_GROUPS)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION mask_sensitive_double(value DOUBLE, groups ARRAY<STRING>)
        RETURNS DOUBLE RETURN CASE WHEN {analyst} THEN value ELSE CAST(NULL AS DOUBLE) END"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION mask_gdp_double(value DOUBLE, groups ARRAY<STRING>)
        RETURNS DOUBLE RETURN CASE WHEN {analyst} THEN value ELSE round(value, -3) END"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION mask_share_pct_double(value DOUBLE, groups ARRAY<STRING>)
        RETURNS DOUBLE RETURN CASE WHEN {analyst} THEN value ELSE round(value, 0) END"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION sees_all_rows(groups ARRAY<STRING>)
        RETURNS BOOLEAN RETURN {bypass}"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION rls_region_filter(key STRING, groups ARRAY<STRING>)
        RETURNS BOOLEAN RETURN sees_all_rows(groups) OR EXISTS (
          SELECT 1 FROM {view} e WHERE e.country_code = key AND array_contains(groups, e.analyst_group))"""
    )


def publish_secured_view(
    spark: SparkSession,
    table: DataFrame,
    name: str,
    groups: Sequence[str],
    key_col: str | None = "country_code",
    masks: Mapping[str, str] | None = None,
    row_filter: bool = True,
) -> DataFrame:
    """Publish ``table`` for one caller as temporary view ``name``; return the view.

    ``masks`` maps a column to one of the registered mask functions. The
    row filter is applied in the same query, before the projection that
    masks, so hidden rows never reach the masks. Group names are passed as
    values, never as SQL text.
    """
    held = F.array(*(F.lit(g) for g in groups)).cast("array<string>")
    seen = table.filter(F.call_function("rls_region_filter", F.col(key_col), held)) if row_filter and key_col else table
    masks = masks or {}
    seen.select(
        *(F.call_function(masks[c], F.col(c), held).alias(c) if c in masks else F.col(c) for c in table.columns)
    ).createOrReplaceTempView(name)
    return spark.table(name)
