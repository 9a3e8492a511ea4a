"""Row filters and column masks that produce each audience's copy of a table.

Open-source Spark has no catalog-enforced row filters or masks, so a policy
is applied as a transform: the result holds one row per (caller, visible
row), masked for that caller, and is published per caller.

The row filter is an equi-join, never a cross join. Every caller gets
*access keys*: ``*`` for callers whose groups bypass the filter, otherwise
``=<value>`` for each value granted to one of its groups (deduplicated, so
repeated grants never repeat a row). Every table row offers two keys, ``*``
and ``=<its key column>``, and the join matches them. The ``*`` key, which
every row carries, is spread over ``salt_buckets`` sub-keys by a hash of the
row, and only its few access rows are repeated for each; grants stay as they
are. Adaptive execution splits a country that outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions import contains_any

# Groups whose members see exact values through masks.
ANALYST_GROUPS = ("senior_analysts", "europe_analysts", "americas_analysts")
# Groups whose members see every row, whatever the entitlements say.
BYPASS_GROUPS = ("senior_analysts", "external_clients")

BYPASS_KEY = "*"


def caller_flags(callers: DataFrame) -> DataFrame:
    """``principal, is_analyst, sees_all_rows`` per caller; null or empty groups grant nothing."""
    return callers.select(
        "principal",
        contains_any("groups", ANALYST_GROUPS).alias("is_analyst"),
        contains_any("groups", BYPASS_GROUPS).alias("sees_all_rows"),
    )


def spread_of(df: DataFrame) -> int:
    """Sub-keys for a hot join key: as many as the session's shuffle partitions, which follow the data's size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def caller_grants(callers: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Distinct ``principal, country_code`` granted through the caller's groups (text kept as granted).

    The join key (a group name) has only a handful of values, so grants are
    spread over sub-keys by country, and memberships repeated for each.
    """
    salts = spread_of(callers)
    memberships = (
        callers.select("principal", F.explode(F.array_distinct("groups")).alias("analyst_group"))
        .filter(F.col("analyst_group").isNotNull())
    )
    repeated = memberships.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    grants = entitlements.select(
        "analyst_group", "country_code", F.pmod(F.xxhash64("country_code"), F.lit(salts)).cast("int").alias("__salt")
    )
    return grants.join(repeated, ["analyst_group", "__salt"]).select("principal", "country_code").distinct()


def access_keys(callers: DataFrame, entitlements: DataFrame, filtered: bool = True) -> DataFrame:
    """``principal, is_analyst, access_key``: the keys under which each caller may see rows.

    With ``filtered=False`` every caller gets the bypass key (masks still
    apply), which is the policy once row filters are removed.
    """
    flags = caller_flags(callers)
    if not filtered:
        return flags.select("principal", "is_analyst", F.lit(BYPASS_KEY).alias("access_key"))
    bypass = flags.filter("sees_all_rows").select("principal", "is_analyst", F.lit(BYPASS_KEY).alias("access_key"))
    restricted = flags.filter(~F.col("sees_all_rows")).select("principal", "is_analyst")
    granted = caller_grants(callers, entitlements).join(restricted, "principal").select(
        "principal", "is_analyst", F.concat(F.lit("="), F.col("country_code")).alias("access_key")
    )
    return bypass.unionByName(granted)


def visible_rows(
    table: DataFrame,
    access: DataFrame,
    key_col: str | None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """``principal, is_analyst`` plus every column of each row the caller may see.

    With ``key_col`` None only the bypass key is offered. Identical table
    rows stay repeated; each visible row appears once per caller. The salt
    is part of the join key, so the join stays an equi-join even when every
    caller holds only the bypass key.
    """
    salt_buckets = salt_buckets or 8 * spread_of(table)  # several to a partition, which evens out their sizes
    cols = table.columns
    keys = [F.lit(BYPASS_KEY)]
    if key_col is not None:
        keys.append(F.concat(F.lit("="), F.col(key_col)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt_buckets)).cast("int")
    everyone = F.col("__key") == BYPASS_KEY
    offered = (
        table.select("*", F.explode(F.array(*keys)).alias("__key"))
        .filter(F.col("__key").isNotNull())
        .withColumn("__salt", F.when(everyone, salt).otherwise(0))
    )
    last = F.when(F.col("access_key") == BYPASS_KEY, salt_buckets - 1).otherwise(0)
    spread = access.select(
        "principal",
        "is_analyst",
        F.col("access_key").alias("__key"),
        F.explode(F.sequence(F.lit(0), last)).alias("__salt"),
    )
    # A merge join repeats its right rows for each left row: a caller's rows follow each other, which suits writers.
    return spread.join(offered.hint("merge"), ["__key", "__salt"]).select("principal", "is_analyst", *cols)


# Mask kinds: what a caller who is not an analyst sees instead of the value.
MASKS: dict[str, Callable[[Column], Column]] = {
    "null": lambda c: F.lit(None).cast("double"),
    "thousands": lambda c: F.round(c, -3),
    "whole": lambda c: F.round(c, 0),
}


def masked(col: str, kind: str) -> Column:
    """The column as seen by the caller: exact for analysts, masked otherwise; nulls stay null."""
    return F.when(F.col("is_analyst"), F.col(col)).otherwise(MASKS[kind](F.col(col))).alias(col)


@dataclass(frozen=True)
class Policy:
    """What is bound to one table: the column the row filter compares with grants, and masks."""

    row_key: str | None = "country_code"
    masks: Mapping[str, str] = field(default_factory=dict)

    def without_row_filter(self) -> Policy:
        return replace(self, row_key=None)


def secure(
    table: DataFrame,
    policy: Policy,
    callers: DataFrame,
    entitlements: DataFrame,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Each caller's governed copy of ``table``: rows filtered first, then columns masked."""
    access = access_keys(callers, entitlements, filtered=policy.row_key is not None)
    rows = visible_rows(table, access, policy.row_key, salt_buckets)
    out = [masked(c, policy.masks[c]) if c in policy.masks else F.col(c) for c in table.columns]
    return rows.select("principal", *out)
