"""Batch scans of the raw feed tables.

Every table is read with its declared schema so a drifting file fails at
planning time instead of producing silently retyped columns. Parquet
projection and filter pushdown still apply: callers select and filter on
the returned DataFrame and Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ENTITY = [
    T.StructField("entity", T.StringType()),
    T.StructField("entity_code", T.StringType()),
    T.StructField("is_aggregate_entity", T.BooleanType()),
    T.StructField("date", T.StringType()),
]
_SERIES = [
    T.StructField("series", T.StringType()),
    T.StructField("is_aggregate_series", T.BooleanType()),
]
_LOAD = [
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source", T.StringType()),
]


def _feed(*measures: str, series: bool = True) -> T.StructType:
    fields = list(_ENTITY) + (list(_SERIES) if series else [])
    fields += [T.StructField(m, T.DoubleType()) for m in measures]
    return T.StructType(fields + list(_LOAD))


# The six energy feeds as landed in bronze.
ENERGY_FEEDS: dict[str, T.StructType] = {
    "generation_monthly": _feed("generation_twh", "share_of_generation_pct"),
    "generation_yearly": _feed("generation_twh", "share_of_generation_pct"),
    "capacity_monthly": _feed("capacity_gw", "capacity_w_per_capita"),
    "emissions_yearly": _feed("emissions_mtco2"),
    "intensity_yearly": _feed("emissions_intensity_gco2_per_kwh", series=False),
    "demand_yearly": _feed("demand_twh", "demand_mwh_per_capita", series=False),
}

MONTHLY_FEEDS = ("generation_monthly", "capacity_monthly")

INDICATOR_LANDING = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)

INDICATOR_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("country_codes", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ENERGY_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("request_path", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ENTITLEMENTS = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("analyst_group", T.StringType())]
)

CALLERS = T.StructType(
    [
        T.StructField("principal", T.StringType()),
        T.StructField("groups", T.ArrayType(T.StringType())),
    ]
)

COUNTRY_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    **ENERGY_FEEDS,
    "indicator_landing": INDICATOR_LANDING,
    "indicator_responses": INDICATOR_RESPONSES,
    "energy_responses": ENERGY_RESPONSES,
    "entitlements": ENTITLEMENTS,
    "callers": CALLERS,
    "country_aliases": COUNTRY_ALIASES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<base>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
