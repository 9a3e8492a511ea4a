"""Quality report and quarantine side table for the five silver datasets.

Failing rows stay in silver; the report counts them per rule and the
quarantine lists them with the names of the rules they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.quality import DATASET_RULES, failed_rules, rule_counts
from gridpanel.plans import silver


def quality_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """``dataset, rule, passed, failed`` for every rule applied to every given silver dataset."""
    out = None
    for name, df in datasets.items():
        part = rule_counts(df, name, DATASET_RULES[name])
        out = part if out is None else out.unionByName(part)
    return out


def _period(df: DataFrame) -> F.Column:
    if "year" in df.columns:
        return F.col("year").cast("string")
    return F.date_format("date", "yyyy-MM-dd")


def _series(name: str) -> F.Column:
    if name == "silver_indicators":
        return F.col("indicator")
    if name == "silver_country_yearly":
        return F.lit(None).cast("string")
    return F.col("energy_source")


def quarantine(datasets: dict[str, DataFrame]) -> DataFrame:
    """Every silver row failing at least one rule, with the sorted names of the rules it fails."""
    out = None
    for name, df in datasets.items():
        part = (
            df.select(
                F.lit(name).alias("dataset"),
                "country_name",
                _period(df).alias("period"),
                _series(name).alias("series"),
                failed_rules(DATASET_RULES[name]).alias("failed_rules"),
            )
            .filter(F.size("failed_rules") > 0)
        )
        out = part if out is None else out.unionByName(part)
    return out


def _silver(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: build(spark, base) for name, build in silver.SILVER_BUILDERS.items()}


def silver_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality_report(_silver(spark, base))


def quarantine_invalid_rows(spark: SparkSession, base: str) -> DataFrame:
    return quarantine(_silver(spark, base))


# Reference SQL (DuckDB dialect).

_RULE_SQL = {
    "valid_year": "year IS NOT NULL AND year >= 2015",
    "valid_country": "country_name IS NOT NULL",
    "valid_country_code": "country_code IS NOT NULL",
    "valid_generation": "generation_twh IS NOT NULL",
    "valid_date": "date IS NOT NULL",
    "valid_capacity": "capacity_gw IS NOT NULL",
    "valid_value": "value IS NOT NULL",
}

_SILVER_SQL = {
    "silver_country_yearly": silver.SILVER_COUNTRY_YEARLY_SQL,
    "silver_generation_yearly": silver.SILVER_GENERATION_YEARLY_SQL,
    "silver_generation_monthly": silver.SILVER_GENERATION_MONTHLY_SQL,
    "silver_capacity_monthly": silver.SILVER_CAPACITY_MONTHLY_SQL,
    "silver_indicators": silver.SILVER_INDICATORS_SQL,
}

SILVER_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, '{rule}' AS rule, "
    f"count(*) FILTER (WHERE coalesce({_RULE_SQL[rule]}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({_RULE_SQL[rule]}, false)) AS failed FROM ({sql})"
    for name, sql in _SILVER_SQL.items()
    for rule in DATASET_RULES[name]
)


def _quarantine_part(name: str, sql: str) -> str:
    period = "CAST(year AS VARCHAR)" if name in (
        "silver_country_yearly", "silver_generation_yearly", "silver_indicators") else "strftime(date, '%Y-%m-%d')"
    series = {"silver_indicators": "indicator", "silver_country_yearly": "CAST(NULL AS VARCHAR)"}.get(
        name, "energy_source")
    rules = sorted(DATASET_RULES[name])
    flags = ", ".join(f"CASE WHEN NOT coalesce({_RULE_SQL[r]}, false) THEN '{r}' END" for r in rules)
    return (
        f"SELECT '{name}' AS dataset, country_name, {period} AS period, {series} AS series, "
        f"list_filter([{flags}], lambda x: x IS NOT NULL) AS failed_rules FROM ({sql})"
    )


QUARANTINE_INVALID_ROWS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _quarantine_part(n, s) for n, s in _SILVER_SQL.items()
) + ") WHERE len(failed_rules) > 0"
