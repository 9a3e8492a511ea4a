"""Named data-quality rules: count failures, keep the rows.

A rule is a name and a SQL predicate. A predicate that evaluates to null
counts as a failure (plain negation would miss it). Counting is one
aggregation per dataset with partial aggregation, so a report over any
volume costs one pass and ships only a handful of numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule predicates, stated over silver column names.
RULES: dict[str, str] = {
    "valid_year": "year IS NOT NULL AND year >= 2015",
    "valid_country": "country_name IS NOT NULL",
    "valid_country_code": "country_code IS NOT NULL",
    "valid_generation": "generation_twh IS NOT NULL",
    "valid_date": "date IS NOT NULL",
    "valid_capacity": "capacity_gw IS NOT NULL",
    "valid_value": "value IS NOT NULL",
}

# Which rules guard which silver dataset.
DATASET_RULES: dict[str, tuple[str, ...]] = {
    "silver_country_yearly": ("valid_year", "valid_country", "valid_country_code"),
    "silver_generation_yearly": ("valid_year", "valid_country", "valid_generation"),
    "silver_generation_monthly": ("valid_date", "valid_country", "valid_generation"),
    "silver_capacity_monthly": ("valid_date", "valid_country", "valid_capacity"),
    "silver_indicators": ("valid_year", "valid_country", "valid_value"),
}


def passes(rule: str, rules: Mapping[str, str] = RULES) -> Column:
    """True when the row passes ``rule``; false when it fails or the predicate is null."""
    return F.coalesce(F.expr(rules[rule]), F.lit(False))


def rule_counts(
    df: DataFrame, dataset: str, rule_names: Sequence[str], rules: Mapping[str, str] = RULES
) -> DataFrame:
    """``dataset, rule, passed, failed``: one row per rule, from a single aggregation."""
    aggs = []
    for r in rule_names:
        aggs.append(F.count_if(passes(r, rules)).alias(f"p_{r}"))
    aggs.append(F.count(F.lit(1)).alias("__n"))
    counted = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("rule"), F.col(f"p_{r}").alias("passed"))
                for r in rule_names
            ]
        )
    ).alias("s")
    return counted.select(F.col("__n"), stacked).select(
        F.lit(dataset).alias("dataset"),
        F.col("s.rule").alias("rule"),
        F.col("s.passed").cast("bigint").alias("passed"),
        (F.col("__n") - F.col("s.passed")).cast("bigint").alias("failed"),
    )


def failed_rules(rule_names: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Sorted array of the names of the rules a row fails (empty when it passes all)."""
    flagged = F.array(*[F.when(~passes(r, rules), F.lit(r)) for r in rule_names])
    return F.array_sort(F.array_distinct(F.filter(flagged, lambda x: x.isNotNull())))


def observe_rules(
    df: DataFrame, name: str, rule_names: Sequence[str], rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Attach failure counters to ``df`` that Spark fills while the rows are written.

    The counts arrive with the write itself (``Observation.get``), so a
    dataset is checked without a second pass over it.
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~passes(r, rules)).alias(r) for r in rule_names]
    return df.observe(name, *metrics)
