"""Match the two feeds' country codes through the responses that hold both.

The marts match countries by name, so every spelling that the energy feeds
don't use loses its indicator rows. Each indicator record also carries the
code that the energy feeds use; the crosswalk collects these pairs and
counts, per country, the rows that matching by name loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.conform import countries_only
from gridpanel.session import work_dir
from gridpanel.sinks import write_snapshot
from gridpanel.sources.payloads import paired_codes
from gridpanel.sources.tables import read_table


def crosswalk(pairs: DataFrame, landing: DataFrame, generation: DataFrame) -> DataFrame:
    """Per country code of ``landing``: its energy code, if ``pairs`` hold exactly one, and its rows lost by name.

    A row is lost if its country is none of the names that ``generation``
    has for the energy code. A code without any name there loses nothing.
    """
    candidates = pairs.groupBy("country_code").agg(F.count("*").alias("candidates"), F.min("energy_code").alias("code"))
    codes = candidates.select("country_code", "candidates", F.when(F.col("candidates") == 1, F.col("code")).alias("energy_code"))
    names = (
        countries_only(generation)
        .filter(F.col("entity").isNotNull() & F.col("entity_code").isNotNull())
        .select(F.col("entity_code").alias("energy_code"), F.col("entity").alias("country"))
        .distinct()
    )
    named = names.groupBy("energy_code").agg(F.count("*").alias("names"))
    # Counted per spelling first, so a country with very many rows meets the joins as a few.
    spellings = landing.groupBy("country_code", "country").agg(F.count("*").alias("rows"))
    matched = (
        spellings.join(codes, "country_code", "left")
        .join(named, "energy_code", "left")
        .join(names.withColumn("same", F.lit(True)), ["energy_code", "country"], "left")
    )
    lost = F.when(F.col("names").isNotNull() & F.col("same").isNull(), F.col("rows")).otherwise(0)
    return matched.groupBy("country_code").agg(
        F.max("energy_code").alias("energy_code"),
        F.coalesce(F.max("candidates"), F.lit(0)).alias("candidates"),
        F.sum("rows").alias("landing_rows"),
        F.sum(lost).alias("lost_rows"),
    )


def country_code_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """The crosswalk of both feeds, written to the work folder."""
    codes = crosswalk(
        paired_codes(read_table(spark, base, "indicator_responses")),
        read_table(spark, base, "indicator_landing"),
        read_table(spark, base, "generation_yearly"),
    )
    path = work_dir(spark, "country_code_crosswalk")
    write_snapshot(codes, path)
    return spark.read.schema(codes.schema).parquet(path)


# Reference SQL (DuckDB dialect).

COUNTRY_CODE_CROSSWALK_SQL = """
WITH records AS (
  SELECT unnest(json_extract(body, '$[1][*]')) AS r FROM indicator_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$[1]') = 'ARRAY'),
pairs AS (SELECT DISTINCT r->'country'->>'id' AS code, r->>'countryiso3code' AS energy FROM records),
codes AS (
  SELECT code, count(*) AS candidates, CASE WHEN count(*) = 1 THEN min(energy) END AS energy_code
  FROM pairs WHERE code <> '' AND energy <> '' GROUP BY code),
names AS (SELECT DISTINCT entity_code, entity FROM generation_yearly WHERE NOT is_aggregate_entity AND entity IS NOT NULL)
SELECT l.country_code, c.energy_code, coalesce(c.candidates, 0) AS candidates, count(*) AS landing_rows,
  count(*) FILTER (c.energy_code IN (SELECT entity_code FROM names WHERE entity_code IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM names n WHERE n.entity_code = c.energy_code AND n.entity = l.country)) AS lost_rows
FROM indicator_landing l LEFT JOIN codes c ON c.code = l.country_code
GROUP BY ALL
"""
