"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (``a``, ``b``).

    Alternating large-star and small-star steps (Kiveris et al. 2014) turn
    every component into a star around its smallest node, in a number of
    steps that is logarithmic in practice. Every step is written to the
    checkpoint folder. Null nodes and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)

    def step(pairs: DataFrame, large: bool) -> DataFrame:
        if large:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = pairs.groupBy("a").agg(F.min("b").alias("m"))
        joined = pairs.join(lowest, "a").select("a", "b", F.least("a", "m").alias("m"))
        if large:  # larger neighbours move to the smallest neighbour
            moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:  # a node and its smaller neighbours move to the smallest of them
            moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    def print_of(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.where(edges["a"].isNotNull() & edges["b"].isNotNull() & (F.col("a") != F.col("b"))).distinct().checkpoint()
    before = print_of(pairs)
    while before[0]:
        pairs = step(step(pairs, large=True), large=False).checkpoint()
        after = print_of(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
