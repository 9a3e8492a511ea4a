"""Deal documents out to shards of near equal size, keeping equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first,
each go to the shard with the least bytes so far, kept in a heap. Only
groups above a fixed fraction of the total are scheduled one by one; there
can be no more of them than that fraction allows. All smaller groups are
hashed into a fixed number of bundles, which are scheduled like groups. So
the driver handles a bounded list however many documents there are, and
shards differ by about one small bundle unless a single group outweighs a
whole shard.

Null texts count as empty. Repeated rows are equal texts; each gets a slot
of its own. Ids play no part, so they may be null or repeated.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.llm.texts import read
from gridpanel.session import checkpoint_root

BUNDLES_PER_SHARD = 256


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of every item in ``sizes``, a list of (item, size)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and ``slot``.

    Slots count from 0 without gaps in every shard.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    content = F.coalesce(F.col(text), F.lit(""))
    # Written once: the text is read a single time, and row numbers stay the same if a task runs again.
    rows = docs.select(
        F.col(id_column),
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("__group"),
        F.monotonically_increasing_id().alias("__row"),
    ).checkpoint()

    total = rows.agg(F.sum("size")).first()[0] or 0
    bundles = shards * BUNDLES_PER_SHARD
    # A large group is an item of its own; a bundle's number is below the count of bundles.
    groups = rows.groupBy("__group").agg(F.sum("size").alias("__size"))
    large = groups.where(F.col("__size") > total / bundles)
    bundle = F.pmod(F.hash("__group"), F.lit(bundles))
    small = groups.where(F.col("__size") <= total / bundles).groupBy(bundle.alias("__bundle")).agg(F.sum("__size"))
    large_items = [(group, size) for group, size in large.collect()]
    items = [(i, size) for i, size in small.collect()]
    items += [(bundles + i, size) for i, (_, size) in enumerate(sorted(large_items))]
    placed = schedule(items, shards)

    of_large = spark.createDataFrame(
        [(group, placed[bundles + i]) for i, (group, _) in enumerate(sorted(large_items))], "__group long, __own int"
    )
    of_bundle = spark.createDataFrame(
        [(i, shard) for i, shard in placed.items() if i < bundles], "__bundle int, __shared int"
    )
    placed_rows = (
        rows.withColumn("__bundle", bundle)
        .join(F.broadcast(of_large), "__group", "left")
        .join(F.broadcast(of_bundle), "__bundle", "left")
    )
    sharded = placed_rows.select(
        id_column, "size", "text_crc32", "__row",
        F.coalesce("__own", "__shared").alias("shard"),
        F.shiftright("__row", 33).alias("__part"),
    )
    # Slots: rows of earlier partitions first, then the order within the partition.
    counts = sharded.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("shard", "__part").orderBy("__row")
    numbered = sharded.withColumn("__at", F.row_number().over(inside)).join(offsets, ["shard", "__part"])
    return numbered.select(
        id_column, "size", "text_crc32", "shard", (F.col("__before") + F.col("__at") - 1).cast("long").alias("slot")
    )


def shards_of_documents(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document; the law kept is near equal bytes per shard."""
    dealt = assign_shards(read(spark, base_dir, "documents"), shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
