"""Global ordering operators that stay distributed.

``with_position`` numbers every row of a DataFrame in a total order
without funnelling the rows through one task: the data is range-partitioned
and sorted, materialised once under the checkpoint folder (so a lost
executor recomputes nothing that could reorder ties), each partition's
row count is gathered (one small row per partition, the only thing that
is broadcast), and every row's position is its partition's offset plus
its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.session import checkpoint_root


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based BIGINT ``name`` column numbering rows in ``order``."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local_index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__off") + local_index + F.lit(1)).cast("bigint"))
        .drop("__pid", "__mid", "__off")
    )
