"""Per-group ranks, tiles and exact medians without one task per group.

A window partitioned only by a coarse key (a year, a metric) sends every
row of that key to one task. These operators number rows within groups
with a distributed sort instead: rows are range-partitioned and sorted by
group and order, materialised once under the checkpoint folder, and each
row's position is its group's offset in its partition (from a small table
with one row per partition and group) plus its index inside the
partition. Ranks with ties, dense ranks, tiles and medians are all derived
from those positions with ordinary aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.session import checkpoint_root

# An ordering: column name and True for ascending (nulls first) or False
# for descending (nulls last), as in SQL defaults.
Order = Sequence[tuple[str, bool]]


def _sort_exprs(group: Sequence[str], order: Order) -> list[Column]:
    exprs = [F.col(g).asc_nulls_first() for g in group]
    exprs += [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    return exprs


def _join_back(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null-safe equi-join on ``cols`` keeping ``left``'s copies of them."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols], F.lit(True))
    return left.join(r, cond).drop(*[f"__r_{c}" for c in cols])


def _sorted_once(df: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """``df`` sorted over the cluster and stored, with each row's partition and place in it."""
    checkpoint_root(df.sparkSession)
    frozen = df.orderBy(*_sort_exprs(group, order)).checkpoint(eager=True)
    return frozen.select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))


def numbered(df: DataFrame, group: Sequence[str], order: Order, pos: str = "__pos", size: str = "__n") -> DataFrame:
    """``df`` with 1-based row numbers ``pos`` within each group in ``order``, and the group ``size``."""
    tagged = _sorted_once(df, group, order)
    pieces = tagged.groupBy("__pid", *group).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__mid").alias("__first")
    )
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "__pid",
        *group,
        "__first",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"),
        F.sum("__cnt").over(Window.partitionBy(*group)).alias(size),
    )
    joined = _join_back(tagged, offsets, ["__pid", *group])
    return joined.withColumn(pos, F.col("__off") + F.col("__mid") - F.col("__first") + F.lit(1)).drop(
        "__pid", "__mid", "__first", "__off"
    )


def rank(df: DataFrame, group: Sequence[str], order: Order, out: str = "rank") -> DataFrame:
    """SQL ``rank()``: 1 plus the number of rows of the group ordered strictly before (ties share)."""
    keys = list(group) + [c for c, _ in order]
    n = numbered(df, group, order)
    firsts = n.groupBy(*keys).agg(F.min("__pos").alias(out))
    return _join_back(n.drop("__pos", "__n"), firsts, keys).withColumn(out, F.col(out).cast("int"))


def dense_rank(df: DataFrame, group: Sequence[str], order: Order, out: str = "dense_rank") -> DataFrame:
    """SQL ``dense_rank()``: the position of the row's value among the group's distinct values."""
    keys = list(group) + [c for c, _ in order]
    distinct = numbered(df.select(*keys).distinct(), group, order, pos=out).drop("__n")
    return _join_back(df, distinct, keys).withColumn(out, F.col(out).cast("int"))


def ntile(df: DataFrame, group: Sequence[str], order: Order, tiles: int, out: str = "ntile") -> DataFrame:
    """SQL ``ntile(tiles)``: consecutive tiles whose sizes differ by at most one, larger tiles first."""
    n = numbered(df, group, order)
    q = F.floor(F.col("__n") / tiles)
    rem = F.col("__n") - q * tiles
    big = rem * (q + 1)
    tile = F.when(F.col("__pos") <= big, F.floor((F.col("__pos") - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor(F.try_divide(F.col("__pos") - big - 1, q)) + 1
    )
    return n.withColumn(out, tile.cast("int")).drop("__pos", "__n")


def median(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact median of non-null ``value`` per group: the middle value or the mean of the two middles."""
    n = numbered(df.select(*group, value).filter(F.col(value).isNotNull()), group, [(value, True)])
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    picked = n.filter((F.col("__pos") == lo) | (F.col("__pos") == hi))
    agg = picked.groupBy(*group).agg(
        F.min(F.when(F.col("__pos") == lo, F.col(value))).alias("__lo"),
        F.min(F.when(F.col("__pos") == hi, F.col(value))).alias("__hi"),
    )
    return agg.select(*group, (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.lit(0.5)).alias(out))


def previous_in_group(df: DataFrame, group: Sequence[str], order: Order, value: str, out: str) -> DataFrame:
    """``value`` of the previous row of the group in ``order`` (null on the first), for groups of any size.

    Equivalent to ``lag`` over a window partitioned by ``group``, but the
    rows are numbered with a distributed sort and each row is joined to the
    row numbered one before it, so a group larger than a task can hold is
    still processed in parallel.
    """
    n = numbered(df, group, order).drop("__n")
    prev = n.select(*group, (F.col("__pos") + F.lit(1)).alias("__pos"), F.col(value).alias(out))
    left = n.alias("l")
    right = prev.alias("r")
    cond = reduce(
        lambda a, b: a & b,
        [F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group] + [F.col("l.__pos") == F.col("r.__pos")],
    )
    return left.join(right, cond, "left").select("l.*", F.col(f"r.{out}")).drop("__pos")


def sums_before(df: DataFrame, group: Sequence[str], order: Order, sums: dict[str, str]) -> DataFrame:
    """``df`` with a column per item of ``sums`` (new name: column): its sum over the group's earlier rows.

    Equivalent to running sums over a window partitioned by ``group``. Each
    partition of a distributed sort adds up its own rows, and starts from the
    totals of the partitions before it.
    """
    tagged = _sorted_once(df, group, order)
    totals = tagged.groupBy("__pid", *group).agg(*[F.sum(c).alias(f"__{out}") for out, c in sums.items()])
    earlier = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("__pid", *group, *[F.sum(f"__{out}").over(earlier).alias(f"__{out}") for out in sums])
    within = Window.partitionBy("__pid", *group).orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    joined = _join_back(tagged, starts, ["__pid", *group]).withColumns(
        {out: F.coalesce(f"__{out}", zero) + F.coalesce(F.sum(c).over(within), zero) for out, c in sums.items()}
    )
    return joined.drop("__pid", "__mid", *[f"__{out}" for out in sums])
