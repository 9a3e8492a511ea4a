"""Distributed per-group numbering agrees with Spark's window functions on awkward input."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridpanel.operators import ranking
from gridpanel.operators.ordering import with_position


def _frame(spark, seed=7, n=3000):
    rnd = random.Random(seed)
    # Made-up rows: a hot group holding most rows, ties, null values and a null group.
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([None, 1.0, 2.0, 2.0, 3.5]) if rnd.random() < 0.3 else float(rnd.randint(0, 200))
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id int, g string, v double").repartition(7)


def test_rank_dense_rank_ntile_match_windows(spark):
    df = _frame(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = {r.id: (r.r, r.d) for r in df.select("id", F.rank().over(w).alias("r"),
                                                   F.dense_rank().over(w).alias("d")).collect()}
    got_r = {r.id: r.r for r in ranking.rank(df, ["g"], [("v", False)], "r").collect()}
    got_d = {r.id: r.d for r in ranking.dense_rank(df, ["g"], [("v", False)], "d").collect()}
    assert got_r == {k: v[0] for k, v in want.items()}
    assert got_d == {k: v[1] for k, v in want.items()}
    wt = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), F.col("id").asc())
    for tiles in (1, 4, 7):
        want_t = {r.id: r.t for r in df.select("id", F.ntile(tiles).over(wt).alias("t")).collect()}
        got_t = {r.id: r.t for r in ranking.ntile(df, ["g"], [("v", True), ("id", True)], tiles, "t").collect()}
        assert got_t == want_t


def test_median_matches_percentile(spark):
    df = _frame(spark)
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}
    got = {r.g: r.m for r in ranking.median(df, ["g"], "v", "m").collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k]))


def test_small_groups_get_one_tile_each(spark):
    df = spark.createDataFrame([(1, "x", 5.0), (2, "x", 1.0)], "id int, g string, v double")
    got = sorted((r.id, r.t) for r in ranking.ntile(df, ["g"], [("v", True)], 4, "t").collect())
    assert got == [(1, 2), (2, 1)]


def test_global_position_is_a_permutation_in_order(spark):
    df = _frame(spark)
    out = with_position(df, [F.col("v").asc_nulls_last(), F.col("id").asc()]).collect()
    assert sorted(r.position for r in out) == list(range(1, len(out) + 1))
    by_pos = [r.id for r in sorted(out, key=lambda r: r.position)]
    expected = [r.id for r in sorted(df.collect(), key=lambda r: (r.v is None, r.v or 0.0, r.id))]
    assert by_pos == expected


def test_previous_in_group_matches_lag(spark):
    df = _frame(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), F.col("id").asc())
    want = {r.id: r.p for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    got = {r.id: r.p for r in ranking.previous_in_group(df, ["g"], [("v", True), ("id", True)], "id", "p").collect()}
    assert got == want

