"""Skew-safe order operators against plain single-partition windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from iotlake.operators.ordered import latest_per_key, previous_within, top_k_per_group


def sample(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    # One key holds a third of the rows.
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randint(0, 30)}", rnd.randint(0, 10_000), i)
            for i in range(n)]
    return spark.createDataFrame(rows, "k string, t bigint, v bigint")


def test_previous_within_matches_lag(spark):
    df = sample(spark)
    got = previous_within(df, ["k"], ["t", "v"], ["v"], bucket=F.floor(F.col("t") / 500))
    w = Window.partitionBy("k").orderBy("t", "v")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    assert sorted(got.select("k", "t", "v", "prev_v").collect()) == sorted(want.collect())


def test_next_within_matches_lead(spark):
    df = sample(spark, seed=5)
    got = previous_within(df, ["k"], ["t", "v"], ["v"], bucket=F.floor(F.col("t") / 700),
                          prefix="next_", direction="next")
    w = Window.partitionBy("k").orderBy("t", "v")
    want = df.withColumn("next_v", F.lead("v").over(w))
    assert sorted(got.select("k", "t", "v", "next_v").collect()) == sorted(want.collect())


def test_top_k_matches_row_number(spark):
    df = sample(spark, seed=7)
    order = [F.col("t").desc(), F.col("v").asc()]
    got = top_k_per_group(df, ["k"], order, 3, spread_by=F.col("v"), spread=8)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert sorted(got.select("k", "t", "v", "rank").collect()) == sorted(want.collect())


def test_latest_per_key(spark):
    df = sample(spark, seed=9)
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    want = {}
    for r in df.collect():
        want[r.k] = max(want.get(r.k, (-1, -1)), (r.t, r.v))
    assert got == want
