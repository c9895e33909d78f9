"""Order-dependent operators that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so a
device holding a third of all rows would hold a third of the work in one task.
These operators partition by (key, time bucket) instead and repair the bucket
edges with small per-bucket aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``, as one aggregate.

    ``max_by`` combines partially before the shuffle, so a hot key costs one
    row per map task rather than all of its rows in one reducer.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the least ``order`` per ``keys`` (see :func:`latest_per_key`)."""
    columns = [c for c in (columns or df.columns) if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def previous_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    values: Sequence[str], bucket: Column, prefix: str = "prev_",
                    direction: str = "previous") -> DataFrame:
    """Add the previous (or next) row's ``values`` within each key, in ``order``.

    Rows are windowed by (key, bucket), where ``bucket`` must be non-decreasing
    in ``order`` (for example the hour of the order time).  The first row of a
    bucket takes its neighbour from the last row of the key's previous
    non-empty bucket, found from a one-row-per-bucket aggregate.  With
    ``direction='next'`` the roles of first and last swap.
    """
    keys = list(keys)
    order_cols = _cols(order)
    b = df.withColumn("_bucket", bucket)
    forward = direction == "previous"
    w = Window.partitionBy(*keys, "_bucket").orderBy(
        *[c.asc() if forward else c.desc() for c in order_cols])
    inner = b.withColumn("_edge", F.row_number().over(w) == 1)
    for v in values:
        inner = inner.withColumn(f"_in_{v}", F.lag(F.col(v)).over(w))

    pick = F.max_by if forward else F.min_by
    edge = pick(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols))
    per_bucket = b.groupBy(*keys, "_bucket").agg(edge.alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc() if forward else F.col("_bucket").desc())
    per_bucket = per_bucket.withColumn("_carry", F.lag("_last").over(wb)).drop("_last")

    out = inner.join(per_bucket, on=[*keys, "_bucket"], how="left")
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(F.col("_edge"), F.col(f"_carry.{v}"))
                             .otherwise(F.col(f"_in_{v}")))
    return out.drop("_bucket", "_edge", "_carry", *[f"_in_{v}" for v in values])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: Column, spread: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    First the top ``k`` of each (group, spread bucket) is kept, so a group with
    many rows is cut down in parallel; the final ranking sees at most
    ``spread * k`` rows per group.  ``order`` must be a total order for exact
    ranks.
    """
    group = list(group)
    salted = df.withColumn("_spread", F.pmod(F.hash(spread_by), F.lit(spread)))
    w1 = Window.partitionBy(*group, "_spread").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)
               .drop("_spread", "_r"))


def as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, values: Sequence[str],
          bucket: Column, tie: Column | None = None) -> DataFrame:
    """Rows of ``left`` with the ``values`` of the latest ``right`` row of their keys at or before their ``time``.

    All of ``left`` stays; values are NULL where nothing came before.  Of right rows at one
    time, the one with the greatest ``tie`` counts.  Both sides are windowed together by
    (key, bucket), where ``bucket`` must be non-decreasing in ``time``; what a bucket does
    not find in itself comes from the key's earlier buckets, one row each.
    """
    keys, tie = list(keys), F.lit(0) if tie is None else tie
    one = left.select(F.struct("*").alias("_left"), *keys, time, F.lit(None).cast("int").alias("_tie"))
    two = right.select(*keys, time, tie.cast("int").alias("_tie"), F.struct(*values).alias("_right"))
    both = one.unionByName(two, allowMissingColumns=True).withColumn("_bucket", bucket)
    order = [F.col(time), F.col("_left").isNotNull(), F.col("_tie")]  # right rows first at equal times
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "_bucket").agg(F.max_by("_right", F.when(F.col("_right").isNotNull(), F.struct(time, "_tie"))).alias("_end"))
               .select(*keys, "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_before")))
    found = (both.withColumn("_found", F.last("_right", ignorenulls=True).over(within)).where("_left IS NOT NULL")
             .join(carried, [*keys, "_bucket"], "left").withColumn("_found", F.coalesce("_found", "_before")))
    return found.select("_left.*", *(F.col("_found")[v].alias(v) for v in values))
