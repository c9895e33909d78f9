"""Running aggregates and their changelogs.

A changelog states an aggregate's value after each step of the input as
``(is_add, values)`` rows: ``(true, new)`` when a key first gets a value, and
``(false, old), (true, new)`` when it changes.  Cancelling every false row
with the true row before it leaves one true row per key, the final value.

Steps are the micro-batches of a stream, read from its update table.  Only
per-(key, step) aggregates reach the window that orders the steps, so a hot key
never gathers its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J


def weighted_avg(value: Column, weight: Column) -> Column:
    """Σ(value × weight) / Σ weight over rows where both are numbers; NULL when
    the weight sum is 0 or no row qualifies.  Text inputs are read strictly
    (value a decimal number, weight an integer)."""
    v = J.as_double(value.cast("string"))
    w = J.as_long(weight.cast("string"))
    both = v.isNotNull() & w.isNotNull()
    num = F.sum(F.when(both, v * w))
    den = F.sum(F.when(both, w))
    return F.when(den != 0, num / den)


def key_counts(df: DataFrame, keys: Sequence[str], count: str, distinct: str | None = None,
               count_name: str | None = None, distinct_name: str | None = None) -> DataFrame:
    """Non-NULL count of ``count`` and exact distinct count of ``distinct`` per key."""
    aggs = [F.count(count).alias(count_name or f"{count}_count")]
    if distinct:
        aggs.append(F.count_distinct(distinct).alias(distinct_name or f"{distinct}_distinct"))
    return df.groupBy(*keys).agg(*aggs)


def _changelog_rows(running: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Turn one row per (key, step) of running values into changelog rows."""
    w = Window.partitionBy(*keys).orderBy("_step")
    new = F.struct(F.lit(True).alias("is_add"), *[F.col(v) for v in values])
    prev = F.lag(F.struct(F.lit(False).alias("is_add"), *[F.col(v) for v in values])).over(w)
    pairs = running.withColumn("_prev", prev).withColumn("_new", new)
    rows = F.when(F.col("_prev").isNull(), F.array(F.col("_new"))) \
        .otherwise(F.array(F.col("_prev"), F.col("_new")))
    out = pairs.select(*keys, "_step", F.posexplode(rows).alias("_kind", "_row"))
    return (out.orderBy("_step", *keys, "_kind")
               .select(F.col("_row.is_add").alias("is_add"), *keys,
                       *[F.col(f"_row.{v}").alias(v) for v in values]))


def growth(updates: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Running values of an update table as what each update added to them."""
    w = Window.partitionBy(*keys).orderBy("batch")
    return updates.withColumn(value, F.col(value) - F.coalesce(F.lag(value).over(w), F.lit(0)))


def counts_changelog(updates: DataFrame, keys: Sequence[str], count: str, distinct: str,
                     count_name: str, distinct_name: str) -> DataFrame:
    """Changelog of (count, distinct count) per key, one update per micro-batch.

    ``updates`` is the update table of the running ``count`` per (keys, distinct).
    A distinct value is credited to the batch that first brings it, so both running
    counts are sums of what each batch adds.
    """
    first = F.min("batch").over(Window.partitionBy(*keys, distinct)) == F.col("batch")
    steps = (growth(updates, [*keys, distinct], count)
             .withColumn("_new", (F.col(distinct).isNotNull() & first).cast("long"))
             .groupBy(*keys, F.col("batch").alias("_step")).agg(F.sum(count).alias("_c"), F.sum("_new").alias("_d")))
    w = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    running = (steps.withColumn(count_name, F.sum("_c").over(w))
                    .withColumn(distinct_name, F.sum("_d").over(w)))
    return _changelog_rows(running, list(keys), [count_name, distinct_name])


def total_changelog(df: DataFrame, value: str, step: Column, name: str = "total") -> DataFrame:
    """Changelog of the global running sum of ``value``, one update per step.

    Per-step sums are computed in parallel; only one row per step reaches the
    window that accumulates them in step order.
    """
    per_step = df.groupBy(step.alias("_step")).agg(F.sum(value).alias("_s"))
    per_step = per_step.withColumn("_k", F.lit(0))
    w = Window.partitionBy("_k").orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    running = per_step.withColumn(name, F.sum("_s").over(w))
    return _changelog_rows(running, ["_k"], [name]).drop("_k")
