"""Mix the sources of a corpus to target weights by repeating documents at random.

Each source gets a mean repetition rate: its target share of the text divided by its
present share.  Every document draws its number of copies from the Poisson
distribution with that mean, by inverting it at a number hashed from the seed and
the document, so the same seed gives the same mix and no document needs another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import read, stored

#: Larger means are drawn as the sum of several parts, for which exp(-mean) is not too small.
PART_MEAN = 16.0


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                     power: float = 0.5) -> DataFrame:
    """(source, rate) for every source, null being a source too.

    ``weights`` gives target weights by source; sources it does not name get 0.
    Without it the target is the present share raised to ``power``, which lifts small
    sources.  Shares count UTF-8 bytes, plus one per document.  The mix has about as
    many bytes as ``docs``.
    """
    size = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        size = size.withColumn("weight", F.pow("bytes", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        size = (size.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left")
                .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    size = stored(size.select("source", "bytes", "weight"), "source-sizes")
    total = size.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    factor = (total["bytes"] or 0) / (total["weight"] or 1.0)
    return size.select("source", (F.col("weight") * factor / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
                seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated 0, 1, ... times, in random order; columns stay as they are.

    Repeated rows draw alike.  Null or empty texts take part like others.
    """
    rates = stored(repetition_rates(docs, weights, power), "repetition-rates")
    # Both sides are plain tables, so Spark can split a source that holds much of the corpus.
    record = docs.select(F.struct("*").alias("record"), F.col("source").alias("name"))
    drawn = record.join(rates, F.col("name").eqNullSafe(F.col("source"))).select(
        "record", "rate", F.xxhash64("record.doc_id", "record.text", F.lit(seed)).alias("ticket"))
    # The inverse at u: how many k have P(X <= k) < u.
    copies = F.expr(f"""aggregate(sequence(1, greatest(1, cast(ceil(rate / {PART_MEAN}) as int))), 0, (n, part) ->
        n + aggregate(
            sequence(0, cast({PART_MEAN} + 12 * sqrt({PART_MEAN}) as int)),
            named_struct('p', exp(-rate / greatest(1, ceil(rate / {PART_MEAN}))), 'below', 0D, 'n', 0),
            (s, k) -> if(s.n < k, s, named_struct(
                'p', s.p * rate / greatest(1, ceil(rate / {PART_MEAN})) / (k + 1), 'below', s.below + s.p,
                'n', s.n + if(s.below + s.p < (xxhash64(ticket, part) / 18446744073709551616D + 0.5D), 1, 0))),
            s -> s.n))""")
    repeated = drawn.withColumn("copies", copies).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    order = F.xxhash64("ticket", "copy", F.lit(seed))
    shuffled = repeated.select("record", order.alias("order")).repartition("order").sortWithinPartitions("order")
    return shuffled.select("record.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixed by the square root of its source sizes: every copy in full, and its size."""
    mixed = mix_sources(read(spark, root, "documents"))
    return mixed.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
