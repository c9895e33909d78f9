"""Shuffle a corpus into training shards: a two-pass external shuffle.

Pass one scatters the rows over buckets by a seeded hash, each small enough for
the memory of one task.  Pass two puts every bucket into random order
(Fisher-Yates) and writes it.  Buckets follow each other, so a shard is a run of
consecutive positions, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import read
from iotlake.session import job_dir


@dataclass(frozen=True)
class ShardedCorpus:
    """A shuffled corpus: Parquet files of (bucket, place, record), and its shards."""

    spark: SparkSession
    path: str
    shards: int

    def rows(self) -> DataFrame:
        """All records with ``shard`` and ``slot`` (0, 1, ... within the shard)."""
        data = self.spark.read.parquet(self.path)
        counts = data.groupBy("bucket").count().orderBy("bucket").collect()  # one row per bucket
        total = sum(r["count"] for r in counts)
        first = np.cumsum([0] + [r["count"] for r in counts]).tolist()
        starts = self.spark.createDataFrame([(r["bucket"], at) for r, at in zip(counts, first)],
                                            "bucket long, bucket_start long")
        shard = F.expr(f"(bucket_start + place) * {self.shards} div {max(total, 1)}")
        # The first position p of shard s is the smallest with p * shards >= s * total.
        start = F.expr(f"(shard * {total} + {self.shards - 1}) div {self.shards}")
        return (data.join(F.broadcast(starts), "bucket").withColumn("shard", shard)
                .select("record", F.col("shard").cast("int"), (F.expr("bucket_start + place") - start).alias("slot")))


def shuffle_into_shards(docs: DataFrame, shards: int, path: str, seed: int = 0,
                        bucket_bytes: int = 32 << 20) -> ShardedCorpus:
    """Write the rows of ``docs`` to ``path`` in random order, for ``shards`` shards.

    Every row takes part, whatever it holds: the scattering hash reads the row's place
    in the input, not its values, so repeated rows and hot keys spread like others.
    All columns are kept in the struct ``record``.  The same files, seed and splits
    give the same order.
    """
    weight = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = docs.agg(F.sum(weight)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    scattered = (docs.select(F.struct("*").alias("record"))
                 .withColumn("ticket", F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)))
                 .withColumn("bucket", F.pmod("ticket", F.lit(buckets)).cast("long")))

    def fisher_yates(table: pa.Table) -> pa.Table:
        table = table.sort_by("ticket")  # rows arrive in any order
        order = np.arange(table.num_rows)
        np.random.default_rng([seed, table["bucket"][0].as_py()]).shuffle(order)
        return pa.table({"bucket": table["bucket"], "place": pa.array(np.arange(len(order))),
                         "record": table["record"].take(pa.array(order))})

    kind = scattered.schema["record"].dataType.simpleString()
    (scattered.groupBy("bucket").applyInArrow(fisher_yates, f"bucket long, place long, record {kind}")
     .write.parquet(path))
    return ShardedCorpus(docs.sparkSession, path, shards)


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with size and checksum of the text written there."""
    corpus = shuffle_into_shards(read(spark, root, "documents"), shards, job_dir(spark, "shards"))
    text = F.coalesce("record.text", F.lit(""))
    return corpus.rows().select(
        F.col("record.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
