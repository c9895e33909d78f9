"""Publishing to a topic: a Kafka topic, or a landed topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iotlake.sources.topics import KafkaSource


def write_topic(values: DataFrame, target, topic: str | None = None, checkpoint: str | None = None):
    """Publish each ``value`` unkeyed (NULL values are not sent).

    ``target`` is a :class:`KafkaSource` (its first topic unless ``topic`` is
    given) or a folder that receives ``key``, ``value`` rows as Parquet.
    Delivery is at least once: a retried task may publish its rows again.  A
    streaming input starts a query with ``checkpoint`` and returns it.
    """
    rows = values.where(F.col("value").isNotNull()).select(
        F.lit(None).cast("string").alias("key"), F.col("value"))
    if isinstance(target, KafkaSource):
        opts = {"kafka.bootstrap.servers": target.bootstrap_servers,
                "topic": topic or target.topics[0], **target.options}
        if rows.isStreaming:
            return (rows.writeStream.format("kafka").options(**opts)
                        .option("checkpointLocation", checkpoint).start())
        rows.write.format("kafka").options(**opts).save()
        return None
    if rows.isStreaming:
        return (rows.writeStream.format("parquet").option("path", target)
                    .option("checkpointLocation", checkpoint).start())
    rows.write.mode("append").parquet(target)
    return None
