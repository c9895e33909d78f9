"""Topic tools: dump, seek by time, replay, offsets and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions.timeparts import DEFAULT_TZ, format_local, parse_local
from iotlake.session import job_dir
from iotlake.sinks.console import preview
from iotlake.sinks.topic import write_topic
from iotlake.sources.topics import (distinct_records, dump_topic, offsets_for_time,
                                    replay_from_time)
from iotlake.tables import TOPIC_LOGS, table

LAMP_TOPIC = "IOT-hQ3vTn8LwX2pRk7"
REPLAY_START = "2026-03-15 00:00:00"


def partition_watermarks(logs: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets and
    broker time range."""
    return (logs.groupBy("topic", "partition")
                .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                     F.count_distinct("offset").alias("records"),
                     F.min("timestamp").alias("min_time"), F.max("timestamp").alias("max_time"))
                .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1
                            - F.col("records"))
                .select("topic", "partition", "min_offset", "max_offset", "records", "missing",
                        "min_time", "max_time"))


def replay_rows(log: DataFrame, start: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Replay from local time ``start`` with the broker time as local text."""
    rows = replay_from_time(log, parse_local(start, tz))
    return rows.select(format_local(F.col("timestamp"), tz).alias("date"), "offset", "partition",
                       "key", F.col("value").cast("string").alias("value"))


# ------------------------------------------------------------------ jobs

def _lamp_log(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(table(spark, root, "iot_messages").where(F.col("topic") == LAMP_TOPIC))


def topic_dump(spark: SparkSession, root: str) -> DataFrame:
    """Every key and value of the presence topic, as text."""
    return dump_topic(table(spark, root, "presence_messages"))


def topic_offsets_for_time(spark: SparkSession, root: str) -> DataFrame:
    """First offset at or after the replay start, per partition of the lamp topic."""
    return offsets_for_time(_lamp_log(spark, root), parse_local(REPLAY_START)).select(
        "partition", "offset")


def topic_replay_from_time(spark: SparkSession, root: str) -> DataFrame:
    """The lamp topic replayed from the replay start."""
    return replay_rows(_lamp_log(spark, root), REPLAY_START)


def replay_message_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of messages in the replay of the lamp topic."""
    return replay_from_time(_lamp_log(spark, root), parse_local(REPLAY_START)).agg(
        F.count(F.lit(1)).alias("total"))


def topic_partition_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Offset and broker-time ranges of every partition of the four topic logs."""
    logs = None
    for name in TOPIC_LOGS:
        part = table(spark, root, name).select("topic", "partition", "offset", "timestamp")
        logs = part if logs is None else logs.unionByName(part)
    return partition_watermarks(logs)


def topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Presence values published unkeyed to a target topic folder, read back."""
    target = f"{job_dir(spark, 'publish')}/topic"
    write_topic(distinct_records(table(spark, root, "presence_messages")).select("value"), target)
    return spark.read.parquet(target).select("key", "value")


def console_preview(spark: SparkSession, root: str) -> DataFrame:
    """Print the presence topic's schema and first rows; return its rows."""
    rows = dump_topic(table(spark, root, "presence_messages"))
    preview(rows)
    return rows
