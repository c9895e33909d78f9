"""Topic logs: Kafka topics, or landed copies of them with Kafka's columns.

A topic log has the columns of Spark's Kafka source: ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` (broker time, an instant).
Landed copies are written at least once, so a broker record identified by
(topic, partition, offset) may appear more than once, always identical;
:func:`distinct_records` keeps one.  A live Kafka source never repeats an
offset, so no de-duplication is needed there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of files, or records of a live topic, that one micro-batch reads at most.
BATCH_BYTES = 64 << 30
BATCH_RECORDS = 100_000_000

RECORD_ID = ["topic", "partition", "offset"]


def log_schema(binary: bool = False) -> T.StructType:
    """Schema of a landed topic log; ``value`` is BINARY for byte topics."""
    value_type = T.BinaryType() if binary else T.StringType()
    return T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", value_type),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ])


@dataclass
class KafkaSource:
    """Connection options of a Kafka topic; every value comes from the caller."""

    bootstrap_servers: str
    topics: list[str]
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self, start: str | int = "earliest", streaming: bool = False) -> dict[str, str]:
        """Options of Spark's Kafka reader; the caller's own ``options`` win.

        ``start`` is ``earliest``, ``latest`` or a broker time in epoch milliseconds,
        from which every partition is read; one without later records starts at its end.
        """
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": ",".join(self.topics)}
        if isinstance(start, int):
            opts |= {"startingTimestamp": str(start), "startingOffsetsByTimestampStrategy": "latest"}
        else:
            opts["startingOffsets"] = start
        opts |= {"maxOffsetsPerTrigger": str(BATCH_RECORDS)} if streaming else {"endingOffsets": "latest"}
        return opts | self.options


def read_topic(spark: SparkSession, source, *, binary: bool = False, start: str | int = "earliest",
               streaming: bool = False, topics: list[str] | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic as a batch or streaming DataFrame with Kafka's columns.

    ``source`` is a :class:`KafkaSource` or the path of a landed log.  ``value``
    is text unless ``binary``.  ``start`` is ``earliest``, ``latest`` or a time in
    epoch milliseconds for Kafka; a landed log is always read from its start.  ``topics`` keeps only
    those topics (pushed down to the Parquet scan of a landed log).
    """
    if isinstance(source, KafkaSource):
        opts = source.reader_options(start, streaming)
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**opts).load()
        value = F.col("value") if binary else F.col("value").cast("string")
        df = df.select(F.col("key").cast("string").alias("key"), value.alias("value"),
                       "topic", "partition", "offset", "timestamp")
    else:
        schema = log_schema(binary)
        if streaming:
            reader = spark.readStream.schema(schema)
            reader = (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
                      else reader.option("maxBytesPerTrigger", BATCH_BYTES))
            df = stream_parquet(spark, reader, source)
        else:
            df = spark.read.schema(schema).parquet(source)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def stream_parquet(spark: SparkSession, reader, path: str) -> DataFrame:
    """Start a file stream on ``path``: a folder is watched as is; a single
    file is read from its folder with a file-name filter."""
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").split("/")[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/")[: -len(name) - 1] or "/"
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per broker record (topic, partition, offset).

    Copies are identical in every column, so a batch read takes ``distinct()``:
    a hash aggregate with a partial pass before the shuffle, hashed on whole
    records and so never skewed.  A stream keeps the record ids in state.
    """
    if df.isStreaming:
        return df.dropDuplicates(RECORD_ID)
    return df.distinct()


def with_record_id(df: DataFrame) -> DataFrame:
    """Add ``_rid``, the broker record id (topic, partition, offset), to carry
    through a transform before :func:`once_per_record`."""
    return df.withColumn("_rid", F.struct(*[F.col(c) for c in RECORD_ID]))


def once_per_record(df: DataFrame) -> DataFrame:
    """Drop repeated broker records after a transform, then drop ``_rid``.

    Copies of a record are identical, so they transform to identical rows;
    de-duplicating the (usually much narrower) transformed rows is exact and
    shuffles far less than de-duplicating raw messages first.
    """
    if df.isStreaming:
        return df.dropDuplicates(["_rid"]).drop("_rid")
    return df.distinct().drop("_rid")


def dump_topic(log: DataFrame) -> DataFrame:
    """Every key and value of a topic as text, NULLs kept."""
    return distinct_records(log).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def offsets_for_time(log: DataFrame, start_instant) -> DataFrame:
    """Per partition, the smallest offset whose broker time is at or after ``start``.

    Partitions without such a record give no row.  The result has one row per
    partition of the topic, so it is bounded by the topic's partition count.
    """
    return (log.where(F.col("timestamp") >= start_instant)
               .groupBy("topic", "partition").agg(F.min("offset").alias("offset")))


def replay_from_time(log: DataFrame, start_instant) -> DataFrame:
    """Every record at or after its partition's first offset at or after ``start``.

    The cut is by offset, not by time: later records with older broker times
    stay.  All partitions are replayed together.  The start offsets are one row
    per topic partition, so they are broadcast to the scan.
    """
    starts = offsets_for_time(log, start_instant).withColumnRenamed("offset", "_start")
    return (log.join(F.broadcast(starts), ["topic", "partition"])
               .where(F.col("offset") >= F.col("_start")).drop("_start"))
