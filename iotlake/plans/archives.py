"""Archive jobs: telemetry and change topics to day-partitioned text.

Each job reads its topic as a stream from the earliest offset, keeps each
broker record once, computes the folder day from the message and writes the
message unchanged.  Messages whose day cannot be read go to ``dt=error``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.functions.timeparts import DEFAULT_TZ, arrival_day, event_day
from iotlake.operators.records import keep_dml
from iotlake.session import job_dir
from iotlake.sinks.archive import (ARCHIVE_SIZING, ARRIVAL_SIZING, FileSizing, archive_lines, compact_archive, file_sizes,
                                   read_archive, write_archive)
from iotlake.sources.topics import distinct_records
from iotlake.tables import table

ENV_SENSOR_TOPIC = "IOT-zM5cY1bJq9GfD4s"
LAMP_TOPIC = "IOT-hQ3vTn8LwX2pRk7"
TRANSDUCER_TOPIC = "IOT-Wk8rE2uNa6HtP0v"


def message_time(value: Column, path: str = "$.timestamp", parsed: Column | None = None) -> Column:
    """The integer at ``path`` of a JSON message, NULL when either cannot be read."""
    parsed = J.parse(value) if parsed is None else parsed
    return F.when(J.is_object(value, parsed), J.long_at(parsed, path))


def message_day(value: Column, unit: str, path: str = "$.timestamp", tz: str = DEFAULT_TZ,
                time: Column | None = None) -> Column:
    """Folder day of a JSON message from the integer at ``path`` (``unit`` ms or
    auto), ``'error'`` when the message or the number cannot be read.

    ``time`` is that integer where a column holds it already."""
    return event_day(message_time(value, path) if time is None else time, tz, unit)


def with_time(rows: DataFrame, path: str = "$.timestamp") -> DataFrame:
    """Add ``_time``, the :func:`message_time` of ``value``.

    The folder day names the time dozens of times, and the time its message; as columns
    of their own, both are computed once.
    """
    value = F.col("value")
    return (rows.withColumn("_parsed", J.parse(value))
            .withColumn("_time", message_time(value, path, F.col("_parsed"))))


def light_error_reason(value: Column) -> Column:
    """Why the mixed-unit archive files a message under ``dt=error``, else NULL."""
    parsed = J.parse(value)
    text = J.text_at(parsed, "$.timestamp")
    t = J.long_at(parsed, "$.timestamp")
    digits = J.integer_digits(t)
    return (F.when(~J.is_object(value, parsed), "bad_json")
             .when(text.isNull(), "no_timestamp")
             .when(t.isNull(), "not_integer")
             .when(~digits.isin(10, 13), "bad_length"))


def telemetry_archive_lines(messages: DataFrame, topic: str, unit: str,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """``(value, dt)`` lines of one telemetry topic, NULL values skipped."""
    rows = distinct_records(messages.where(F.col("topic") == topic)).where(F.col("value").isNotNull())
    return archive_lines(with_time(rows), message_day(F.col("value"), unit, tz=tz, time=F.col("_time")))


def cdc_archive_lines(changes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``(value, dt)`` lines of row changes of type INSERT, UPDATE or DELETE."""
    rows = keep_dml(distinct_records(changes))
    return archive_lines(with_time(rows, "$.ts"), message_day(F.col("value"), "ms", "$.ts", tz, F.col("_time")))


def arrival_archive_lines(messages: DataFrame, tz: str = DEFAULT_TZ,
                          clock: Column | None = None) -> DataFrame:
    """``(value, dt)`` lines with the day of the processing clock."""
    rows = distinct_records(messages).where(F.col("value").isNotNull())
    return archive_lines(rows, arrival_day(tz, clock))


def run_archive(spark: SparkSession, lines: DataFrame, name: str,
                sizing: FileSizing = ARCHIVE_SIZING) -> str:
    """Run an archive stream to completion in a fresh folder; returns the folder."""
    base = job_dir(spark, name)
    query = write_archive(lines, f"{base}/{name}", f"{base}/_checkpoint", sizing,
                          available_now=True)
    query.awaitTermination()
    return f"{base}/{name}"


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table(spark, root, name, streaming=True)


# ------------------------------------------------------------------ jobs

def _env_sensor(spark: SparkSession, root: str) -> str:
    lines = telemetry_archive_lines(_stream(spark, root, "iot_messages"), ENV_SENSOR_TOPIC, "ms")
    return run_archive(spark, lines, "environmental_sensor")


def _light_system(spark: SparkSession, root: str) -> str:
    lines = telemetry_archive_lines(_stream(spark, root, "iot_messages"), LAMP_TOPIC, "auto")
    return run_archive(spark, lines, "light_system")


def _transducer(spark: SparkSession, root: str) -> str:
    lines = telemetry_archive_lines(_stream(spark, root, "iot_messages"), TRANSDUCER_TOPIC, "auto")
    return run_archive(spark, lines, "transducer")


def _cdc(spark: SparkSession, root: str) -> str:
    return run_archive(spark, cdc_archive_lines(_stream(spark, root, "cdc_messages")), "iot_rds")


def _arrival(spark: SparkSession, root: str, clock: Column | None = None) -> str:
    lines = arrival_archive_lines(_stream(spark, root, "presence_messages"), clock=clock)
    return run_archive(spark, lines, "arrival", ARRIVAL_SIZING)


def archive_env_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Environment-sensor messages archived by millisecond day."""
    return read_archive(spark, _env_sensor(spark, root))


def archive_light_system(spark: SparkSession, root: str) -> DataFrame:
    """Lamp messages archived by mixed-unit day, else under dt=error."""
    return read_archive(spark, _light_system(spark, root))


def archive_transducer(spark: SparkSession, root: str) -> DataFrame:
    """Transducer messages archived by mixed-unit day, else under dt=error."""
    return read_archive(spark, _transducer(spark, root))


def archive_cdc(spark: SparkSession, root: str) -> DataFrame:
    """Row-change messages archived by the millisecond day of their ts."""
    return read_archive(spark, _cdc(spark, root))


def archive_by_arrival_day(spark: SparkSession, root: str) -> DataFrame:
    """Presence messages archived by the day they are processed."""
    return read_archive(spark, _arrival(spark, root))


def archive_file_sizes(spark: SparkSession, root: str, arrival_ms: int = 1_775_000_000_000) -> DataFrame:
    """Files per archive and day folder, to check the writers' size bound.

    Runs all five archives; the arrival archive takes ``arrival_ms`` as its clock,
    so that a run can be repeated.
    """
    folders = [_env_sensor(spark, root), _light_system(spark, root), _transducer(spark, root), _cdc(spark, root),
               _arrival(spark, root, F.timestamp_millis(F.lit(arrival_ms)))]
    sizes = [file_sizes(spark, f).select(F.lit(f.rsplit("/", 1)[-1]).alias("archive"), "*") for f in folders]
    return reduce(DataFrame.unionByName, sizes)


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The lamp archive's day folders before and after their files were merged."""
    path = _light_system(spark, root)
    before = file_sizes(spark, path).select("dt", F.col("files").alias("files_before"))
    compact_archive(spark, path)
    after = file_sizes(spark, f"{path}/_merged/0").select("dt", F.col("files").alias("files_after"))
    lines = read_archive(spark, path).groupBy("dt").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("value") + 1).cast("long").alias("total_bytes"))
    return lines.join(before, "dt", "left").join(after, "dt", "left").select("dt", "lines", "total_bytes", "files_before", "files_after")


def archive_error_partition(spark: SparkSession, root: str) -> DataFrame:
    """Lamp-topic messages the light-system archive files under dt=error, with why."""
    rows = distinct_records(table(spark, root, "iot_messages").where(F.col("topic") == LAMP_TOPIC))
    rows = J.compute_once(rows.where(F.col("value").isNotNull()), ["partition", "offset", "value"],
                          reason=light_error_reason(F.col("value")))
    return rows.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
