"""Device presence: online and offline events as ``iot_device_status`` points.

Devices announce themselves on the ``sys-online`` topic with a device topic
``hello/<device>`` and leave on ``sys-offline`` with ``will/<device>``.  The
status job unites both streams into points with status ``'1'`` or ``'0'``;
the reports below derive current status, transitions and online sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.functions.envelope import parsed_envelopes
from iotlake.functions.timeparts import mixed_epoch_millis
from iotlake.operators.ordered import as_of, latest_per_key, previous_within
from iotlake.session import job_dir
from iotlake.sinks.points import PointSpec, line_protocol, read_points, to_points, write_points
from iotlake.sources.topics import distinct_records, once_per_record, read_topic, with_record_id
from iotlake.streaming.runner import write_batch_figures
from iotlake.tables import table

ONLINE_TOPIC = "sys-online"
OFFLINE_TOPIC = "sys-offline"

DEVICE_STATUS_SPEC = PointSpec(measurement="iot_device_status", tags=["device_name"],
                               fields=["device_status", "report_time"], time="time_stamp")
DEVICE_STATUS_FIELD_KINDS = {"device_status": "string", "report_time": "integer"}

# Rows of one device are ordered by report time, online ('1') before offline
# ('0') at equal time.
def _status_order() -> list:
    return [F.col("report_time"), F.when(F.col("device_status") == "1", 0).otherwise(1)]


def status_stream(presence: DataFrame, prefix: str, status: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Presence records whose ``$.topic`` starts with ``prefix`` (case matters)
    as status rows ``device_name, device_status, report_time, time_stamp``, and the columns in ``keep``."""
    env = J.compute_once(presence, ["value", *keep], _env=J.parse(F.col("value")))
    e = F.col("_env")
    rows = env.where(J.is_object(F.col("value"), e) & J.text_at(e, "$.topic").startswith(prefix))
    report = J.long_at(e, "$.timestamp")
    return rows.select(J.text_at(e, "$.deviceName").alias("device_name"),
                       F.lit(status).alias("device_status"),
                       report.alias("report_time"), report.alias("time_stamp"), *keep)


def device_status(online: DataFrame, offline: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Online ``hello/`` events as ``'1'`` and offline ``will/`` events as
    ``'0'``, united with repeats kept (batch or streaming inputs)."""
    return status_stream(online, "hello/", "1", keep).unionByName(status_stream(offline, "will/", "0", keep))


def device_status_stream(spark: SparkSession, source, start: str = "latest") -> DataFrame:
    """The status job over live topics: both presence topics read as streams
    from ``start`` (``latest`` unless the caller asks for ``earliest``)."""
    online = read_topic(spark, source, streaming=True, start=start, topics=[ONLINE_TOPIC])
    offline = read_topic(spark, source, streaming=True, start=start, topics=[OFFLINE_TOPIC])
    return device_status(online, offline)


def write_status_points(points: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Append a stream of status rows to the ``iot_device_status`` point table below ``root``."""
    return write_points(to_points(points, DEVICE_STATUS_SPEC), DEVICE_STATUS_SPEC, root, checkpoint, trigger)


def status_points(spark: SparkSession, root: str) -> DataFrame:
    log = distinct_records(table(spark, root, "presence_messages"))
    return device_status(log.where(F.col("topic") == ONLINE_TOPIC),
                         log.where(F.col("topic") == OFFLINE_TOPIC))


def current_status(points: DataFrame) -> DataFrame:
    """One row per device: the status with the greatest report time, offline
    winning ties.  Any order or split of the input gives the same table."""
    rows = points.where(F.col("device_name").isNotNull() & F.col("report_time").isNotNull())
    offline_wins = F.when(F.col("device_status") == "0", 1).otherwise(0)
    return latest_per_key(rows.select("device_name", "device_status", "report_time"),
                          ["device_name"], [F.col("report_time"), offline_wins])


def merge_status(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current-status table; only newer reports win."""
    return current_status(current.unionByName(
        updates.select("device_name", "device_status", "report_time")))


def transitions(points: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Rows where a device's status changes, with the previous status.

    Equal (device, status, time) rows count once.  The previous row is found
    per (device, day of report time) with the day edges repaired from per-day
    aggregates, so a chatty device is spread over many tasks.
    """
    rows = (points.where(F.col("device_name").isNotNull() & F.col("report_time").isNotNull())
                  .select("device_name", "device_status", "report_time").distinct())
    with_prev = previous_within(rows, ["device_name"], _status_order(), ["device_status"],
                                bucket=F.floor(F.col("report_time") / F.lit(bucket_ms)))
    return (with_prev.where(F.col("prev_device_status").isNull()
                            | (F.col("prev_device_status") != F.col("device_status")))
                     .select("device_name", "report_time", "device_status",
                             F.col("prev_device_status").alias("prev_status")))


def online_sessions(changes: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Online sessions: from each transition to ``'1'`` to the device's next
    transition (NULL end while still online)."""
    with_next = previous_within(changes, ["device_name"], _status_order(),
                                ["report_time"], bucket=F.floor(F.col("report_time") / F.lit(bucket_ms)),
                                prefix="next_", direction="next")
    return (with_next.where(F.col("device_status") == "1")
                     .select("device_name", F.col("report_time").alias("start_ms"),
                             F.col("next_report_time").alias("end_ms"),
                             (F.col("next_report_time") - F.col("report_time")).alias("duration_ms")))


def presence_of_messages(messages: DataFrame, points: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Messages per device by the presence status that held when they were sent.

    ``messages`` has deviceName and time_ms, ``points`` are status rows.  Messages of one
    device and time are counted first.  A status report in seconds or milliseconds is read
    by its length; offline wins among reports of one time.
    """
    sent = messages.groupBy("deviceName", "time_ms").agg(F.count("*").alias("_n"))
    reports = (points.where(F.col("device_name").isNotNull())
               .select(F.col("device_name").alias("deviceName"), mixed_epoch_millis(F.col("report_time")).alias("time_ms"), "device_status")
               .where(F.col("time_ms").isNotNull()).distinct())
    matched = as_of(sent, reports, ["deviceName"], "time_ms", ["device_status"], F.floor(F.col("time_ms") / F.lit(bucket_ms)),
                    F.when(F.col("device_status") == "0", 1).otherwise(0))

    def total(condition):
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    status = F.col("device_status")
    return matched.groupBy("deviceName").agg(
        F.sum("_n").alias("messages"), total(status == "1").alias("online"), total(status == "0").alias("offline"),
        total(status.isNull()).alias("unknown"))


# ------------------------------------------------------------------ jobs

def waiting_times(events: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """How many events there are, and how long they waited since the broker had them; no row without events."""
    clock = F.unix_millis(F.current_timestamp()) if clock_ms is None else F.lit(clock_ms).cast("long")
    lag = clock - F.unix_millis("timestamp")
    return events.agg(F.count("*").alias("events"), F.min(lag).alias("min_lag_ms"), F.max(lag).alias("max_lag_ms"),
                      F.avg(lag).alias("avg_lag_ms")).where("events > 0")


def device_status_stream_lag(spark: SparkSession, root: str, clock_ms: int = 1_775_000_000_000) -> DataFrame:
    """Per micro-batch of the status stream, how long its events had waited.

    ``clock_ms`` stands in for the processing clock, so that a run can be repeated.
    """
    log = distinct_records(table(spark, root, "presence_messages", streaming=True))
    events = device_status(log.where(F.col("topic") == ONLINE_TOPIC), log.where(F.col("topic") == OFFLINE_TOPIC), keep=("timestamp",))
    base = job_dir(spark, "status_lag")
    write_batch_figures(events, lambda batch: waiting_times(batch, clock_ms), f"{base}/figures", f"{base}/_checkpoint").awaitTermination()
    figures = "events long, min_lag_ms long, max_lag_ms long, avg_lag_ms double, batch_id long"
    return spark.read.schema(figures).parquet(f"{base}/figures").select("batch_id", "events", "min_lag_ms", "max_lag_ms", "avg_lag_ms")


def messages_while_offline(spark: SparkSession, root: str) -> DataFrame:
    """Per device, how many messages were sent while it was reported online, offline or not yet at all."""
    env = parsed_envelopes(with_record_id(table(spark, root, "iot_messages")), keep=("_rid",))
    sent = once_per_record(env.select("_rid", J.text_at(F.col("_env"), "$.deviceName").alias("deviceName"),
                                      mixed_epoch_millis(J.long_at(F.col("_env"), "$.timestamp")).alias("time_ms")))
    return presence_of_messages(sent.where(F.col("deviceName").isNotNull() & F.col("time_ms").isNotNull()), status_points(spark, root))


def device_status_points(spark: SparkSession, root: str) -> DataFrame:
    """iot_device_status points, written from streams of both presence topics and read back."""
    log = distinct_records(table(spark, root, "presence_messages", streaming=True))
    base = job_dir(spark, "device_status")
    write_status_points(device_status(log.where(F.col("topic") == ONLINE_TOPIC), log.where(F.col("topic") == OFFLINE_TOPIC)),
                        base, f"{base}/_checkpoint").awaitTermination()
    return read_points(spark, base, DEVICE_STATUS_SPEC.measurement).select(
        "device_name", "device_status", "report_time", F.col("time").alias("time_stamp"))


def device_status_current(spark: SparkSession, root: str) -> DataFrame:
    """Current status per device, upserted from presence events."""
    return current_status(status_points(spark, root))


def device_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes per device with the previous status."""
    return transitions(status_points(spark, root))


def device_online_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Online sessions per device."""
    return online_sessions(transitions(status_points(spark, root)))


def points_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Device status points as line-protocol text for a time-series store."""
    return line_protocol(status_points(spark, root), DEVICE_STATUS_SPEC, DEVICE_STATUS_FIELD_KINDS)
