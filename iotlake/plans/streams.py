"""Streaming jobs over topic logs, run to completion and read back.

Each job reads its table as a stream with a checkpoint in a fresh folder,
processes what is available and returns the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.plans.cards import card_swipes
from iotlake.plans.devices import device_records
from iotlake.plans.lamp import LAMP_CONSUMPTION_SPEC, lamp_consumption
from iotlake.session import job_dir
from iotlake.sinks.points import RequestFolder, export_stream, line_protocol
from iotlake.sources.topics import distinct_records
from iotlake.streaming.runner import read_appended, read_latest, start, write_updates
from iotlake.tables import table


def minute_counts(records: DataFrame) -> DataFrame:
    """Messages per device in aligned one-minute windows of broker time.

    No watermark: late records still update their old window, so the final
    counts equal the batch counts.
    """
    return (records.groupBy("deviceName", F.window("timestamp", "1 minute").alias("_w"))
                   .agg(F.count(F.lit(1)).alias("messages"))
                   .select("deviceName", F.col("_w.start").alias("window_start"), "messages"))


def running_totals(points: DataFrame) -> DataFrame:
    """Running point count and energy total per device."""
    return (points.where(F.col("device_name").isNotNull()).groupBy("device_name")
                  .agg(F.count(F.lit(1)).alias("points"), F.sum("energy").alias("energy_total")))


def distinct_swipes(swipes: DataFrame) -> DataFrame:
    """Each (card, reader, swipe time) once, emitted when first seen."""
    return (swipes.select("card_no", "serial_no", "create_time")
                  .dropDuplicates(["card_no", "serial_no", "create_time"]))


def lamp_points_stream(spark: SparkSession, source, points_root: str, checkpoint: str,
                       trigger: dict | None = None):
    """The lamp consumption job as a stream: topic from the earliest offset to
    the ``lamp_consumption`` point table; the file sink's commit log makes a
    restart neither lose nor repeat points."""
    from iotlake.sinks.points import to_points, write_points
    from iotlake.sources.topics import read_topic

    log = distinct_records(read_topic(spark, source, streaming=True, start="earliest"))
    points = to_points(lamp_consumption(log), LAMP_CONSUMPTION_SPEC)
    return write_points(points, LAMP_CONSUMPTION_SPEC, points_root, checkpoint, trigger)


def card_points_stream(spark: SparkSession, source, points_root: str, checkpoint: str,
                       trigger: dict | None = None):
    """The card swipe job as a stream: binary frames from the earliest offset
    to the ``card_info`` point table, stamped with the receive time."""
    from iotlake.plans.cards import CARD_INFO_SPEC
    from iotlake.sinks.points import write_points
    from iotlake.sources.topics import read_topic

    frames = distinct_records(read_topic(spark, source, binary=True, streaming=True,
                                         start="earliest"))
    swipes = card_swipes(frames)
    points = swipes.select(F.col("receive_time").alias("time"), "card_no", "serial_no", "rssi",
                           "gps_state", "latitude", "longtitude", "create_time")
    return write_points(points, CARD_INFO_SPEC, points_root, checkpoint, trigger)


def _run_updates(spark: SparkSession, updates: DataFrame, name: str, keys) -> DataFrame:
    base = job_dir(spark, name)
    write_updates(updates, f"{base}/updates", f"{base}/_checkpoint").awaitTermination()
    return read_latest(spark, f"{base}/updates", keys)


LAMP_FIELD_KINDS = {"time_dur": "integer", "energy_dur": "integer", "acquisition_time": "integer"}


# ------------------------------------------------------------------ jobs

def lamp_points_export(spark: SparkSession, root: str) -> DataFrame:
    """Lamp points as the lines that a time-series store received, in requests of up to 1000."""
    points = lamp_consumption(distinct_records(table(spark, root, "iot_messages", streaming=True)))
    base = job_dir(spark, "lamp_export")
    export_stream(line_protocol(points, LAMP_CONSUMPTION_SPEC, LAMP_FIELD_KINDS), RequestFolder(f"{base}/requests"),
                  f"{base}/_checkpoint", available_now=True).awaitTermination()
    return spark.read.schema("line string").option("lineSep", "\n").text(f"{base}/requests")


def device_message_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-minute message counts per device."""
    records = device_records(distinct_records(table(spark, root, "iot_messages", streaming=True)))
    return _run_updates(spark, minute_counts(records), "minute_counts",
                        ["deviceName", "window_start"])


def lamp_energy_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Streaming running energy total and point count per lamp."""
    points = lamp_consumption(distinct_records(table(spark, root, "iot_messages", streaming=True)))
    return _run_updates(spark, running_totals(points), "lamp_totals", ["device_name"])


def card_swipes_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming de-duplication of card swipes, appended once each."""
    frames = distinct_records(table(spark, root, "card_frames", streaming=True))
    base = job_dir(spark, "swipe_dedup")
    start(distinct_swipes(card_swipes(frames)), "parquet", f"{base}/_checkpoint",
          path=f"{base}/swipes").awaitTermination()
    return read_appended(spark, f"{base}/swipes")
