"""Environment sensors: decoded temperature and humidity readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.functions.envelope import decode_base64_text, parsed_envelopes
from iotlake.functions.timeparts import (DEFAULT_TZ, local_wall_clock, millis_to_instant,
                                         mixed_epoch_millis)
from iotlake.operators.ordered import previous_within
from iotlake.sources.topics import distinct_records
from iotlake.tables import table

ENV_SENSOR_TOPIC = "IOT-zM5cY1bJq9GfD4s"
HOUR_MS = 3_600_000


def sensor_readings(messages: DataFrame) -> DataFrame:
    """Sensor envelopes whose content decodes to a JSON object, as typed rows:
    ``device_name``, ``address_code``, ``temp``, ``hum`` (zero-padded text read
    as numbers) and ``time_ms`` (envelope timestamp as an integer)."""
    env = parsed_envelopes(messages)
    e = F.col("_env")
    env = J.compute_once(env, [], device_name=J.text_at(e, "$.deviceName"),
                         time_ms=J.long_at(e, "$.timestamp"),
                         _content=decode_base64_text(J.text_at(e, "$.content")))
    env = J.compute_once(env, ["device_name", "time_ms", "_content"],
                         _p=J.parse(F.col("_content")))
    p = F.col("_p")
    return env.where(J.is_object(F.col("_content"), p)).select(
        "device_name", J.text_at(p, "$.addressCode").alias("address_code"),
        J.as_double(J.text_at(p, "$.temp")).alias("temp"),
        J.as_double(J.text_at(p, "$.hum")).alias("hum"), "time_ms")


def hourly_stats(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings per sensor and local hour (``yyyy-MM-dd HH:00``), with the mean,
    least and greatest temperature and the mean humidity."""
    ms = mixed_epoch_millis(F.col("time_ms"))
    hour = F.date_format(local_wall_clock(millis_to_instant(ms), tz), "yyyy-MM-dd HH:00")
    return (readings.withColumn("hour", hour)
                    .where(F.col("hour").isNotNull() & F.col("device_name").isNotNull())
                    .groupBy("device_name", "hour")
                    .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"),
                         F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                         F.avg("hum").alias("avg_hum")))


def regular_series(readings: DataFrame, longest_gap_ms: int = 12 * HOUR_MS) -> DataFrame:
    """Temperature and humidity of each sensor at every full hour, on straight lines between its readings.

    Hours in gaps longer than ``longest_gap_ms`` are left out.  Equal readings count once;
    different values at one time are replaced by their mean.
    """
    points = (readings.where("device_name IS NOT NULL").withColumn("ms", mixed_epoch_millis(F.col("time_ms")))
              .select("device_name", "ms", F.inline(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in ("temp", "hum")))))
              .where("ms IS NOT NULL AND value IS NOT NULL").distinct()
              .groupBy("device_name", "measure", "ms").agg(F.avg("value").alias("value")))
    pairs = previous_within(points, ["device_name", "measure"], ["ms"], ["ms", "value"], bucket=F.floor(F.col("ms") / F.lit(24 * HOUR_MS)))
    near = F.col("ms") - F.col("prev_ms") <= longest_gap_ms
    first = F.when(near, F.floor(F.col("prev_ms") / F.lit(HOUR_MS)) + 1).otherwise(F.ceil(F.col("ms") / F.lit(HOUR_MS)))
    last = F.floor(F.col("ms") / F.lit(HOUR_MS))
    hours = pairs.where(first <= last).withColumn("hour", F.explode(F.sequence(first, last))).withColumn("hour_ms", F.col("hour") * HOUR_MS)
    share = (F.col("hour_ms") - F.col("prev_ms")) / (F.col("ms") - F.col("prev_ms"))
    line = F.col("prev_value") + (F.col("value") - F.col("prev_value")) * share
    between = F.greatest(F.least("value", "prev_value"), F.least(line, F.greatest("value", "prev_value")))  # in spite of rounding
    return hours.select("device_name", "measure", F.timestamp_millis("hour_ms").alias("hour"),
                        F.when(F.col("hour_ms") == F.col("ms"), F.col("value")).otherwise(between).alias("value"))


def _sensor_log(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(table(spark, root, "iot_messages")
                            .where(F.col("topic") == ENV_SENSOR_TOPIC))


def env_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed temperature and humidity readings of the environment sensors."""
    return sensor_readings(_sensor_log(spark, root))


def env_sensor_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics per environment sensor."""
    return hourly_stats(sensor_readings(_sensor_log(spark, root)))


def env_sensor_regular_series(spark: SparkSession, root: str) -> DataFrame:
    """Sensor readings on an hourly grid, so that sensors can be compared."""
    return regular_series(sensor_readings(_sensor_log(spark, root)))
