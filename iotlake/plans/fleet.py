"""Reports that set devices' traffic beside what is known of them: registry, inventory, presence."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotlake.functions.timeparts import DEFAULT_TZ, millis_local_date, mixed_epoch_millis
from iotlake.plans.devices import device_records
from iotlake.plans.inventory import registry_rows
from iotlake.plans.lamp import lamp_consumption
from iotlake.plans.status import online_sessions, status_points, transitions
from iotlake.tables import table

HOUR_MS = 3_600_000


def plain_name(name: Column) -> Column:
    """A device name without surrounding spaces, A to Z in lower case; NULL if empty."""
    plain = F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain != "", plain)


def device_audit(registry: DataFrame, records: DataFrame) -> DataFrame:
    """Registered devices and senders side by side, one row per name.

    ``registry`` has the name in ``f0``; ``records`` are distinct device records.
    """
    known = (registry.select(plain_name(F.col("f0")).alias("device")).where("device IS NOT NULL").distinct()
             .withColumn("known", F.lit(True)))
    seen = (records.withColumn("device", plain_name(F.col("deviceName"))).where("device IS NOT NULL").groupBy("device")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_seen")))
    return known.join(seen, "device", "full").select(
        "device", F.coalesce("known", F.lit(False)).alias("registered"),
        F.coalesce("messages", F.lit(0)).alias("messages"), "last_seen")


def network_load(log: DataFrame, inventory: DataFrame) -> DataFrame:
    """Energy of each lamp network beside the lights installed on it.

    Of retried messages the earliest record counts; ``min_by`` finds it with a
    partial pass per task.
    """
    keep = ("topic", "partition", "offset", "timestamp", "messageId")
    record = F.struct("topic", "partition", "offset")
    points = lamp_consumption(log, keep=keep).where("nwk_id IS NOT NULL")
    once = (points.groupBy("messageId", F.when(F.col("messageId").isNull(), record).alias("record"))
            .agg(F.min_by(F.struct("nwk_id", "energy"), F.struct("timestamp", "partition", "offset")).alias("point")))
    load = once.groupBy("point.nwk_id").agg(F.count(F.lit(1)).alias("points"), F.sum("point.energy").alias("energy"))
    lights = inventory.where("nwk_id IS NOT NULL").groupBy("nwk_id").agg(
        F.count_distinct(F.trim("light_id")).alias("lights"), F.count_distinct("building").alias("buildings"))
    return lights.join(load, "nwk_id", "full").select(
        "nwk_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("lights", "buildings", "points")), "energy",
        F.try_divide("energy", "lights").alias("energy_per_light"))


def online_periods(points: DataFrame, as_of_ms: int) -> DataFrame:
    """When each device was online (``start_ms`` up to but not including ``end_ms``), up to ``as_of_ms``.

    Report times are read as milliseconds or seconds by their length.
    """
    events = (points.withColumn("report_time", mixed_epoch_millis(F.col("report_time")))
              .where(F.col("report_time") < as_of_ms))
    return online_sessions(transitions(events)).select(
        "device_name", "start_ms", F.coalesce("end_ms", F.lit(as_of_ms)).alias("end_ms")).where("end_ms > start_ms")


def uptime_daily(points: DataFrame, as_of_ms: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """Milliseconds that each device was online per local day, up to ``as_of_ms``.

    A period is split at midnight of ``tz``.
    """
    days = online_periods(points, as_of_ms).withColumn("day", F.explode(F.sequence(
        millis_local_date(F.col("start_ms"), tz), millis_local_date(F.col("end_ms") - 1, tz))))

    def midnight(day: Column) -> Column:
        return F.unix_millis(F.make_timestamp(F.year(day), F.month(day), F.day(day), F.lit(0), F.lit(0),
                                              F.lit(0), F.lit(tz)))

    online = F.least("end_ms", midnight(F.date_add("day", 1))) - F.greatest("start_ms", midnight(F.col("day")))
    return days.groupBy("device_name", "day").agg(F.sum(online).alias("online_ms"))


def online_hourly(periods: DataFrame) -> DataFrame:
    """Least, greatest and mean number of devices online in every hour with any.

    Periods become steps up and down, so a long one costs two rows and not one for each of its
    hours.  Steps are added up within their hour; only one row per hour goes through the
    running total over all time.
    """
    steps = (periods.select(F.inline(F.array(F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("step")),
                                             F.struct(F.col("end_ms").alias("ms"), F.lit(-1).alias("step")))))
             .groupBy("ms").agg(F.sum("step").alias("step")).where("step != 0")
             .withColumn("hour", F.floor(F.col("ms") / F.lit(HOUR_MS))))
    hours = (steps.withColumn("level", F.sum("step").over(Window.partitionBy("hour").orderBy("ms"))).groupBy("hour")
             .agg(F.sum("step").alias("net"), F.min("ms").alias("first"), F.min("level").alias("low"), F.max("level").alias("high"),
                  F.sum(F.col("step") * ((F.col("hour") + 1) * HOUR_MS - F.col("ms"))).alias("area")))
    in_order = Window.orderBy("hour")
    before = F.coalesce(F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumns({"before": before, "next": F.lead("hour").over(in_order)})
    # What was online before counts in an hour unless that changes with its first millisecond.
    kept = F.when(F.col("first") > F.col("hour") * HOUR_MS, F.col("before"))
    busy = hours.select("hour", F.least(F.col("before") + F.col("low"), kept).alias("min_online"), F.greatest(F.col("before") + F.col("high"), kept).alias("max_online"),
                        (F.col("before") + F.col("area") / F.lit(HOUR_MS)).alias("avg_online"))
    level = F.col("before") + F.col("net")
    calm = hours.where(F.col("next") > F.col("hour") + 1).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), level.alias("min_online"),
        level.alias("max_online"), level.cast("double").alias("avg_online"))
    return busy.union(calm).where("max_online > 0").withColumn("hour", F.timestamp_millis(F.col("hour") * HOUR_MS))


# ------------------------------------------------------------------ jobs

def registry_device_audit(spark: SparkSession, root: str) -> DataFrame:
    """Registered devices that are silent and senders that are not registered."""
    return device_audit(registry_rows(table(spark, root, "registry_csv")),
                        device_records(table(spark, root, "iot_messages"), distinct=True))


def lamp_network_load(spark: SparkSession, root: str) -> DataFrame:
    """Lamp energy per network beside the lighting inventory."""
    return network_load(table(spark, root, "iot_messages"), table(spark, root, "light_info"))


def device_uptime_daily(spark: SparkSession, root: str, as_of_ms: int = 1_774_972_800_000) -> DataFrame:
    """Time online per device and day until midnight of 1 April 2026 in Shanghai."""
    return uptime_daily(status_points(spark, root), as_of_ms)


def devices_online_hourly(spark: SparkSession, root: str, as_of_ms: int = 1_774_972_800_000) -> DataFrame:
    """How many devices were online at the same time, hour by hour, until midnight of 1 April 2026 in Shanghai."""
    return online_hourly(online_periods(status_points(spark, root), as_of_ms))
