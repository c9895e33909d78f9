"""Forecasts for the next day: which devices will go offline, and the energy of each lamp.

Features per device and day come from presence events and device messages; the
label is whether the device reports an offline event the next day.  A logistic
regression learns from all days whose next day is known but the last of them,
which measures its quality.  The forecast is for the day after the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotlake.functions.timeparts import DEFAULT_TZ, local_date, millis_local_date
from iotlake.plans.devices import device_records
from iotlake.plans.lamp import lamp_energy_daily
from iotlake.plans.status import status_points
from iotlake.tables import table

COUNTS = ["messages", "topics", "online_events", "offline_events"]
FEATURES = [*COUNTS, "prev_offline_events", "offline_share"]


def device_day_features(points: DataFrame, records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Message and presence counts per device and day, with the next day's label.

    Only days on which the broker received messages count: report times in a wrong
    unit give others.  Every device has a row for the last day.
    """
    traffic = (records.withColumn("day", local_date(F.col("timestamp"), tz))
                      .groupBy(F.col("deviceName").alias("device_name"), "day")
                      .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("topic").alias("topics"))).checkpoint()
    first, last = traffic.agg(F.min("day"), F.max("day")).first()
    presence = (points.where(F.col("device_name").isNotNull())
                      .withColumn("day", millis_local_date(F.col("report_time"), tz))
                      .where(F.col("day").between(F.lit(first), F.lit(last)))
                      .groupBy("device_name", "day")
                      .agg(F.count_if(F.col("device_status") == "1").alias("online_events"),
                           F.count_if(F.col("device_status") == "0").alias("offline_events")))
    days = traffic.join(presence, ["device_name", "day"], "full")
    every = days.select("device_name").distinct().withColumn("day", F.lit(last))
    days = days.join(every, ["device_name", "day"], "full").fillna(0, COUNTS)
    w = Window.partitionBy("device_name").orderBy("day")  # one row per day
    before = F.avg((F.col("offline_events") > 0).cast("double")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = presence.select("device_name", F.date_sub("day", 1).alias("day"),
                          (F.col("offline_events") > 0).cast("double").alias("label"))
    return (days.withColumns({"prev_offline_events": F.coalesce(F.lag("offline_events").over(w), F.lit(0)),
                              "offline_share": before})
                .join(nxt, ["device_name", "day"], "left").fillna(0.0, ["label"]))


def offline_forecast(features: DataFrame) -> DataFrame:
    """Probability per device of going offline on the day after the last one.

    A device is predicted to go offline if its probability exceeds the share of
    device-days that did.  ``held_out_auc`` is the area under the ROC curve on the
    last day with a known next day, which the model has not seen.
    """
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features).checkpoint()
    last = assembled.agg(F.max("day")).first()[0]
    known = assembled.where(F.col("day") < F.date_sub(F.lit(last), 1))
    base = known.agg(F.avg("label")).first()[0]
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(known)
    auc = BinaryClassificationEvaluator().evaluate(
        model.transform(assembled.where(F.col("day") == F.date_sub(F.lit(last), 1))))
    chance = vector_to_array("probability")[1]
    return model.transform(assembled.where(F.col("day") == F.lit(last))).select(
        "device_name", F.date_add("day", 1).alias("day"), chance.alias("offline_probability"),
        (chance > base).cast("int").alias("predicted_offline"), F.lit(auc).alias("held_out_auc"))


def device_offline_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Devices likely to go offline on the day after the last one in the tables."""
    return offline_forecast(device_day_features(
        status_points(spark, root), device_records(table(spark, root, "iot_messages"), distinct=True)))


#: How much a day counts against the day after it; 1 is the plain mean.
FADES = (1.0, 0.95, 0.85, 0.7)
HISTORY_DAYS, TRIAL_DAYS = 30, 5


def energy_forecast(daily: DataFrame, target: dt.date) -> DataFrame:
    """Energy of each device on the ``target`` day, from the HISTORY_DAYS before it.

    ``daily`` has device_name, day and energy_sum; a day without energy counts as 0.  The
    forecast is a weighted mean of the past days in which older ones fade.  Each device takes
    the fade that forecast its own last TRIAL_DAYS days best, each from the days before it.
    """
    age = F.date_diff(F.lit(target), "day")  # 1 is the day before the target
    energy = F.coalesce("energy_sum", F.lit(0.0))

    def faded(fade: float, ahead: int):
        """Weighted mean of the days before the one ``ahead`` days before the target."""
        weights = sum(fade ** i for i in range(HISTORY_DAYS - ahead))
        return F.sum(F.when(age > ahead, energy * F.pow(F.lit(fade), age - ahead - 1)).otherwise(0.0)) / weights

    past = daily.where(age.between(1, HISTORY_DAYS) & F.col("device_name").isNotNull()).groupBy("device_name").agg(
        *(faded(f, 0).alias(f"f{i}") for i, f in enumerate(FADES)),
        *(faded(f, t).alias(f"f{i}_{t}") for i, f in enumerate(FADES) for t in range(1, TRIAL_DAYS + 1)),
        *(F.sum(F.when(age == t, energy).otherwise(0.0)).alias(f"y{t}") for t in range(1, TRIAL_DAYS + 1)))
    errors = [sum((F.abs(F.col(f"f{i}_{t}") - F.col(f"y{t}")) for t in range(1, TRIAL_DAYS + 1)), F.lit(0.0)) for i in range(len(FADES))]
    best = F.array_min(F.array(*(F.struct(e.alias("error"), F.lit(i).alias("at"), F.col(f"f{i}").alias("value")) for i, e in enumerate(errors))))
    actual = daily.where(age == 0).groupBy("device_name").agg(F.sum(energy).alias("energy_actual"))
    return past.join(actual, "device_name", "left").select(
        "device_name", F.greatest(best["value"], F.lit(0.0)).alias("energy_pred"),
        F.coalesce("energy_actual", F.lit(0.0)).alias("energy_actual"), F.col("f0").alias("energy_mean"))


def lamp_energy_forecast(spark: SparkSession, root: str, target: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Forecast of each lamp's energy on the ``target`` day, beside what it used."""
    return energy_forecast(lamp_energy_daily(spark, root), target)
