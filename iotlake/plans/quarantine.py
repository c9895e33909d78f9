"""Rejected input, kept with the reason so that it can be repaired and replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions.envelope import envelope_status
from iotlake.operators.records import parse_orders
from iotlake.plans.inventory import REGISTRY_FIELDS
from iotlake.session import job_dir
from iotlake.sources.files import csv_from_lines
from iotlake.tables import table


def rejected_envelopes(log: DataFrame) -> DataFrame:
    """Device messages that fail validation, each broker record once."""
    checked = envelope_status(log, keep=("topic", "partition", "offset", "timestamp"))
    return (checked.where(F.col("status") != "ok")
            .select("topic", "partition", "offset", "timestamp", "status", "value").distinct())


def rejected_lines(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Order and registry lines that parsing rejects; header lines are no data."""
    parsed = {"orders": parse_orders(orders), "registry": csv_from_lines(registry, REGISTRY_FIELDS)}
    kept = [rows.where(F.col("reason").isNotNull()).select(F.lit(name).alias("source"), "path", "line_no", "reason", "value")
            for name, rows in parsed.items()]
    return kept[0].unionByName(kept[1])


def _table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = f"{job_dir(spark, 'quarantine')}/{name}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ jobs

def envelope_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of device messages, with the first problem found."""
    return _table(spark, rejected_envelopes(table(spark, root, "iot_messages")), "envelopes")


def file_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of order and registry lines, with the reason."""
    return _table(spark, rejected_lines(table(spark, root, "order_lines"), table(spark, root, "registry_csv")), "lines")
