"""Device registry CSV exports and the lighting inventory table.

The registry arrives as CSV files whose first line is a header.  The lighting
inventory is a database table read over JDBC; a landed copy of it (a Parquet
table with the same columns) can stand in for the database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.sources.files import csv_from_lines
from iotlake.sources.jdbc import (LIGHT_INFO_COLUMNS, jdbc_query_options, jdbc_range_options,
                                  read_jdbc)
from iotlake.tables import table

REGISTRY_FIELDS = ["f0", "f1", "f2", "f3"]


@dataclass(frozen=True)
class JdbcTable:
    """A database table: connection URL, table name and credentials."""

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None


def registry_rows(lines: DataFrame) -> DataFrame:
    """First four fields of every registry line after each file's header."""
    rows = csv_from_lines(lines, REGISTRY_FIELDS, on_error="quarantine")
    return rows.where(F.col("reason").isNull()).select(*REGISTRY_FIELDS)


def light_info_query(spark: SparkSession, source) -> DataFrame:
    """The seven inventory columns of every row, selected inside the source."""
    if isinstance(source, JdbcTable):
        query = f"SELECT {', '.join(LIGHT_INFO_COLUMNS)} FROM {source.table}"
        return read_jdbc(spark, jdbc_query_options(source.url, query, source.user,
                                                   source.password, driver=source.driver))
    return spark.read.parquet(source).select(*LIGHT_INFO_COLUMNS)


def light_id_value(light_id) -> "F.Column":
    """The integer in ``light_id`` with surrounding white space ignored, else NULL."""
    return J.as_long(F.regexp_replace(light_id, r"^\s+|\s+$", ""))


def light_info_ranges(spark: SparkSession, source, lower: int = 500, upper: int = 1000,
                      partitions: int = 50, fetch_size: int = 100) -> DataFrame:
    """Rows whose ``light_id`` lies in ``[lower, upper]``, read in ``partitions``
    parallel ranges with ``fetch_size`` rows per round trip."""
    if isinstance(source, JdbcTable):
        return read_jdbc(spark, jdbc_range_options(
            source.url, source.table, "light_id", lower, upper, partitions, fetch_size,
            clip=True, columns=LIGHT_INFO_COLUMNS, user=source.user, password=source.password,
            driver=source.driver))
    rows = spark.read.parquet(source).select(*LIGHT_INFO_COLUMNS)
    return rows.where(light_id_value(F.col("light_id")).between(lower, upper))


# ------------------------------------------------------------------ jobs

def registry_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Registry CSV lines after the header, first four fields as text."""
    return registry_rows(table(spark, root, "registry_csv"))


def registry_csv_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of registry data rows as total_num."""
    return registry_rows(table(spark, root, "registry_csv")).agg(
        F.count(F.lit(1)).alias("total_num"))


def light_info_query_scan(spark: SparkSession, root: str) -> DataFrame:
    """The lighting inventory through its seven-column query."""
    return light_info_query(spark, f"{root.rstrip('/')}/light_info.parquet")


def light_info_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Lighting rows with light_id from 500 to 1000."""
    return light_info_ranges(spark, f"{root.rstrip('/')}/light_info.parquet")
