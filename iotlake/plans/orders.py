"""Order files: tab-separated order lines to orders, revenue and changelogs.

An order line is ``order_sn, money, create_time, update_time, date_interval``
separated by tabs.  Orders are revised over time; the latest revision of an
order is the one with the greatest ``update_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.operators.aggregates import growth, total_changelog
from iotlake.operators.ordered import latest_per_key
from iotlake.operators.records import ORDER_FIELDS, parse_orders, split_fields
from iotlake.session import job_dir
from iotlake.sinks.text import write_text
from iotlake.sources.files import read_text
from iotlake.streaming.runner import start, write_updates
from iotlake.tables import table

SPLIT_NAMES = ["f0", "f1", "f2", "f3", "f4"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """Latest revision per ``order_sn``: greatest ``update_time`` (as text),
    later line (path, line_no) on ties."""
    return latest_per_key(orders, ["order_sn"], ["update_time", "path", "line_no"],
                          ["money", "create_time", "update_time", "date_interval"]) \
        .select("order_sn", *ORDER_FIELDS[1:])


def merge_orders(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert parsed order lines into an orders table keyed by ``order_sn``.

    The table keeps the source position of each revision, so applying the same
    lines again changes nothing.
    """
    cols = ["order_sn", *ORDER_FIELDS[1:], "path", "line_no"]
    both = current.select(*cols).unionByName(updates.select(*cols))
    return latest_per_key(both, ["order_sn"], ["update_time", "path", "line_no"])


def daily_revenue(latest: DataFrame) -> DataFrame:
    """Orders and revenue per day of ``create_time`` (its first ten characters)."""
    day = F.try_to_date(F.substring("create_time", 1, 10), "yyyy-MM-dd")
    return (latest.withColumn("day", day).where(F.col("day").isNotNull())
                  .groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                      F.sum("money").alias("revenue")))


def revenue_changelog(lines: DataFrame, base: str) -> DataFrame:
    """Running total of money over a stream of order lines, as a changelog.

    ``base/lines`` keeps every line with its fields, rejected ones with the reason.
    State is kept per order file, and the total moves on file by file.  A later run
    with the same folder goes on where the last one ended.
    """
    spark = lines.sparkSession
    parsed = parse_orders(lines)
    start(parsed, "parquet", f"{base}/_lines_checkpoint", path=f"{base}/lines").awaitTermination()
    accepted = spark.readStream.schema(parsed.schema).parquet(f"{base}/lines").where("reason IS NULL")
    totals = accepted.groupBy("path").agg(F.sum("money").alias("money"))
    write_updates(totals, f"{base}/updates", f"{base}/_checkpoint").awaitTermination()
    added = growth(spark.read.parquet(f"{base}/updates"), ["path"], "money")
    return total_changelog(added, "money", F.struct("batch", "path"))


# ------------------------------------------------------------------ jobs

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "order_lines")


def order_line_split(spark: SparkSession, root: str) -> DataFrame:
    """First five tab-separated fields of each order line with at least five."""
    split = split_fields(_lines(spark, root), SPLIT_NAMES, on_error="quarantine")
    return split.where(F.col("reason").isNull()).select("path", "line_no", *SPLIT_NAMES)


def parse_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines parsed into named rows with money as a number."""
    return parse_orders(_lines(spark, root), on_error="drop").select(
        "path", "line_no", *ORDER_FIELDS)


def order_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest revision of each order."""
    return latest_orders(parse_orders(_lines(spark, root), on_error="drop"))


def order_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily order count and revenue from the latest revision of each order."""
    return daily_revenue(latest_orders(parse_orders(_lines(spark, root), on_error="drop")))


def order_revenue_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Running total of money over order lines as an add-and-retract changelog."""
    return revenue_changelog(table(spark, root, "order_lines", streaming=True), job_dir(spark, "order_revenue"))


def order_text_copy(spark: SparkSession, root: str) -> DataFrame:
    """Order lines written to a text folder and read back unchanged."""
    out = f"{job_dir(spark, 'order_text')}/lines"
    write_text(_lines(spark, root).select("value"), out)
    return read_text(spark, out)
