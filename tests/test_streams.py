"""Streams: archives restart without new lines, stream results equal batch."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from iotlake.plans import archives, letters, orders
from iotlake.sinks.archive import FileSizing, file_sizes, read_archive, write_archive
from iotlake.tables import table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_archive_rerun_adds_no_lines(spark, sf001):
    base = scratch()
    lines = archives.telemetry_archive_lines(table(spark, sf001, "iot_messages", streaming=True),
                                             archives.LAMP_TOPIC, "auto")
    write_archive(lines, f"{base}/out", f"{base}/chk", available_now=True).awaitTermination()
    first = read_archive(spark, f"{base}/out").count()
    lines = archives.telemetry_archive_lines(table(spark, sf001, "iot_messages", streaming=True),
                                             archives.LAMP_TOPIC, "auto")
    write_archive(lines, f"{base}/out", f"{base}/chk", available_now=True).awaitTermination()
    assert read_archive(spark, f"{base}/out").count() == first
    batch = archives.telemetry_archive_lines(table(spark, sf001, "iot_messages"),
                                             archives.LAMP_TOPIC, "auto")
    assert first == batch.count()


def test_archive_lines_round_trip(spark, sf001):
    archived = archives.archive_env_sensor(spark, sf001)
    batch = archives.telemetry_archive_lines(table(spark, sf001, "iot_messages"),
                                             archives.ENV_SENSOR_TOPIC, "ms")
    assert Counter(archived.collect()) == Counter(batch.select("dt", "value").collect())


def test_arrival_day_uses_injected_clock(spark, odd):
    clock = F.lit("2026-03-31 17:00:00+00:00").cast("timestamp")
    lines = archives.arrival_archive_lines(table(spark, odd, "presence_messages"), clock=clock)
    assert {r.dt for r in lines.select("dt").distinct().collect()} == {"20260401"}


def fold(rows, keys):
    """Cancel each false row with the preceding true row of its key."""
    state = {}
    for row in rows:
        key = tuple(row[k] for k in keys)
        values = tuple(v for k, v in row.asDict().items() if k not in keys and k != "is_add")
        if row.is_add:
            assert key not in state, "true row without retracting the previous one"
            state[key] = values
        else:
            assert state.get(key) == values, "retraction does not repeat the latest true row"
            del state[key]
    return state


def in_files(df, column, folder):
    """Stream that reads one file per distinct value of ``column`` and micro-batch."""
    df.repartition(column).write.mode("append").option("maxRecordsPerFile", 40).parquet(folder)
    return df.sparkSession.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_letters_changelog_streams_to_the_batch_result(spark, sf001):
    base, rows = scratch(), table(spark, sf001, "task_letters")
    first = letters.a_z_counts_changelog(in_files(rows.where("tasknum < 2"), "tasknum", f"{base}/in"), base).count()
    log = letters.a_z_counts_changelog(  # goes on after a restart
        in_files(rows.where("NOT tasknum < 2 OR tasknum IS NULL"), "tasknum", f"{base}/in"), base).collect()
    assert len(log) > first > 2
    assert fold(log, ["charas"]) == {(r.charas,): (r.num_count, r.tasknum_distinct)
                                     for r in letters.a_z_counts(rows).collect()}


def test_revenue_changelog_streams_to_the_batch_result(spark, sf001):
    base, lines = scratch(), table(spark, sf001, "order_lines")
    early = F.col("path") < "orders/20260315"
    orders.revenue_changelog(in_files(lines.where(early), "path", f"{base}/in"), base)
    log = orders.revenue_changelog(in_files(lines.where(~early), "path", f"{base}/in"), base).collect()
    (total,), = fold(log, []).values()
    assert abs(total - orders.parse_orders_job(spark, sf001).agg(F.sum("money")).first()[0]) < 1e-6 * total
    assert spark.read.parquet(f"{base}/lines").count() == lines.count()


def test_archive_files_stay_below_their_limit(spark):
    base, limit = scratch(), 10_000
    lines = spark.range(3000).select(
        F.expr("repeat('x', CASE WHEN id = 7 THEN 25000 WHEN id % 100 = 0 THEN 3000 ELSE id % 90 END)").alias("value"),
        F.expr("CASE WHEN id % 3 = 0 THEN '20260301' ELSE 'error' END").alias("dt"))
    write_archive(lines, base, sizing=FileSizing(target_bytes=limit))
    assert Counter(read_archive(spark, base).collect()) == Counter(lines.select("dt", "value").collect())
    sizes = {r.dt: r for r in file_sizes(spark, base).collect()}
    assert sizes["20260301"].largest_bytes <= limit and sizes["error"].largest_bytes == 25001
    assert sizes["20260301"].total_bytes / sizes["20260301"].files > limit / 4
