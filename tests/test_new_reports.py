"""Compaction of archives, payload fields, energy forecasts and waiting times of a stream."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from iotlake.plans import archives, status
from iotlake.session import job_dir
from iotlake.sinks.archive import archive_lines, compact_archive, file_sizes, read_archive, write_archive


def test_compaction_keeps_every_line_while_the_stream_goes_on(spark):
    base = job_dir(spark, "test")

    def land(first):
        for i in range(first, first + 3):  # one file and so one micro-batch each
            rows = [(f"{i} {j}\r" if j else "",) for j in range(20)] * 2
            spark.createDataFrame(rows, "value string").coalesce(1).write.mode("append").parquet(f"{base}/in")

    def run():
        source = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        day = F.when(F.col("value").endswith("1\r"), "20260301")
        write_archive(archive_lines(source, day), f"{base}/out", f"{base}/checkpoint", available_now=True).awaitTermination()

    def lines():
        return Counter(map(tuple, read_archive(spark, f"{base}/out").collect()))

    land(0)
    run()
    before, read_before = lines(), read_archive(spark, f"{base}/out")
    assert sum(before.values()) == 120 and compact_archive(spark, f"{base}/out") and not compact_archive(spark, f"{base}/out")
    assert lines() == before == Counter(map(tuple, read_before.collect()))
    assert {r.dt: r.files for r in file_sizes(spark, f"{base}/out/_merged/0").collect()} == {"20260301": 1, "error": 1}
    land(3)
    run()
    grown = lines()
    assert sum(grown.values()) == 240 and not before - grown
    assert compact_archive(spark, f"{base}/out") and lines() == grown


def test_compaction_report(spark, sf001):
    rows = archives.archive_compaction(spark, sf001).collect()
    assert rows and all(r.files_after <= r.files_before and r.files_after <= 1 + 2 * r.total_bytes / 10485760 for r in rows)


def test_waiting_times_add_up_over_the_batches(spark, odd):
    clock = 1_775_000_000_000
    found = status.device_status_stream_lag(spark, odd, clock).collect()
    log = spark.read.parquet(f"{odd}/presence_messages.parquet").distinct()
    events = status.device_status(log.where("topic = 'sys-online'"), log.where("topic = 'sys-offline'"), keep=("timestamp",))
    all_lags = [r[0] for r in events.select(F.lit(clock) - F.unix_millis("timestamp")).collect()]
    assert sum(r.events for r in found) == len(all_lags)
    assert min(r.min_lag_ms for r in found) == min(all_lags) and max(r.max_lag_ms for r in found) == max(all_lags)
    assert sum(r.events * r.avg_lag_ms for r in found) == pytest.approx(sum(all_lags))
