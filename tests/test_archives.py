"""Archive lines: each message is read once, and odd messages keep their folder."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from iotlake.plans import archives
from iotlake.session import job_dir
from iotlake.sinks import archive
from iotlake.sources.topics import log_schema

# Made up for the test: whole, damaged, blank and missing messages.
MESSAGES = ['{"timestamp":1773692672}', '{"timestamp":"1773692672000"}', '{"timestamp":1773692672} more', '{"timestamp":',
            '{"timestamp":null}', "[]", "", None]


def log(spark, topic):
    at = dt.datetime(2026, 3, 17)
    rows = [(None, value, topic, 0, i, at) for i, value in enumerate(MESSAGES)]
    return spark.createDataFrame(rows * 2 + [(None, "{}", "other", 0, 0, at)], log_schema())  # every record landed twice


def parses(lines):
    return lines._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")


def test_odd_messages_keep_their_folder(spark):
    error = Counter(("error", value) for value in MESSAGES[2:7])
    for topic, unit, first in ((archives.LAMP_TOPIC, "auto", "20260317"), (archives.ENV_SENSOR_TOPIC, "ms", "19700121")):
        lines = archives.telemetry_archive_lines(log(spark, topic), topic, unit).select("dt", "value")
        assert Counter(map(tuple, lines.collect())) == error + Counter([(first, MESSAGES[0]), ("20260317", MESSAGES[1])])


def test_a_message_is_parsed_once_for_its_day(spark):
    """Once as it is, and once more only to see that nothing follows the object."""
    for unit in ("ms", "auto"):
        assert parses(archives.telemetry_archive_lines(log(spark, "t"), "t", unit)) == 2
    changes = log(spark, "t")
    assert parses(archives.cdc_archive_lines(changes)) - parses(archives.keep_dml(changes)) == 2


def test_compaction_reads_each_line_once(spark, monkeypatch):
    """File lengths say how many writers a day needs; odd folder names and line feeds inside messages do no harm."""
    base, limit = job_dir(spark, "test"), archive.FileSizing(target_bytes=2_000)
    rows = [(f"{i}\n{i % 7}\r" if i % 5 else "", day) for i in range(3000) for day in ("a:b %41", "20260301")]
    spark.createDataFrame(rows, "value string, dt string").write.parquet(f"{base}/in")
    stream = spark.readStream.schema("value string, dt string").parquet(f"{base}/in")
    archive.write_archive(stream, f"{base}/out", f"{base}/checkpoint", limit, available_now=True).awaitTermination()
    before = Counter(map(tuple, archive.read_archive(spark, f"{base}/out").collect()))

    read, cut = spark.sparkContext.accumulator(0), archive.cut_into_files

    def counted(lines, *args):
        seen = F.udf(lambda value: read.add(1) or value).asNondeterministic()
        return cut(lines.select(seen("value").alias("value"), "dt"), *args)

    monkeypatch.setattr(archive, "cut_into_files", counted)
    assert archive.compact_archive(spark, f"{base}/out", limit)
    assert Counter(map(tuple, archive.read_archive(spark, f"{base}/out").collect())) == before
    assert read.value == sum(before.values())
    merged = archive.file_sizes(spark, f"{base}/out/_merged/0").collect()
    assert len(merged) == 2 and all(r.files > archive.FILES_PER_WRITER and r.largest_bytes <= 2_000 for r in merged)
