"""Points sent to a store from a stream, row history, as-of joins and strict reading of odd messages."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.functions.udfs import register_tuple2str
from iotlake.operators.ordered import as_of
from iotlake.plans import history
from iotlake.session import job_dir
from iotlake.sinks.archive import archive_lines, read_archive, write_archive
from iotlake.sinks.points import RequestFolder, export_stream, plain_double


def test_failed_request_is_sent_again_after_a_restart(spark):
    base = job_dir(spark, "test")
    spark.range(250).select(F.concat(F.lit("p "), "id").alias("line")).coalesce(1).write.parquet(f"{base}/in")
    store = RequestFolder(f"{base}/requests")

    def unreliable(name, lines):  # a store made up for the test, which is down at first
        if not Path(f"{base}/up").exists() and name.endswith("-1"):
            raise OSError("down")
        store(name, lines)

    def run():
        lines = spark.readStream.schema("line string").parquet(f"{base}/in")
        export_stream(lines, unreliable, f"{base}/checkpoint", batch_rows=100, flush_ms=60_000, available_now=True).awaitTermination()

    with pytest.raises(Exception, match="down"):
        run()
    Path(f"{base}/up").touch()
    run()
    sizes = [len(p.read_text().splitlines()) for p in Path(f"{base}/requests").glob("*.txt")]
    assert sorted(sizes) == [50, 100, 100]
    sent = spark.read.text(f"{base}/requests").collect()
    assert Counter(r.value for r in sent) == Counter(f"p {i}" for i in range(250))
    run()
    assert spark.read.text(f"{base}/requests").count() == 250


def test_doubles_without_exponent(spark):
    values = [0.0, 12.0, -1.5, 1e7, 1.25e10, 123456789.125, 1e-5, -2.5e-7, 1e22, float("nan"), float("inf"), None]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_double(F.col("v"))).collect()]
    assert found == ["0.0", "12.0", "-1.5", "10000000.0", "12500000000.0", "123456789.125", "0.00001", "-0.00000025",
                     "10000000000000000000000.0", None, None, None]


def test_as_of_takes_the_latest_earlier_row(spark):
    left = spark.createDataFrame([("a", t) for t in (1, 5, 9, 40, 41)] + [("b", 3)], "k string, t long")
    right = spark.createDataFrame([("a", 5, "x"), ("a", 5, "y"), ("a", 12, "z"), ("c", 1, "w")], "k string, t long, v string")
    found = as_of(left, right, ["k"], "t", ["v"], F.floor(F.col("t") / 10), (F.col("v") == "x").cast("int"))
    assert {(r.k, r.t): r.v for r in found.collect()} == {
        ("a", 1): None, ("a", 5): "x", ("a", 9): "x", ("a", 40): "z", ("a", 41): "z", ("b", 3): None}


def _changes(spark, rows):
    """Row changes made up for the test: type, time, offset, name."""
    data = [("db", None, kind, ts, 0, offset, [{"id": "1", "name": name}]) for kind, ts, offset, name in rows]
    return spark.createDataFrame(data, "database string, table_name string, type string, ts long, partition int, offset long, data array<map<string,string>>")


def test_history_takes_late_changes_once(spark):
    path, day = job_dir(spark, "test"), 86_400_000
    first = _changes(spark, [("INSERT", 10, 0, "a"), ("DELETE", 3 * day, 2, "c"), ("INSERT", 5 * day, 3, "d")])
    late = _changes(spark, [("UPDATE", day, 9, "b")])
    history.create_history(spark, path, first)
    assert history.merge_history(spark, path, late.union(first)) and not history.merge_history(spark, path, late)
    found = sorted((r.version, r.valid_from, r.valid_to, r.row["name"]) for r in history.read_history(spark, path).collect())
    assert found == [(1, 10, day, "a"), (2, day, 3 * day, "b"), (3, 5 * day, None, "d")]


def test_only_one_whole_object_counts(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,{}]}}\n', '{"a":"}{"}', "{}"]
    bad = ['{"a":1}{"b":2}', '{"a":1} x}', '{"a":1},{"b":2}', '{"a":{"b":1}} {}', "[{}]", "null", "", None, '{"a":1']
    df = spark.createDataFrame([(v,) for v in good + bad], "v string").select("v", J.is_object("v").alias("ok"))
    assert {r.v for r in df.collect() if r.ok} == set(good)


def test_archived_carriage_returns_stay(spark):
    path, lines = job_dir(spark, "test"), ["a\rb", "c\r", "", "d"]
    write_archive(archive_lines(spark.createDataFrame([(v,) for v in lines], "value string"), F.lit("20260301")), path)
    assert sorted(r.value for r in read_archive(spark, path).collect()) == sorted(lines)


def test_next_character_beyond_the_first_plane(spark):
    register_tuple2str(spark)
    found = [spark.sql(f"SELECT * FROM tuple2str('{c}x')").first()[0] for c in ("A", "😀", "￿")]
    assert found == ["AB", "😀😁", "￿\U00010000"]
