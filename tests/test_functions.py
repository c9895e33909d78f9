"""Registered user functions, weighted averages and change-record snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from iotlake.functions.udfs import register_all
from iotlake.operators.aggregates import weighted_avg
from iotlake.plans.cdc import merge_snapshot, parsed_changes, snapshot, snapshot_state
from iotlake.plans.letters import weighted_average_by


def test_sql_functions(spark):
    register_all(spark)
    spark.createDataFrame([("A",), ("Z",), ("",), (None,), ("é",)], "charas string") \
        .createOrReplaceTempView("letters_for_udfs")
    rows = spark.sql("SELECT charas, setstr(charas) AS s FROM letters_for_udfs").collect()
    assert {r.charas: r.s for r in rows} == {"A": "A--@#--", "Z": "Z--@#--", "": "--@#--",
                                              None: "null--@#--", "é": "é--@#--"}
    pairs = spark.sql("SELECT t.charas, f.newStr FROM letters_for_udfs t, "
                      "LATERAL tuple2str(t.charas) f").collect()
    assert sorted((r.charas, r.newStr) for r in pairs) == [("A", "AB"), ("Z", "Z["), ("é", "éê")]


def test_weighted_average_rules(spark):
    rows = [("A", "10", "1"), ("A", "20", "3"), ("A", "x", "5"), ("A", "7", None),
            ("B", "5", "0"), ("C", None, "2"), ("A", " 1e1 ", "2")]
    df = spark.createDataFrame(rows, "charas string, num string, tasknum string")
    total = df.agg(weighted_avg(F.col("num"), F.col("tasknum"))).first()[0]
    assert abs(total - (10 + 60 + 20) / 6) < 1e-12
    by = {r.charas: r.avgvalue for r in weighted_average_by(spark, df, spread=4).collect()}
    assert abs(by["A"] - 15.0) < 1e-12 and by["B"] is None and by["C"] is None


def test_snapshot_applies_in_order_and_merge_is_idempotent(spark):
    # Made-up change records for the test.
    values = [
        '{"database":"iot","table":"t","type":"INSERT","ts":1,"data":[{"id":"1","v":"a"},{"id":"2","v":"b"}]}',
        '{"database":"iot","table":"t","type":"UPDATE","ts":"2","data":[{"id":"1","v":"c"}]}',
        '{"database":"iot","table":"t","type":"DELETE","ts":3,"data":[{"id":"2","v":"b"}]}',
        '{"database":"iot","table":"t","type":"DELETE","ts":4,"data":[{"id":"9"}]}',
        '{"database":"iot","table":"t","type":"UPDATE","ts":5,"data":[{"id":"7","v":"n"}]}',
        '{"database":"iot","table":"t","type":"ALTER","ts":6,"data":null}',
        '{"database":"iot","table":"t","type":"UPDATE","ts":7,"data":[{"id":"7"',
    ]
    log = spark.createDataFrame([(v, 0, i) for i, v in enumerate(values)],
                                "value string, partition int, offset bigint")
    changes = parsed_changes(log)
    rows = {r.id: dict(r.row) for r in snapshot(changes).collect()}
    assert rows == {"1": {"id": "1", "v": "c"}, "7": {"id": "7", "v": "n"}}
    once = snapshot_state(changes)
    twice = merge_snapshot(once, changes)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
