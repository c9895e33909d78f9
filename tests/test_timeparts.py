"""Archive days and local-time text under both timestamp rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from iotlake.functions.timeparts import event_day, format_local, parse_local
from iotlake.plans.archives import message_day


@pytest.mark.parametrize("text,dt_ms,dt_auto", [
    ('{"timestamp":1608566399999}', "20201221", "20201221"),
    ('{"timestamp":"1608566399999"}', "20201221", "20201221"),
    ('{"timestamp":1608566400000}', "20201222", "20201222"),
    ('{"timestamp":1608540113}', "19700119", "20201221"),
    ('{"timestamp":160854011386}', "19750206", "error"),
    ('{"timestamp":0}', "19700101", "error"),
    ('{"timestamp":-123456789000}', "19660202", "19660202"),
    ('{"timestamp":"abc"}', "error", "error"),
    ('{"timestamp":1.5}', "error", "error"),
    ('{"other":1}', "error", "error"),
    ('{"timestamp":16085', "error", "error"),
    (None, "error", "error"),
])
def test_message_day(spark, text, dt_ms, dt_auto):
    df = spark.createDataFrame([(text,)], "value string")
    row = df.select(message_day(F.col("value"), "ms").alias("a"),
                    message_day(F.col("value"), "auto").alias("b")).first()
    assert (row.a, row.b) == (dt_ms, dt_auto)


def test_day_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1608566399999,)], "ms bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(event_day(F.col("ms"))).first()[0] == "20201221"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_and_format_local_round_trip(spark):
    df = spark.range(1).select(parse_local("2026-03-15 00:00:00").alias("t"))
    row = df.select(F.unix_millis("t").alias("ms"), format_local(F.col("t")).alias("text")).first()
    assert row.ms == 1773504000000
    assert row.text == "2026-03-15 00:00:00"
