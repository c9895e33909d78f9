"""Integers, objects and local days are read strictly, whatever the session zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.functions.timeparts import event_day
from iotlake.plans.archives import message_day


@pytest.mark.parametrize(("text", "value", "day"), [
    ('{"timestamp":1773692672}', 1773692672, "20260317"),
    ('{"timestamp":"1773692672"}', 1773692672, "20260317"),
    ('{"timestamp":1773692672.0}', None, "error"),
    ('{"timestamp":5.5}', None, "error"),
    ('{"timestamp":1773692672} trailing', 1773692672, "error"),
])
def test_timestamps_must_be_integers_of_one_object(spark, text, value, day):
    row = spark.createDataFrame([(text,)], "v string").select(
        J.long_at(J.parse("v"), "$.timestamp").alias("value"), message_day(F.col("v"), "auto").alias("day")).first()
    assert (row.value, row.day) == (value, day)


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney"])
def test_local_day_does_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert spark.range(1).select(event_day(F.lit(1775320200000))).first()[0] == "20260405"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_letter_changelog_ends_on_the_grouped_counts(spark, data_dir):
    from iotlake.plans import letters

    for folder in ("sf0.001", "odd"):
        root, last = f"{data_dir}/{folder}", {}
        for r in letters.letters_counts_changelog(spark, root).collect():
            if r.is_add:
                last[r.charas] = (r.num_count, r.tasknum_distinct)
        assert last == {r.charas: (r.num_count, r.tasknum_distinct)
                        for r in letters.letters_a_z_counts(spark, root).collect()}


def test_table_function_needs_no_join(spark, sf001):
    from iotlake.plans import letters

    plan = letters.letters_next_char_lateral(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(("text", "whole"), [
    ('{"a":{"b":1},\n"c":"}"}', True), (' \r\n{"a":{}, "b":2}\n', True), ('{"a":" \u0085","b":{}}\n', True),
    ('{"a":{}}{"b":1}', False), ('{"a":{}} more', False), ("[{}]", False), (None, False),
])
def test_objects_may_hold_objects_and_line_ends(spark, text, whole):
    assert spark.createDataFrame([(text,)], "v string").select(J.is_object("v")).first()[0] is whole
