"""Delimited text, order parsing, change-record filters and line protocol."""

from __future__ import annotations

import pytest

from iotlake.operators.records import keep_dml, parse_orders, split_fields
from iotlake.plans.orders import latest_orders, merge_orders
from iotlake.sinks.points import PointSpec, line_protocol
from iotlake.sources.files import csv_from_lines


# Order, CSV and change lines below are made up for the tests, some malformed on purpose.
def lines(spark, values):
    return spark.createDataFrame([("f.txt", i + 1, v) for i, v in enumerate(values)],
                                 "path string, line_no bigint, value string")


def test_split_keeps_text_and_quarantines_short_lines(spark):
    df = lines(spark, ["a\tb\tc\td\te\tf", "a\tb\tc\td\t", "a\tb", "", "a\tb\tc\td\te\r"])
    out = split_fields(df, ["f0", "f1", "f2", "f3", "f4"]).orderBy("line_no").collect()
    assert [r.reason for r in out] == [None, None, "too_few_fields", "too_few_fields", None]
    assert out[1].f4 == "" and out[4].f4 == "e\r"


@pytest.mark.parametrize("money,expected", [
    ("1e3", 1000.0), (" 12.50 ", 12.5), ("-3", -3.0), ("+.5", 0.5),
    ("1,024.00", None), ("n/a", None), ("", None), ("12.5.1", None)])
def test_parse_money(spark, money, expected):
    df = lines(spark, [f"SO1\t{money}\t2026-03-01 00:00:00\t2026-03-01 00:00:00\t"])
    rows = parse_orders(df, on_error="drop").collect()
    assert (rows[0].money if rows else None) == expected


def test_parse_orders_fail_mode_raises(spark):
    df = lines(spark, ["SO1\tbad\tx\ty\tz"])
    with pytest.raises(Exception):
        parse_orders(df, on_error="fail").collect()


def test_latest_revision_and_idempotent_merge(spark):
    df = lines(spark, ["SO1\t1\tc\t2026-03-01 10:00:00\td", "SO1\t2\tc\t2026-03-02 10:00:00\td",
                       "SO1\t3\tc\t2026-03-02 10:00:00\td", "SO2\t5\tc\t2026-03-01 00:00:00\td"])
    parsed = parse_orders(df, on_error="drop")
    latest = {r.order_sn: r.money for r in latest_orders(parsed).collect()}
    assert latest == {"SO1": 3.0, "SO2": 5.0}
    once = merge_orders(parsed.limit(0), parsed)
    twice = merge_orders(once, parsed)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_csv_lines_skip_header_and_read_empty_as_null(spark):
    df = lines(spark, ["﻿device_name,product_key,model,install_date", 'a,"x, y",m,d', "b,,m",
                       "c,k,,2026/01/01,extra"])
    out = csv_from_lines(df, ["f0", "f1", "f2", "f3"]).orderBy("line_no").collect()
    assert [r.reason for r in out] == [None, "too_few_fields", None]
    assert (out[0].f1, out[0].f2) == ('"x', ' y"')
    assert out[2].f2 is None and out[2].f3 == "2026/01/01"


def test_keep_dml_is_case_sensitive(spark):
    values = ['{"type":"INSERT","ts":1}', '{"type":"insert","ts":1}', '{"type":"ALTER"}',
              '{"ts":1}', '{"type":"DELETE"', "", None, '{"type":"UPDATE"}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    kept = [r.value for r in keep_dml(df).collect()]
    assert sorted(kept) == ['{"type":"INSERT","ts":1}', '{"type":"UPDATE"}']


def test_line_protocol_escapes(spark):
    spec = PointSpec("m", tags=["t"], fields=["s", "i"], time="time")
    df = spark.createDataFrame([("a b,c=d", 'x"y\\z', 5, 10), (None, None, 7, 11), ("u", "v", 1, None)],
                               "t string, s string, i bigint, time bigint")
    out = [r.line for r in line_protocol(df, spec, {"s": "string", "i": "integer"}).collect()]
    assert sorted(out) == sorted(['m,t=a\\ b\\,c\\=d s="x\\"y\\\\z",i=5i 10', "m i=7i 11"])
