"""Devices online per hour, lost row changes and trips between readers, on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from iotlake.plans import fleet, history
from iotlake.plans.status import status_points

HOUR = 3_600_000
AS_OF = 1_774_972_800_000


def plain_hours(periods):
    """(hour, least, greatest, mean) by looking at every moment at which something changes."""
    by_hour = defaultdict(list)
    for start, end in periods:
        for hour in range(start // HOUR, (end - 1) // HOUR + 1):
            by_hour[hour].append((max(start, hour * HOUR), min(end, (hour + 1) * HOUR)))
    result = set()
    for hour, parts in by_hour.items():
        moments = {hour * HOUR} | {t for part in parts for t in part if t < (hour + 1) * HOUR}
        levels = [sum(a <= t < b for a, b in parts) for t in moments]
        result.add((hour, min(levels), max(levels), round(sum(b - a for a, b in parts) / HOUR, 9)))
    return result


def hours(periods):
    rows = fleet.online_hourly(periods).select(F.unix_millis("hour").alias("ms"), "min_online", "max_online", "avg_online").collect()
    assert len({r.ms for r in rows}) == len(rows)
    return {(r.ms // HOUR, r.min_online, r.max_online, round(r.avg_online, 9)) for r in rows}


def test_devices_online_per_hour(spark):
    periods = [(0, HOUR), (HOUR, HOUR + 1), (HOUR + 1, HOUR + 5), (2 * HOUR - 1, 2 * HOUR), (4 * HOUR + 7, 9 * HOUR), (5 * HOUR, 5 * HOUR + 9),
               (7 * HOUR, 8 * HOUR), (8 * HOUR, 8 * HOUR + 1), (20 * HOUR - 3, 22 * HOUR + 1)]
    made = spark.createDataFrame(periods, "start_ms long, end_ms long")
    assert hours(made) == plain_hours(periods)
    assert hours(made.limit(0)) == set()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_devices_online_per_hour_of_the_tables(spark, data_dir, folder):
    periods = fleet.online_periods(status_points(spark, f"{data_dir}/{folder}"), AS_OF).select("start_ms", "end_ms")
    assert hours(periods) == plain_hours([tuple(r) for r in periods.collect()])


def test_changes_that_do_not_fit(spark):
    def change(ts, kind, row, old=None):
        return ("db", "t", kind, ts, 0, ts, [row], None if old is None else [old])

    day = 86_400_000
    made = [change(1, "UPDATE", {"id": "1", "a": "x"}, {"a": "anything"}), change(2, "UPDATE", {"id": "1", "a": "y"}, {"a": "x", "b": None}),
            change(3 * day, "UPDATE", {"id": "1", "a": "z"}, {"a": "x"}), change(4 * day, "INSERT", {"id": "1", "a": "z"}),
            change(4 * day + 1, "DELETE", {"id": "1"}), change(5 * day, "DELETE", {"id": "1"}), change(6 * day, "UPDATE", {"id": "1"}, {"a": "q"}),
            change(7 * day, "UPDATE", {"id": "1", "a": "r"}), change(8 * day, "INSERT", {"id": "2"})]
    changes = spark.createDataFrame(made, "database string, table_name string, type string, ts long, partition int, offset long, "
                                          "data array<map<string,string>>, old array<map<string,string>>")
    found = {r.ts: (r.position, r.problem) for r in history.lost_changes(changes).collect()}
    assert found == {3 * day: (0, "old_differs"), 4 * day: (0, "exists"), 5 * day: (0, "missing"), 6 * day: (0, "missing")}
