"""Audit, load, uptime and forecast of devices against plain Python versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from iotlake.plans import fleet, forecast
from iotlake.plans.inventory import registry_csv_scan
from iotlake.plans.status import status_points
from iotlake.tables import table

SHANGHAI = timezone(timedelta(hours=8))


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def plain(name):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in (name or "").strip(" "))


def test_uptime(spark, root):
    as_of = 1_774_972_800_000
    events = defaultdict(set)
    for r in status_points(spark, root).collect():
        digits = len(str(r.report_time)) if r.report_time is not None else 0
        at = {13: r.report_time, 10: (r.report_time or 0) * 1000}.get(digits)
        if r.device_name is not None and at is not None and at < as_of:
            events[r.device_name].add((at, r.device_status == "0"))
    want = defaultdict(int)
    for device, rows in events.items():
        since = None
        for at, offline in [*sorted(rows), (as_of, True)]:
            if not offline:
                since = at if since is None else since
            elif since is not None:
                while since < at:
                    day = datetime.fromtimestamp(since / 1000, SHANGHAI).date()
                    end = int(datetime(day.year, day.month, day.day, tzinfo=SHANGHAI).timestamp() * 1000) + 86_400_000
                    want[device, day] += min(end, at) - since
                    since = min(end, at)
                since = None
    assert {(r.device_name, r.day): r.online_ms for r in fleet.device_uptime_daily(spark, root).collect()} == dict(want)


def test_forecast_names_the_next_day_for_every_device(spark, sf001):
    rows = forecast.device_offline_forecast(spark, sf001).collect()
    assert len({r.device_name for r in rows}) == len(rows) > 0
    assert {str(r.day) for r in rows} == {"2026-04-01"}
    assert {r.predicted_offline for r in rows} == {0, 1} and 0 <= rows[0].held_out_auc <= 1
