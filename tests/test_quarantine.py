"""Accepted and rejected input make up the whole input."""

from __future__ import annotations

from collections import Counter

import pytest

from iotlake.plans import inventory, orders, quarantine
from iotlake.sources.jdbc import jdbc_range_options
from iotlake.sources.topics import KafkaSource
from iotlake.tables import table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_are_accepted_or_rejected(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rejected = Counter(r.source for r in quarantine.file_line_quarantine(spark, root).collect())
    assert rejected["orders"] + orders.parse_orders_job(spark, root).count() == table(spark, root, "order_lines").count()
    data = table(spark, root, "registry_csv").where("line_no > 1").count()
    assert rejected["registry"] + inventory.registry_csv_scan(spark, root).count() == data


def test_range_reads_skip_text_that_is_no_integer():
    options = jdbc_range_options("jdbc:mysql://db/iot", "light_info", "light_id", 500, 1000, 50)
    assert "REGEXP" in options["dbtable"] and "AS SIGNED" in options["dbtable"]
    assert (options["numPartitions"], options["fetchsize"]) == ("50", "100")


def test_live_topics_start_at_a_time_and_report_lost_records():
    source = KafkaSource("broker:9092", ["a", "b"])
    options = source.reader_options(1_775_000_000_000)
    assert options["startingTimestamp"] == "1775000000000" and "startingOffsets" not in options
    assert "failOnDataLoss" not in options and options["subscribe"] == "a,b"
    assert "maxOffsetsPerTrigger" in source.reader_options(streaming=True)
