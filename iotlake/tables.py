"""The landed tables the jobs read, one Parquet dataset per table name.

A tables folder holds ``<name>.parquet`` for each table.  Topic logs are read
with their fixed schema so broker time is always an instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from iotlake.sources.topics import log_schema, read_topic, stream_parquet

TOPIC_LOGS = {"iot_messages": False, "presence_messages": False, "cdc_messages": False,
              "card_frames": True}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, root: str, name: str, streaming: bool = False) -> DataFrame:
    """Read table ``name`` below ``root`` as a batch (or streaming) DataFrame.

    A stream watches a folder: a table stored as a folder of files is read as
    is; a table stored as one file is read from ``root`` with a file-name filter.
    """
    path = table_path(root, name)
    if name in TOPIC_LOGS:
        df = read_topic(spark, path, binary=TOPIC_LOGS[name], streaming=streaming)
    elif streaming:
        df = stream_parquet(spark, spark.readStream.schema(spark.read.parquet(path).schema), path)
    else:
        df = spark.read.parquet(path)
    return df
