"""Database change records: reports and the table snapshot they imply.

A change record is a JSON object with ``database``, ``table``, ``type``
(INSERT, UPDATE, DELETE or DDL), ``ts`` (ms) and ``data``, an array of row
objects whose values are all text and whose key ``id`` names the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.functions.timeparts import DEFAULT_TZ, millis_local_date
from iotlake.operators.ordered import latest_per_key
from iotlake.operators.records import DML_TYPES, cdc_reason
from iotlake.sources.topics import distinct_records
from iotlake.tables import table


def parsed_changes(log: DataFrame) -> DataFrame:
    """DML change records with an integer ts: ``database``, ``table_name``,
    ``type``, ``ts``, ``data`` and ``old`` (arrays of row maps), ``partition``, ``offset``."""
    env = J.compute_once(log, ["partition", "offset", "value"], _c=J.parse(F.col("value")))
    c = F.col("_c")
    rows = env.where(J.is_object(F.col("value"), c)).select(
        "partition", "offset",
        J.text_at(c, "$.database").alias("database"),
        J.text_at(c, "$.table").alias("table_name"),
        J.text_at(c, "$.type").alias("type"),
        J.long_at(c, "$.ts").alias("ts"),
        F.try_variant_get(c, "$.data", "array<map<string,string>>").alias("data"),
        F.try_variant_get(c, "$.old", "array<map<string,string>>").alias("old"))
    return rows.where(F.col("type").isin(*DML_TYPES) & F.col("ts").isNotNull())


def change_counts_daily(changes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Messages and changed rows per local day, database, table and type."""
    return (changes.withColumn("day", millis_local_date(F.col("ts"), tz))
                   .groupBy("day", "database", "table_name", "type")
                   .agg(F.count(F.lit(1)).alias("messages"),
                        F.sum(F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data"))
                              .cast("bigint")).alias("changed_rows")))


def row_changes(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``data``, in apply order ``(ts, partition, offset, pos)``."""
    return (changes.select("database", "table_name", "type", "ts", "partition", "offset", *keep,
                           F.posexplode("data").alias("pos", "row"))
                   .withColumn("id", F.col("row")["id"])
                   .where(F.col("id").isNotNull()))


def snapshot(changes: DataFrame) -> DataFrame:
    """Rows present after applying every change in order, per source table.

    The last change of a row decides: INSERT and UPDATE set it, DELETE removes
    it.  ``max_by`` finds each row's last change with a partial pass per task,
    so a row updated millions of times never gathers in one reducer.
    """
    latest = latest_per_key(row_changes(changes), ["database", "table_name", "id"],
                            ["ts", "partition", "offset", "pos"], ["type", "row"])
    return latest.where(F.col("type") != "DELETE").select("database", "table_name", "id", "row")


def merge_snapshot(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge new changes into a stored snapshot state with versions.

    The state keeps each row's last change with its version
    ``(ts, partition, offset, pos)``, deletes included as tombstones, so
    merging the same changes again leaves it unchanged.
    """
    incoming = row_changes(changes).select("database", "table_name", "id", "type", "row", "ts",
                                           "partition", "offset", "pos")
    both = state.unionByName(incoming)
    return latest_per_key(both, ["database", "table_name", "id"],
                          ["ts", "partition", "offset", "pos"],
                          ["type", "row", "ts", "partition", "offset", "pos"])


def snapshot_state(changes: DataFrame) -> DataFrame:
    """A snapshot state with versions from a batch of changes (see merge_snapshot)."""
    empty = row_changes(changes).select("database", "table_name", "id", "type", "row", "ts",
                                        "partition", "offset", "pos").limit(0)
    return merge_snapshot(empty, changes)


def quarantine(log: DataFrame) -> DataFrame:
    """Change records the archive drops or files under dt=error, with the reason."""
    rows = J.compute_once(log, ["partition", "offset", "value"], reason=cdc_reason(F.col("value")))
    return rows.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


# ------------------------------------------------------------------ jobs

def _log(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(table(spark, root, "cdc_messages"))


def cdc_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of each source table rebuilt from the change log."""
    return snapshot(parsed_changes(_log(spark, root)))


def cdc_change_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Change messages and changed rows per day, table and type."""
    return change_counts_daily(parsed_changes(_log(spark, root)))


def cdc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Change messages dropped or misfiled by the change archive, with the reason."""
    return quarantine(_log(spark, root))
