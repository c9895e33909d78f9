"""History of database rows: every version, with the time it was valid.

The history table keeps every change that was merged, deletes included.  Each merge that
brings something new writes a whole new snapshot folder, so readers see the table before
or after a merge and never in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotlake.operators.ordered import previous_within
from iotlake.plans.cdc import parsed_changes, row_changes
from iotlake.session import job_dir
from iotlake.sources.topics import distinct_records
from iotlake.tables import table

ROW = ["database", "table_name", "id"]
ORDER = ["ts", "partition", "offset", "pos"]
DAY_MS = 86_400_000


def _by_row(changes: DataFrame) -> tuple[DataFrame, Column]:
    """``changes`` with the row they belong to (``_row``) and their ``_day``, and that day as a column.

    NULL names are values of their own here, which a join on them would lose.
    """
    day = F.floor(F.col("ts") / F.lit(DAY_MS))
    return changes.withColumn("_row", F.to_json(F.struct(*ROW), {"ignoreNullFields": "false"})).withColumn("_day", day), day


def versions(changes: DataFrame) -> DataFrame:
    """Number the versions of each row and end each at the row's next change.

    ``changes`` has ROW, ORDER, type and row.  A delete gets the number of the version that it ends.
    Rows are windowed by day, and the counts of earlier days are added, so a row that
    changes all the time is spread over many tasks.
    """
    keyed, day = _by_row(changes)
    starts = (F.col("type") != "DELETE").cast("long")
    ended = previous_within(keyed, ["_row"], ORDER, ["ts"], bucket=day, prefix="next_", direction="next")
    before = keyed.groupBy("_row", "_day").agg(F.sum(starts).alias("_n")).select("_row", "_day", F.sum("_n").over(
        Window.partitionBy("_row").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    number = F.sum(starts).over(Window.partitionBy("_row", "_day").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0))
    return ended.withColumn("_number", number).join(before, ["_row", "_day"]).select(
        *ROW, (F.col("_number") + F.coalesce("_before", F.lit(0))).alias("version"), F.col("next_ts").alias("valid_to"),
        *ORDER, "type", "row")


def _last_snapshot(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).agg(F.max("snapshot")).first()[0]


def create_history(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Start a history table at ``path`` with the first ``changes`` (as :func:`parsed_changes` gives them)."""
    versions(row_changes(changes).select(*ROW, *ORDER, "type", "row").dropDuplicates([*ROW, *ORDER])).write.parquet(f"{path}/snapshot=0")


def merge_history(spark: SparkSession, path: str, changes: DataFrame) -> bool:
    """Merge ``changes`` into the history table; False if it held them all and stays as it is.

    Late changes take their place in the order, which ends the version before them earlier.
    One writer at a time.
    """
    last = _last_snapshot(spark, path)
    old = spark.read.parquet(f"{path}/snapshot={last}")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in (*ROW, *ORDER)]
    new = (row_changes(changes).select(*ROW, *ORDER, "type", "row").dropDuplicates([*ROW, *ORDER]).alias("new")
           .join(old.select(*ROW, *ORDER).alias("old"), same, "left_anti"))
    if new.isEmpty():
        return False
    versions(old.select(*new.columns).union(new)).write.mode("overwrite").parquet(f"{path}/snapshot={last + 1}")
    return True


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every row: its number, the row, and from and to when it was valid (NULL: still)."""
    kept = spark.read.parquet(f"{path}/snapshot={_last_snapshot(spark, path)}").where("type != 'DELETE'")
    return kept.select(*ROW, "version", F.col("ts").alias("valid_from"), "valid_to", "row")


def lost_changes(changes: DataFrame) -> DataFrame:
    """Changes that do not fit what their row was before, with the ``problem``.

    ``exists``: an insert of a row that is there; ``missing``: an update or delete of one that is
    not; ``old_differs``: an update whose old values are not those of the row.  The first
    change of a row always fits.
    """
    keyed, day = _by_row(row_changes(changes, ("old",)).withColumn("old", F.get("old", F.col("pos"))))
    after = previous_within(keyed, ["_row"], ORDER, ["type", "row"], bucket=day)
    there = F.col("prev_type") != "DELETE"
    differs = F.exists(F.map_entries("old"), lambda e: ~e["value"].eqNullSafe(F.try_element_at("prev_row", e["key"])))
    problem = (F.when(there & (F.col("type") == "INSERT"), "exists").when(~there & (F.col("type") != "INSERT"), "missing")
               .when(there & (F.col("type") == "UPDATE") & differs, "old_differs"))
    return after.withColumn("problem", problem).where("problem IS NOT NULL").select(
        "partition", "offset", F.col("pos").alias("position"), *ROW, "ts", "problem")


def cdc_lost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Row changes that show that others before them were lost or came in the wrong order."""
    return lost_changes(parsed_changes(distinct_records(table(spark, root, "cdc_messages"))))


def cdc_row_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table of all archived row changes."""
    path = job_dir(spark, "row_history")
    create_history(spark, path, parsed_changes(distinct_records(table(spark, root, "cdc_messages"))))
    return read_history(spark, path)
