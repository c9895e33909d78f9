"""Day-partitioned text archives of topic messages.

Each message is written unchanged as one UTF-8 line below ``dt=<yyyyMMdd>``.
Every micro-batch measures the bytes of each day and cuts them into files just
below the size limit, so the number of writers grows with the data.  The files
of a batch carry its number, and a retried batch replaces its own files: a
restart neither loses nor repeats lines.  Late records are never dropped: the
day comes from the record, so an old record lands in its old folder.

:func:`compact_archive` merges the files of many micro-batches into few.  The merged lines
go to a folder that readers do not look into by themselves; then one line in the manifest
says up to which batch they stand for the old files.  A reader takes the manifest first,
so it sees every line once, whenever it comes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotlake.functions.timeparts import ERROR_DAY
from iotlake.session import keep_state_on_disk

#: Files that one task writes per day folder, at most.
FILES_PER_WRITER = 8


@dataclass(frozen=True)
class FileSizing:
    """File bounds of an archive.

    Files are closed at the end of every micro-batch, so ``trigger_seconds``
    bounds their age.  No file exceeds ``target_bytes``, except one that holds a
    single longer message.
    """

    trigger_seconds: int = 3600
    target_bytes: int = 10 * 1024 * 1024


# Bounds used by the telemetry archives, and by the arrival-day archive.
ARCHIVE_SIZING = FileSizing(trigger_seconds=3600, target_bytes=10 * 1024 * 1024)
ARRIVAL_SIZING = FileSizing(trigger_seconds=10, target_bytes=1024 * 1024)


def archive_lines(df: DataFrame, day: Column, value: str = "value") -> DataFrame:
    """``value`` as text and ``dt``, the folder day, for an archive write."""
    return df.select(F.col(value).cast("string").alias("value"),
                     F.coalesce(day, F.lit(ERROR_DAY)).alias("dt"))


def cut_into_files(lines: DataFrame, sizing: FileSizing, label: str, day_bytes: DataFrame | None = None) -> DataFrame:
    """Add ``part``, the name of the file that each line goes to.

    A line longer than an eighth of the limit gets a file of its own.  The others
    are laid end to end and cut at seven eighths, so the line that crosses a cut
    still fits.  ``day_bytes`` has a row (dt, bytes) for every day of ``lines``; without
    it, the lines are read once more to measure them.
    """
    own = sizing.target_bytes // 8
    step = sizing.target_bytes - own
    sized = lines.select("value", "dt", (F.octet_length("value") + 1).cast("long").alias("_bytes"),
                         F.xxhash64("value").alias("_hash"))
    if day_bytes is None:
        day_bytes = sized.groupBy("dt").agg(F.sum("_bytes").alias("bytes"))
    days = day_bytes.select("dt", F.ceil(F.col("bytes") / (step * FILES_PER_WRITER)).alias("_writers"))
    spread = (sized.join(F.broadcast(days), "dt")  # one row per day folder
              .withColumn("_writer", F.pmod("_hash", "_writers")))
    w = Window.partitionBy("dt", "_writer").orderBy("_hash", "value")
    before = F.sum(F.when(F.col("_bytes") <= own, F.col("_bytes")).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    number = F.when(F.col("_bytes") > own, F.concat(F.lit("long"), F.row_number().over(w).cast("string"))) \
        .otherwise(F.floor(F.coalesce(before, F.lit(0)) / step).cast("string"))
    return spread.select("value", "dt", F.concat_ws("-", F.lit(label), F.col("_writer").cast("string"), number)
                         .alias("part"))


def _write(lines: DataFrame, path: str, sizing: FileSizing, label: str) -> None:
    lines = lines.persist()  # measured first, then written
    (cut_into_files(lines, sizing, label).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt", "part").text(path))
    lines.unpersist()


#: One row per compaction: its number, and the last micro-batch whose files it merged.
MANIFEST = "generation int, through long"


def write_archive(lines: DataFrame, path: str, checkpoint: str | None = None,
                  sizing: FileSizing = ARCHIVE_SIZING, available_now: bool = False):
    """Write ``(value, dt)`` rows as text lines under ``path/dt=<dt>/``.

    A streaming input starts a query with ``checkpoint`` and returns it; with
    ``available_now`` it processes what is there and stops.  A batch input is
    appended once.
    """
    # Readers find a manifest, and no lines, before the first message arrives.
    lines.sparkSession.createDataFrame([], MANIFEST).write.mode("append").json(f"{path}/_manifest")
    if not lines.isStreaming:
        _write(lines, path, sizing, uuid.uuid4().hex)
        return None
    if not checkpoint:
        raise ValueError("a streaming archive needs a checkpoint folder")
    spark = lines.sparkSession
    # The folder exists, and can be read, before the first message arrives.
    spark.createDataFrame([], "value string, dt string").write.mode("append").partitionBy("dt").text(path)
    keep_state_on_disk(spark)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{sizing.trigger_seconds} seconds"}
    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: _write(batch, path, sizing, f"batch{batch_id}"))
            .trigger(**trigger).start())


def _lines(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema("value string, dt string, part string").option("lineSep", "\n").text(list(paths))


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Folders (``dt`` and ``part``) and ``length`` of an archive's files; their lines are not read."""
    columns = "path string, modificationTime timestamp, length long, content binary, dt string, part string"
    return spark.read.format("binaryFile").schema(columns).load(path).select("dt", "part", "length")


def _compacted(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """Folders of merged lines, and the last micro-batch that they hold (-1: none)."""
    done = spark.read.schema(MANIFEST).json(f"{path}/_manifest").collect()  # one row a compaction
    return [f"{path}/_merged/{r.generation}" for r in done], max((r.through for r in done), default=-1)


def _batch_number() -> Column:
    """The micro-batch that wrote a part; NULL for parts of batch jobs."""
    return F.regexp_extract("part", r"^batch([0-9]+)-", 1).try_cast("long")


def _not_merged(spark: SparkSession, path: str, through: int) -> DataFrame:
    """Lines of the files that no compaction has merged; a filter on folder names, so others are not read."""
    return _lines(spark, path).where(F.coalesce(_batch_number() > through, F.lit(True)))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an archive with their ``dt`` folder as text.

    Only a line feed ends a line, so carriage returns come back as they were; a message
    that holds a line feed reads back as several lines.
    """
    merged, through = _compacted(spark, path)
    lines = _not_merged(spark, path, through)
    for folder in merged:
        lines = lines.union(_lines(spark, folder))
    return lines.select("dt", "value")


def compact_archive(spark: SparkSession, path: str, sizing: FileSizing = ARCHIVE_SIZING, through: int | None = None) -> bool:
    """Merge the files of the archive stream's micro-batches up to ``through`` into few; False if there are no new ones.

    Without ``through``, all batches are merged; the stream must then be at rest.  It can go
    on afterwards, and the next compaction merges only what has come since.  A failed
    compaction leaves no trace in the manifest and is simply run again.  Old files stay, for
    readers that began before; nobody reads them later.
    """
    merged, done = _compacted(spark, path)
    files = _files(spark, path).withColumn("_batch", _batch_number()).where(F.col("_batch") > done)
    last = files.agg(F.max("_batch")).first()[0] if through is None else through
    if last is None or last <= done:
        return False
    day_bytes = files.where(F.col("_batch") <= last).groupBy("dt").agg(F.sum("length").alias("bytes"))
    lines = _not_merged(spark, path, done).where(_batch_number() <= last).select("value", "dt")
    (cut_into_files(lines, sizing, "merged", day_bytes).write.mode("overwrite").partitionBy("dt", "part")
     .text(f"{path}/_merged/{len(merged)}"))
    spark.createDataFrame([(len(merged), last)], MANIFEST).coalesce(1).write.mode("append").json(f"{path}/_manifest")
    return True


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Number, largest and total size of the data files per ``dt`` folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return (files.where(F.col("length") > 0)
            .groupBy(F.regexp_extract("path", r"/dt=([^/]+)/", 1).alias("dt"))
            .agg(F.count(F.lit(1)).alias("files"), F.max("length").alias("largest_bytes"),
                 F.sum("length").alias("total_bytes")))
