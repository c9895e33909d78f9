"""Time-series points: a row split into tags, fields and a time.

Points are stored as one Parquet table per measurement, partitioned by the
local day of the point time, so reads by measurement and day prune folders.
Points can also be exported to a time-series store as line protocol, sent in
chunks from each partition (at least once).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions.timeparts import DEFAULT_TZ, day_text, local_wall_clock, millis_to_instant
from iotlake.session import keep_state_on_disk


@dataclass(frozen=True)
class PointSpec:
    """Roles of a row's columns: measurement name, tag and field columns, time (ms)."""

    measurement: str
    tags: list[str]
    fields: list[str]
    time: str


def to_points(df: DataFrame, spec: PointSpec, time: Column | None = None) -> DataFrame:
    """Rows to point columns: ``time`` (ms), tags as text, fields as they are."""
    t = F.col(spec.time) if time is None else time
    return df.select(t.cast("bigint").alias("time"),
                     *[F.col(c).cast("string").alias(c) for c in spec.tags],
                     *[F.col(c) for c in spec.fields])


def points_day(time_ms: Column, tz: str = DEFAULT_TZ) -> Column:
    return F.coalesce(day_text(local_wall_clock(millis_to_instant(time_ms), tz)), F.lit("unknown"))


def write_points(points: DataFrame, spec: PointSpec, root: str, checkpoint: str | None = None,
                 trigger: dict | None = None, tz: str = DEFAULT_TZ):
    """Append points to ``<root>/<measurement>/day=yyyyMMdd/``.

    A batch DataFrame is appended at once.  A streaming DataFrame starts a query
    with ``checkpoint`` (required), whose file sink commits each micro-batch
    exactly once, so a restart neither loses nor repeats points; the started
    query is returned.
    """
    out = points.withColumn("day", points_day(F.col("time"), tz))
    path = f"{root.rstrip('/')}/{spec.measurement}"
    if points.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming point write needs a checkpoint folder")
        keep_state_on_disk(points.sparkSession)
        writer = (out.writeStream.format("parquet").option("path", path)
                     .option("checkpointLocation", checkpoint).partitionBy("day")
                     .outputMode("append"))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()
    out.write.mode("append").partitionBy("day").parquet(path)
    return path


def read_points(spark: SparkSession, root: str, measurement: str) -> DataFrame:
    """Every point of ``measurement`` as flat rows (the day folder column dropped)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{measurement}").drop("day")


# ------------------------------------------------------------ line protocol

def _escape_tag(c: Column) -> Column:
    return F.replace(F.regexp_replace(c, r"([,= ])", r"\\$1"), F.lit("\n"), F.lit("\\n"))


def _escape_string_field(c: Column) -> Column:
    return F.regexp_replace(c, r'(["\\])', r"\\$1")


def plain_double(c: Column) -> Column:
    """A finite double's digits without exponent, at least one after the point; else NULL."""
    text = F.abs(c.cast("double")).cast("string")
    digits = F.replace(F.substring_index(text, "E", 1), F.lit("."), F.lit(""))
    power = F.when(text.contains("E"), F.substring_index(text, "E", -1).try_cast("int"))
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."),
                     F.coalesce(F.nullif(F.substring(whole, power + 2, F.length(whole)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), F.regexp_replace(digits, "0+$", ""))
    plain = F.when(power.isNull(), text).when(power >= 0, large).otherwise(small)
    finite = c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != float("inf"))
    return F.when(finite, F.concat(F.when(c < 0, "-").otherwise(""), plain))


def line_protocol(points: DataFrame, spec: PointSpec, field_kinds: dict[str, str]) -> DataFrame:
    """Render each point as one line ``measurement[,tag=v...] field=v[,...] time``.

    ``field_kinds`` maps each field to ``string`` (double-quoted), ``integer``
    (suffix ``i``) or ``float``.  NULL tags and fields are left out, and so are empty
    tags and numbers that are not finite; a point without time or fields gives no line.  Tag values escape comma, space and equals
    sign; string fields escape double quote and backslash.
    """
    tags = [F.when(F.col(t) != "", F.concat(F.lit(f",{t}="), _escape_tag(F.col(t))))
            for t in spec.tags]
    fields = []
    for f in spec.fields:
        kind = field_kinds.get(f, "float")
        c = F.col(f)
        if kind == "string":
            text = F.concat(F.lit('"'), _escape_string_field(c.cast("string")), F.lit('"'))
        elif kind == "integer":
            text = F.concat(c.cast("bigint").cast("string"), F.lit("i"))
        else:
            text = plain_double(c)
        fields.append(F.concat(F.lit(f"{f}="), text))
    head = F.concat(F.lit(spec.measurement), *[F.coalesce(t, F.lit("")) for t in tags])
    body = F.concat_ws(",", *fields)
    line = F.concat(head, F.lit(" "), body, F.lit(" "), F.col(spec.time).cast("bigint").cast("string"))
    return points.where(F.col(spec.time).isNotNull() & (body != "")).select(line.alias("line"))


#: Sends one request: its name and its lines.
Send = Callable[[str, list[str]], None]


def export_points(lines: DataFrame, send: Send, batch_rows: int = 1000, flush_ms: int = 1000,
                  name: str = "batch") -> None:
    """Send line-protocol text to a store from every partition.

    ``send`` runs on executors and writes to the store over its own connection.  A request
    has at most ``batch_rows`` lines and goes out once its first line has waited
    ``flush_ms``.  A ``send`` that raises fails the task, and Spark runs it again: every
    line is delivered at least once.  Request names start with ``name`` and are the same in
    a second attempt, so a store that keeps requests by name does not count them twice.
    """
    def push(rows: Iterable) -> None:
        number, chunk, since = 0, [], 0.0
        for row in rows:
            since = since if chunk else time.monotonic()
            chunk.append(row.line)
            if len(chunk) >= batch_rows or 1000 * (time.monotonic() - since) >= flush_ms:
                send(f"{name}-{TaskContext.get().partitionId()}-{number}", chunk)
                number, chunk = number + 1, []
        if chunk:
            send(f"{name}-{TaskContext.get().partitionId()}-{number}", chunk)

    lines.select("line").foreachPartition(push)


def export_stream(lines: DataFrame, send: Send, checkpoint: str, batch_rows: int = 1000, flush_ms: int = 1000,
                  available_now: bool = False):
    """Start a stream that exports ``lines`` as they arrive (see :func:`export_points`).

    A micro-batch counts as done only when all its requests were accepted.  After a failure
    or restart the unfinished one is sent again, under the same names.
    """
    keep_state_on_disk(lines.sparkSession)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{flush_ms} milliseconds"}
    return (lines.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
            .foreachBatch(lambda batch, number: export_points(batch, send, batch_rows, flush_ms, f"batch{number}")).start())


class RequestFolder:
    """A store that keeps every request as a text file of its name, in any folder that Arrow can write."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, name: str, lines: list[str]) -> None:
        files, folder = (fs.FileSystem.from_uri(self.path) if ":/" in self.path else (fs.LocalFileSystem(), self.path))
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{name}.txt") as out:
            out.write("".join(f"{line}\n" for line in lines).encode())
