"""Web archives (WARC): write crawled pages, and read archives in parallel.

A page whose payload repeats another's is stored as a revisit record that names
the page with the payload.  Reading splits the files at the text that opens a
record.  That text may also stand inside a payload, so each piece only claims to
be a record: from its Content-Length follows where the next one must begin, and
pointer jumping from the start of the file keeps the pieces that the chain
reaches.  The others are joined back into the payload they belong to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import read, stored
from iotlake.session import job_dir

MAGIC = "WARC/1.1\r\n"
#: Payloads below this size are always stored.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 50_000) -> None:
    """Write one record per row of (page_id, url, html) as gzip-compressed archives below ``path``.

    Null html is an empty payload; a null id or url leaves its header out.  Of equal
    payloads of REVISIT_BYTES or more the row with the largest id holds the content.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    page = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "%0A").alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("n"), F.sha1(payload.cast("binary")).alias("digest"))
    # Both sides of the join are plain files, so Spark can split a payload that very many pages share.
    repeated = stored(page.where(F.col("n") >= REVISIT_BYTES).groupBy("digest")
                      .agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
                      .where("pages > 1 AND holder IS NOT NULL").drop("pages"), "repeated-payloads")
    page = page.join(repeated, "digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id), F.lit(">"))

    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.col("n"), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("page_id")), header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.lit(date)), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Profile", F.when(revisit, PROFILE)), header("WARC-Refers-To", F.when(revisit, urn("holder"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n\r"))  # the writer adds the last line feed
    (page.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\n")
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def _reached(table: pa.Table) -> pa.Table:
    """Pieces of one file that need mending: those that are no record, and their owners.

    The pieces of a file and their lengths fit a task, as archives are cut at about a
    gigabyte.
    """
    table = table.sort_by([("block", "ascending"), ("piece", "ascending")])
    start = np.cumsum(np.concatenate([[0], table["n_bytes"].to_numpy()[:-1] + len(MAGIC)])) - len(MAGIC)
    claim = start + table["jump"].to_numpy()
    n = len(start)
    following = np.searchsorted(start, claim)
    following = np.where((following < n) & (start[np.minimum(following, n - 1)] == claim), following, n)
    following = np.append(np.where(table["jump"].to_numpy() > 0, following, n), n)
    reached = np.zeros(n + 1, dtype=bool)
    reached[1:2] = True  # piece 0 is what stands before the first record: nothing
    for _ in range(n.bit_length()):  # after step i the chain is known for 2**i records
        reached[following[reached]] = True
        following = following[following]
    owner = np.maximum.accumulate(np.where(reached[:n], np.arange(n), 0))
    torn = np.flatnonzero(~reached[:n] & (np.arange(n) > 0))
    listed = np.unique(np.concatenate([torn, owner[torn]]))
    return pa.table({"file": table["file"].take(pa.array(listed)), "block": table["block"].take(pa.array(listed)),
                     "piece": table["piece"].take(pa.array(listed)), "owner": pa.array(owner[listed]),
                     "place": pa.array(listed)})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``: type, page_id, url, digest, refers_to, payload_bytes, payload.

    ``payload_bytes`` is the size of the full payload, also for revisits, whose
    ``payload`` is null.  Where a file is damaged its chain ends: what follows counts
    as part of the damaged record.
    """
    # Stored once: the pieces keep their numbers however later reads are split.
    head = F.substring_index("value", "\r\n\r\n", 1)
    pieces = stored(
        spark.read.option("lineSep", MAGIC).text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("piece"), F.octet_length("value").cast("long").alias("n_bytes"),
                F.coalesce(len(MAGIC) + F.octet_length(head) + 8 + F.regexp_extract(
                    head, r"(?i)(?:^|\n)content-length:\s*(\d+)", 1).try_cast("long"), F.lit(0)).alias("jump"),
                "value"), "archive-pieces")
    torn = stored(pieces.drop("value").groupBy("file").applyInArrow(
        _reached, "file string, block long, piece long, owner long, place long"), "torn-records")
    key = ["file", "block", "piece"]
    whole = pieces.where("n_bytes > 0").join(torn, key, "left_anti").select("value")
    mended = (pieces.join(torn, key).groupBy("file", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("parts"))
              .select(F.array_join("parts.value", MAGIC).alias("value")))
    record = whole.union(mended).select(head.alias("head"), "value")

    def field(name: str, pattern: str = "(.*?)") -> Column:
        found = F.regexp_extract("head", rf"(?i)(?:^|\n){name}:\s*{pattern}\s*(?:\r|$)", 1)
        return F.when(found != "", found)

    # Behind the record's own header: the HTTP header, then the payload and two line ends.
    block = F.expr("substring(value, length(head) + 5)")
    http = F.substring_index("block", "\r\n\r\n", 1)
    return (record.withColumn("block", block).select(
        field("WARC-Type").alias("type"), field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Payload-Digest", "sha1:(.*?)").alias("digest"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        F.regexp_extract(http, r"(?i)\ncontent-length:\s*(\d+)", 1).try_cast("long").alias("payload_bytes"),
        F.when(field("WARC-Type") != "revisit",
               F.expr("substring(block, length(substring_index(block, '\r\n\r\n', 1)) + 5, "
                      "length(block) - length(substring_index(block, '\r\n\r\n', 1)) - 8)")).alias("payload")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list each record with its checked digest."""
    path = job_dir(spark, "archives")
    write_archives(read(spark, root, "pages"), path)
    found = read_archives(spark, path)
    stored_here = F.col("type") == "response"
    return found.select(
        "page_id", F.when(stored_here, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        F.when(stored_here, F.sha1(F.col("payload").cast("binary"))).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to")
