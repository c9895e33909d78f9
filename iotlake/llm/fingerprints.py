"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest hashes among the distinct five-word shingles
of a text.  Fingerprints of parts merge into that of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles without
the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import read
from iotlake.llm.wordhash import Texts, chunks, distinct

SHINGLE_WORDS = 5
#: Hashes in a fingerprint; the error of a resemblance is about 1 / (2 sqrt(K)).
K = 256
#: Hashes keep 48 bits: enough to count 10**13 shingles, and short in storage.
BITS = 48


def sketch(texts: Texts, k: int = K) -> tuple[np.ndarray, np.ndarray]:
    """The k smallest distinct shingle hashes of each text, ascending, with the text's number."""
    hashes, text = texts.shingles(SHINGLE_WORDS)
    hashes, text = distinct(hashes >> np.uint64(64 - BITS), text)
    counts = np.bincount(text, minlength=len(texts))
    keep = np.arange(len(text)) - (np.cumsum(counts) - counts)[text] < k
    return hashes[keep].astype(np.int64), text[keep]


def fingerprints(docs: DataFrame, k: int = K) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (array of longs) of every whole text; null reads as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column(1)):
                hashes, text = sketch(texts, k)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes))],
                    names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint array<long>")


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Fingerprint of two parts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def shingle_count(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(1 << BITS) / F.element_at(a, -1))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty texts."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    share = resemblance(a, b, k) * shingle_count(merged(a, b, k), k) / shingle_count(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def _resemblances(a: list[np.ndarray], b: list[np.ndarray], k: int = K) -> np.ndarray:
    """``resemblance`` of many pairs of fingerprints at once."""
    n = len(a)
    sizes = [len(x) for x in a] + [len(x) for x in b]
    pair = np.repeat(np.concatenate([np.arange(n), np.arange(n)]), sizes)
    if not len(pair):
        return np.ones(n)
    value = np.concatenate(a + b)
    order = np.argsort(value)
    order = order[np.argsort(pair[order].astype(np.uint32), kind="stable")]
    value, pair = value[order], pair[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (pair[1:] != pair[:-1])
    twice = np.zeros(len(value), dtype=bool)
    twice[:-1] = ~new[1:]
    value_pair, twice = pair[new], twice[new]
    counts = np.bincount(value_pair, minlength=n)
    low = np.arange(len(value_pair)) - (np.cumsum(counts) - counts)[value_pair] < k
    common = np.bincount(value_pair[low & twice], minlength=n)
    return np.where(counts == 0, 1.0, common / np.maximum(np.minimum(counts, k), 1))


def _split(texts: list[bytes]) -> list[np.ndarray]:
    """Fingerprint of each text."""
    found: list[np.ndarray] = []
    for _, _, piece in chunks(pa.array(texts, pa.large_binary())):
        hashes, text = sketch(piece)
        found += np.split(hashes, np.cumsum(np.bincount(text, minlength=len(piece)))[:-1])
    return found


def _printed(hashes: np.ndarray) -> str:
    """Base64 of the hashes, six bytes each, high byte first."""
    return base64.b64encode(hashes.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with its edited text and with the row after it.

    Columns: part, guest, doc_id, text.  The last row of a part is a guest that only
    lends its text.  One row is carried from batch to batch.
    """
    last = None  # part, doc_id, text, fingerprint; still waits for the row after it
    for whole in batches:
        at = 0
        while at < whole.num_rows:
            batch = whole.slice(at, 500)
            at += batch.num_rows
            part, guest, ids = (batch.column(i).to_pylist() for i in range(3))
            raw = [x or b"" for x in batch.column(3).cast(pa.binary()).to_pylist()]
            marks = _split(raw)
            rows = list(zip(part, guest, ids, [x.decode("utf-8", "surrogateescape") for x in raw], marks, strict=True))
            rows = [last, *rows] if last else rows
            last = None
            own, follow = [], []
            for i, row in enumerate(rows):
                if row[1]:
                    continue
                if row[2] is None:  # no place in the order: nothing comes after it
                    own.append(row), follow.append((None, None, None, "", np.zeros(0, dtype=np.int64)))
                elif i + 1 < len(rows):
                    own.append(row), follow.append(rows[i + 1])
                else:
                    last = row
            if not own:
                continue
            edited = []
            for row, after in zip(own, follow, strict=True):
                cut = len(row[3]) // 3
                edited.append((row[3][:len(row[3]) - cut] + after[3][:cut]).encode("utf-8", "surrogateescape"))
            marks, others = [r[4] for r in own], _split(edited)
            yield pa.RecordBatch.from_arrays([
                pa.array([r[2] for r in own], pa.int64()), pa.array([len(r[3]) for r in own], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in edited]),
                pa.array([_printed(x) for x in marks]), pa.array([_printed(x) for x in others]),
                pa.array(_resemblances(marks, others)), pa.array(_resemblances(marks, [r[4] for r in follow]))],
                schema=RESULT)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and one whose last third gives way to the next document.

    The next document is that with the next smaller ``doc_id``; after the smallest
    comes the largest.  The last ``n_chars // 3`` code points are replaced by the
    first as many of the next document, or all it has.  Null texts read as empty;
    rows that share an id follow each other by a hash of their text; a row without
    id has no next document, so its last third is only cut off.

    Each text is shuffled once, into ranges of ids; the first document of a range is
    also sent to the range before it, which ends with it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_value = docs.select(F.col("doc_id").cast("double").alias("id")).where("id IS NOT NULL")
    cuts = sorted(set(id_value.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) or [0.0]))
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="id", outputCol="part",
                        handleInvalid="keep")
    placed = ranges.transform(docs.withColumn("id", F.col("doc_id").cast("double"))).drop("id")
    heads = sorted(tuple(r) for r in placed.where("doc_id IS NOT NULL").groupBy("part")  # one row per range
                   .agg(F.max("doc_id").alias("head")).select("part", "head").collect())
    before = [(heads[i - 1][1], heads[i][0]) for i in range(len(heads))]  # the smallest range ends with the largest id
    guests = spark.createDataFrame(before, "doc_id long, guest_part double")
    own = F.struct(F.when(F.col("doc_id").isNull(), -1.0 - F.pmod(F.xxhash64("text"), F.lit(parts)))
                   .otherwise(F.col("part")).alias("part"), F.lit(False).alias("guest"))
    lent = F.struct(F.col("guest_part").alias("part"), F.lit(True).alias("guest"))
    sent = (placed.join(F.broadcast(guests), "doc_id", "left")
            .withColumn("to", F.explode(F.when(F.col("guest_part").isNull(), F.array(own)).otherwise(F.array(own, lent))))
            .select("to.part", "to.guest", "doc_id", "text"))
    ordered = (sent.repartition("part")
               .sortWithinPartitions("part", "guest", F.desc("doc_id"), F.xxhash64("text")))
    return ordered.mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to its edited text and to the next one."""
    return compare_with_next(read(spark, root, "documents"))
