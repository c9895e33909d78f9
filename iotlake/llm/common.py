"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.session import job_dir


#: Rows go to Python in batches of about this size; Spark's own limit of 64 MB is held several times over.
BATCH_BYTES = "8m"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the tables folder ``root``; sets BATCH_BYTES for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage in a folder that all machines see: a lost executor costs
    only its running tasks, and later steps do not compute ``df`` again.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Narrow rows that are sent to every machine for a join; 30 MB at most.
FEW = 1_000_000


def few(df: DataFrame) -> DataFrame:
    """``df``, a stored table, to be joined: sent to every machine if it has up to FEW rows, else shuffled."""
    return F.broadcast(df) if df.count() <= FEW else df


def filtered(df: DataFrame, keys: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """``left_semi`` or ``left_anti`` join with a stored table of keys.

    Up to FEW keys go to the rows, so wide rows are not shuffled; more are joined by
    a shuffle.  The result is the same.
    """
    return df.join(few(keys), on, how)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def labels_to_learn(labels: DataFrame, name: str) -> DataFrame:
    """One row (doc_id, label 0 or 1) per labelled document outside the held-out fold.

    Rows without id or label are no labels; repeated labels of a document are
    settled by majority, ties as 1.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(name).isin(0, 1) & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg((F.avg(name) >= 0.5).cast("int").alias("label")))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of batches sorted by the first one, cut only where its value changes."""
    rest: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last run may go on
        if cut or (rest and rest[-1][0][-1] != columns[0][0]):
            rest.append([c[:cut] for c in columns])
            yield [np.concatenate(c) for c in zip(*rest, strict=True)]
            rest = []
        rest.append([c[cut:] for c in columns])
    if rest:
        yield [np.concatenate(c) for c in zip(*rest, strict=True)]
