"""Whitening of embeddings, with covariances that are exact at any number of rows.

Vectors are whole numbers (``fixed_point`` makes them).  Each dimension, less its smallest
value, is cut into bit planes: one bit a row, packed into 64-bit words.  The common bits of
two planes, counted and weighted, add up to the exact cross-product of two dimensions, so
no order of adding changes the result.  Centring is done on whole numbers as well; only
then does the small covariance matrix become floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iotlake.llm.common import stored

#: Rows whose bit planes are held at a time.
BLOCK = 1 << 13
#: Weights are added up in parts of so many bits, each of which fits a decimal.
PART = 32
#: A direction with less than this share of the largest variance counts as constant.
LEAST = 1e-11


def fixed_point(vector: Column, scale: int) -> Column:
    """Entries times ``scale`` as whole numbers, rounded down.

    Null for a null vector, and where an entry is null, not finite or beyond 2**62.
    """
    whole = F.transform(vector, lambda c: F.when(F.abs(c.cast("double") * scale) < float(1 << 62), F.floor(c.cast("double") * scale)))
    return F.when(~F.exists(whole, lambda c: c.isNull()), whole)


@dataclass
class Whitening:
    """What was fitted: the shift and sums of each dimension, and the directions by falling variance."""

    rows: int
    lows: np.ndarray  # smallest value of each dimension
    sums: list[int]  # sums of the values less ``lows``
    spread: int  # largest value less its ``lows``
    directions: np.ndarray  # one column per component, divided by the root of its variance
    explained: list[float]  # share of all variance by component
    identity_error: float  # largest difference between the whitened covariance and the identity


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, smallest and largest values by length of the vectors, for each batch."""
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        for size in np.unique(sizes):
            x = _matrix(batch.column(0).filter(pa.array(sizes == size)))
            yield pa.RecordBatch.from_pylist([{"size": size, "rows": len(x), "low": x.min(0), "high": x.max(0)}], pa.schema(
                [("size", pa.int32()), ("rows", pa.int64()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))]))


def bit_planes(x: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The planes of all columns of ``x`` one after the other, ``widths`` of each, packed over the rows."""
    filled = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.uint64)
    filled[:len(x)] = x
    column = np.repeat(np.arange(len(widths)), widths)
    bit = np.arange(len(column)) - np.repeat(np.cumsum(widths) - widths, widths)
    planes = np.empty((len(column), len(filled) // 64), np.uint64)
    for i, (c, b) in enumerate(zip(column, bit, strict=True)):
        planes[i] = np.packbits((filled[:, c] >> np.uint64(b)).astype(np.uint8) & 1).view(np.uint64)
    return planes


def _cross_products(vectors: DataFrame, lows: np.ndarray, highs: np.ndarray) -> list[list[int]]:
    """Exact sums of products of every two dimensions less ``lows``; the last dimension is 1 in every row."""
    size = len(lows) + 1
    widths = np.array([*((int(h) - int(l)).bit_length() for l, h in zip(lows, highs, strict=True)), 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.repeat(np.arange(size), widths)
        bit = np.arange(len(column)) - np.repeat(np.cumsum(widths) - widths, widths)
        found = np.zeros((2 * widths.max() - 1, size, size), np.int64)  # by weight and two dimensions
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                x = _matrix(whole.column(0).slice(at, BLOCK))
                x = np.column_stack([x - lows, np.ones(len(x), np.int64)]).astype(np.uint64)
                planes = bit_planes(x, widths)
                for i, plane in enumerate(planes):
                    rest = slice(np.searchsorted(column, column[i]), None)
                    found[bit[i] + bit[rest], column[i], column[rest]] += np.bitwise_count(plane & planes[rest]).sum(1, dtype=np.int64)
        weight, one, two = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(one * size + two), pa.array(weight.astype(np.int32)), pa.array(found[weight, one, two])],
                                         names=["pair", "weight", "times"])

    counted = vectors.mapInArrow(run, "pair long, weight int, times long")
    value = F.col("times").cast("decimal(20,0)") * F.expr(f"shiftleft(1L, weight % {PART})").cast("decimal(11,0)")
    products = [[0] * size for _ in range(size)]
    for r in counted.groupBy("pair", F.expr(f"weight div {PART}").alias("part")).agg(F.sum(value).alias("value")).collect():  # dimensions squared
        one, two = divmod(r.pair, size)
        products[one][two] += int(r.value) << (PART * r.part)
        products[two][one] = products[one][two]
    return products


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of ``vectors`` (one column of whole numbers, without nulls).

    The vectors of the most common length take part; None if there is none.
    """
    ranges = stored(vectors.mapInArrow(_ranges, "size int, rows long, low array<long>, high array<long>"), "ranges")
    most = ranges.where("size > 0").groupBy("size").agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    if most is None:
        return None
    spans = (ranges.where(F.col("size") == most["size"]).select(F.posexplode(F.arrays_zip("low", "high")))
             .groupBy("pos").agg(F.min("col.low").alias("low"), F.max("col.high").alias("high")).orderBy("pos").collect())  # one row a dimension
    lows, highs = (np.array([r[name] for r in spans], dtype=np.int64) for name in ("low", "high"))
    products = _cross_products(vectors.where(F.size(vectors.columns[0]) == len(lows)), lows, highs)
    *sums, n = products[-1]
    covariance = np.array([[(n * products[i][j] - a * b) / (n * n) for j, b in enumerate(sums)] for i, a in enumerate(sums)])
    variance, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > LEAST * max(variance.max(), 0.0)]
    directions = directions[:, order] / np.sqrt(variance[order])
    error = np.abs(directions.T @ covariance @ directions - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, lows, sums, max(int(h) - int(l) for l, h in zip(lows, highs, strict=True)), directions,
                     (variance[order] / np.trace(covariance)).tolist() if len(order) else [], float(error))


def whiten(docs: DataFrame, vector: str, components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """Project vectors on the directions of largest variance, each scaled to variance 1.

    ``vector`` names a column of whole numbers between -2**62 and 2**62.  Returns the rows of ``docs`` with
    ``whitened`` (array<double>, by falling variance) and ``deviation`` (decimal: the
    squared distance from the mean, times the squared number of rows, exact; null beyond
    38 digits), and what was fitted.  Columns of these names are replaced.

    Rows are left out whose vector is null, empty, holds a null or has not the most common
    length.  Repeated rows count as often as they occur.  Directions in which the vectors
    do not differ are no components, so one row alone gets an empty array.
    """
    docs = docs.drop("whitened", "deviation").where(F.col(vector).isNotNull() & ~F.exists(vector, lambda c: c.isNull()))
    docs = docs.withColumn(vector, F.col(vector).cast("array<long>"))
    fitted = fit_whitening(docs.select(vector), components)
    schema = docs.limit(0).select("*", F.array(F.lit(0.0)).alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation")).schema
    if fitted is None:
        return docs.sparkSession.createDataFrame([], schema), None
    at = docs.columns.index(vector)
    largest = len(fitted.lows) * (fitted.rows * fitted.spread) ** 2
    kind = np.int64 if largest < 1 << 63 else object  # Python's own numbers are slower, and exact at any size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = fitted.rows, np.array(fitted.sums, dtype=kind)
        mean = np.array([s / n for s in fitted.sums])
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                x = _matrix(batch.column(at)) - fitted.lows
                projected = (x - mean) @ fitted.directions
                deviation = ((n * x.astype(kind) - sums) ** 2).sum(1).tolist()
                ends = pa.array(np.arange(len(x) + 1) * projected.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(projected.ravel())),
                     pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0))],
                    names=[*batch.schema.names, "whitened", "deviation"])

    return docs.where(F.size(vector) == len(fitted.lows)).mapInArrow(run, schema), fitted
