"""Approximate nearest neighbours by largest inner product: an inverted multi-index.

Each half of the vectors has its own centroids, and a vector is filed under its
pair of nearest ones.  A query visits the pairs in the order of their summed
distance, which a heap yields one by one, until it has seen a set share of all
vectors; those are then ranked by their true inner product.  The share is chosen
on a sample so that the search finds ``recall`` of what a full search finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import read, stored


@dataclass
class MultiIndex:
    """Centroids of both halves, the norm bound, the share to visit, and rows per centroid pair."""

    left: np.ndarray
    right: np.ndarray
    norm: float
    share: float = 1.0
    counts: np.ndarray | None = None

    def halves(self, x: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Both halves; one more component turns the largest inner product into the least distance."""
        lift = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.norm**2 - (x**2).sum(1), 0))
        half = x.shape[1] // 2
        return x[:, :half], np.concatenate([x[:, half:], lift[:, None]], axis=1)

    def distances(self, x: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to the centroids of each half, but for a constant per vector."""
        a, b = self.halves(x, query)
        return ((self.left**2).sum(1) - 2 * a @ self.left.T, (self.right**2).sum(1) - 2 * b @ self.right.T)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.distances(x)
        return a.argmin(1) * len(self.right) + b.argmin(1)

    def visit(self, a: np.ndarray, b: np.ndarray, enough: float) -> list[int]:
        """Centroid pairs by summed distance, until they hold ``enough`` vectors."""
        i_order, j_order = np.argsort(a, kind="stable").tolist(), np.argsort(b, kind="stable").tolist()
        a, b, width = a[i_order].tolist(), b[j_order].tolist(), len(j_order)
        heap, seen, found = [(a[0] + b[0], 0, 0)], 0, []
        while heap and seen < enough:
            _, i, j = heapq.heappop(heap)
            cell = i_order[i] * width + j_order[j]
            found.append(cell)
            seen += self.counts[cell]
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(i_order):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return found


def _centroids(x: np.ndarray, k: int, rng: np.random.Generator, steps: int = 10) -> np.ndarray:
    """Centroids by Lloyd's iteration; an empty one keeps its place."""
    centre = x[rng.choice(len(x), k, replace=False)].copy()
    for _ in range(steps):
        nearest = ((centre**2).sum(1) - 2 * x @ centre.T).argmin(1)
        sums = np.zeros_like(centre)
        np.add.at(sums, nearest, x)
        n = np.bincount(nearest, minlength=k)
        centre[n > 0] = sums[n > 0] / n[n > 0, None]
    return centre


def fit_index(x: np.ndarray, norm: float, k: int, recall: float, tries: int = 200, seed: int = 0) -> MultiIndex:
    """Fit centroids to the sample ``x``, and the share to visit to its own nearest neighbours."""
    rng = np.random.default_rng(seed)
    index = MultiIndex(np.zeros((0, 0)), np.zeros((0, 0)), norm)
    size = int(np.clip(np.sqrt(len(x)) / 2, 1, 64))
    index.left, index.right = (_centroids(half, size, rng) for half in index.halves(x))
    cell = index.cells(x)
    index.counts = np.bincount(cell, minlength=size * size)
    chosen = rng.choice(len(x), min(tries, len(x)), replace=False)
    needed = []
    for row, a, b in zip(chosen, *index.distances(x[chosen], query=True), strict=True):
        near = x @ x[row]
        near[row] = -np.inf
        best = np.argpartition(-near, min(k, len(x) - 1))[:k]
        order = np.array(index.visit(a, b, np.inf))
        seen = np.zeros(size * size)
        seen[order] = np.cumsum(index.counts[order])
        needed += (seen[cell[best]] / len(x)).tolist()
    index.share = float(np.quantile(needed, recall))
    return index


def _packed(table: pa.Table, key: str, columns: list[str]) -> pa.Table:
    """One row with the group's columns as lists."""
    values = {key: table[key].slice(0, 1)}
    for name in columns:
        column = table[name].combine_chunks()
        values[name] = pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
    return pa.table(values)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.96, sample: int = 20_000,
                       block_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """The k nearest rows of (vec_id, embedding) to each row for which ``is_query`` holds.

    Returns query_id, rank, vec_id, score: best first, equal scores by smaller
    vec_id, never the query's own id.  Rows without id, and vectors that are null,
    empty, zero or hold null or non-finite components take no part, nor do those
    whose length differs from the most frequent one.

    The index is fitted on at most ``sample`` vectors and files all of them.  Vectors
    lie in blocks of about ``block_rows``, so a pair that very many share is spread;
    blocks of queries meet blocks of vectors.
    """
    spark = vectors.sparkSession
    x = F.transform("embedding", lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, v: s + v * v))
    valid = vectors.where(F.col("vec_id").isNotNull() & fine & (norm > 0)).select(
        F.col("vec_id").cast("long"), x.alias("x"), norm.alias("norm"), F.expr(is_query).alias("is_query"))
    schema = "query_id long, rank int, vec_id long, score double"
    sizes = (valid.groupBy(F.size("x").alias("dims")).agg(
        F.count("*").alias("n"), F.sum(F.col("is_query").cast("int")).alias("queries"), F.max("norm").alias("norm"))
        .orderBy(F.desc("n"), "dims").first())
    if sizes is None or not sizes["queries"]:
        return spark.createDataFrame([], schema)
    valid = valid.where(F.size("x") == sizes["dims"])
    dims, total = sizes["dims"], sizes["n"]
    rows = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("x").toPandas()
    index = fit_index(np.stack(rows["x"].to_numpy()), sizes["norm"], k, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column(1).flatten().to_numpy().reshape(-1, dims)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(index.cells(points), pa.int32())], names=["vec_id", "x", "is_query", "cell"])

    filed = stored(valid.select("vec_id", "x", "is_query").mapInArrow(
        file, "vec_id long, x array<double>, is_query boolean, cell int"), "filed-vectors")
    index.counts = np.zeros(len(index.counts), dtype=np.int64)
    for row in filed.groupBy("cell").count().collect():  # one row per centroid pair, 4096 at most
        index.counts[row["cell"]] = row["count"]
    # Neighbouring pairs share a block; a pair with more rows than a block has several.
    first = np.cumsum(index.counts) - index.counts
    blocks = max(1, -(-total // block_rows))
    spread = spark.createDataFrame([(c, int(first[c]), int(n)) for c, n in enumerate(index.counts) if n],
                                   "cell int, first long, n long")
    block = F.least(F.expr(f"(first + pmod(xxhash64(vec_id), n)) div {block_rows}"), F.lit(blocks - 1)).cast("int")
    vector_blocks = (filed.join(F.broadcast(spread), "cell").withColumn("block", block)
                     .select("block", "vec_id", "cell", "x").groupBy("block").applyInArrow(
                         lambda t: _packed(t.sort_by("cell"), "block", ["vec_id", "cell", "x"]),
                         "block int, vec_id array<long>, cell array<int>, x array<array<double>>"))
    groups = -(-sizes["queries"] // query_rows)
    query_blocks = (filed.where("is_query").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
                    .select("part", "vec_id", "x").groupBy("part").applyInArrow(
                        lambda t: _packed(t, "part", ["vec_id", "x"]), "part int, vec_id array<long>, x array<array<double>>")
                    .select(F.col("vec_id").alias("query_id"), F.col("x").alias("q")))
    enough = max(index.share * total, 4 * k + 1)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the pairs that each query visits, as one bit each."""
        for batch in batches:
            bits = []
            for q in batch.column(1):
                points = q.values.flatten().to_numpy().reshape(-1, dims)
                visited = np.zeros((len(points), len(index.counts)), dtype=bool)
                for i, (a, b) in enumerate(zip(*index.distances(points, query=True), strict=True)):
                    visited[i, index.visit(a, b, enough)] = True
                bits.append(np.packbits(visited, axis=1).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits, pa.binary())],
                                             names=["query_id", "q", "visited"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best k of one block for each query of another."""
        for batch in batches:
            for i in range(batch.num_rows):
                query_id, q, visited, ids, cell, x = (batch.column(c)[i] for c in range(6))
                query_id, ids, cell = (v.values.to_numpy() for v in (query_id, ids, cell))
                q, x = (v.values.flatten().to_numpy().reshape(-1, dims) for v in (q, x))
                visited = np.unpackbits(np.frombuffer(visited.as_py(), np.uint8).reshape(len(q), -1), axis=1)
                scores = np.full((len(q), len(x)), -np.inf)
                cuts = np.flatnonzero(np.diff(cell, prepend=-1, append=-1))
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    who = np.flatnonzero(visited[:, cell[start]])
                    scores[who, start:end] = q[who] @ x[start:end].T
                scores[query_id[:, None] == ids[None, :]] = -np.inf
                worst = -np.partition(-scores, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
                best = []
                for row, least in zip(scores, worst, strict=True):
                    at = np.flatnonzero((row >= least) & (row > -np.inf))
                    at = at[np.lexsort((ids[at], -row[at]))][:k]
                    best.append([{"far": -row[j], "vec_id": ids[j]} for j in at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_id), pa.array(best, pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())])))],
                    names=["query_id", "best"])

    planned = query_blocks.mapInArrow(plan, "query_id array<long>, q array<array<double>>, visited binary")
    pairs = (planned.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(vector_blocks, "block").select("query_id", "q", "visited", "vec_id", "cell", "x"))
    found = pairs.mapInArrow(rank, "query_id long, best array<struct<far:double,vec_id:long>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return nearest_neighbours(read(spark, root, "embeddings"), "vec_id % 20 = 0")
