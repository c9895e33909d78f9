"""Whitened vectors against exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from iotlake.llm.whitening import bit_planes, fixed_point, whiten

SCHEMA = "vec_id long, v array<long>, whitened string"


def plain_covariance(rows):
    n, size = len(rows), len(rows[0])
    mean = [Fraction(sum(r[d] for r in rows), n) for d in range(size)]
    return np.array([[float(sum((r[a] - mean[a]) * (r[b] - mean[b]) for r in rows) / n) for b in range(size)] for a in range(size)])


@pytest.mark.parametrize("shift, scale", [(1_000_000, 1), (-(1 << 61), 1 << 40)])
def test_whitened_covariance_is_the_identity(spark, shift, scale):
    rng = np.random.default_rng(2)
    rows = (rng.integers(-40, 60, (300, 5)) @ rng.integers(-2, 3, (5, 5))).tolist()
    rows = [[shift + scale * int(x) for x in r] for r in rows] + [[shift] * 5] * 40
    odd = [(900, None, ""), (901, [1, None, 3, 4, 5], ""), (902, [1, 2], ""), (903, [], "")]
    docs = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)] + odd, SCHEMA).repartition(4)
    whitened, fitted = whiten(docs, "v", 3)
    found = {r.vec_id: r for r in whitened.collect()}
    assert sorted(found) == list(range(340)) and fitted.rows == 340 and fitted.identity_error < 1e-9
    values = np.array([found[i].whitened for i in range(340)])
    assert np.abs(np.cov(values.T, bias=True) - np.eye(3)).max() < 1e-9
    variance = np.linalg.eigvalsh(plain_covariance(rows))[::-1]
    assert np.allclose(fitted.explained, variance[:3] / variance.sum())
    sums = [sum(c) for c in zip(*rows, strict=True)]
    for i in (0, 7, 339):
        exact = sum((340 * x - s) ** 2 for x, s in zip(rows[i], sums, strict=True))
        assert found[i].deviation == (exact if exact < 10**38 else None)


def test_constant_directions_are_no_components(spark):
    docs = spark.createDataFrame([(1, [5, 1], ""), (2, [5, 3], ""), (2, [5, 3], "")], SCHEMA)
    whitened, fitted = whiten(docs, "v")
    assert fitted.explained == [1.0] and all(len(r.whitened) == 1 for r in whitened.collect())
    alone, _ = whiten(docs.limit(1), "v")
    assert [r.whitened for r in alone.collect()] == [[]]
    none, fitted = whiten(docs.limit(0), "v")
    assert none.collect() == [] and fitted is None


def test_planes_hold_every_bit():
    x = np.random.default_rng(0).integers(0, 1 << 9, (130, 2)).astype(np.uint64)
    planes = bit_planes(x, np.array([9, 9]))
    for c in range(2):
        assert sum(int(np.bitwise_count(planes[9 * c + b]).sum()) << b for b in range(9)) == int(x[:, c].sum())


def test_fixed_point_of_odd_vectors(spark):
    rows = [([0.5, -0.51],), (None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([1e300],), ([],)]
    df = spark.createDataFrame(rows, "v array<double>").select(fixed_point(F.col("v"), 10).alias("v"))
    assert [r.v for r in df.collect()] == [[5, -6], None, None, None, None, None, []]
