"""Quality scores by pairwise ranking (Bradley-Terry).

A document's score is a weighted sum of properties of its text.  The weights are
learned from preference pairs: of a good and a bad document the good one should
score higher, with the logistic loss of the score difference.  A quantile of the
scores then separates the two kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import held_out, labels_to_learn, read, stored
from iotlake.llm.wordhash import LOWER_VALUES, Texts, chunks, distinct

FEATURES = ["upper", "digit", "symbol", "line_break", "non_ascii", "word_length", "repeated_next",
            "distinct_words", "ends_in_symbol", "log_words", "empty"]
#: Score at the quantile that separates good from bad documents.
CUT_SCORE = 0.3
#: Width of the bins by which documents are counted while a model is fitted, and the number of the
#: outermost ones: two scores beyond them are told from all others, but not from each other.
BIN_WIDTH, LAST_BIN = 0.05, 600

# Byte classes: 0 other letters, 1 capitals, 2 digits, 3 symbols, 4 line breaks, 5 blanks, 6 beyond
# ASCII, 7 marks that ordinary sentences use.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[33:127] = 3
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[10, 13]] = 4
_CLASS[[32, 9, 11, 12]] = 5
_CLASS[128:] = 6
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 7


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features, and the score that separates the classes."""

    mean: list[float]
    scale: list[float]
    weights: list[float]
    threshold: float


def text_features(texts: Texts) -> np.ndarray:
    """One row of FEATURES per text."""
    n = len(texts)
    size = np.diff(texts.starts)
    owner = np.repeat(np.arange(n), size)
    kinds = np.bincount(owner * 8 + _CLASS[texts.data], minlength=8 * n).reshape(n, 8)
    per_byte = kinds / np.maximum(size, 1)[:, None]
    starts, ends, word_text = texts.words()
    words = np.bincount(word_text, minlength=n)
    some = np.maximum(words, 1)
    hashes = texts.span_hashes(texts.prefix_sums(LOWER_VALUES), starts, ends)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (word_text[1:] == word_text[:-1])
    kinds_of_word = np.bincount(distinct(hashes, word_text)[1], minlength=n)
    odd_end = _CLASS[texts.data[ends - 1]] == 3
    return np.stack([
        per_byte[:, 1], per_byte[:, 2], np.sqrt(per_byte[:, 3]), per_byte[:, 4], per_byte[:, 6],
        np.minimum(size / some, 40) / 10, np.bincount(word_text[same], minlength=n) / some,
        kinds_of_word / np.sqrt(some) / 10, np.bincount(word_text[odd_end], minlength=n) / some,
        np.log1p(words) / 10, (words == 0).astype(float)], axis=1)


def quality_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and an array of FEATURES for the whole text of each row (null: empty)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column(1)):
                rows = text_features(texts)
                values = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), values],
                                                 names=["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, features array<double>")


def fit_bradley_terry(examples: DataFrame, ridge: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights w that minimise the mean of log(1 + exp(-w (good - bad))) over all pairs of a good and a bad document.

    ``examples`` holds ``label`` (0 or 1) and a column for each property.  Documents with one
    label and scores in one bin count at their mean score, so a step is one aggregation of
    the documents and needs no row per pair.
    """
    names = [c for c in examples.columns if c != "label"]
    size, upper = len(names), np.triu_indices(len(names))
    sums = [F.sum(c) for c in names] + [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in zip(*upper, strict=True)]
    w = np.zeros(size)
    for _ in range(steps):  # Newton's method; the loss is convex
        score = sum((F.col(c) * float(v) for c, v in zip(names, w, strict=True)), F.lit(0.0))
        place = F.greatest(F.lit(-LAST_BIN), F.least(F.lit(LAST_BIN), F.floor(score / BIN_WIDTH)))
        bins = examples.groupBy("label", place.alias("place")).agg(F.count("*"), *sums).toPandas().to_numpy(dtype=float)
        (n, x, xx), (m, y, yy) = ((b[:, 2], b[:, 3:3 + size], b[:, 3 + size:]) for b in (bins[bins[:, 0] == 1], bins[bins[:, 0] == 0]))
        p = 1 / (1 + np.exp(np.clip((x @ w / n)[:, None] - y @ w / m, -30, 30)))
        q, pairs = p * (1 - p), n.sum() * m.sum()
        gradient = (n @ p @ y - p @ m @ x) / pairs + ridge * w
        own = np.zeros((size, size))
        own[upper] = q @ m @ xx + n @ q @ yy
        own += np.triu(own, 1).T
        crossed = x.T @ q @ y
        move = np.linalg.solve((own - crossed - crossed.T) / pairs + ridge * np.eye(size), gradient)
        w -= move
        if np.abs(move).max() < 1e-5:
            break
    return w


def exact_quantile(values: DataFrame, share: float) -> float:
    """The quantile of the one column of ``values``, between two values in proportion.

    Each pass counts the values by bins and goes on in the bin that holds the quantile, so
    only counts reach the driver.
    """
    value = F.col(values.columns[0])
    low, high, n = values.agg(F.min(value), F.max(value), F.count(value)).first()
    rank, following = share * (n - 1), high
    left = int(rank)
    while True:
        place = F.floor((value - low) / ((high - low) / 1000)) if low < high else F.lit(0)
        bins = (values.where(value.between(low, high)).groupBy(place.alias("place"))
                .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy("place").collect())
        at = 0
        while left >= bins[at].n:
            left, at = left - bins[at].n, at + 1
        if at + 1 < len(bins):
            following = bins[at + 1].low
        low, high = bins[at].low, bins[at].high
        if low == high:
            return low + (rank - int(rank)) * ((low if left + 1 < bins[at].n else following) - low)


def fit_quality(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents.

    ``labels`` holds (doc_id, label).  Where one class is missing there is no pair
    to learn from: every weight is 0 and every document scores as good.
    """
    size = len(FEATURES)
    examples = stored(features.join(labels, "doc_id").select("label", *(F.col("features")[i].alias(f"x{i}") for i in range(size))),
                      "quality-examples")
    share, *found = examples.agg(F.avg("label"), *(F.avg(f"x{i}") for i in range(size)),
                                 *(F.stddev_pop(f"x{i}") for i in range(size))).first()
    if share in (None, 0, 1):
        zeros = [0.0] * size
        return QualityModel(zeros, [1.0] * size, zeros, -1.0)
    mean, scale = found[:size], [max(x, 1e-3) for x in found[size:]]
    even = examples.select("label", *(((F.col(f"x{i}") - mean[i]) / scale[i]).alias(f"x{i}") for i in range(size)))
    weights = fit_bradley_terry(even).tolist()
    scores = even.select(sum((F.col(f"x{i}") * w for i, w in enumerate(weights)), F.lit(0.0)).alias("score"))
    return QualityModel(mean, scale, weights, exact_quantile(scores, 1 - share))


def quality_score(model: QualityModel, features: Column) -> Column:
    """Score from 0 to 1; the separating quantile maps to CUT_SCORE."""
    total = F.lit(-model.threshold)
    for i, (mean, scale, weight) in enumerate(zip(model.mean, model.scale, model.weights, strict=True)):
        total = total + (features[i] - mean) * (weight / scale)
    return 1 / (1 + F.exp(-total) * ((1 - CUT_SCORE) / CUT_SCORE))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and quality ``score`` of every row of ``docs``.

    ``labels`` holds (doc_id, quality); only the learning fold is used.  Texts that
    are null or empty are scored like any other, by their (empty) properties.
    """
    features = stored(quality_features(docs), "quality-features")
    model = fit_quality(features, labels_to_learn(labels, "quality"))
    return features.select("doc_id", quality_score(model, F.col("features")).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score CUT_SCORE or more, with all their columns.

    The texts are scored where they are read; only their properties are joined with the labels.
    """
    model = fit_quality(quality_features(docs), labels_to_learn(labels, "quality"))
    mean, scale, weights = (np.array(x) for x in (model.mean, model.scale, model.weights))
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [((text_features(texts) - mean) / scale) @ weights >= model.threshold
                    for _, _, texts in chunks(batch.column(text_at))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, and predicted at CUT_SCORE."""
    scored = score_documents(read(spark, root, "documents"), read(spark, root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
