"""Toxicity by the nearest labelled examples.

Documents and examples are TF-IDF vectors over all words of the examples.  Each word
also weighs by how far it tells toxic texts from others, so that a few insults are
not lost in a long text.  Every search compares a document with all examples.  The
neighbours vote by cosine; the strength of the prior is fitted so that the votes read
as probabilities, and the neighbours are returned as evidence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import held_out, labels_to_learn, read, stored
from iotlake.llm.wordhash import IS_NOT_ALNUM, LOWER_VALUES, Texts, chunks

NEIGHBOURS = 10
#: Lengths in bytes of the word beginnings that count as terms beside whole words.
STEMS = (7, 8)
#: Terms found in most examples, whose weights stand in a full matrix instead of lists.
COMMON = 512


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.ListArray:
    """One list per owner 0..n-1; ``owner`` is sorted."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word and of the beginnings of longer words."""
    starts, ends, text = texts.words(IS_NOT_ALNUM)
    sums = texts.prefix_sums(LOWER_VALUES)
    found = [texts.span_hashes(sums, starts, ends)]
    owner = [text]
    for size in STEMS:
        long = ends - starts > size
        # The complement keeps a beginning apart from the equal whole word.
        found.append(~texts.span_hashes(sums, starts[long], starts[long] + size))
        owner.append(text[long])
    return np.concatenate(found), np.concatenate(owner)


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text, by text and then by hash: hash, text number, count."""
    word, text = term_hashes(texts)
    kinds, at = np.unique(word, return_inverse=True)
    cell, n = np.unique(text * max(len(kinds), 1) + at, return_counts=True)
    return kinds[cell % max(len(kinds), 1)], cell // max(len(kinds), 1), n


def example_vectors(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``doc_id``, ``label``, and the hashes and counts of all terms in each example's whole text."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column(2)):
                word, text, n = term_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first),
                     _lists(word.view(np.int64), text, len(texts), pa.int64()), _lists(n, text, len(texts), pa.int32())],
                    names=["doc_id", "label", "terms", "counts"])

    return docs.join(F.broadcast(examples), "doc_id").select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        vectors, "doc_id long, label int, terms array<long>, counts array<int>")


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many of ``docs`` each of the sorted ``terms`` stands."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known.value), dtype=np.int64)
        for batch in batches:
            for _, _, texts in chunks(batch.column(0)):
                word, n = np.unique(term_counts(texts)[0], return_counts=True)
                at = np.minimum(np.searchsorted(known.value, word), len(found) - 1)
                same = known.value[at] == word
                found[at[same]] += n[same]
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], names=["term", "n"])

    total = np.zeros(len(terms))
    if len(terms):
        rows = (docs.select("text").mapInArrow(count, "term long, n long").groupBy("term")
                .agg(F.sum("n").alias("n")).toArrow())  # a row per term of the examples
        total[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return total


def telling(n: np.ndarray, toxic: np.ndarray, examples: int, all_toxic: int) -> np.ndarray:
    """How far the presence of a term depends on the label: their correlation, without sign.

    ``n`` examples have the term, ``toxic`` of them toxic.  No term gets 0, so each
    counts in a comparison.  Where all labels are equal, all terms weigh the same.
    """
    if not 0 < all_toxic < examples:
        return np.ones(len(n))
    both = toxic * (examples - all_toxic) - (n - toxic) * all_toxic
    spread = n * (examples - n) * float(all_toxic) * (examples - all_toxic)
    return np.abs(both) / np.sqrt(np.maximum(spread, 1)) + 1 / examples


class ExampleIndex:
    """Unit vectors of the examples: a matrix for common terms, posting lists for the others."""

    def __init__(self, terms: np.ndarray, owner: np.ndarray, weights: np.ndarray, n_terms: int, size: int):
        """``terms`` are numbered from the most common on; ``owner`` is the vector of each."""
        self.size = size
        common = terms < COMMON
        self.matrix = np.zeros((size, COMMON), dtype=np.float32)
        self.matrix[owner[common], terms[common]] = weights[common]
        terms, owner, weights = terms[~common], owner[~common], weights[~common]
        order = np.argsort(terms, kind="stable")
        # A posting is a vector number and a weight, side by side so that one access reads both.
        self.postings = np.zeros(len(order), dtype=np.int64)
        self.postings.view(np.int32)[::2] = owner[order]
        self.postings.view(np.float32)[1::2] = weights[order]
        self.start = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int,
                but: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers and cosines of the k nearest vectors of each query; equal cosines by number.

        A query is (sorted terms, weights); ``but`` names a vector to leave out for each, or -1.
        """
        for first in range(0, len(queries), 64):
            part = queries[first:first + 64]
            dense = np.zeros((len(part), COMMON), dtype=np.float32)
            cut = [int(np.searchsorted(terms, COMMON)) for terms, _ in part]
            for i, (terms, weights) in enumerate(part):
                dense[i, terms[:cut[i]]] = weights[:cut[i]]
            rough = dense @ self.matrix.T
            for i, (terms, weights) in enumerate(part):
                begin, end = self.start[terms[cut[i]:]], self.start[terms[cut[i]:] + 1]
                ends = np.cumsum(end - begin)
                at = np.repeat(end - ends, end - begin)
                at += np.arange(len(at))
                found = self.postings[at]
                weight = found.view(np.float32)[1::2] * np.repeat(weights[cut[i]:], end - begin)
                rare = np.bincount(found.view(np.int32)[::2], weights=weight, minlength=self.size)
                score = rough[i] + rare
                if but is not None and but[first + i] >= 0:
                    score[but[first + i]] = 0
                # The matrix product is rounded, so what comes close is computed again.
                least = np.partition(score, -k)[-k] - 1e-5 if self.size > k else 0.0
                ids = np.flatnonzero((score >= least) & (score > 0))
                exact = np.round(rare[ids] + (self.matrix[ids] * dense[i].astype(float)).sum(1), 9)
                best = np.lexsort((ids, -exact))[:k]
                yield ids[best], exact[best]


@dataclass
class ToxicityModel:
    """Distinct example vectors with how many examples have each, and how many of them are toxic.

    ``lengths``, ``owner`` and ``times`` (compressed) say which vectors have each term, and
    how often.  The index is made of them where it is used, so that less is sent.
    """

    lengths: np.ndarray
    owner: np.ndarray
    times: bytes
    times_type: np.dtype
    terms: np.ndarray
    number: np.ndarray
    value: np.ndarray
    keys: np.ndarray
    examples: np.ndarray
    count: np.ndarray
    toxic: np.ndarray
    base: float

    @cached_property
    def index(self) -> ExampleIndex:
        terms = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        weights = (1 + np.log(np.frombuffer(zlib.decompress(self.times), self.times_type).astype(float))) * self.value[terms]
        weights /= np.sqrt(np.bincount(self.owner, weights=weights**2, minlength=len(self.count)))[self.owner]
        return ExampleIndex(terms, self.owner, weights, len(self.lengths), len(self.count))

    def queries(self, word: np.ndarray, text: np.ndarray, n: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Terms known from the examples and their weights, for each of ``size`` texts."""
        if not len(self.terms):
            return [(np.zeros(0, dtype=np.int64), np.zeros(0))] * size
        kinds, back = np.unique(word, return_inverse=True)
        at = np.minimum(np.searchsorted(self.terms, kinds), len(self.terms) - 1)
        number = np.where(self.terms[at] == kinds, self.number[at], -1)[back]
        known = number >= 0
        number, text, n = number[known], text[known], n[known]
        order = np.argsort(text * len(self.terms) + number)
        number, text, n = number[order], text[order], n[order]
        weights = (1 + np.log(n)) * self.value[number]
        weights /= np.sqrt(np.bincount(text, weights=weights**2, minlength=size))[text]
        ends = np.searchsorted(text, np.arange(size + 1))
        return [(number[a:b], weights[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def votes(self, queries: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray | None = None,
              labels: np.ndarray | None = None) -> Iterator[tuple[float, float, np.ndarray, np.ndarray]]:
        """(toxic votes, all votes, numbers, cosines); the nearest example has one vote.

        For queries that are examples, ``own`` and ``labels`` leave that example out.
        """
        but = None if own is None else np.where(self.count[own] == 1, own, -1).tolist()
        for i, (ids, near) in enumerate(self.index.nearest(queries, NEIGHBOURS, but)):
            weight = (near / near[0])**4 if len(near) and near[0] > 0 else np.zeros(len(near))
            same = 0 if own is None else (ids == own[i]).astype(int)
            toxic = self.toxic[ids] - same * (0 if labels is None else labels[i])
            yield float((weight * toxic).sum()), float((weight * (self.count[ids] - same)).sum()), ids, near

    def score(self, toxic: float, votes: float, prior: float) -> float:
        return float((toxic + prior * self.base) / (votes + prior))


def fit_toxicity(docs: DataFrame, vectors: DataFrame) -> ToxicityModel:
    """Gather the example ``vectors``; document frequencies come from all of ``docs``."""
    rows = vectors.withColumn("key", F.xxhash64("terms", "counts")).toArrow()
    doc_id, label, key = (rows[c].to_numpy() for c in ("doc_id", "label", "key"))
    size = pc.list_value_length(rows["terms"]).to_numpy().astype(np.int64)
    word = pc.list_flatten(rows["terms"]).to_numpy().view(np.uint64)
    n = pc.list_flatten(rows["counts"]).to_numpy()
    n = n.astype(np.min_scalar_type(int(n.max(initial=0))))
    del rows
    terms = np.unique(word)
    at = np.concatenate([np.searchsorted(terms, word[i:i + (1 << 20)]).astype(np.int32)
                         for i in range(0, len(word), 1 << 20)] or [np.zeros(0, dtype=np.int32)])
    del word
    having = np.bincount(at, minlength=len(terms))
    toxic = np.bincount(at[np.repeat(label > 0, size)], minlength=len(terms))
    idf = np.log((1 + docs.count()) / (1 + document_frequencies(docs, terms))) + 1e-6
    common_first = np.argsort(-having, kind="stable")
    number = np.empty(len(terms), dtype=np.int32)
    number[common_first] = np.arange(len(terms))
    value = (idf * telling(having, toxic, len(label), int(label.sum())))[common_first]
    # Equal vectors are one, with the smallest id.
    full = np.lexsort((key, doc_id))
    full = full[size[full] > 0]
    _, first, same = np.unique(key[full], return_index=True, return_inverse=True)
    kept = full[np.sort(first)]
    place = np.full(len(label), -1, dtype=np.int32)
    place[kept] = np.arange(len(kept))
    own = place[full[first]][same]
    mine = np.repeat(place >= 0, size)
    owner = np.repeat(place.astype(np.min_scalar_type(len(kept))), size)[mine]
    at, n = number[at[mine]], n[mine]
    order = np.argsort(at, kind="stable")
    blank = label[size == 0]
    base = (blank.sum() + 0.5) / (len(blank) + 1) if len(blank) else float(label.mean()) if len(label) else 0.0
    return ToxicityModel(
        np.bincount(at, minlength=len(terms)), owner[order], zlib.compress(n[order].tobytes(), 1), n.dtype,
        terms, number, value, key[kept], doc_id[kept], np.bincount(own, minlength=len(kept)),
        np.bincount(own, weights=label[full], minlength=len(kept)).astype(np.int64), float(base))


def fit_prior(model: Broadcast[ToxicityModel], vectors: DataFrame) -> float:
    """The prior with the least log loss when each of the example ``vectors`` is scored without itself."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        order = np.argsort(m.keys)
        for batch in batches:
            label, size = batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy()
            word = pc.list_flatten(batch.column(1)).to_numpy().view(np.uint64)
            queries = m.queries(word, np.repeat(np.arange(len(size)), size), pc.list_flatten(batch.column(2)).to_numpy(), len(size))
            own = order[np.searchsorted(m.keys, batch.column(3).to_numpy(), sorter=order)]
            toxic, votes = np.array([v[:2] for v in m.votes(queries, own, label)]).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(toxic), pa.array(votes), batch.column(0)],
                                             names=["toxic", "votes", "label"])

    rows = (vectors.where(F.size("terms") > 0).select("label", "terms", "counts", F.xxhash64("terms", "counts").alias("key"))
            .mapInArrow(held, "toxic double, votes double, label int").toArrow())  # three numbers per example
    if not rows.num_rows:
        return 1.0
    t, v, y = (c.to_numpy() for c in rows.columns)
    base = model.value.base

    def loss(prior: float) -> float:
        p = np.clip((t + prior * base) / (v + prior), 1e-6, 1 - 1e-6)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    return min((0.01, 0.03, 0.1, 0.3, 1.0, 3.0), key=loss)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` (example ids and cosines) for every row of ``docs``.

    ``labels`` holds (doc_id, toxic); at most ``sample`` examples of the learning
    fold are indexed, chosen by a hash of their id.  A text without any word of the
    examples (also null or empty) gets the share of toxic texts among examples without words,
    or among all if there are none.
    """
    examples = stored(labels_to_learn(labels, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample),
                      "toxicity-examples")
    vectors = stored(example_vectors(docs, examples), "toxicity-vectors")
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, vectors))
    prior = fit_prior(model, vectors)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            for first, end, texts in chunks(batch.column(1)):
                scores, ids, cosines = [], [], []
                for toxic, votes, near, cosine in m.votes(m.queries(*term_counts(texts), len(texts))):
                    scores.append(m.score(toxic, votes, prior))
                    ids.append(m.examples[near])
                    cosines.append(cosine)
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
                evidence = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(cosines), pa.float64())],
                    names=["doc_id", "cosine"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(scores, pa.float64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), evidence)], names=["doc_id", "score", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, evidence array<struct<doc_id:long,cosine:double>>")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted at 0.5, evidence."""
    scored = score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
