"""Removal of repeated word sequences against a plain version."""

from __future__ import annotations

import random
import re

import numpy as np

from iotlake.llm import recompression as rc
from tests.llm.brute import corpus, documents


def without_repeated_words(texts, width=20):
    """Words left and removed of each text when every word of an earlier ``width``-word sequence goes."""
    seen, left = set(), []
    for text in texts:
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            gone |= set(range(at, at + width)) if window in seen else set()
            seen.add(window)
        left.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return left


def repetitive(seed):
    """Texts of few different words, made up for the test: runs, loops and passages cut out of each other."""
    rng = random.Random(seed)
    texts = ["a " * 70, "a b " * 40, "a b " * 41 + "c", "a " * 19, "a " * 20, "x y z " * 9, " ".join(rng.choices("ab", k=300))]
    long = rng.choices(["é", "b", "c", "Da"], k=400)
    for _ in range(60):
        at, n = rng.randrange(380), rng.randint(5, 90)
        texts.append("\t".join(rng.choices("uvw", k=rng.randint(0, 4)) + long[at:at + n] + rng.choices("uvw", k=rng.randint(0, 4))))
    return texts


def test_repeated_words_equal_plain_removal(spark):
    for texts in (corpus(1), repetitive(2)):
        docs = documents(spark, texts).withColumnRenamed("row", "kept").withColumnRenamed("sid", "record")
        result = rc.remove_repeated_words(docs)
        assert set(docs.columns) <= set(result.columns)
        found = {r.doc_id: (r.n_words, r.repeated_words, r.kept) for r in result.collect()}
        assert [found[i] for i in range(len(texts))] == without_repeated_words(texts)


def test_rows_without_id_come_last_and_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, "x " + text)], "doc_id long, text string").repartition(4)
    found = sorted((r.doc_id or 9, r.repeated_words) for r in rc.remove_repeated_words(docs).collect())
    assert found == [(4, 0), (4, 0), (5, 25), (9, 25)]
    assert rc.remove_repeated_words(docs.limit(0)).collect() == []


def test_sorted_reaches_read_in_any_batches():
    """Results do not depend on where batches are cut."""
    rng = np.random.default_rng(0)
    columns = [rng.integers(0, 12, 200), rng.integers(0, 3, 200), rng.integers(0, 30, 200), np.zeros(200, np.int64), rng.integers(0, 5, 200)]
    columns = [c[np.lexsort(columns[::-1])] for c in columns]
    columns.append(columns[4] + 20)

    def run(size):
        batches = [rc._rows([c[at:at + size] for c in columns]) for at in range(0, 200, size)]
        rows = [tuple(r.values()) for b in rc._repeated(iter(batches)) for r in b.to_pylist()]
        words = {(r[2], w) for r in rows if r[0] is None for w in range(r[4], r[5])}
        return {r for r in rows if r[0] is not None}, words

    assert run(200)[0] and run(200) == run(7) == run(1)
