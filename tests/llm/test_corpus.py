"""Shards, archives, pieces, mixing, search and the learned scores."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from iotlake.llm import mixing, neighbours, pieces, quality, sharding, toxicity, warc
from iotlake.llm.common import stored
from iotlake.session import job_dir
from tests.llm.brute import corpus, documents


def test_shards_hold_every_row_once_and_are_shuffled(spark):
    texts = corpus() + [(None, "same")] * 40
    docs = documents(spark, texts)
    kept = sharding.shuffle_into_shards(docs, 7, job_dir(spark, "test"), seed=1, bucket_bytes=4000)
    rows = kept.rows().select("record.*", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert order != sorted(order)
    assert sharding.shuffle_into_shards(docs.limit(0), 7, job_dir(spark, "test")).rows().collect() == []


def test_archives_survive_records_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up for the test
    html = ["<p>é</p>", None, "", inner, f"x{inner}{inner}y", "WARC/1.1\r\n", "same" * 300, "same" * 300, "a\r\n\r\n" * 3]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    path = job_dir(spark, "test")
    warc.write_archives(pages, path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert sorted(rows) == list(range(len(html)))
    assert rows[6].type == "revisit" and rows[6].refers_to == 7 and rows[6].payload_bytes == 1200
    assert all(rows[i].payload == (h or "") for i, h in enumerate(html) if i != 6)


def test_pieces_equal_the_models_own(spark):
    import sentencepiece

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = corpus(2) + ["  two  spaces ", "tab\tline\n\n", "🙂 emoji 梦想 ﬁ", " ", "\0x"]
    coded = pieces.decode(pieces.encode(documents(spark, texts), model_file), model_file)
    for r in coded.collect():
        assert list(r.token_ids) == (model.encode(r.text) if r.text else [])
        assert r.decoded == (r.text or "")


def test_copies_follow_the_poisson_distribution(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"),
                                      F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"))
    mixed = mixing.mix_sources(docs, {"a": 0.8, None: 0.2}, seed=5)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", None} and abs(counts["a"] / 24_000 - 1) < 0.05 and abs(counts[None] / 6_000 - 1) < 0.1
    copies = [r["count"] for r in mixed.where("source = 'a'").groupBy("doc_id").count().collect()]
    copies += [0] * (10_000 - len(copies))
    assert abs(np.var(copies) / np.mean(copies) - 1) < 0.1  # the mark of a Poisson distribution
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_mixed_documents_are_whole(spark):
    root = job_dir(spark, "test")
    docs = documents(spark, ["one é", None, "two"] * 20)
    docs.write.parquet(f"{root}/documents.parquet")
    mixed = mixing.mixed_documents(spark, root)
    assert mixed.columns == [*docs.columns, "n_bytes"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = mixed.collect()
    assert rows and all(r.text == texts[r.doc_id] and r.n_bytes == len((r.text or "").encode()) for r in rows)


def test_neighbours_find_most_of_a_full_search(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 8)) * rng.uniform(0.5, 2, (2000, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 8), (5003, [float("nan")] * 8), (None, [1.0] * 8), (5020, [1.0, None])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, "vec_id % 20 = 0", k=10, block_rows=300, query_rows=40).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(range(0, 2000, 20))
    hits = 0
    for q, rows in found.items():
        score = x @ x[q]
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 and r.vec_id != q for r in rows) and len(rows) == 10
        score[q] = -np.inf
        hits += len({r.vec_id for r in rows} & set(np.lexsort((np.arange(2000), -score))[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.9
    assert neighbours.nearest_neighbours(df.limit(0), "true").collect() == []


def _labelled(spark):
    """Made-up good and shouted texts; some hold an insult made up for the test."""
    rng, texts, labels = random.Random(4), [], []
    for i in range(600):
        words = ["".join(rng.choices("abcde", k=4)) for _ in range(30)]
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        texts.append(" ".join(words[:9] + ["grumbleface"] * toxic + words[9:]) if good else
                     " ".join(w.upper() + "!!" for w in words + ["grumbleface"] * toxic))
        labels.append((i, good, toxic))
    return documents(spark, texts + [None, ""]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_scores_hold_on_documents_not_learned_from(spark):
    docs, labels = _labelled(spark)
    truth = {r.doc_id: r for r in labels.where(quality.held_out(F.col("doc_id"))).collect()}
    good = {r.doc_id: r.score for r in quality.score_documents(docs, labels).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(good) == len(toxic) == docs.count() and all(0 <= s <= 1 for s in [*good.values(), *toxic.values()])
    assert np.mean([(good[i] >= quality.CUT_SCORE) == r.quality for i, r in truth.items()]) > 0.95
    assert np.mean([(toxic[i] >= 0.5) == r.toxic for i, r in truth.items()]) > 0.95
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {i for i, r in truth.items() if r.quality}


def test_quality_is_learned_from_all_labels(spark):
    rng = np.random.default_rng(3)
    label = rng.integers(0, 2, 21_000)
    x = rng.normal(size=(21_000, len(quality.FEATURES))) + label[:, None] * np.linspace(0, 0.5, len(quality.FEATURES))
    rows = spark.createDataFrame([(i, v.tolist(), int(y)) for i, (v, y) in enumerate(zip(x, label, strict=True))],
                                 "doc_id long, features array<double>, label int")
    model = quality.fit_quality(rows.drop("label"), rows.select("doc_id", "label"))
    assert np.allclose(model.mean, x.mean(0), atol=1e-9) and np.allclose(model.scale, x.std(0), atol=1e-9)
    w = np.array(model.weights)
    even = (x - x.mean(0)) / x.std(0)
    assert abs(model.threshold - np.quantile(even @ w, (label == 0).mean())) < 1e-9
    good, bad = even[label == 1], even[label == 0]
    slope = 1e-3 * w  # of the loss over all pairs: 0 at its minimum
    for part in np.array_split(good, 50):
        p = 1 / (1 + np.exp((part @ w)[:, None] - bad @ w))
        slope += (p.sum(0) @ bad - p.sum(1) @ part) / (len(good) * len(bad))
    assert np.abs(slope).max() < 1e-4


def test_quantiles_are_exact(spark):
    values = np.concatenate([np.random.default_rng(2).normal(size=500), [0.25] * 300, [1e6, -1e6]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for share in (0, 0.123, 0.5, 0.77, 1):
        assert abs(quality.exact_quantile(df, share) - np.quantile(values, share)) < 1e-9


def test_scores_without_labels(spark):
    docs, labels = _labelled(spark)
    assert {r.score > 0.3 for r in quality.score_documents(docs, labels.limit(0)).collect()} == {True}
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_few_labels_tell_toxic_texts(spark):
    docs, labels = _labelled(spark)
    scored = toxicity.score_toxicity(docs, labels.where("doc_id < 30")).join(labels, "doc_id").collect()
    assert all(r.evidence for r in scored)  # every text shares some word with an example
    assert np.mean([r.score for r in scored if r.toxic]) > 2 * np.mean([r.score for r in scored if not r.toxic])


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(1)
    full = rng.random((300, 900)) * (rng.random((300, 900)) < 0.05)
    full /= np.sqrt((full**2).sum(1, keepdims=True))
    owner, terms = np.nonzero(full)
    index = toxicity.ExampleIndex(terms, owner, full[owner, terms], 900, 300)
    queries = [(np.flatnonzero(v), v[v > 0]) for v in full[:70]]
    for v, (ids, cosines) in zip(full, index.nearest(queries, 10), strict=False):
        best = np.argsort(-(full @ v), kind="stable")[:10]
        assert ids.tolist() == best.tolist() and np.allclose(cosines, (full @ v)[best], atol=1e-6)


def test_prior_is_fitted_on_all_examples(spark):
    """Labels of the smallest ids follow a word; those of the others do not."""
    rows = [(i, f"w{i % 97} v{i % 89} " + ("rude" if i % 3 == 0 else "kind"), int(i % 3 == 0 if i < 2000 else i % 7 < 3))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    vectors = stored(toxicity.example_vectors(docs.select("doc_id", "text"), docs.select("doc_id", "label")), "test")
    model = spark.sparkContext.broadcast(toxicity.fit_toxicity(docs, vectors))
    assert toxicity.fit_prior(model, vectors) > toxicity.fit_prior(model, vectors.where("doc_id < 2000"))
