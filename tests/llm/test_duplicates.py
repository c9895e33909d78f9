"""Near-duplicate groups, repeated passages, suffix arrays and fingerprints against plain versions."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group
from iotlake.llm import fingerprints as fp
from iotlake.llm.common import stored
from iotlake.llm.components import components
from iotlake.llm.jaccard import _joined, _postings, shingle_sets, similar_documents
from iotlake.llm.repeats import NAMES, _suffix_spans, remove_repeats
from iotlake.llm.suffixes import repeated_strings, suffix_array
from tests.llm.brute import corpus, documents, groups, shingles, without_repeats


def test_groups_equal_comparison_of_all_pairs(spark):
    texts = corpus()
    found = {r.doc_id: r for r in similar_documents(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == groups(sets)


def test_large_group_of_near_copies(spark):
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(0, 100, 2)]
    assert [r.component_id for r in similar_documents(documents(spark, texts)).collect()] == [0] * len(texts)


def test_groups_of_rows_without_id_and_of_no_rows(spark):
    docs = documents(spark, ["a b c d e f", (None, "a b c d e f"), (None, None)])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {(0, 2, 0), (None, 2, 0), (None, 0, None)}
    assert similar_documents(docs.limit(0)).collect() == []


def test_ngrams_of_two_documents_of_a_batch_come_last_in_the_order(spark):
    """Made-up texts that share eight words in twos; each also has words of its own."""
    texts = [" ".join([f"own{i}x{k}" for k in range(20)] + [f"pair{i // 2}x{k}" for k in range(8)]) for i in range(40)]
    every = stored(shingle_sets(documents(spark, texts).coalesce(1)), "test")
    postings = _postings(every, every.where("f0 IS NOT NULL"))
    assert postings.count() == 40 * 7
    assert postings.groupBy("gram").count().where("count > 1").isEmpty()


def test_groups_of_equal_sets_in_several_batches(spark):
    base = " ".join(f"w{i}" for i in range(40))
    texts = [base, base + " end", base + " tail", "a b c d e f", "u v w x y z"] * 6
    found = [r.component_id for r in similar_documents(documents(spark, texts).repartition(6)).orderBy("doc_id").collect()]
    assert found == [0, 0, 0, 3, 4] * 6


def test_components_tied_together_later(spark):
    roots = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "row long, root long")
    links = spark.createDataFrame([(2, 6), (7, 9), (3, 4)], "a long, b long")
    assert {r.row: r.root for r in _joined(roots, links).collect()} == {1: 1, 2: 1, 5: 1, 6: 1, 7: 7, 8: 7, 9: 7, 3: 3, 4: 3}


def test_one_row_of_each_group_stays(spark):
    a, b, c = "a b c d e f g", "one two three four five six", "u v w x y z"
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, "p q r s t"), (None, "p q r s t"), (4, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("mine")).repartition(3), "test")
    kept = one_of_each_group(spark, docs, "").collect()
    left = [(r.doc_id, r.text) for r in kept]
    assert {r.key for r in kept} == {"mine"}
    assert Counter(left) == Counter([(1, a), (2, b), (3, c), (None, "p q r s t"), (4, None)])


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passages_equal_plain_removal(spark):
    texts = corpus(1)
    result = remove_repeats(documents(spark, texts))
    assert set(documents(spark, []).columns) <= set(result.columns)
    left = {r.doc_id: bytes(r.kept) for r in result.collect()}
    assert [left[i] for i in range(len(texts))] == without_repeats(texts)
    assert remove_repeats(documents(spark, [])).collect() == []


def test_contexts_of_many_anchors_take_little_memory():
    """Pairs of contexts that share all but the first byte, in one large batch."""
    n, size = 12_000, 160
    data = np.repeat(np.random.default_rng(5).integers(97, 123, (n // 2, size), dtype=np.uint8), 2, axis=0)
    data[::2, 0], data[1::2, 0] = 65, 66
    number = np.arange(n)
    columns = [number // 2, number, number, np.zeros(n, np.int32), np.full(n, size, np.int32)]
    batch = pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([row.tobytes() for row in data])], names=[*NAMES[:1], *NAMES[2:], "bytes"])
    tracemalloc.start()
    spans = [s for b in _suffix_spans(iter([batch])) for s in zip(*(b.column(i).to_pylist() for i in (2, 4, 5)), strict=True)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(spans) == [(i, 1, size) for i in range(1, n, 2)]
    assert peak < 120e6


@pytest.mark.parametrize("shard_bytes", [1 << 22, 70])
def test_repeated_strings_within_and_across_shards(shard_bytes):
    rng = np.random.default_rng(3)
    for width in (2, 5, 9):
        parts = [rng.integers(0, 2, rng.integers(1, 40)).astype(np.uint8) for _ in range(8)]
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        rank, lowest, at = rng.permutation(sum(map(len, parts))), {}, []
        for start, part in zip(starts, parts):
            for i in range(len(part) - width + 1):
                key = part[i:i + width].tobytes()
                at.append((start + i, key))
                lowest[key] = min(lowest.get(key, 1 << 60), rank[start + i])
        expected = np.zeros(len(rank), dtype=bool)
        for place, key in at:
            expected[place] = lowest[key] < rank[place]
        assert (repeated_strings(np.concatenate(parts), starts, rank, width, shard_bytes) == expected).all()


def test_suffix_array_to_a_depth_stops_there():
    """Four equal strings of random bytes: their suffixes need no order among themselves."""
    rng = np.random.default_rng(4)
    data = np.tile(rng.integers(0, 256, 5000, dtype=np.uint8), 4)
    order = suffix_array(data, 100)
    starts = [data[i:i + 100].tobytes() for i in order.tolist()]
    assert sorted(order.tolist()) == list(range(len(data))) and starts == sorted(starts)
    assert order.tolist() != suffix_array(data).tolist()


def test_suffix_array_sorts_all_suffixes():
    for data in (b"banana", b"\0\0\0", b"abababab" * 9, b"x"):
        order = suffix_array(np.frombuffer(data, np.uint8)).tolist()
        assert order == sorted(range(len(data)), key=lambda i: data[i:])


def test_fingerprints_estimate_and_merge(spark):
    a, b = (" ".join(f"w{i}" for i in r) for r in (range(2000), range(1000, 3000)))
    rows = {r.doc_id: r.fingerprint for r in fp.fingerprints(documents(spark, [a, b, a + " " + b, None])).collect()}
    one = spark.createDataFrame([(rows[0], rows[1], rows[3])], "a array<long>, b array<long>, n array<long>")
    got = one.select(fp.resemblance(F.col("a"), F.col("b")), fp.containment(F.col("a"), F.col("b")),
                     fp.shingle_count(fp.merged(F.col("a"), F.col("b"))), fp.resemblance(F.col("n"), F.col("n"))).first()
    assert abs(got[0] - 1 / 3) < 0.12 and abs(got[1] - 0.5) < 0.2 and abs(got[2] / 3000 - 1) < 0.25 and got[3] == 1


def test_comparison_with_the_next_document(spark):
    texts = ["one two three four five six", "", None, "été " * 30, "a"]
    rows = {r.doc_id: r for r in fp.compare_with_next(documents(spark, [*texts, (None, "x y z")])).collect()}
    assert {i: rows[i].n_chars for i in range(5)} == {i: len(t or "") for i, t in enumerate(texts)}
    assert rows[2].near_next == 1.0 and rows[2].near_edited == 1.0 and rows[4].near_next == 0.0
    assert rows[None].n_chars == 5
