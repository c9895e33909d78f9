"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

The n-grams have one global order: rare ones first, then those found in many
documents.  Two similar sets must share an n-gram early in the order, so only the
first quarter of each set is indexed to find candidates.  All n-grams are cut
vertically into fragments, by the highest bits of their hashes.  Their overlap is then counted fragment by fragment and summed
per pair; a pair is dropped once the fragments left cannot make up for what is
missing.

Copies never turn into pairs: equal sets are one set, and inside a posting list
each is first compared with a few of about its size and with the one in the middle of the
list.  Only lists that still span several components are compared in full, between the
components; sketches of the sets rule out nearly all of these pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import few, filtered, read, runs, stored
from iotlake.llm.components import components
from iotlake.llm.wordhash import chunks, distinct, mix

WORDS = 5
#: Linked from this similarity on, as a fraction: 100 * common >= 75 * all.
SHARE = (75, 100)
#: Fragments of the order, by the two highest bits of an n-gram's hash.
FRAGMENTS = 4
#: Of the hash, 6 bytes are kept beside the fragment.
HASH_BYTES = 6
#: Most n-grams that are sorted behind the others for being frequent.
FREQUENT = 1 << 17
#: Documents of one batch that share an n-gram before it is reported as frequent.  An n-gram of a few
#: dozen documents seldom has more in one batch, and its posting list would pair unlike sets.
SEEN = 2
#: Sets of a posting list that each set is compared with before components are known.  So many
#: tie a group together even where every other pair in it is too different.
NEAR = 6
#: Bits of a parity sketch, by which a task rules out most pairs without their sets.  A set gets the
#: shortest that has BITS_PER_GRAM for each of its n-grams, else the longest.
SKETCHES = (512, 1024, 2048)
BITS_PER_GRAM = 0.7
#: Pairs that a task gathers before it passes on how often it has seen each.
GATHERED = 1 << 20


def _needed(total: np.ndarray) -> np.ndarray:
    """Least number of common n-grams of two linked sets with ``total`` n-grams in both."""
    return -(-SHARE[0] * total // (SHARE[0] + SHARE[1]))


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Six-byte values as one binary per set."""
    data = values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:]
    ends = np.concatenate([[0], np.cumsum(counts)]) * HASH_BYTES
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)),
                                                            pa.py_buffer(np.ascontiguousarray(data))])


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all binaries of a column, and how many each has."""
    column = pa.concat_arrays([column.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].reshape(-1, HASH_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - HASH_BYTES:] = raw
    return wide.view(">u8").ravel().astype(np.uint64), np.diff(offsets) // HASH_BYTES


def _frequent(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams found at least SEEN times, in order, and how often; one fragment is sorted at a time."""
    found = [np.unique(np.concatenate([g[g >> np.uint64(62) == i] for g in grams]) >> np.uint64(62 - 8 * HASH_BYTES), return_counts=True)
             for i in range(FRAGMENTS)]
    gram, times = (np.concatenate(x) for x in zip(*((g[n >= SEEN], n[n >= SEEN]) for g, n in found), strict=True))
    return gram.view(np.int64), times


SETS = ("doc_id long, row long, n long, sid long, " + ", ".join(f"f{i} binary" for i in range(FRAGMENTS))
        + ", frequent array<long>, times array<int>")


def shingle_sets(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """The set of n-grams of every whole text, one column per fragment.

    ``sid`` stands for the set: equal sets have equal ``sid``.  Within a batch only
    the first of equal sets carries its fragments.  ``frequent`` lists n-grams that
    several texts of the batch share, on one row of the batch.  A ``key`` goes along as
    column ``key``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            seen, every = set(), []
            for first, end, texts in chunks(batch.column(1)):
                size = len(texts)
                grams, text = distinct(*texts.shingles(WORDS))
                n = np.bincount(text, minlength=size)
                start = np.cumsum(n) - n
                sums = np.concatenate([[0], np.cumsum(mix(grams), dtype=np.uint64)]).astype(np.uint64)
                sid = mix(sums[start + n] - sums[start] + n.astype(np.uint64)).view(np.int64)
                new = np.array([not (s in seen or seen.add(s)) for s in sid.tolist()], dtype=bool) & (n > 0)
                grams, text = grams[new[text]], text[new[text]]
                every.append(grams)
                part = (grams >> np.uint64(62)).astype(np.int64)
                short = (grams >> np.uint64(62 - 8 * HASH_BYTES)) & np.uint64((1 << 8 * HASH_BYTES) - 1)
                columns = [_binary(short[part == i], np.bincount(text[part == i], minlength=size))
                           for i in range(FRAGMENTS)]
                frequent, times = [None] * size, [None] * size
                if end == batch.num_rows:
                    frequent[-1], times[-1] = _frequent(every)
                blank = pa.array(~new)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, size) for c in batch.columns[2:]),
                     batch.column(0).slice(first, size), pa.array(np.arange(row, row + size)), pa.array(n),
                     pa.array(sid), *(pa.compute.if_else(blank, pa.scalar(None, pa.binary()), c) for c in columns),
                     pa.array(frequent, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))],
                    names=[*batch.schema.names[2:], "doc_id", "row", "n", "sid", *(f"f{i}" for i in range(FRAGMENTS)), "frequent", "times"])
                row += size

    texts = docs.select(F.col("doc_id").cast("long"), "text", *([] if key is None else [key.alias("key")]))
    return texts.mapInArrow(run, SETS if key is None else f"key {texts.schema['key'].dataType.simpleString()}, {SETS}")


def _postings(every: DataFrame, sets: DataFrame) -> DataFrame:
    """(gram, row, n, shared) of the n-grams that a linked partner must share some of.

    A posting names its set by row: the numbers of one task have most bytes in common, which a
    hash has not, so postings compress as well when a larger corpus spreads them over more partitions.
    ``every`` tells which n-grams are frequent; ``sets`` are those to index.

    ``shared`` tells how often all n-grams of the set are found in other sets, on average, as
    1024ths of a power of two: two bytes in every posting that is shuffled.  Rougher steps make ties,
    and then the centres of posting lists tie fewer copies together.
    """
    top = (every.where("frequent IS NOT NULL").select(F.explode(F.arrays_zip("frequent", "times")).alias("x"))
           .groupBy("x.frequent").agg(F.sum("x.times").alias("times"))
           .orderBy(F.desc("times"), "frequent").limit(FREQUENT).toArrow())
    order = np.argsort(top["frequent"].to_numpy())
    known = every.sparkSession.sparkContext.broadcast(  # at most FREQUENT n-grams
        (top["frequent"].to_numpy()[order], top["times"].to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times = known.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                grams, owner = [], []
                for i in range(FRAGMENTS):
                    value, n = _values(batch.column(2 + i))
                    grams.append(value.view(np.int64) | (i << 8 * HASH_BYTES))
                    owner.append(np.repeat(np.arange(len(n)), n))
                gram, owner = np.concatenate(grams), np.concatenate(owner)
                rank = np.zeros(len(gram), dtype=np.int64)
                if len(frequent):
                    spot = np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)
                    rank = np.where(frequent[spot] == gram, times[spot], 0)
                shared = np.bincount(owner, weights=rank, minlength=batch.num_rows)
                order = np.lexsort((gram, rank + (owner << 40)))
                gram, owner = gram[order], owner[order]
                n = np.bincount(owner, minlength=batch.num_rows)
                place = np.arange(len(gram)) - (np.cumsum(n) - n)[owner]
                keep = place <= (n - -(-SHARE[0] * n // SHARE[1]))[owner]
                owner = owner[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[keep]), batch.column(0).take(pa.array(owner)), pa.array(n[owner].astype(np.int32)),
                     pa.array(np.minimum(1024 * np.log2(1 + shared / np.maximum(n, 1)), 32767).astype(np.int16)[owner])], names=["gram", "row", "n", "shared"])

    parts = sets.select("row", "n", *(f"f{i}" for i in range(FRAGMENTS)))
    return parts.mapInArrow(run, "gram long, row long, n int, shared short")


def _sizes_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` n-grams can be linked."""
    return np.minimum(a, b) >= _needed(a.astype(np.int64) + b)


def _least_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indexed n-grams that linked sets of ``a`` and ``b`` n-grams have in common at least.

    Up to the end of the index of one of them, the index shows all that both have;
    the rest of that set can add no more than its own size.
    """
    larger = np.maximum(a, b).astype(np.int64)
    return _needed(a.astype(np.int64) + b) - (-(-SHARE[0] * larger // SHARE[1]) - 1)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings that several sets share, each with the NEAR sets next in size.

    That covers all pairs of a list of up to NEAR + 1 sets, so only longer lists keep
    their n-gram, to be compared further.  There, every set also meets the one whose n-grams
    are the most shared: copies that differ from each other are often close to their original.
    ``need`` says how many lists a pair must share.
    """
    for gram, n, row, shared in runs(batches):
        new = np.ones(len(gram), dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
        gram, n, row, shared = gram[new], n[new], row[new], shared[new]  # n-grams of one set with equal hashes
        size = np.diff(np.append(np.flatnonzero(np.append(True, gram[1:] != gram[:-1])), len(gram)))
        size = np.repeat(size, size)
        gram, n, row, shared, size = (x[size > 1] for x in (gram, n, row, shared, size))
        if not len(gram):
            continue
        at, short = np.arange(len(gram)), size <= NEAR + 1
        near, need = np.zeros((2, len(gram), NEAR + 1), dtype=np.int64)
        known = np.zeros(near.shape, dtype=bool)
        for i in range(NEAR):
            other = np.minimum(at + i + 1, len(gram) - 1)
            near[:, i], need[:, i] = row[other], _least_shared(n, n[other])
            known[:, i] = (other > at + i) & (gram[other] == gram) & _sizes_fit(n, n[other])
        best = np.lexsort((row, shared, gram))
        centre = best[np.searchsorted(gram[best], gram, side="right") - 1]
        near[:, NEAR], need[:, NEAR] = row[centre], _least_shared(n, n[centre])
        known[:, NEAR] = ~short & (np.abs(centre - at) > NEAR) & _sizes_fit(n, n[centre])
        ends = np.concatenate([[0], np.cumsum(known.sum(1))])
        pairs = pa.StructArray.from_arrays([pa.array(near[known]), pa.array(need[known])], names=["near", "need"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram, mask=short), pa.array(row), pa.array(n, mask=short),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], names=["gram", "row", "n", "near"])


def _tally(found: list[np.ndarray]) -> pa.RecordBatch:
    """How often each pair (a, b, need) was found."""
    pairs = np.concatenate(found, axis=1)
    pairs = pairs[:, np.lexsort(pairs[:2])]
    first = np.flatnonzero(np.append(True, (pairs[:2, 1:] != pairs[:2, :-1]).any(0)))
    return pa.RecordBatch.from_arrays([*map(pa.array, pairs[:, first]), pa.array(np.diff(np.append(first, pairs.shape[1])))],
                                      names=["a", "b", "need", "lists"])


def _folded(sketches: np.ndarray, bits: int) -> np.ndarray:
    """The sketches of ``bits`` bits that longer ones contain; one per row, as words of 64 bits."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), sketches.shape[1] * 64 // bits, bits // 64), axis=1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set, for each bin of a sketch, whether an odd number of its n-grams fall there.

    Two sets differ in at least as many n-grams as their sketches do in bits.
    """
    longest = SKETCHES[-1]
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            bins, total = np.zeros(batch.num_rows * longest, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            for i in range(FRAGMENTS):
                value, n = _values(batch.column(1 + i))
                place = mix(value + np.uint64(i << 8 * HASH_BYTES)) % np.uint64(longest)
                bins += np.bincount(np.repeat(np.arange(len(n)), n) * longest + place.astype(np.int64), minlength=len(bins))
                total += n
            full = np.packbits((bins & 1).astype(np.uint8)).view(np.uint64).reshape(-1, longest // 64)
            level = np.searchsorted(np.array(SKETCHES[:-1]), BITS_PER_GRAM * total)
            by_level = [_folded(full, bits) for bits in SKETCHES]
            sketch = [by_level[k][i].tobytes() for i, k in enumerate(level.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketch, pa.binary())], names=["row", "sketch"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The posting lists that hold sets of several components."""
    for gram, root, row, n in runs(batches):
        first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        mixed = np.minimum.reduceat(root, first) != np.maximum.reduceat(root, first)
        keep = np.repeat(mixed, np.diff(np.append(first, len(gram))))
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (gram, root, row, n)], names=["gram", "root", "row", "n"])


def _by_length(sketch: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: which sets have a sketch at least as long, its place in the table, and the table."""
    bits = np.array([8 * len(s) for s in sketch])
    own = {b: np.frombuffer(b"".join(sketch[bits == b]), np.uint64).reshape(-1, b // 64) for b in SKETCHES}
    levels = []
    for b in SKETCHES:
        has = bits >= b
        table = np.empty((has.sum(), b // 64), np.uint64)
        for longer in SKETCHES[SKETCHES.index(b):]:
            table[bits[has] == longer] = _folded(own[longer], b)
        levels.append((has, np.cumsum(has) - 1, table))
    return levels


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets of different components, with the number of posting lists they share.

    Pairs whose sketches differ too much are left out.
    """
    found, size = [], 0
    for gram, root, row, n, sketch in runs(batches):
        ends = np.searchsorted(gram, gram, side="right")
        levels = _by_length(sketch)
        at, step = np.arange(len(gram)), 1
        while len(at := at[at + step < ends[at]]):
            other = at + step
            good = (root[at] != root[other]) & _sizes_fit(n[at], n[other])
            one, two = at[good], other[good]
            for has, place, table in levels:
                both = has[one] & has[two]
                apart = np.bitwise_count(table[place[one[both]]] ^ table[place[two[both]]]).sum(1, dtype=np.int64)
                total = n[one[both]].astype(np.int64) + n[two[both]]
                good = np.ones(len(one), dtype=bool)
                good[both] = (total - apart) // 2 >= _needed(total)
                one, two = one[good], two[good]
            a, b = row[one], row[two]
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b), _least_shared(n[one], n[two])]))
            size, step = size + len(a), step + 1
            if size >= GATHERED:
                yield _tally(found)
                found, size = [], 0
    if size:
        yield _tally(found)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the overlap within some fragments; drop pairs that can no longer be linked.

    Columns: a, b, both sizes, common and different n-grams so far, then the
    fragments of a and those of b.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            total, common, apart = (batch.column(i).to_numpy() for i in (2, 3, 4))
            half = (batch.num_columns - 5) // 2
            for i in range(half):
                value, pair = [], []
                for column in (batch.column(5 + i), batch.column(5 + half + i)):
                    v, n = _values(column)
                    value.append(v), pair.append(np.repeat(np.arange(len(n)), n))
                value, pair = np.concatenate(value), np.concatenate(pair)
                kinds = np.bincount(distinct(value, pair)[1], minlength=len(total))
                size = np.bincount(pair, minlength=len(total))
                common, apart = common + size - kinds, apart + 2 * kinds - size
            keep = pa.array((total - apart) // 2 >= _needed(total))
            yield pa.RecordBatch.from_arrays(
                [c.filter(keep) for c in (batch.column(0), batch.column(1), batch.column(2), pa.array(common), pa.array(apart))],
                names=["a", "b", "total", "common", "apart"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough, by exact counts."""
    found = pairs.withColumns({"common": F.lit(0).cast("long"), "apart": F.lit(0).cast("long")})
    for parts in (["f0"], [f"f{i}" for i in range(1, FRAGMENTS)]):
        rows = stored(found.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "compared-sets")
        one = filtered(sets.select("row", "n", *parts), rows, "row", "left_semi")
        a = one.select(F.col("row").alias("a"), F.col("n").alias("na"), *(F.col(p).alias(f"a{p}") for p in parts))
        b = one.select(F.col("row").alias("b"), F.col("n").alias("nb"), *(F.col(p).alias(f"b{p}") for p in parts))
        # One plan at every size: sets are wide, and a broadcast of them would grow with the corpus.
        found = stored(found.join(a.hint("merge"), "a").join(b.hint("merge"), "b").select(
            "a", "b", (F.col("na") + F.col("nb")).alias("total"), "common", "apart",
            *(f"a{p}" for p in parts), *(f"b{p}" for p in parts))
            .mapInArrow(_count, "a long, b long, total long, common long, apart long"), "overlaps").drop("total")
    return found.select("a", "b")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (row, root) with the components joined that ``links`` (a, b) tie together."""
    known, ends = few(roots), links
    for end in ("a", "b"):
        ends = ends.join(known.select(F.col("row").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    ends = stored(ends.select("a", "b", F.coalesce("a_root", "a").alias("a_root"), F.coalesce("b_root", "b").alias("b_root")), "links")
    above = components(ends.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    rows = roots.union(ends.select("a", "a_root")).union(ends.select("b", "b_root")).distinct()
    return stored(rows.join(few(above.select(F.col("node").alias("root"), F.col("root").alias("above"))), "root", "left")
                  .select("row", F.coalesce("above", "root").alias("root")), "labels")


def similar_documents(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Groups of documents that are linked directly or through others.

    Returns one row per row of ``docs``: doc_id, n_shingles (distinct n-grams) and
    component_id, the smallest doc_id of its group.  A text with fewer than WORDS
    words has one n-gram of all its words; one without words (or null) has none and
    is alone.  Rows without id belong to the group of their text.

    With ``key``, which must differ in all rows, the columns are key and first_key instead:
    the key of the row that stands for the group, one with the smallest id.
    """
    every = stored(shingle_sets(docs, key), "shingle-sets")
    # Equal sets of different batches: the first row stands for all.
    kinds = stored(every.where("f0 IS NOT NULL").groupBy("sid").agg(F.min("row").alias("row"), F.collect_list("row").alias("rows"))
                   .select("sid", "row", F.array_except("rows", F.array("row")).alias("copies")), "distinct-sets")
    copies = stored(kinds.select(F.explode("copies").alias("row")), "copies")
    sets = filtered(every.where("f0 IS NOT NULL"), copies, "row", "left_anti")
    shared = stored(_postings(every, sets).repartition("gram").sortWithinPartitions("gram", "n", "row")
                    .select("gram", "n", "row", "shared")
                    .mapInArrow(_shared, "gram long, row long, n int, near array<struct<near: long, need: long>>"), "postings")
    # Pairs by the lists in which they were seen; those in short lists are all there.
    seen = stored(shared.select("row", F.col("gram").isNull().cast("long").alias("short"), F.inline("near"))
                  .groupBy(F.least("row", "near").alias("a"), F.greatest("row", "near").alias("b"))
                  .agg(F.max("need").alias("need"), F.sum("short").alias("lists"), (F.count("*") >= F.max("need")).alias("tried")),
                  "pairs")
    roots = components(_linked(seen.where("tried").select("a", "b"), every)).withColumnRenamed("node", "row")
    # What is left to compare: long lists that hold several components.
    labelled = shared.where("gram IS NOT NULL").select("gram", "row", "n").join(few(roots), "row", "left").withColumn(
        "root", F.coalesce("root", "row"))
    open_lists = stored(labelled.select("gram", "root", "row", "n").repartition("gram").sortWithinPartitions("gram")
                        .mapInArrow(_spread, "gram long, root long, row long, n int"), "open-lists")
    rows = stored(open_lists.select("row").distinct(), "compared-sets")
    sketches = filtered(every.select("row", *(f"f{i}" for i in range(FRAGMENTS))), rows, "row", "left_semi")
    across = (open_lists.join(sketches.mapInArrow(_sketches, "row long, sketch binary"), "row")
              .repartition("gram").sortWithinPartitions("gram")
              .select("gram", "root", "row", "n", "sketch").mapInArrow(_across, "a long, b long, need long, lists long")
              .withColumns({"tried": F.lit(False), "apart": F.lit(True)})
              .union(seen.select("a", "b", "need", "lists", "tried", F.lit(False)))
              .groupBy("a", "b").agg(F.max("need").alias("need"), F.sum("lists").alias("lists"),
                                     F.max("tried").alias("tried"), F.max("apart").alias("apart"))
              .where("apart AND NOT tried AND lists >= need").select("a", "b"))
    more = _linked(stored(across, "pairs-across"), every)
    if not more.isEmpty():
        roots = _joined(roots, more)
    # Sets without n-grams have no root.
    group = kinds.join(few(roots), "row", "left").select("sid", F.coalesce("root", "row").alias("root"))
    member = every.select("doc_id", "n", "sid", *([] if key is None else ["key"])).join(group, "sid", "left")
    if key is not None:
        first = stored(member.where("root IS NOT NULL").groupBy("root").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")), "groups")
        return member.join(first, "root", "left").select("key", F.coalesce("first.key", "key").alias("first_key"))
    smallest = stored(member.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id")), "groups")
    return member.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return similar_documents(read(spark, root, "documents"))
