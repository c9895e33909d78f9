"""Remove passages that repeat earlier text, byte for byte, across a whole corpus.

Every WIDTH-byte string has an anchor inside: its GRAM bytes with the least hash.
Equal strings have equal anchors, so only anchors that occur more than once matter.
Where the text around an anchor (its context, which holds every string with that
anchor) is equal too, all but the first occurrence are repeats.  The contexts that
differ go into suffix arrays, shard by shard, which find the equal strings in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import FEW, read, runs, stored
from iotlake.llm.suffixes import repeated_strings
from iotlake.llm.wordhash import BYTE_VALUES, Texts, chunks, mix

WIDTH = 100
GRAM = 40
#: Low bits of a sort key, which tell the positions of a piece of text apart.
PLACE = np.uint64((1 << 28) - 1)
#: Contexts that are searched together, if their anchors allow it; bounds the memory of a task.
CONTEXTS = 1000
SPOTS = "anchor long, context long, doc long, tid long, start int, end int"
NAMES = ["anchor", "context", "doc", "tid", "start", "end"]


def anchors(texts: Texts) -> tuple[np.ndarray, ...]:
    """Text number, start and end of the context, and hashes of anchor and context, for every anchor.

    The end is always WIDTH bytes after the start of the anchor, even past the end of the text.
    """
    none = (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    data, n = texts.data, len(texts.data)
    if n < WIDTH:
        return none
    sums = texts.prefix_sums(BYTE_VALUES)
    grams = np.arange(n - GRAM + 1)
    # The high bits choose; equal grams are settled by the leftmost, as in every equal string.
    key = texts.raw_hashes(sums, GRAM) & ~PLACE | grams.astype(np.uint64)
    span, size = WIDTH - GRAM + 1, 1
    while 2 * size <= span:
        key, size = np.minimum(key[:-size], key[size:]), 2 * size
    if size < span:
        key = np.minimum(key[:-(span - size)], key[span - size:])
    begins = np.arange(len(key))
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.starts))[:len(key)]
    inside = begins + WIDTH <= texts.starts[owner + 1]
    owner, at = owner[inside], (key[inside] & PLACE).astype(np.int64)
    if not len(at):
        return none
    new = np.ones(len(at), dtype=bool)
    new[1:] = at[1:] != at[:-1]
    owner, at = owner[new], at[new]
    start = np.maximum(at - (WIDTH - GRAM), texts.starts[owner])
    end = np.minimum(at + WIDTH, texts.starts[owner + 1])
    context = mix(texts.span_hashes(sums, start, end) + (at - start).astype(np.uint64))
    return owner, start, at + WIDTH, texts.span_hashes(sums, at, at + GRAM), context


def _first_spots(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order by context and place; where each context begins there."""
    anchor, context, doc, tid, start, _ = columns
    order = np.lexsort((start, tid, doc, context, anchor))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (context[order][1:] != context[order][:-1])
    return order, new


def _spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of (doc, tid, text); those that repeat one of the same batch become spans (no anchor)."""
    for batch in (whole.slice(at, 2500) for whole in batches for at in range(0, whole.num_rows, 2500)):
        doc, tid = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        found = []
        for first, _, texts in chunks(batch.column(2)):
            owner, start, end, anchor, context = anchors(texts)
            at = texts.starts[owner]
            found.append([anchor.view(np.int64), context.view(np.int64), doc[first + owner], tid[first + owner],
                          (start - at).astype(np.int32), (end - at).astype(np.int32)])
        if not found:
            continue
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        order, new = _first_spots(columns)
        yield pa.RecordBatch.from_arrays([pa.array(c[order[new]]) for c in columns], names=NAMES)
        yield _spans(columns, order, new)


def _spans(columns: list[np.ndarray], order: np.ndarray, new: np.ndarray) -> pa.RecordBatch:
    """Contexts that equal an earlier one, joined where they touch."""
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    _, _, doc, tid, start, end = columns
    same = (doc[order] == doc[head]) & (tid[order] == tid[head]) & (start[order] == start[head])  # one row twice
    again = order[~new & ~same]
    doc, tid, start, end = (c[again] for c in (doc, tid, start, end))
    return _span_batch(doc, tid, start, end)


def _span_batch(doc: np.ndarray, tid: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((start, tid, doc))
    doc, tid, start, end = (c[order] for c in (doc, tid, start, end))
    cut = np.ones(len(doc), dtype=bool)  # ends rise with the starts within a text
    cut[1:] = (doc[1:] != doc[:-1]) | (tid[1:] != tid[:-1]) | (start[1:] > end[:-1])
    last = np.append(cut[1:], True)[:len(cut)]
    none = pa.nulls(int(cut.sum()), pa.int64())
    return pa.RecordBatch.from_arrays([none, none, *map(pa.array, (doc[cut], tid[cut], start[cut], end[last]))], names=NAMES)


def _repeated_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated contexts, and the first of each context whose anchor has several."""
    def without_spans() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(0).null_count  # nulls come first
            if spans:
                done.append(batch.slice(0, spans))
            if spans < batch.num_rows:
                yield batch.slice(spans)

    done: list[pa.RecordBatch] = []
    for columns in runs(without_spans()):
        yield from done
        done.clear()
        order, new = _first_spots(columns)
        yield _spans(columns, order, new)
        firsts = order[new]
        anchor = columns[0][firsts]
        several = np.zeros(len(anchor), dtype=bool)
        several[1:] = anchor[1:] == anchor[:-1]
        several[:-1] |= several[1:]
        yield pa.RecordBatch.from_arrays([pa.array(c[firsts[several]]) for c in columns], names=NAMES)
    yield from done


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted contexts of each text."""
    for batch in batches:
        doc, tid, spots = (batch.column(i) for i in (0, 1, 3))
        owner = np.repeat(np.arange(batch.num_rows), spots.value_lengths().to_numpy())
        spot = spots.flatten()
        anchor, start, end = (spot.field(i).to_numpy() for i in range(3))
        texts = batch.column(2).cast(pa.large_binary()).to_pylist()
        for at in range(0, len(owner), 20_000):
            part = slice(at, at + 20_000)
            cut = [texts[o][a:b] for o, a, b in zip(owner[part], start[part], end[part], strict=True)]
            rows = pa.array(owner[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[part]), doc.take(rows), tid.take(rows), pa.array(start[part]), pa.array(end[part]),
                 pa.array(cut, pa.binary())], names=["anchor", "doc", "tid", "start", "end", "bytes"])


def _may_repeat(data: np.ndarray, begins: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether another context could share a WIDTH-byte string with this one.

    Such a string holds the anchor (at ``at``) and at least half of the other bytes on
    one side of it, so that side must occur twice.
    """
    texts = Texts(data, np.append(begins, len(data)))
    sums, side = texts.prefix_sums(BYTE_VALUES), (WIDTH - GRAM) // 2
    found = np.zeros(len(begins), dtype=bool)
    for low, high in ((at - side, at + GRAM), (at, at + GRAM + side)):
        whole = np.flatnonzero((low >= begins) & (high <= texts.starts[1:]))
        _, kind, count = np.unique(texts.span_hashes(sums, low[whole], high[whole]), return_inverse=True, return_counts=True)
        found[whole[count[kind] > 1]] = True
    return found


def _suffix_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that occur in an earlier context, by suffix arrays."""
    waiting: list[list[np.ndarray]] = []

    def solve() -> pa.RecordBatch:
        _, doc, tid, start, end, data = (np.concatenate(c) for c in zip(*waiting, strict=True))
        waiting.clear()
        size = np.array([len(x) for x in data])
        begins = np.cumsum(size) - size
        use = _may_repeat(np.frombuffer(b"".join(data), np.uint8), begins, begins + end - WIDTH - start)
        doc, tid, start, data, size = (c[use] for c in (doc, tid, start, data, size))
        begins = np.cumsum(size) - size
        owner = np.repeat(np.arange(len(size)), size)
        place = start[owner] + np.arange(len(owner)) - begins[owner]
        if not len(size):
            return _span_batch(doc, tid, start, start)
        order = np.lexsort((tid, doc))
        new = (doc[order][1:] != doc[order][:-1]) | (tid[order][1:] != tid[order][:-1])
        text = np.empty(len(order), dtype=np.int64)
        text[order] = np.append(0, np.cumsum(new))
        # One place of a text can lie in several contexts; it has one rank.
        rank = (text[owner] << 32) + place
        again = np.flatnonzero(repeated_strings(np.frombuffer(b"".join(data), np.uint8), begins, rank, WIDTH))
        o, place = owner[again], place[again].astype(np.int32)
        return _span_batch(doc[o], tid[o], place, place + np.int32(WIDTH))

    size = 0
    for columns in runs(batches):
        anchor, first = columns[0], 0
        ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
        while first < len(anchor):  # whole anchors only: equal strings have the same one
            last = ends[min(np.searchsorted(ends, first + CONTEXTS - size), len(ends) - 1)]
            waiting.append([c[first:last] for c in columns])
            size, first = size + last - first, last
            if size >= CONTEXTS:
                yield solve()
                size = 0
    if waiting:
        yield solve()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, tid, start, end): bytes covered by strings that start earlier.

    Spans may overlap, and end past the end of their text.
    """
    spots = docs.select("doc", "tid", "text").mapInArrow(_spots, SPOTS)
    key = F.coalesce("anchor", F.xxhash64("tid", "start"))
    found = stored(spots.repartition(key).sortWithinPartitions("anchor").mapInArrow(_repeated_contexts, SPOTS), "contexts")
    wanted = stored(found.where("anchor IS NOT NULL").groupBy("doc", "tid")
                    .agg(F.collect_list(F.struct("anchor", "start", "end")).alias("spots")), "wanted-contexts")
    cut = docs.join(wanted, ["doc", "tid"]).select("doc", "tid", "text", "spots")
    suffixes = (cut.mapInArrow(_cut_contexts, "anchor long, doc long, tid long, start int, end int, bytes binary")
                .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_suffix_spans, SPOTS))
    return found.where("anchor IS NULL").union(suffixes).select("doc", "tid", "start", "end")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text into maximal runs."""
    for batch in batches:
        merged = []
        for spans in batch.column(2).to_pylist():
            out: list[dict] = []
            for span in spans:
                if out and span["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], span["end"])
                else:
                    out.append(span)
            merged.append(out)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, batch.column(2).type)],
                                         names=["doc", "tid", "spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a WIDTH-byte string that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start; rows
    without id come last.  All columns of ``docs`` stay; ``repeat_bytes``,
    ``repeat_spans`` (array of start, end) and ``kept`` (the bytes left) are added,
    replacing columns of these names.  Null texts read as empty.  Rows with the same
    id and text are one document and get the same result.
    """
    text = F.coalesce("record.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("record")).select(
        "record", F.coalesce(F.col("record.doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(text).alias("tid"), text.alias("text"))
    spans = repeated_spans(rows.select("doc", "tid", "text"))
    by_text = (spans.groupBy("doc", "tid").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
               .mapInArrow(_kept, "doc long, tid long, spans array<struct<start:int,end:int>>"))
    repeats = stored(by_text, "repeats")
    # Few spans go to the records, so these are not shuffled; a span takes about as much as four keys.
    if (repeats.agg(F.sum(F.size("spans"))).first()[0] or 0) <= FEW // 4:
        repeats = F.broadcast(repeats)
    joined = rows.drop("text").join(repeats, ["doc", "tid"], "left").withColumn(
        "spans", F.expr("""transform(coalesce(spans, array()), x -> named_struct(
            'start', x.start, 'end', least(x.end, octet_length(record.text))))"""))
    raw = "cast(coalesce(record.text, '') as binary)"
    kept = F.expr(f"""aggregate(spans, named_struct('at', 0, 'kept', cast('' as binary)),
        (s, x) -> named_struct('at', x.end, 'kept', concat(s.kept, substring({raw}, s.at + 1, x.start - s.at))),
        s -> concat(s.kept, substring({raw}, s.at + 1)))""")
    added = {"repeat_bytes": F.expr("aggregate(spans, 0L, (s, x) -> s + x.end - x.start)"),
             "repeat_spans": F.col("spans"), "kept": F.when(F.size("spans") == 0, F.expr(raw)).otherwise(kept)}
    return joined.select(*(F.col("record")[c].alias(c) for c in docs.columns if c not in added),
                         *(value.alias(name) for name, value in added.items()))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeats takes from each document, with a checksum of what is left."""
    result = remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    return result.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("repeat_bytes").alias("n_removed"), F.size("repeat_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
