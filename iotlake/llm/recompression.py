"""Remove word sequences that repeat earlier text, found by recompressing the corpus.

Each round shortens the texts: first every run of one symbol gets a name, then pairs of
neighbours do, where a coin thrown for each name says "left" for one and "right" for the
other.  A name is a fingerprint of what it stands for, so all tasks give the same name to
the same words.  A symbol depends only on the words close to it (its ground).  So equal
passages are cut into equal symbols, but for a few at their ends.

Every window of WINDOW words picks one symbol whose ground lies inside it.  Windows that
repeat have picked symbols of the same name, so only names met more than once matter.
Where all the words whose windows picked the symbol (its reach) are equal too, every
later occurrence is a repeat.  Only reaches that differ are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import read, stored
from iotlake.llm.wordhash import BYTE_VALUES, Texts, chunks, mix, sequence_hashes, sequence_sums

WINDOW = 20
ROUNDS = 2
#: Rows read at a time; bounds the memory of a task.
BATCH = 2500
BEYOND = 1 << 40
ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Symbols:
    """Symbols of consecutive texts: name, text number, and the ground ``low``..``high`` in words.

    A ground that would go past the text is -1 or BEYOND there.
    """

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __len__(self) -> int:
        return len(self.name)

    def before(self, at: np.ndarray) -> np.ndarray:
        """Ground start of the symbol before each; -1 at the start of a text."""
        there = np.maximum(at - 1, 0)
        return np.where((at > 0) & (self.text[there] == self.text[at]), self.low[there], -1)

    def after(self, at: np.ndarray) -> np.ndarray:
        """Ground end of the symbol after each; BEYOND at the end of a text."""
        there = np.minimum(at + 1, len(self) - 1)
        return np.where((there > at) & (self.text[there] == self.text[at]), self.high[there], BEYOND)


def name_runs(s: Symbols) -> Symbols:
    """One symbol for each run of equal ones; its ends depend on the neighbours."""
    new = np.ones(len(s), dtype=bool)
    new[1:] = (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(s)) - 1
    size = (last - first + 1).astype(np.uint64)
    name = np.where(size > 1, mix(s.name[first] * ODD + size), s.name[first])
    return Symbols(name, s.text[first], s.before(first), s.after(last))


def name_pairs(s: Symbols, number: int) -> Symbols:
    """One symbol for each "left" that a "right" follows; the coins differ from round to round."""
    right = (mix(s.name + np.uint64(number)) >> np.uint64(63)) == 1
    paired = np.zeros(len(s), dtype=bool)
    paired[:-1] = ~right[:-1] & right[1:] & (s.text[1:] == s.text[:-1])
    second = np.append(False, paired[:-1])
    at = np.flatnonzero(~second)
    pair, right = paired[at], right[at]
    other = np.minimum(at + 1, len(s) - 1)
    name = np.where(pair, mix(mix(s.name[at]) * ODD + s.name[other]), s.name[at])
    return Symbols(name, s.text[at], np.where(right, s.before(at), s.low[at]), np.where(right, s.high[at], s.after(at)))


def picked(levels: list[Symbols], begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ground of the symbol that each window picks, by where the windows begin.

    It is the one with the least name of the highest level that has any inside.
    """
    low, high = np.full(len(begins), -1), np.full(len(begins), -1)
    for s in reversed(levels):
        left = np.flatnonzero(low < 0)
        inside = (s.low >= 0) & (s.high < BEYOND)
        name, lows, highs = s.name[inside], s.low[inside], s.high[inside]
        first = np.searchsorted(lows, begins[left])
        size = np.searchsorted(highs, begins[left] + WINDOW, side="right") - first
        left, first, size = left[size > 0], first[size > 0], size[size > 0]
        if not len(left):
            continue
        best, width = np.arange(len(name)), 1  # of ``width`` symbols from each on, the one to pick
        step = np.frexp(size)[1] - 1
        choice = np.empty(len(left), dtype=np.int64)
        for power in range(step.max() + 1):
            now = step == power
            a, b = best[first[now]], best[first[now] + size[now] - width]
            choice[now] = np.where(name[b] < name[a], b, a)
            a, b = best[:max(len(best) - width, 0)], best[width:]
            best, width = np.where(name[b] < name[a], b, a), 2 * width
        low[left], high[left] = lows[choice], highs[choice]
    return low, high


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, unchanged."""
    starts, ends, text = texts.words()
    return texts.span_hashes(texts.prefix_sums(BYTE_VALUES), starts, ends), text


def reaches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end of every reach, and the hashes of its ground and of itself."""
    none = (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    begins = np.arange(max(len(words) - WINDOW + 1, 0))
    begins = begins[text[begins] == text[begins + WINDOW - 1]]
    if not len(begins):
        return none
    at = np.arange(len(words))
    levels = [Symbols(words, text, at, at + 1)]
    for i in range(ROUNDS):
        levels.append(name_pairs(name_runs(levels[-1]), i))
    low, high = picked(levels, begins)
    new = np.ones(len(begins), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1]) | (begins[1:] != begins[:-1] + 1)
    first = np.flatnonzero(new)
    start, end = begins[first], begins[np.append(first[1:], len(begins)) - 1] + WINDOW
    sums = sequence_sums(words)
    return start, end, sequence_hashes(sums, low[first], high[first]), sequence_hashes(sums, start, end)


SPOTS = "name long, reach long, doc long, tid long, start int, end int"
NAMES = [column.split(" ")[0] for column in SPOTS.split(", ")]


def _rows(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns[:4]), *(pa.array(c.astype(np.int32)) for c in columns[4:])], names=NAMES)


def _spans(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Repeated words as rows without name; those that touch are joined."""
    doc, tid, start, end = columns[2:]
    order = np.lexsort((start, tid, doc))
    doc, tid, start, end = (c[order] for c in (doc, tid, start, end))
    cut = np.ones(len(doc), dtype=bool)  # ends rise with the starts within a text
    cut[1:] = (doc[1:] != doc[:-1]) | (tid[1:] != tid[:-1]) | (start[1:] > end[:-1])
    last = np.append(cut[1:], True)[:len(cut)]
    none = pa.nulls(int(cut.sum()), pa.int64())
    return pa.RecordBatch.from_arrays([none, none, pa.array(doc[cut]), pa.array(tid[cut]), pa.array(start[cut].astype(np.int32)),
                                       pa.array(end[last].astype(np.int32))], names=NAMES)


def _parted(columns: list[np.ndarray], head: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that begin a reach, and those that repeat one; ``head`` is the row that began the last reach.

    Columns are sorted.  A row that is the first one once more (a repeated row of the input) is neither.
    """
    every = columns if head is None else [np.concatenate(c) for c in zip(head, columns, strict=True)]
    new = np.ones(len(every[0]), dtype=bool)
    new[1:] = (every[0][1:] != every[0][:-1]) | (every[1][1:] != every[1][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    same = np.logical_and.reduce([c == c[first] for c in every[2:5]])
    skip = len(every[0]) - len(columns[0])
    return np.flatnonzero(new[skip:]), np.flatnonzero((~new & ~same)[skip:])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reaches of (doc, tid, text); those that repeat one of the same batch become spans."""
    for batch in (whole.slice(at, BATCH) for whole in batches for at in range(0, whole.num_rows, BATCH)):
        doc, tid = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        found = []
        for first, _, texts in chunks(batch.column(2)):
            words, text = words_of(texts)
            start, end, name, reach = reaches(words, text)
            owner = text[start]
            begin = np.searchsorted(text, owner)
            found.append([name.view(np.int64), reach.view(np.int64), doc[first + owner], tid[first + owner], start - begin, end - begin])
        if found:
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            order = np.lexsort(columns[4::-1])
            columns = [c[order] for c in columns]
            firsts, repeats = _parted(columns, None)
            yield _rows([c[firsts] for c in columns])
            yield _spans([c[repeats] for c in columns])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted reaches, spans of all but the first equal ones; the first ones of a name that has several stay.

    Reads on row by row, so a very common name needs no more memory than others.
    """
    head, waiting = None, None  # the first row of the last reach; whether it follows one of the same name
    for batch in batches:
        spans = batch.column(0).null_count  # they come first
        if spans:
            yield batch.slice(0, spans)
        if spans == batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.slice(spans).columns]
        firsts, repeats = _parted(columns, head)
        yield _spans([c[repeats] for c in columns])
        if not len(firsts):
            continue
        begun = [c[firsts] for c in columns]
        if head is not None:
            begun = [np.concatenate(c) for c in zip(head, begun, strict=True)]
        several = np.zeros(len(begun[0]), dtype=bool)
        several[1:] = begun[0][1:] == begun[0][:-1]
        follows = bool(several[-1]) or (len(several) == 1 and bool(waiting))
        several[:-1] |= several[1:]
        several[0] |= bool(waiting)
        yield _rows([c[:-1][several[:-1]] for c in begun])
        head, waiting = [c[-1:] for c in begun], follows
    if waiting:
        yield _rows(head)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the wanted reaches of (doc, tid, text, reaches), with its own hash as reach."""
    for batch in (whole.slice(at, BATCH) for whole in batches for at in range(0, whole.num_rows, BATCH)):
        doc, tid, wanted = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
        ends = np.concatenate([[0], np.cumsum(wanted.value_lengths().to_numpy())])
        name, start, end = (wanted.flatten().field(i).to_numpy() for i in range(3))
        for first, after, texts in chunks(batch.column(2)):
            words, text = words_of(texts)
            part = slice(ends[first], ends[after])
            owner = np.repeat(np.arange(after - first), np.diff(ends[first:after + 1]))
            count = end[part] - start[part] - WINDOW + 1
            row = np.repeat(np.arange(len(owner)), count)
            place = start[part][row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
            at = np.searchsorted(text, owner)[row] + place
            windows = sequence_hashes(sequence_sums(words), at, at + WINDOW)
            spot = first + owner[row]
            yield _rows([name[part][row], windows.view(np.int64), doc[spot], tid[spot], place, place + WINDOW])


def repeated_words(docs: DataFrame) -> DataFrame:
    """(doc, tid, start, end): words of (doc, tid, text) covered by windows that start earlier; spans may overlap."""
    def parted(spots: DataFrame, key: str) -> DataFrame:
        key = F.coalesce(key, F.xxhash64("tid", "start"))
        return spots.repartition(key).sortWithinPartitions("name", "reach", "doc", "tid", "start").mapInArrow(_repeated, SPOTS)

    found = stored(parted(docs.mapInArrow(_found, SPOTS), "name"), "reaches")
    wanted = found.where("name IS NOT NULL").groupBy("doc", "tid").agg(F.collect_list(F.struct("name", "start", "end")).alias("reaches"))
    windows = docs.join(wanted, ["doc", "tid"]).select("doc", "tid", "text", "reaches").mapInArrow(_windows, SPOTS)
    return found.union(parted(windows, "reach")).where("name IS NULL").select("doc", "tid", "start", "end")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, repeated words and what is left of (record, text, spans)."""
    for batch in (whole.slice(at, BATCH) for whole in batches for at in range(0, whole.num_rows, BATCH)):
        spans = batch.column(2)
        ends = np.concatenate([[0], np.cumsum(spans.value_lengths().fill_null(0).to_numpy())])
        low, high = (spans.flatten().field(i).to_numpy() for i in range(2))
        for first, after, texts in chunks(batch.column(1)):
            starts, stops, text = texts.words()
            begin = np.searchsorted(text, np.repeat(np.arange(after - first), np.diff(ends[first:after + 1])))
            part = slice(ends[first], ends[after])
            depth = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(depth, begin + low[part], 1)
            np.add.at(depth, begin + high[part], -1)
            keep = np.cumsum(depth)[:-1] == 0
            n, left = (np.bincount(text[x], minlength=after - first) for x in (slice(None), keep))
            size = stops[keep] - starts[keep] + 1  # a space behind each word
            to = np.cumsum(size)
            data = np.full(to[-1] if len(to) else 0, 32, dtype=np.uint8)
            word = np.ones(len(data), dtype=bool)
            word[to - 1] = False
            at = np.arange(len(data)) + np.repeat(starts[keep] - (to - size), size)
            data[word] = texts.data[at[word]]
            raw, cut = data.tobytes(), np.append(0, to)[np.concatenate([[0], np.cumsum(left)])]
            kept = [raw[a:max(b - 1, a)] for a, b in zip(cut[:-1], cut[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, after - first), pa.array(n), pa.array(n - left), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["record", "n_words", "repeated_words", "kept"])


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word of a WINDOW-word sequence that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start; rows without
    id come last.  Words are parted by white space and compared as they are.  All columns
    of ``docs`` stay; ``n_words``, ``repeated_words`` (their number) and ``kept`` (the words
    left, joined by one space) are added, replacing columns of these names.  Null texts read
    as empty.  Rows with the same id and text are one document and get the same result.
    """
    text = F.coalesce("record.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("record")).select(
        "record", F.coalesce(F.col("record.doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(text).alias("tid"), text.alias("text"))
    spans = stored(repeated_words(rows.select("doc", "tid", "text")).groupBy("doc", "tid").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-words")
    joined = rows.join(spans, ["doc", "tid"], "left").select("record", "text", "spans")
    schema = joined.limit(0).select("record", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("repeated_words"),
                                    F.lit("").alias("kept")).schema
    added = ["n_words", "repeated_words", "kept"]
    return joined.mapInArrow(_kept, schema).select(*(F.col("record")[c].alias(c) for c in docs.columns if c not in added), *added)


def documents_without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated word sequences takes from each document, with a checksum of what is left."""
    result = remove_repeated_words(read(spark, root, "documents").select("doc_id", "text"))
    return result.select("doc_id", "n_words", F.col("repeated_words").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
