"""SentencePiece encoding and decoding of whole documents.

Texts repeat their words, so each distinct word is encoded once per task.  A word is
a lattice: its substrings are hashed and joined to the piece table by hash, and the
edges of all words are folded together.  The models read here hold merge ranks (BPE),
so the fold takes the best-ranked edge over two neighbouring pieces until none is
left; a path of the largest total score would give other pieces than the model's own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import read
from iotlake.llm.wordhash import BYTE_VALUES, Texts, chunks

SPACE = "▁"
#: Distinct words that a task remembers; beyond, it forgets those met only once.
REMEMBERED = 1 << 18


@dataclass
class PieceTable:
    """Pieces of a model: text by id, and ids and ranks (0 is best) by hash of the text."""

    texts: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    bytes_from: int  # id of the piece for byte 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in the table, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def load_pieces(model_file: str) -> PieceTable:
    """Read the piece table of a SentencePiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    texts = [model.id_to_piece(i).encode() for i in range(size)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    first_byte = next(i for i in range(size) if model.is_byte(i))
    texts = [bytes([i - first_byte]) if model.is_byte(i) else b"" if model.is_control(i) else t
             for i, t in enumerate(texts)]
    data = Texts(np.frombuffer(b"".join(texts[i] for i in plain), np.uint8),
                 np.cumsum([0] + [len(texts[i]) for i in plain]))
    hashes = data.span_hashes(data.prefix_sums(BYTE_VALUES), data.starts[:-1], data.starts[1:])
    score = np.array([model.get_score(i) for i in plain])
    # Equal scores are equally good: the leftmost pair goes first.
    _, rank = np.unique(-score, return_inverse=True)
    order = np.argsort(hashes)
    return PieceTable(texts, hashes[order], np.array(plain, dtype=np.int32)[order], rank[order], first_byte)


def encode_words(texts: Texts, sums: np.ndarray, start: np.ndarray, end: np.ndarray,
                 table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the words ``start``..``end`` of ``texts``, one after the other, and how many each has."""
    # Every character begins as a piece of its own.
    size = end - start
    word = np.repeat(np.arange(len(start)), size)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + start[word]
    lead = (texts.data[at] & 0xC0) != 0x80
    lead[np.cumsum(size) - size] = True
    word, left = word[lead], at[lead]
    n = len(left)
    last = np.append(word[1:] != word[:-1], True)
    right = np.where(last, end[word], np.append(left[1:], 0))
    following = np.where(last, n, np.arange(1, n + 1))  # n: no piece after it
    before = np.where(np.append(True, last[:-1]), n, np.arange(-1, n - 1))
    alive = np.ones(n, dtype=bool)
    none = np.iinfo(np.int64).max
    edge = np.full(n, none)  # rank of the edge over this piece and the next

    def look_up(nodes: np.ndarray) -> None:
        edge[nodes] = none
        nodes = nodes[following[nodes] < n]
        row = table.find(texts.span_hashes(sums, left[nodes], right[following[nodes]]))
        edge[nodes] = np.where(row >= 0, table.ranks[row], none)

    look_up(np.arange(n))
    active = np.flatnonzero(edge < none)
    while len(active):
        # The best edge of each word, the leftmost of equals.
        order = active[np.lexsort((active, edge[active], word[active]))]
        best = order[np.append(True, word[order][1:] != word[order][:-1])]
        gone = following[best]
        right[best], following[best] = right[gone], following[gone]
        alive[gone], edge[gone] = False, none
        after = following[best]
        before[after[after < n]] = best[after < n]
        previous = before[best]
        look_up(np.concatenate([best, previous[previous < n]]))
        active = active[edge[active] < none]
        fresh = np.concatenate([best, previous[previous < n]])
        active = np.union1d(active, fresh[edge[fresh] < none])
    left, right, word = left[alive], right[alive], word[alive]
    row = table.find(texts.span_hashes(sums, left, right))
    known = row >= 0
    count = np.where(known, 1, right - left)  # an unknown character is spelled in bytes
    piece = np.repeat(np.arange(len(left)), count)
    offset = np.arange(len(piece)) - (np.cumsum(count) - count)[piece]
    ids = np.where(known[piece], table.ids[row[piece]], table.bytes_from + texts.data[left[piece] + offset])
    return ids.astype(np.int32), np.bincount(word, weights=count, minlength=len(start)).astype(np.int64)


@dataclass
class Encoder:
    """Encodes texts and remembers the words it has met."""

    table: PieceTable
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    count: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    again: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))  # met since it was remembered

    def forget(self) -> None:
        """Keep the words met again, unless they alone fill half the room."""
        keep = self.again if self.again.sum() < REMEMBERED // 2 else np.zeros(len(self.again), bool)
        first, self.count, self.hashes = self.first[keep], self.count[keep], self.hashes[keep]
        self.first = np.cumsum(self.count) - self.count
        self.ids = self.ids[np.repeat(first - self.first, self.count) + np.arange(self.count.sum())]
        self.again = np.zeros(len(first), bool)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after the other, and how many each text has."""
        data, n = texts.data, len(texts.data)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = np.zeros(n, dtype=bool)
        mark = np.frombuffer(SPACE.encode(), np.uint8)
        space[:n - 2] = (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
        cut = space.copy()  # a word is its leading spaces and what follows them
        cut[3:] &= ~space[:-3]
        cut[texts.starts[:-1][np.diff(texts.starts) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], n)
        sums = texts.prefix_sums(BYTE_VALUES)
        hashes, example, word = np.unique(texts.span_hashes(sums, start, end), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        known[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] == hashes[at < len(self.hashes)]
        self.again[at[known]] = True
        new = np.flatnonzero(~known)
        if len(new):
            ids, count = encode_words(texts, sums, start[example[new]], end[example[new]], self.table)
            self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.again = np.insert(self.again, at[new], False)
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, hashes)
        row = at[word]
        count = self.count[row]
        total = np.cumsum(count)
        spot = np.repeat(self.first[row] - (total - count), count) + np.arange(total[-1])
        owner = np.searchsorted(texts.starts, start, side="right") - 1
        return self.ids[spot], np.bincount(owner, weights=count, minlength=len(texts)).astype(np.int64)


def _marked(column: pa.Array) -> pa.Array:
    """Texts as the model reads them: spaces as marks, one more in front of a text that is not empty."""
    text = pc.fill_null(column.cast(pa.large_string()), "")
    text = pc.replace_substring(text, " ", SPACE)
    return pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), text,
                                                                          pa.scalar("", pa.large_string())))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``docs`` with ``token_ids``, the piece ids of the whole text.

    Null and empty texts have no pieces.  A column named ``token_ids`` is replaced.
    ``model_file`` is read once, where this is called.
    """
    table = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))  # bounded by the vocabulary
    docs = docs.drop("token_ids")
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for first, end, texts in chunks(_marked(part.column(text_at))):
                    ids, count = encoder.encode(texts)
                    ends = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(first, end - first) for c in part.columns), pa.ListArray.from_arrays(ends, pa.array(ids))],
                        names=[*part.schema.names, "token_ids"])

    schema = docs.limit(0).withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``encoded`` with ``decoded``, the text that ``token_ids`` stand for.

    Gives back the encoded text, but for the mark U+2581, which reads as a space.
    """
    table = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    encoded = encoded.drop("decoded")
    ids_at = encoded.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array([t.replace(SPACE.encode(), b" ") for t in table.value.texts], pa.large_binary())
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = batch.column(ids_at)
                parts = pieces.take(ids.flatten())
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
                size = np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1]
                raw = (parts.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
                cuts = size[ends]
                texts = [raw[a + 1:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.limit(0).withColumn("decoded", F.lit("").cast("string")).schema)


def default_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    coded = decode(encode(docs, default_model()), default_model())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
