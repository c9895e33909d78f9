"""Hashes of bytes, words and word shingles over whole Arrow string batches.

Every function works on the contiguous UTF-8 buffer of many texts at once, so a
task spends its time in numpy and not in a Python loop over words.  Words are
the runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z read as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: An odd multiplier, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text that are hashed at a time; bounds the memory of a task.
CHUNK_BYTES = 1 << 18
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stays distinct)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: A random-looking 64-bit value for each byte; the second reads A-Z as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: ASCII other than letters and digits, for words without the marks around them.
IS_NOT_ALNUM = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept between batches."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


class Texts:
    """Bytes of consecutive texts: ``data[starts[i]:starts[i + 1]]`` is text i."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def prefix_sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of value(byte) * base**position, by which any span can be hashed."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * _power(_BASE, len(self.data)), out=sums[1:])
        return sums

    def span_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span; equal bytes give equal hashes wherever they stand."""
        moved = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(self.data) + 1)[starts]
        return mix(moved + (ends - starts).astype(np.uint64))

    def raw_hashes(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Quick hash of the ``width`` bytes from each position; only its high bits are good."""
        n = len(self.data) - width + 1
        moved = (sums[width:] - sums[:n]) * _power(_BASE_INVERSE, n)
        return (moved ^ (moved >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)

    def words(self, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word; ``between`` marks the bytes that part words."""
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[:-1] = ~between[self.data]
        change = np.diff(inside, prepend=np.int8(0))
        cut = self.starts[1:-1]
        cut = cut[(cut > 0) & (cut < len(self.data))]
        cut = cut[(inside[cut] == 1) & (inside[cut - 1] == 1)]  # a word never crosses texts
        starts = np.flatnonzero(change == 1)
        ends = np.flatnonzero(change == -1)
        if len(cut):
            cut = np.unique(cut)
            starts = np.sort(np.concatenate([starts, cut]))
            ends = np.sort(np.concatenate([ends, cut]))
        return starts, ends, np.searchsorted(self.starts, starts, side="right") - 1

    def word_hashes(self, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word, in order."""
        starts, ends, text = self.words(between)
        return self.span_hashes(self.prefix_sums(LOWER_VALUES), starts, ends), text

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of each run of ``width`` words.

        A text of fewer words gives one shingle of all its words; a text without
        words gives none.  Repeated shingles are returned as often as they occur.
        """
        hashes, text = self.word_hashes()
        if not len(hashes):
            return hashes, text
        counts = np.bincount(text, minlength=len(self))
        first = np.cumsum(counts) - counts
        left = first[text] + counts[text] - np.arange(len(text))  # words from here to the end
        keep = np.flatnonzero(left >= width)
        out = np.full(len(keep), width, dtype=np.uint64)
        for i in range(width):
            out = out * np.uint64(_BASE) + hashes[keep + i]
        out, owner = mix(out), text[keep]
        short = np.flatnonzero((counts > 0) & (counts < width))
        if len(short):
            whole = [self._sequence(hashes[first[i]:first[i] + counts[i]]) for i in short]
            out = np.concatenate([out, np.array(whole, dtype=np.uint64)])
            owner = np.concatenate([owner, short])
            order = np.argsort(owner, kind="stable")
            out, owner = out[order], owner[order]
        return out, owner

    @staticmethod
    def _sequence(hashes: np.ndarray) -> np.uint64:
        """Hash of a whole short sequence; its length keeps it apart from others."""
        powers = _power(_BASE, len(hashes) + 1)[::-1]
        terms = np.append(hashes * powers[1:], np.array([len(hashes)], dtype=np.uint64) * powers[:1])
        return mix(terms.sum(keepdims=True))[0]


def distinct(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs, by text and then by hash."""
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint32), kind="stable")]
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], text[keep]


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into pieces of about ``chunk_bytes``; null reads as empty.

    Yields first row, end row and texts.  A text is never cut: a longer one makes
    a piece of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield at, end, Texts(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def sequence_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums by which any span of a sequence of hashes can be hashed in turn."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return sums


def sequence_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of the sequence; equal spans give equal hashes wherever they stand."""
    moved = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(sums))[starts]
    return mix(moved + (ends - starts).astype(np.uint64))
