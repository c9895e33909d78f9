"""Plain versions of the corpus operators, and small documents made up for the tests."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, sid string, spans int"


def documents(spark, texts, first=0):
    """Rows of ``texts`` (doc_id None for pairs (None, text)); extra columns clash with working names."""
    rows = []
    for i, text in enumerate(texts, first):
        doc_id, text = (None, text[1]) if isinstance(text, tuple) else (i, text)
        rows.append((doc_id, text, None, f"s{i % 3}" if i % 5 else None, len(text or ""), 1, "x", 2))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def corpus(seed=0, n=60):
    """Made-up prose with exact copies, near copies, shared passages, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    shared = " ".join(rng.choices(words, k=60))
    for i in range(0, n, 4):
        parts = texts[i].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [texts[3], texts[3], None, "", " \n ", "One", "one", "a b c d", "ab " * 400]
    texts += [t + " " + shared for t in texts[:6]] + [shared * 3]
    return texts


def shingles(text, width=5):
    low = (text or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)))
    words = re.findall(rb"[^\x20\x09-\x0D]+", low)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def groups(sets):
    """Smallest member of the group of each set, by comparing all pairs."""
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(sets))]


def without_repeats(texts, width=100):
    """What is left of each text when every byte of an earlier ``width``-byte string goes."""
    seen, left = set(), []
    for text in texts:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - width + 1):
            piece = data[at:at + width]
            gone |= set(range(at, at + width)) if piece in seen else set()
            seen.add(piece)
        left.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return left
