"""The prefix trie of conversations against a plain one."""

from __future__ import annotations

import hashlib
import random

import pytest

from iotlake.llm.tries import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(conversations):
    """All rows of the trie, from each conversation's list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up():
    """Short turns made up for the test; many conversations are equal, some are long."""
    rng = random.Random(5)
    found = {i: [("user", rng.choice("abé"))] + [(rng.choice(["user", ""]), rng.choice(["x", "yy", ""])) for _ in range(rng.randint(0, 4))]
             for i in range(150)}
    found |= {i: [("user", "hello"), ("bot", "hi")] for i in range(200, 300)}
    found |= {i: [("user", "a")] * n for i, n in ((400, 90), (401, 70), (402, 90), (-7, 3))}
    return found


@pytest.mark.parametrize("ends_bytes", [1 << 20, 10])
def test_trie_equals_plain_trie(spark, ends_bytes):
    conversations = made_up()
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no id", "x")]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [500, 501, None, 3]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, ends_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations | {500: [], 501: []})


def test_turns_without_number_come_first_and_repeated_rows_are_turns(spark):
    rows = [(1, 2, "a", "z", None), (1, None, "a", "y", None), (1, 2, "a", "z", None)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie({1: [("a", "y"), ("a", "z"), ("a", "z")]})


def test_no_conversations_give_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
