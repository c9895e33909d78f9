"""The prefix trie of conversations: which opening turns they share, and what sharing saves.

A conversation is the path of its turns from the root of the trie.  Paths are sorted
over all machines, cut into shards by splitter paths.  Only a node on the way to a
splitter can have members in several shards; these nodes are the skeleton, a small trie
that every task knows.  A task finishes all other nodes of its sorted shard alone.  Of a
skeleton node it gives what its own shard holds, and these parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iotlake.llm.common import stored

#: Bytes that stand for a turn in a path.
TURN = 16
#: Turns of a splitter path at most, which bounds the skeleton: shards times this many nodes.
SPLITTER_TURNS = 64
#: Conversations looked at per shard to choose the splitters.
SEEN_PER_SHARD = 20
#: Bytes of conversation ids that a task gathers for a skeleton node before it passes them on.
ENDS_BYTES = 1 << 20
FIRST_ID = -(1 << 63)

PATHS = "conv_id long, path binary, sizes array<int>"
NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, path binary, size int, shard int, part int, ends binary")


def conversation_paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): checksums of the turns in order, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn"),
                 F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("name"),
                 F.octet_length(text).alias("size")).alias("turn"))
    every = named.unionByName(ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")),
                              allowMissingColumns=True)
    grouped = every.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.col("turns.name").alias("names"), F.col("turns.size").alias("sizes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1)
            ends = np.concatenate([[0], np.cumsum(names.value_lengths().to_numpy())]) * TURN
            data = b"".join(names.flatten().to_pylist())
            paths = [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), batch.column(2)],
                                             names=["conv_id", "path", "sizes"])

    return grouped.mapInArrow(run, PATHS)


def splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Sorted (path, conv_id) pairs that cut ``paths`` into about equal shards.

    The id parts the members of a very common path.  A longer path than SPLITTER_TURNS is cut there.
    """
    short = F.substring("path", 1, TURN * SPLITTER_TURNS)
    conv_id = F.when(F.octet_length("path") > TURN * SPLITTER_TURNS, F.lit(FIRST_ID)).otherwise(F.col("conv_id"))
    seen = sorted((bytes(r.path), r.id) for r in paths.select(short.alias("path"), conv_id.alias("id"), "conv_id")
                  .orderBy(F.xxhash64("conv_id"), "conv_id").limit(SEEN_PER_SHARD * shards).collect())
    return sorted({seen[i * len(seen) // shards] for i in range(1, shards)}) if seen else []


def shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common from the start."""
    n, most = 0, min(len(a), len(b))
    while n < most and a[n:n + TURN] == b[n:n + TURN]:
        n += TURN
    return n // TURN


@dataclass
class Node:
    """A node with open subtree: what is known of its members so far."""

    depth: int
    size: int  # bytes of its last text
    first: int | None = None  # smallest member
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    part: int = 0
    ends: bytearray = field(default_factory=bytearray)
    below: list[tuple] = field(default_factory=list)  # finished children, which wait for ``first``

    def add(self, first: int, members: int) -> None:
        self.first = first if self.first is None else min(first, self.first)
        self.members += members


class Shard:
    """Finishes the nodes of one sorted shard; ``rows`` takes what is known of them."""

    def __init__(self, number: int, borders: list[bytes], rows: list[tuple], ends_bytes: int):
        self.number, self.borders, self.rows, self.ends_bytes = number, borders, rows, ends_bytes
        self.path, self.skeleton, self.open = b"", 0, [Node(0, 0)]

    def add(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        """The next conversation in order of path and id."""
        if path != self.path:
            self.close(shared_turns(self.path, path))
            self.path = path
            self.skeleton = max((shared_turns(path, b) for b in self.borders), default=0)
            self.open += [Node(d + 1, sizes[d]) for d in range(len(self.open) - 1, len(path) // TURN)]
        node = self.open[-1]
        node.add(conv_id, 1)
        node.ends += b",%d" % conv_id
        if node.depth <= self.skeleton and len(node.ends) > self.ends_bytes:
            self.give(node)

    def give(self, node: Node) -> None:
        """Pass on the part of a skeleton node that this shard has gathered."""
        self.rows.append((node.first, node.depth, None, node.members, node.children, node.leaves, node.saved, None,
                          self.path[:node.depth * TURN], node.size, self.number, node.part, bytes(node.ends)))
        node.first, node.members, node.children, node.leaves, node.saved = None, 0, 0, 0, 0
        node.part, node.ends = node.part + 1, bytearray()

    def close(self, depth: int) -> None:
        """Finish the open nodes deeper than ``depth``."""
        while len(self.open) - 1 > depth:
            node, parent = self.open.pop(), self.open[-1]
            if node.depth <= self.skeleton:
                self.give(node)
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.members - 1) * node.size
            self.rows += [(*row[:2], node.first, *row[3:]) for row in node.below]
            row = (node.first, node.depth, None, node.members, node.children, node.leaves, node.saved,
                   hashlib.sha256(node.ends[1:]).hexdigest(), None, None, None, None, None)
            parent.add(node.first, node.members)
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
            if parent.depth <= self.skeleton:  # its smallest member is not known in this shard
                self.rows.append((*row[:8], self.path[:parent.depth * TURN], *row[9:]))
            else:
                parent.below.append(row)

    def finish(self) -> None:
        self.close(0)
        self.give(self.open[0])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(column.split(" ") for column in NODES.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=list(names))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node, read in order piece by piece."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}],
                                          pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    node, digest, begun = None, None, False
    for batch in batches:
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if name != node:
                if node is not None:
                    yield row()
                node, digest, begun = name, hashlib.sha256(), False
            digest.update(ends if begun else ends[1:])
            begun = begun or bool(ends)
    if node is not None:
        yield row()


def _joined_skeleton(parts: DataFrame) -> DataFrame:
    """Whole skeleton nodes from the parts of all shards; ``node`` is the checksum of the path."""
    def above(first: int) -> Column:
        """The paths of a node and its ancestors, or of its ancestors alone."""
        return F.explode(F.expr(f"""transform(filter(sequence(0, depth), x -> x <= depth - {first}),
                                    x -> substring(path, 1, x * {TURN}))""")).alias("path")

    own = stored(parts.groupBy("path", "depth").agg(
        F.min("conv_id").alias("first"), F.sum("n_convs").alias("members"), F.sum("n_children").alias("children"),
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.max("size").alias("size")), "skeleton")
    members = own.select(above(0), "first", "members").groupBy("path").agg(
        F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"))
    inner = own.where("depth > 0").select(F.expr(f"substring(path, 1, (depth - 1) * {TURN})").alias("path")).groupBy("path").agg(
        F.count("*").alias("inner"))
    nodes = stored(own.join(members, "path").join(inner, "path", "left").withColumn(
        "n_children", F.col("children") + F.coalesce("inner", F.lit(0))), "skeleton")
    below = nodes.select(above(0), (F.col("leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                         (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("saved")).groupBy("path").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    digests = (parts.select(F.md5("path").cast("binary").alias("node"), "ends", "shard", "part")
               .repartition("node").sortWithinPartitions("node", "shard", "part").select("node", "ends")
               .mapInArrow(_digests, "node binary, ends_sha256 string"))
    parents = nodes.select(F.md5("path").cast("binary").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return stored(nodes.drop("leaves", "saved").join(below, "path").select(
        F.md5("path").cast("binary").alias("node"),
        F.when(F.col("depth") > 0, F.md5(F.expr(f"substring(path, 1, (depth - 1) * {TURN})")).cast("binary")).alias("parent"),
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
        .join(digests, "node").join(parents, "parent", "left"), "skeleton")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, ends_bytes: int = ENDS_BYTES) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns (role and text) of its members; the
    root, of depth 0, has all conversations.  Returns conv_id (the smallest member), depth,
    parent_conv_id (that of the parent; null for the root), n_convs (members), n_children,
    n_leaves (childless nodes of the subtree), saved_tokens (over the subtree, bytes of the
    last text that need not be stored again for each further member) and ends_sha256 (of the
    comma-joined ids of the members that end here, in order; a task gathers ``ends_bytes`` of them).

    Turns are ordered by ``turn``, null first; equal ones by a checksum.  Null roles and
    texts read as empty.  Rows without conv_id are left out; repeated rows are repeated
    turns.  ``ids`` names conversations that may have no turns.  No conversations give no rows.
    One conversation must fit in a task's memory, at 20 bytes a turn; its texts need not.
    """
    ids = turns.select("conv_id").limit(0) if ids is None else ids.select("conv_id")
    paths = stored(conversation_paths(turns, ids), "paths")
    spark = paths.sparkSession
    cuts = splitters(paths, int(spark.conf.get("spark.sql.shuffle.partitions")))
    known = spark.sparkContext.broadcast(cuts)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = [bisect_right(known.value, spot) for spot in
                     zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spots, pa.int32())], names=[*batch.schema.names, "shard"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        shard = None
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                for conv_id, path, sizes, number in zip(*(c.to_pylist() for c in whole.slice(at, 1000).columns), strict=True):
                    if shard is None or number != shard.number:
                        if shard:
                            shard.finish()
                        borders = [known.value[i][0] for i in (number - 1, number) if 0 <= i < len(known.value)]
                        shard = Shard(number, borders, rows, ends_bytes)
                    shard.add(conv_id, path, sizes)
                if rows:
                    yield _batch(rows)
                    rows.clear()
        if shard:
            shard.finish()
            yield _batch(rows)

    sharded = paths.mapInArrow(assign, f"{PATHS}, shard int").repartitionById(len(cuts) + 1, F.col("shard"))
    nodes = stored(sharded.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(finish, NODES), "trie")
    skeleton = _joined_skeleton(nodes.where("part IS NOT NULL"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    heads = skeleton.select("node", F.col("conv_id").alias("head"))  # shards * SPLITTER_TURNS rows at most
    local = nodes.where("part IS NULL").withColumn("node", F.md5("path").cast("binary")).join(F.broadcast(heads), "node", "left")
    return local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "head")).select(*columns).union(
        skeleton.select(*columns)).withColumn("depth", F.col("depth").cast("long"))
