"""Prefix trie of conversations, to see what training on shared beginnings saves.

Every distinct sequence of first turns is a node, and the conversations that
start with it are its members.  Conversations are put in the order of their
paths and split into shards.  A node whose members all lie in one shard is
finished there.  The others lie on the paths where one shard ends and the next
begins: they form the skeleton, which every shard is told of.  For a skeleton
node each shard gives only its part of the sums, and those are added up.

Copies of one conversation, or conversations with a common first turn, may fill
any number of shards, since equal paths are split by conversation.

The skeleton is sent as two numbers for each shard: how many turns its first
path shares with the path before it, and its last one with the path after it.
The turns themselves are at hand in the shard.

Defined cases: null roles and texts are empty; a conversation's turns are in the
order of their number, null first, then of role and of a digest of the text;
a row without a turn, role and text stands for a conversation without turns;
rows with a null conv_id take no part; repeated rows are turns of their own.  A
task holds its shard's paths, at 24 bytes a turn.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.tables import stored, text_column
from ludex.session import checkpoint_dir

#: Bytes that stand for a turn in a path.
TURN_BYTES = 16
#: Nodes handed over at once.
OUT_ROWS = 50_000
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTS = ("node_id binary, parent_id binary, depth long, conv_id long, " + ", ".join(f"{c} long" for c in _SUMS)
          + ", shared boolean, parent_conv_id long, conv_ids array<long>")


class Trie(NamedTuple):
    nodes: DataFrame  #: a row for each node
    ends: DataFrame  #: node_id and conv_ids that end there; in ascending parts that don't overlap


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id, path and sizes: a digest and the number of characters of every turn, in order."""
    role, text = text_column("role"), text_column()
    digest = F.left(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256),
                    F.lit(2 * TURN_BYTES))
    turn = F.when(F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull(),
                  F.struct("turn", role.alias("role"), digest.alias("digest"), F.char_length(text).cast("long").alias("size")))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN_BYTES
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) // TURN_BYTES


def _skeleton(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, how many turns its first and its last path share with the
    path before and after it in other shards; -1 where there is none."""
    edges = (shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("shard", "first", F.lag("last").over(Window.orderBy("shard")).alias("before")))

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("first").to_pylist(), batch.column("before").to_pylist())
            shared = [-1 if b is None else shared_turns(a, b) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(shared, pa.int64())], ["shard", "shared"])

    shared = sorted(tuple(row) for row in edges.mapInArrow(share, "shard int, shared long").collect())
    after = [n for _, n in shared[1:]] + [-1]
    return {shard: (n, m) for (shard, n), m in zip(shared, after)}


class _ShardTrie:
    """The trie of one shard, built from its paths in order."""

    def __init__(self, before: int, after: int):
        self.before, self.after = before, after
        self.parent, self.depth, self.conv, self.size = (array("q") for _ in range(4))
        self.sums = [array("q") for _ in _SUMS]
        self.ids: list[bytes] = []
        self.open: list[int] = []  # nodes on the path read last, from the root
        self.path = b""

    def add(self, conv: int, path: bytes, sizes: list[int]) -> bytes:
        """Take in the next conversation; returns the id of the node where it ends."""
        shared = shared_turns(self.path, path) if self.open else -1
        self._close(shared + 1)
        for depth in range(shared + 1, len(sizes) + 1):
            above = self.open[-1] if depth else -1
            turn = self.ids[above] + path[(depth - 1) * TURN_BYTES:depth * TURN_BYTES] if depth else b""
            self.ids.append(hashlib.blake2b(turn, digest_size=16).digest())
            for column, value in zip((self.parent, self.depth, self.conv, self.size, *self.sums),
                                     (above, depth, conv, sizes[depth - 1] if depth else 0, 0, 0, 0, 0)):
                column.append(value)
            self.open.append(len(self.ids) - 1)
        self.path = path
        end = self.open[-1]
        self.sums[0][end] += 1
        self.conv[end] = min(self.conv[end], conv)
        return self.ids[end]

    def _close(self, depth: int, goes_on: int = -1) -> None:
        """Finish the open nodes from ``depth`` on, adding each to the one above.

        Down to the depth ``goes_on`` they have members in the next shard too.
        Such a node is counted as a child, a leaf and a first use of its text by
        the last of its shards, so that sums over all shards come out right.
        """
        convs, children, leaves, saved = self.sums
        while len(self.open) > depth:
            node = self.open.pop()
            last = self.depth[node] > goes_on
            # the last member in order goes on after the node if any does
            leaves[node] += last and len(self.path) == self.depth[node] * TURN_BYTES
            saved[node] += (convs[node] - last) * self.size[node]
            if self.open:
                above = self.open[-1]
                convs[above] += convs[node]
                children[above] += last
                leaves[above] += leaves[node]
                saved[above] += saved[node]
                self.conv[above] = min(self.conv[above], self.conv[node])

    def finish(self) -> Iterator[pa.RecordBatch]:
        """All nodes, with those marked that other shards have too."""
        shared = np.zeros(len(self.ids), bool)
        shared[:self.before + 1] = True  # the first path's nodes came first
        shared[self.open[:self.after + 1]] = True
        self._close(0, self.after)
        parent, depth, conv, *sums = (np.array(x, np.int64) for x in (self.parent, self.depth, self.conv, *self.sums))
        known = (parent >= 0) & ~shared[parent]
        for at in range(0, len(parent), OUT_ROWS):
            s = slice(at, at + OUT_ROWS)
            yield _part_rows(node_id=self.ids[s], parent_id=[self.ids[p] if p >= 0 else None for p in parent[s]],
                             depth=depth[s], conv_id=conv[s], shared=shared[s],
                             parent_conv_id=pa.array(conv[parent[s]], mask=~known[s]),
                             **{name: x[s] for name, x in zip(_SUMS, sums)})


_TYPES = {"node_id": pa.binary(), "parent_id": pa.binary(), "shared": pa.bool_(), "conv_ids": pa.list_(pa.int64())}
_COLUMNS = [part.split()[0] for part in _PARTS.split(", ")]


def _part_rows(**columns) -> pa.RecordBatch:
    n = len(columns["node_id"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], _TYPES.get(c, pa.int64())) if c in columns else pa.nulls(n, _TYPES.get(c, pa.int64()))
         for c in _COLUMNS], _COLUMNS)


def prefix_trie(turns: DataFrame) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node has node_id, parent_id, depth, conv_id (its smallest member),
    parent_conv_id, n_convs, n_children, n_leaves (below and including it) and
    saved_tokens: the characters that needn't be read again when its whole
    subtree is trained on as a tree.
    """
    checkpoint_dir(turns.sparkSession)
    shards = (conversation_paths(turns).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .withColumn("shard", F.spark_partition_id()).checkpoint())
    skeleton = _skeleton(shards)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            if not batch.num_rows:
                continue
            trie = trie or _ShardTrie(*skeleton[batch.column("shard")[0].as_py()])
            convs = batch.column("conv_id").to_pylist()
            ends = [trie.add(*row) for row in zip(convs, batch.column("path").to_pylist(), batch.column("sizes").to_pylist())]
            runs = [(node, [conv for _, conv in run]) for node, run in groupby(zip(ends, convs), key=lambda x: x[0])]
            yield _part_rows(node_id=[node for node, _ in runs], conv_ids=[ids for _, ids in runs])
        if trie:
            yield from trie.finish()

    parts = stored(shards.mapInArrow(build, _PARTS), "trie-parts")
    columns = ["node_id", "parent_id", "depth", "conv_id", *_SUMS]
    summed = stored(parts.where("shared").groupBy("node_id", "parent_id", "depth")
                    .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _SUMS)), "trie-skeleton")
    local = parts.where("not shared")
    above = summed.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    below = local.where("parent_conv_id is null").select(columns).unionAll(summed.select(columns)).join(above, "parent_id", "left")
    done = local.where("parent_conv_id is not null")
    return Trie(done.select(*columns, "parent_conv_id").unionAll(below.select(*columns, "parent_conv_id")),
                parts.where("conv_ids is not null").select("node_id", "conv_ids"))


def end_digests(ends: DataFrame) -> DataFrame:
    """node_id and ends_sha256: SHA-256 of the comma-joined ids that end at the node.

    A node's parts are read one after the other, so that no list is ever whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("node_id").to_pylist(), batch.column("ids").to_pylist()):
                if now == node:
                    total.update(b"," + ids.encode())
                    continue
                if total:
                    done.append((node, total.hexdigest()))
                node, total = now, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())],
                                             ["node_id", "ends_sha256"])
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([total.hexdigest()])], ["node_id", "ends_sha256"])

    return (ends.select("node_id", F.col("conv_ids")[0].alias("first"), F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
            .repartition("node_id").sortWithinPartitions("node_id", "first")
            .mapInArrow(digest, "node_id binary, ends_sha256 string"))


def trie_report(turns: DataFrame) -> DataFrame:
    """Every node with its members, children, leaves and saved characters, and a digest of what ends there."""
    trie = prefix_trie(turns)
    nothing = F.sha2(F.lit(""), 256)
    return (trie.nodes.join(end_digests(trie.ends), "node_id", "left")
            .select("conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
