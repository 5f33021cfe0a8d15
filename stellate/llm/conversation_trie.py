"""Statistics of every prefix that conversations share, as the nodes of a trie.

A conversation is the path of its turns.  Paths are dealt out in sorted order to
shards of about equal size, along splitter paths taken from a bounded sample, so
copies of one conversation spread over many shards.  A node whose conversations
fall into several shards is always on the path to a splitter.  These nodes, the
skeleton, are broadcast.  Every shard finishes all its other nodes in one pass,
keeping only the open path in memory, and hands on partial figures for its
skeleton nodes, which are then added up.
"""

from __future__ import annotations

from bisect import bisect_right
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.text import col
from stellate.sources.storage import drop_staged, stage

#: Turns in one shard, unless Spark's own number of shuffle partitions makes them smaller.
SHARD_TURNS = 1_000_000
#: Sampled conversations from which each splitter is chosen.
SAMPLED = 20
#: Turns of all splitters together, which bounds what is broadcast (16 bytes each); longer splitters are cut.
SKELETON_TURNS = 1 << 20
#: Ids of ended conversations that travel in one row.
IDS_IN_ROW = 400
_TURN = 16  # bytes of a turn's digest
_NO_ID = -(1 << 63)
_ROWS = 5_000
_OUT = ("conv_id long, depth long, parent_conv_id long, above long, node long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, words long, ends string, part long")
_RESULT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, ends_sha256 string")


class Skeleton(NamedTuple):
    """The trie of splitters: shard ``i`` begins at ``starts[i]``; ``names[i][d]`` is its node at depth ``d``."""

    starts: list[tuple[bytes, int]]
    names: list[list[int]]


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of first turns that two paths have in common."""
    most = min(len(a), len(b)) // _TURN
    if a[:most * _TURN] == b[:most * _TURN]:
        return most
    return next(d for d in range(most) if a[d * _TURN:(d + 1) * _TURN] != b[d * _TURN:(d + 1) * _TURN])


def make_skeleton(splitters: list[tuple[bytes, int]]) -> Skeleton:
    """Name each prefix of the sorted splitters after the first splitter that has it, and its depth."""
    starts, names = [(b"", _NO_ID)], [[0]]
    for splitter in sorted(set(splitters) - {starts[0]}):
        known = shared_turns(starts[-1][0], splitter[0])
        new = range(known + 1, len(splitter[0]) // _TURN + 1)
        names.append(names[-1][:known + 1] + [len(starts) << 32 | d for d in new])
        starts.append(splitter)
    return Skeleton(starts, names)


class _Node:
    """An open node: figures of the conversations and finished children seen so far."""

    __slots__ = ("name", "words", "n", "least", "children", "leaves", "saved", "ended", "ids", "waiting")

    def __init__(self, name: int | None, words: int):
        self.name, self.words = name, words
        self.n = self.children = self.leaves = self.saved = 0
        self.least = self.ended = None
        self.ids: list[int] = []
        self.waiting: list[list] = []  # finished children, until this node's smallest id is known


class _Shard:
    """Closes the nodes of one shard's sorted conversations."""

    def __init__(self, skeleton: Skeleton, number: int, out: list[list]):
        self.out, self.number, self.parts = out, number, 0
        self.sides = [(skeleton.starts[i][0], skeleton.names[i])
                      for i in (number, number + 1) if i < len(skeleton.starts)]
        self.path, self.open = b"", [_Node(0, 0)]

    def add(self, path: bytes, words: list[int], conv_id: int | None) -> None:
        known = shared_turns(self.path, path)
        self.close_below(known)
        if known * _TURN < len(path):
            sides = [(shared_turns(start, path), names) for start, names in self.sides]
            for d in range(known + 1, len(path) // _TURN + 1):
                name = next((names[d] for deep, names in sides if d <= deep), None)
                self.open.append(_Node(name, words[d - 1]))
        self.path = path
        node = self.open[-1]
        node.n += 1
        if conv_id is not None:
            node.least = conv_id if node.least is None else min(node.least, conv_id)
            node.ids.append(conv_id)
            if len(node.ids) == IDS_IN_ROW:
                self.pass_ids(node)

    def pass_ids(self, node: _Node) -> None:
        """Move the ids gathered at ``node`` on: into its hash, or to where its shards' ids are joined."""
        if not node.ids:
            return
        text = ",".join(map(str, node.ids))
        node.ids = []
        if node.name is None:
            if node.ended is None:
                node.ended = sha256(text.encode())
            else:
                node.ended.update(b"," + text.encode())
        else:
            self.out.append([None] * 4 + [node.name] + [None] * 5 + [text, self.number << 32 | self.parts])
            self.parts += 1

    def close_below(self, depth: int) -> None:
        while len(self.open) > depth + 1:
            node = self.open.pop()
            above = self.open[-1]
            self.finish(node, len(self.open), above)
            above.n += node.n
            if node.least is not None:
                above.least = node.least if above.least is None else min(above.least, node.least)

    def finish(self, node: _Node, depth: int, above: _Node | None) -> None:
        self.pass_ids(node)
        for row in node.waiting:
            row[2] = node.least
        self.out += node.waiting
        if node.name is not None:
            self.out.append([node.least, depth, None, None, node.name, node.n, node.children, node.leaves,
                             node.saved, node.words, None, None])
            return
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.words
        row = [node.least, depth, None, above.name, None, node.n, node.children, leaves, saved, None,
               (node.ended or sha256()).hexdigest(), None]
        (self.out if above.name is not None else above.waiting).append(row)
        above.children += 1
        above.leaves += leaves
        above.saved += saved

    def end(self) -> None:
        self.close_below(0)
        self.finish(self.open[0], 0, None)


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                      for name, kind in (field.split() for field in ddl.split(", "))])


def conversation_paths(conversations: DataFrame, id_column: str, turns_column: str) -> DataFrame:
    """``(id, path, words)``: the digests of all turns in a row, and the number of words of each text."""

    def digest(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _TURN)

    def words(turn: Column) -> Column:
        return F.coalesce(F.regexp_count(turn["text"], F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))

    turns = F.coalesce(col(turns_column), F.array().cast(conversations.schema[turns_column].dataType))
    return conversations.select(
        col(id_column).cast("long").alias("id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, words).alias("words"))


def find_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Paths and ids that part the conversations into ``shards`` shards of about equal size."""
    chance = F.pmod(F.xxhash64("id", "path"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    longest = max(1, SKELETON_TURNS // shards) * _TURN
    cut = F.length("path") > longest
    sample = paths.where(chance < SAMPLED * shards / max(1, paths.count())).select(
        F.substring("path", 1, longest).alias("path"),
        F.when(cut, F.lit(_NO_ID)).otherwise(F.coalesce("id", F.lit(_NO_ID))).alias("id"))
    dealt = sample.withColumn("shard", F.ntile(shards).over(Window.orderBy("path", "id")))
    found = dealt.groupBy("shard").agg(F.min(F.struct("path", "id")).alias("s")).where("shard > 1")
    return [(bytes(r.path), r.id) for r in found.select("s.*").collect()]


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns",
                shards: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conversations`` has one row each, with its turns as an array of
    ``(role, text)``.  Columns: ``conv_id`` (smallest id of the conversations
    that start this way) and ``depth`` (turns in the sequence) name the node,
    ``parent_conv_id`` its parent; ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (words that need no
    second pass when shared turns are processed once, over the subtree) and
    ``ends_sha256`` (SHA-256 of the ids, in order and comma-joined, of the
    conversations that end here).

    A NULL role or text reads as empty, NULL turns as none.  Rows with the same
    id count as conversations of their own.  Rows without an id are counted but
    never named.  An empty table gives no rows.  Other columns are ignored.
    """
    spark = conversations.sparkSession
    paths, paths_at = stage(conversation_paths(conversations, id_column, turns_column), "trie_paths")
    turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS)
    shared = spark.sparkContext.broadcast(make_skeleton(find_splitters(paths, shards)))
    schema = _arrow_schema(_OUT)

    def deal(batches):
        starts = shared.value.starts
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("id").to_pylist())
            number = [bisect_right(starts, (p, _NO_ID if i is None else i)) - 1 for p, i in keys]
            yield pa.record_batch([*batch.columns, pa.array(number, pa.int64())], [*batch.schema.names, "shard"])

    def close(batches):
        shard, out = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "words", "id"))):
                if shard is None or row[0] != shard.number:
                    if shard is not None:
                        shard.end()
                    shard = _Shard(shared.value, row[0], out)
                shard.add(*row[1:])
                if len(out) >= _ROWS:
                    yield _batch(out, schema)
                    out.clear()
        if shard is not None:
            shard.end()
        for i in range(0, len(out), _ROWS):
            yield _batch(out[i:i + _ROWS], schema)

    dealt = paths.mapInArrow(deal, "id long, path binary, words array<int>, shard long")
    closed, closed_at = stage(dealt.repartition(shards, "shard").sortWithinPartitions("shard", "path", "id")
                              .mapInArrow(close, _OUT), "trie_nodes")

    def join_ids(batches):
        """One hash over the ids of each node, which arrive in order."""
        node, state = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if name == node:
                    state.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, sha256(text.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], ["node", "ends"])
        if node is not None:
            yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends"])

    ends = closed.where("node is not null and ends is not null").select("node", "part", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "part").mapInArrow(join_ids, "node long, ends string")
    partial = closed.where("node is not null and ends is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])

    def finish_skeleton(table: pa.Table) -> pa.Table:
        """Add the figures of skeleton nodes up from the deepest to the root."""
        names = shared.value.names
        nodes = {r["node"]: r for r in table.to_pylist()}
        above = {n: names[n >> 32][r["depth"] - 1] if r["depth"] else None for n, r in nodes.items()}
        for name in sorted(nodes, key=lambda n: -nodes[n]["depth"]):
            r = nodes[name]
            r["n_leaves"] = r["n_leaves"] or 1
            r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
            r["parent_conv_id"] = None
            r["ends_sha256"] = r["ends"] or sha256().hexdigest()
            if above[name] is not None:
                parent = nodes[above[name]]
                r["parent_conv_id"] = parent["conv_id"]
                parent["n_children"] += 1
                parent["n_leaves"] += r["n_leaves"]
                parent["saved_tokens"] += r["saved_tokens"]
        return pa.Table.from_pylist(list(nodes.values()), _arrow_schema(f"{_RESULT}, node long"))

    # bounded by the turns of all splitters, so one task can hold it and every task can join it
    skeleton, skeleton_at = stage(partial.join(ends, "node", "left").groupBy().applyInArrow(
        finish_skeleton, f"{_RESULT}, node long"), "trie_skeleton")
    names = skeleton.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    inner = closed.where("node is null").join(F.broadcast(names), "above", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
    result, _ = stage(skeleton.drop("node").unionByName(inner), "conversation_trie")
    for path in (paths_at, closed_at, skeleton_at):
        drop_staged(spark, path)
    shared.unpersist()
    return result
