"""A hash tree over a dataset, and checks of received rows against its root.

Every row is a leaf.  The leaves of each group (for example a source) make one
tree, and the roots of the groups make another one, whose root stands for the
dataset.  A changed row is found by folding its leaf upwards with its siblings.

Trees are cut into blocks of a fixed height, so no task holds more than one
block, however large a group is.  Inside a block every parent keeps a copy of
its hash state before each child: folding a leaf resumes that state with the new
child and hashes the siblings to its right only, never those to its left.  Above
a block all its leaves share one path to the root, whose states are made once.

Digests are lower-case hexadecimal SHA-256, and parents hash their children's
digests as that text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions.text import col
from stellate.operators.keys import dense_keys
from stellate.sources.storage import drop_staged, stage

#: Children of a parent.
WIDTH = 3
#: Levels that one task builds: a block has up to 3**8 = 6,561 leaves.
BLOCK_LEVELS = 8

_NODE = "tree long, spot long, n long, node string"
_PATH = "tree long, spot long, node string, roots array<string>, left array<string>, right array<string>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the columns: ``-`` for NULL, else the value's length in bytes, ``:`` and the value as text."""
    parts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-"))
                             for p in parts]), 256)


def _levels(n: int, most: int) -> int:
    """Levels between ``n`` nodes and their root, ``most`` at the highest."""
    levels = 0
    while n > 1 and levels < most:
        n, levels = -(-n // WIDTH), levels + 1
    return levels


def build_block(nodes: list[bytes], levels: int) -> tuple[bytes, list[list[tuple]]]:
    """The top over ``nodes``, and per level and child: the parent's hash state before it, its left and right siblings."""
    slots = []
    for _ in range(levels):
        level, parents = [], []
        for i in range(0, len(nodes), WIDTH):
            run, state = nodes[i:i + WIDTH], sha256()
            for j, child in enumerate(run):
                level.append((state.copy(), b"".join(run[:j]), b"".join(run[j + 1:])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        slots.append(level)
        nodes = parents
    return nodes[0], slots


def fold(leaf: bytes, path: list[tuple]) -> bytes:
    """The root that follows from ``leaf`` by resuming the stored hash state of every parent on its path."""
    for state, _, right in path:
        state = state.copy()
        state.update(leaf + right)
        leaf = state.hexdigest().encode()
    return leaf


def _sorted_nodes(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    table = table.sort_by("spot")
    return table, [n.encode() for n in table["node"].to_pylist()]


def _climb(nodes: DataFrame, block_levels: int, made: list[str]) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, again and again until every tree has one node."""
    span = WIDTH ** block_levels

    def top(table: pa.Table) -> pa.Table:
        table, children = _sorted_nodes(table)
        tree, spot, n = (table[c][0].as_py() for c in ("tree", "spot", "n"))
        node, _ = build_block(children, _levels(n, block_levels))
        return pa.table({"tree": [tree], "spot": [spot // span], "n": [-(-n // span)], "node": [node.decode()]})

    layers = [nodes]
    while (layers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        blocks = layers[-1].select("tree", "spot", "n", "node", F.expr(f"spot div {span}").alias("block"))
        tops, path = stage(blocks.groupBy("tree", "block").applyInArrow(top, _NODE), "manifest_tops")
        made.append(path)
        layers.append(tops)
    return layers


def _by_block(nodes: DataFrame, above: DataFrame, span: int):
    """Each block of ``nodes`` beside the path of its top."""
    return (nodes.withColumn("block", F.expr(f"spot div {span}")).groupBy("tree", "block")
            .cogroup(above.withColumn("block", F.col("spot")).groupBy("tree", "block")))


def _descend(layers: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """The path to the root of every node of the second layer, from the paths of the last layer's nodes."""

    def paths(table: pa.Table, top: pa.Table) -> pa.Table:
        table, children = _sorted_nodes(table)
        _, slots = build_block(children, _levels(table["n"][0].as_py(), block_levels))
        left, right = top["left"][0].as_py(), top["right"][0].as_py()
        own = [[level[i // WIDTH ** k] for k, level in enumerate(slots)] for i in range(len(children))]
        return pa.table({
            "tree": table["tree"], "spot": table["spot"], "node": table["node"],
            "roots": pa.array([top["roots"][0].as_py()] * len(own), pa.list_(pa.string())),
            "left": pa.array([[s[1].decode() for s in p] + left for p in own], pa.list_(pa.string())),
            "right": pa.array([[s[2].decode() for s in p] + right for p in own], pa.list_(pa.string()))})

    for nodes in layers[-2::-1]:
        above = _by_block(nodes, above, WIDTH ** block_levels).applyInArrow(paths, _PATH)
    return above


def check_rows(rows: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
               group: str = "source", id_column: str = "doc_id", received: Mapping[str, str] | None = None,
               block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check every row, as received, against its root.

    ``columns`` make the leaf.  ``received`` names, for columns that were sent
    elsewhere, the column of ``rows`` with the value that came back; without it
    every row is checked as it is.  Leaves stand in order of ``id_column``
    within their ``group``, groups in order of their value, NULL first in both.

    Returns per row: the id, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (SHA-256 over all siblings on its path, bottom up and left
    to right), ``folded_root`` (from the received row and the siblings) and
    ``verified`` (whether that is the root).

    Rows with the same id, or none, stand in order of their leaf; equal rows
    have equal leaves, so their order does not matter.  An empty table gives no
    rows.  Columns that are not named take no part, whatever their names.
    """
    received = received or {}
    made: list[str] = []
    leaves = dense_keys(rows.select(
        col(group).alias("grp"), col(id_column).alias("id"),
        F.unhex(leaf_digest([col(c) for c in columns])).alias("leaf"),
        F.unhex(leaf_digest([col(received.get(c, c)) for c in columns])).alias("sent")),
        ["grp", "id", "leaf"], "place", made)
    groups, path = stage(dense_keys(
        leaves.groupBy("grp").agg(F.min("place").alias("first"), F.count("*").alias("n")), ["grp"], "tree", made),
        "manifest_groups")
    made.append(path)
    leaves = leaves.join(groups.withColumnRenamed("grp", "of"), F.col("grp").eqNullSafe(F.col("of"))).select(
        "id", "tree", (F.col("place") - F.col("first")).alias("spot"), "n",
        F.lower(F.hex("leaf")).alias("node"), F.lower(F.hex("sent")).alias("sent"))

    within = _climb(leaves, block_levels, made)
    across = _climb(within[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("spot"),
                                      F.lit(groups.count()).cast("long").alias("n"), "node"), block_levels, made)
    none = F.array().cast("array<string>")
    above = _descend(across, across[-1].select("tree", "spot", "node", F.array("node").alias("roots"),
                                               none.alias("left"), none.alias("right")), block_levels)
    above = above.select(F.col("spot").alias("tree"), F.lit(0).cast("long").alias("spot"), "node",
                         F.concat(F.array("node"), "roots").alias("roots"), "left", "right")
    above, path = stage(_descend(within[1:], above, block_levels), "manifest_paths")  # of the leaves' block tops
    made.append(path)

    def check(table: pa.Table, top: pa.Table) -> pa.Table:
        table, children = _sorted_nodes(table)
        n = table["n"][0].as_py()
        _, slots = build_block(children, _levels(n, block_levels))
        subroot, root = top["roots"][0].as_py()
        shared = [(sha256(a.encode()), a.encode(), b.encode())
                  for a, b in zip(top["left"][0].as_py(), top["right"][0].as_py())]
        beside = [b"".join(a + b for _, a, b in shared)]  # siblings from a node's parent upwards
        for level in slots[:0:-1]:
            beside = [a + b + beside[i // WIDTH] for i, (_, a, b) in enumerate(level)]
        proofs, folded = [], []
        for i, sent in enumerate(table["sent"].to_pylist()):
            path = [level[i // WIDTH ** k] for k, level in enumerate(slots)] + shared
            own = slots[0][i][1] + slots[0][i][2] if slots else b""
            proofs.append(sha256(own + beside[i // WIDTH]).hexdigest())
            folded.append(fold(sent.encode(), path).decode())
        same = len(folded)
        return pa.table({"id": table["id"], "leaf": table["node"], "subroot": [subroot] * same, "root": [root] * same,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    id_type = rows.schema[id_column].dataType.simpleString()
    checked = _by_block(leaves, above, WIDTH ** block_levels).applyInArrow(
        check, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")
    result, _ = stage(checked.withColumnRenamed("id", id_column), "manifest_checks")
    for path in made:
        drop_staged(rows.sparkSession, path)
    return result
