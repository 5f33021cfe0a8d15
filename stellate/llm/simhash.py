"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Equal fingerprints are merged first.  Two fingerprints that differ in few bits
agree on most of a few bit bands, so fingerprints that agree on enough bands
meet in one task; more bands are used for larger corpora, which keeps these
meetings small.  A task then joins the binary trie of its fingerprints with
itself: pairs of nodes are followed down together, adding up differing bits,
and dropped as soon as they exceed the budget.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.graph import link_components
from stellate.sources.storage import stage

#: Fingerprints that meet by chance in one band combination, at most and on average.
MEETING = 32
#: Rows that one task joins.
TASK_ROWS = 500_000
_FRONTIER = 1 << 19


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the text's lower-cased ``width``-word shingles; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.array([len(w) for w in words]) + 1
    start = np.cumsum(size) - size
    stop = (start + size - 1)[min(width, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(start.tolist(), stop)], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255):  # sums of 255 bits fit a byte
        part = np.unpackbits(hashes[i:i + 255].view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(part, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """``(id, fingerprint)`` of every document, the fingerprint as a signed 64-bit integer."""

    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, width) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["id", "print"])

    return docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(run, "id long, print long")


def trie_self_join(values: np.ndarray, groups: np.ndarray, budget: int) -> np.ndarray:
    """Link fingerprints of a group that differ in at most ``budget`` bits.

    ``values`` are sorted within ``groups``.  Returns for each fingerprint the
    position of the first one it is linked with, directly or through others.
    """
    root = np.arange(len(values))
    first = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)) if len(groups) else np.empty(0, np.int64)
    last = np.append(first[1:], len(groups))
    zero = np.zeros(len(first), np.int64)
    stack = [(63, np.stack((first, last, first, last, zero)))]

    def unite(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal root
        while len(a):
            x, y = root[a], root[b]
            low, high = np.minimum(x, y), np.maximum(x, y)
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            np.minimum.at(root, high, low)
            while True:
                up = root[root]
                if np.array_equal(up, root):
                    break
                root = up

    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, spent = pairs
        leaf = (a_end - a == 1) & (b_end - b == 1)
        if leaf.any():
            x, y = a[leaf], b[leaf]
            near = np.bitwise_count(values[x] ^ values[y]) <= budget
            unite(x[near], y[near])
            a, a_end, b, b_end, spent = pairs[:, ~leaf]
        if bit < 0 or not len(a):
            continue
        a_mid, b_mid = _middle(values, a, a_end, bit), _middle(values, b, b_end, bit)
        same = a == b
        children = np.concatenate([
            np.stack((a, a_mid, b, b_mid, spent)), np.stack((a_mid, a_end, b_mid, b_end, spent)),
            np.stack((a, a_mid, b_mid, b_end, spent + 1)),
            np.stack((a_mid, a_end, b, b_mid, spent + 1))[:, ~same]], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        stack.append((bit - 1, children[:, alive]))
    return root


def _middle(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the half with ``bit`` set begins in each trie node ``[low, high)``."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = low < high
        if not open_.any():
            return low
        middle = (low + high) >> 1
        above = (values[np.minimum(middle, len(values) - 1)] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        low, high = np.where(open_ & ~above, middle + 1, low), np.where(open_ & above, middle, high)


def _band_masks(count: int, budget: int) -> list[int]:
    """Bit masks such that fingerprints within the budget agree under one of them at least."""
    bands = budget + 2
    while bands < 64 and count > MEETING << (64 * (bands - budget) // bands):
        bands += 1
    edges = [64 * i // bands for i in range(bands + 1)]
    band = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(band, bands - budget)]


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 4, budget: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``budget`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Texts shorter
    than ``width`` words are one shingle; NULL and blank texts have fingerprint
    zero and are linked like any other.  Rows with the same id are judged each by
    its text.  Rows without an id link others but never name a component, whose
    ``component_id`` is NULL when it has no other rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prints, _ = stage(fingerprints(docs, id_column, text_column, width), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("id").alias("first"))
    count = classes.count()
    masks = _band_masks(count, budget)
    tasks = max(1, -(-count * len(masks) // TASK_ROWS))
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m)).alias("key")) for i, m in enumerate(masks)])).alias("k")
    met = classes.select("print", keys).select(
        "print", "k.band", "k.key", F.pmod(F.xxhash64("k.band", "k.key"), F.lit(tasks)).alias("task"))

    def join(table: pa.Table) -> pa.Table:
        band, key, value = (table[c].to_numpy() for c in ("band", "key", "print"))
        value = value.view(np.uint64)
        order = np.lexsort((value, key, band))
        band, key, value = band[order], key[order], value[order]
        group = np.cumsum(np.diff(band, prepend=-1).astype(bool) | np.diff(key, prepend=0).astype(bool))
        root = trie_self_join(value, group, budget)
        linked = np.flatnonzero(root != np.arange(len(root)))
        value = value.view(np.int64)
        return pa.table({"u": value[linked], "v": value[root[linked]]})

    links = met.groupBy("task").applyInArrow(join, "u long, v long")
    components = link_components(links).withColumnRenamed("node", "print")
    labelled = classes.join(components, "print", "left").withColumn("label", F.coalesce("label", "print"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = labelled.join(least, "label").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
