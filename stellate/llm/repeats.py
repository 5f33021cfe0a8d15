"""Find every window of a corpus that also stands elsewhere, without a global index.

Documents are dealt into blocks of bounded size.  Each block names the anchors
of its windows (see :mod:`stellate.llm.anchors`), once each; anchors met twice
come back, and only the segments around those are sent on, again one copy per
block.  Segments with equal anchors meet in one bucket, where an index decides
which of their windows repeat.  The answer is one bit per window, which each
block applies to all of its copies.

An anchor with very many segments, such as one in a passage that countless
documents quote amid their own words, would make a bucket of any size.  Its
windows are dealt out one by one instead, by a hash of their whole content, and
need no index: those that meet are equal.

A text copied millions of times thus reaches a bucket once per block, and no
task ever sees more than a block or a bucket.  The three passes over the blocks
read one shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.anchors import mixed, segments
from stellate.llm.texts import powers

#: Bytes of text in a block, and bytes of text whose anchors share a bucket.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
#: Units that an index covers at most, unless one anchor has more.
INDEX_UNITS = 1 << 16
#: Segments that one anchor may bring to an index, summed over the blocks' distinct ones.
ANCHOR_SEGMENTS = 1 << 11
#: Windows that one mask has bits for; longer segments are cut.
MASK_BITS = 64
#: Stands for a missing id: such rows count as one document before all others.
NO_ID = np.iinfo(np.int64).min


class Units(NamedTuple):
    """The comparable units of a block: row ``i`` holds ``units[bounds[i]:bounds[i + 1]]``."""

    units: np.ndarray
    bounds: np.ndarray
    values: np.ndarray | None


class Segments(NamedTuple):
    """Distinct segments: segment ``i`` is ``units[bounds[i]:bounds[i + 1]]``.

    ``owner`` is the smallest id of a document that holds it, ``times`` how
    often the corpus does (exact up to two, larger beyond).
    """

    units: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    times: np.ndarray


def pack(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a).tobytes()


def unpack(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and how many each row has."""
    rows = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return (np.concatenate(rows) if rows else np.empty(0, kind)), np.array([len(x) for x in rows], np.int64)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` (``count[i]`` values) for every ``i``, joined."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


def into_blocks(docs: DataFrame, id_column: str, text_column: str,
                block_bytes: int) -> tuple[DataFrame, int, str]:
    """``docs`` with a block number, the bytes of all texts, and the new column's name."""
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    count = max(1, -(-total // block_bytes))
    home = "block"
    while home.lower() in (c.lower() for c in docs.columns):
        home += "_"
    return docs.withColumn(home, F.pmod(F.xxhash64(id_column), F.lit(count)).cast("long")), total, home


def _segment_hashes(part: Units, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each segment's whole content, from running sums over the block."""
    units = part.units if part.values is None else part.values[part.units]
    up, down = powers(len(units) + 1)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * up[:len(units)], out=sums[1:])
    return mixed((sums[start + size] - sums[start]) * down[start] + size.astype(np.uint64))


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Order that brings keys of a bucket together, and ``(bucket, from, to)`` of each."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    return order, [(int(bucket[order[a]]), a, b) for a, b in zip(edges[:-1], edges[1:])]


def mark_repeats(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    *,
    length: int,
    gram: int,
    read: Callable[[pa.ChunkedArray], Units],
    index: Callable[[Segments, int], np.ndarray],
    first_stays: bool,
    finish: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    anchor_segments: int = ANCHOR_SEGMENTS,
) -> DataFrame:
    """Decide for each unit of each document whether a repeated window covers it.

    ``index(segments, length)`` returns, for all windows of all segments in
    turn, the smallest id of a document where the window starts, or -1 for any
    repeated window and the largest integer for a single one when
    ``first_stays`` is false.  ``finish(rows, removed)`` turns a block's rows
    and one flag per unit into rows of ``schema``.
    """
    blocks, total, home = into_blocks(docs, id_column, text_column, block_bytes)
    buckets = max(1, -(-total // bucket_bytes))

    def ask(table: pa.Table) -> pa.Table:
        part = read(table[text_column])
        anchor, start, windows = segments(*part[:2], length, gram, part.values)
        keys, place, count = np.unique(anchor, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[place] > 1)
        content = _segment_hashes(part, start[again], windows[again] + length - 1)
        variants = np.bincount(place[again[np.unique(content, return_index=True)[1]]], minlength=len(keys))
        order, parts = _by_bucket(keys, buckets)
        keys, twice, variants = keys[order], (count > 1)[order], variants[order].astype(np.int32)
        block = table[home][0].as_py()
        return pa.table({
            "bucket": pa.array([p[0] for p in parts], pa.int64()),
            "block": pa.array([block] * len(parts), pa.int64()),
            "keys": pa.array([pack(keys[a:b]) for _, a, b in parts], pa.binary()),
            "twice": pa.array([pack(np.packbits(twice[a:b])) for _, a, b in parts], pa.binary()),
            "variants": pa.array([pack(variants[a:b][twice[a:b]]) for _, a, b in parts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        keys, sizes = unpack(table["keys"], np.uint64)
        twice = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)
                                for x, n in zip(table["twice"].to_pylist(), sizes)])
        _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count > 1
        again[place[twice]] = True
        variants = np.ones(len(keys))
        variants[twice] = unpack(table["variants"], np.int32)[0]
        crowded = np.bincount(place, variants, len(count)) > anchor_segments
        cuts = np.cumsum(sizes)[:-1]
        chosen = lambda m: pa.array([pack(k[x]) for k, x in zip(np.split(keys, cuts), np.split(m[place], cuts))],
                                    pa.binary())
        return pa.table({"block": table["block"], "keys": chosen(again & ~crowded), "crowded": chosen(again & crowded)})

    def candidates(part: Units, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, start and windows of the segments asked for, and whether they are single windows of a crowded one."""
        anchor, start, windows = segments(*part[:2], length, gram, part.values)
        crowded = np.isin(anchor, unpack(replies["crowded"], np.uint64)[0])
        chosen = crowded | np.isin(anchor, unpack(replies["keys"], np.uint64)[0])
        anchor, start, windows, crowded = anchor[chosen], start[chosen], windows[chosen], crowded[chosen]
        most = np.where(crowded, 1, MASK_BITS)
        count = -(-windows // most)
        done = ranges(np.zeros_like(count), count) * np.repeat(most, count)
        return (np.repeat(anchor, count), np.repeat(start, count) + done,
                np.minimum(np.repeat(windows, count) - done, np.repeat(most, count)), np.repeat(crowded, count))

    def owners(table: pa.Table, part: Units, start: np.ndarray) -> np.ndarray:
        if not first_stays:
            return np.zeros(len(start), np.int64)
        ids = table[id_column].fill_null(NO_ID).to_numpy()
        return ids[np.searchsorted(part.bounds, start, "right") - 1]

    def distinct(table: pa.Table, part: Units, replies: pa.Table):
        """The block's candidate segments, one of each content, in an order that its texts alone decide."""
        anchor, start, windows, crowded = candidates(part, replies)
        size = windows + length - 1
        content = _segment_hashes(part, start, size)
        keys = np.where(crowded, content, anchor)
        owner = owners(table, part, start)
        order = np.lexsort((owner, content))
        first = np.flatnonzero(np.diff(content[order], prepend=~content[order[:1]]))
        dealt, parts = _by_bucket(keys[order[first]], buckets)
        times = np.diff(np.append(first, len(order)))[dealt]
        return anchor, keys, start, windows, owner, content, order[first][dealt], times, parts

    def offer(table: pa.Table, replies: pa.Table) -> pa.Table:
        rows = []
        if replies.num_rows:
            part = read(table[text_column])
            anchor, keys, start, windows, owner, content, pick, times, parts = distinct(table, part, replies)
            for bucket, a, b in parts:
                p = pick[a:b]
                size = windows[p] + length - 1
                alone = keys[p] == content[p]  # found by its content, so the text itself can stay behind
                text = pa.compress(pack(part.units[ranges(start[p], np.where(alone, 0, size))]), "zstd", asbytes=True)
                rows.append((bucket, table[home][0].as_py(), pack(keys[p]), pack(np.unique(anchor[p[alone]])),
                             pack(content[p]), pack(size.astype(np.int32)), pack(owner[p]),
                             pack(np.minimum(times[a:b], 2).astype(np.int8)), text))
        columns = list(zip(*rows)) or [()] * 9
        kinds = [pa.int64(), pa.int64()] + [pa.binary()] * 7
        names = ["bucket", "block", "keys", "crowded", "content", "size", "owner", "times", "units"]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

    def settle(table: pa.Table) -> pa.Table:
        content, sizes = unpack(table["content"], np.uint64)
        size = unpack(table["size"], np.int32)[0].astype(np.int64)
        owner = unpack(table["owner"], np.int64)[0]
        keys = unpack(table["keys"], np.uint64)[0]
        times = unpack(table["times"], np.int8)[0].astype(np.int64)
        cuts = np.cumsum(sizes)[:-1]
        held = np.where(keys == content, 0, size)
        kind = np.dtype(np.uint8 if first_stays else np.uint64)
        units = np.concatenate([
            np.frombuffer(pa.decompress(x, int(n.sum()) * kind.itemsize, "zstd"), kind)
            for x, n in zip(table["units"].to_pylist(), np.split(held, cuts))])
        _, first, place = np.unique(content, return_index=True, return_inverse=True)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, place, owner)
        times = np.bincount(place, times, len(first)).astype(np.int64)
        windows = size[first] - length + 1
        begin = (np.cumsum(held) - held)[first]
        offset = np.cumsum(windows) - windows
        # A key with one segment left has nothing to compare: its windows stand where the segment does.
        alone = least if first_stays else np.where(times > 1, -1, np.iinfo(np.int64).max)
        rival = np.repeat(alone, windows)
        by_key = np.argsort(keys[first], kind="stable")
        kin = np.flatnonzero(np.diff(keys[first][by_key], prepend=~keys[first][by_key[:1]]))
        variants = np.diff(np.append(kin, len(by_key)))
        by_key = by_key[np.repeat(variants > 1, variants)]
        # The rest is indexed in parts that fit the processor's cache; equal keys stay together.
        filled = np.cumsum(size[first[by_key]]) // INDEX_UNITS
        new_key = np.diff(keys[first[by_key]], prepend=0) != 0
        part = np.maximum.accumulate(np.where(new_key, filled, 0))
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            some = by_key[a:b]
            long = size[first[some]]
            found = index(Segments(units[ranges(begin[some], long)], np.append(0, np.cumsum(long)), least[some],
                                   times[some]), length)
            rival[ranges(offset[some], windows[some])] = found
        # one mask per offered segment: its windows that stand in a document before its own
        count = windows[place]
        bit = ranges(np.zeros_like(count), count).astype(np.uint64)
        earlier = rival[ranges(offset[place], count)] < np.repeat(owner, count)
        mask = np.add.reduceat(np.where(earlier, np.uint64(1) << bit, np.uint64(0)), np.cumsum(count) - count)
        return pa.table({
            "block": table["block"],
            "bucket": table["bucket"],
            "mask": pa.array([pack(x) for x in np.split(mask, cuts)], pa.binary()),
            "keys": pa.array([pack(np.unique(k[k != c])) for k, c in zip(np.split(keys, cuts), np.split(content, cuts))],
                             pa.binary()),
            "crowded": table["crowded"],
        })

    def apply(table: pa.Table, replies: pa.Table) -> pa.Table:
        part = read(table[text_column])
        steps = np.zeros(len(part.units) + 1, np.int32)
        if replies.num_rows:
            _, _, start, windows, owner, content, pick, _, _ = distinct(table, part, replies)
            by_content = np.argsort(content[pick])
            mask = unpack(replies.sort_by("bucket")["mask"], np.uint64)[0][by_content]
            pick = pick[by_content]
            place = np.searchsorted(content[pick], content)
            bit = ranges(np.zeros_like(windows), windows).astype(np.uint64)
            gone = (np.repeat(mask[place], windows) >> bit & np.uint64(1)).astype(bool)
            gone |= np.repeat(owner > owner[pick][place], windows)
            at = ranges(start, windows)[gone]
            steps[at] += 1  # window starts are distinct, and so are their ends
            steps[at + length] -= 1
        return finish(table, np.cumsum(steps[:-1]) > 0)

    asked = blocks.groupBy(home).applyInArrow(ask, "bucket long, block long, keys binary, twice binary, variants binary")
    known = asked.groupBy("bucket").applyInArrow(answer, "block long, keys binary, crowded binary")
    offered = blocks.groupBy(home).cogroup(known.groupBy("block")).applyInArrow(
        offer, "bucket long, block long, keys binary, crowded binary, content binary, size binary, owner binary, "
               "times binary, units binary")
    settled = offered.groupBy("bucket").applyInArrow(
        settle, "block long, bucket long, mask binary, keys binary, crowded binary")
    return blocks.groupBy(home).cogroup(settled.groupBy("block")).applyInArrow(apply, schema)
