"""Remove byte strings that already stand in an earlier document.

Texts that may share a string meet in one bucket (see
:mod:`stellate.llm.repeats`).  There, each shard of texts is sorted into its
own Burrows-Wheeler transform.  The transforms are merged by refining their
interleave: every round reads the shards' preceding symbols (eight at a time) in
merged order and sorts them stably, after which the merged order is right for
that many more symbols.  After as many symbols as the window is long, suffixes
still in one group have a common prefix of that length, so the groups are the
repeated intervals.  Merging never sorts a suffix again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.repeats import Segments, Units, mark_repeats, ranges
from stellate.llm.anchors import BYTE_VALUES
from stellate.llm.texts import text_bytes, text_column

SHARDS = 2
#: Symbols that one round of merging refines by.
CHUNK = 8


def _ahead(bounds: np.ndarray, step: int) -> np.ndarray:
    """Position ``step`` symbols further (or back, if negative), cyclic within each text."""
    size = np.diff(bounds)
    at = np.arange(bounds[-1], dtype=np.int32) + np.int32(step)
    first, last = bounds[:-1], bounds[1:]
    edge = np.minimum(abs(step), size)
    wrap = ranges(last - edge, edge) if step > 0 else ranges(first, edge)
    length = np.repeat(size, edge)
    low = np.repeat(first, edge)
    at[wrap] = (wrap - low + step) % length + low
    return at


def next_symbols(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``CHUNK`` symbols from each position on, as one integer that sorts like them."""
    packed, width = units.astype(np.uint64), 1
    while width < CHUNK:
        packed = packed << np.uint64(8 * width) | packed[_ahead(bounds, width)]
        width *= 2
    return packed


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Ranks without gaps, in the smallest type that holds them (16-bit values sort in linear time)."""
    names, rank = np.unique(values, return_inverse=True)
    return rank.astype(np.uint16 if len(names) <= 1 << 16 else np.uint32)


def sort_rotations(rank: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """Order of all rotations of the texts by ``depth`` symbols; ``rank`` orders them by ``CHUNK``."""
    width = CHUNK
    while width < depth:
        step = min(width, depth - width)
        pair = rank.astype(np.uint64) << np.uint64(32) | rank[_ahead(bounds, step)]
        width += step
        if width >= depth:
            return np.argsort(pair)
        rank = dense_ranks(pair)
    return np.argsort(rank)


def merged_groups(shards: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted shards; ``(shard of each merged suffix, its group)``.

    For each round, a shard gives the symbols before each of its suffixes, in
    its sorted order.  Suffixes of one group agree on the symbols of all rounds.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(x[0]) for x in shards])
    group = np.zeros(len(source), np.int32)
    for columns in zip(*shards):
        symbol = np.empty(len(source), columns[0].dtype)
        for k, column in enumerate(columns):
            symbol[source == k] = column
        order = np.argsort(symbol, kind="stable")
        source, symbol, group = source[order], symbol[order], group[order]
        group[1:] = np.cumsum((symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1]))
        group[:1] = 0
    return source, group


def earliest_owners(segments: Segments, length: int) -> np.ndarray:
    """For each window of each segment, the smallest id of a document where it starts."""
    units, bounds, owner = segments.units, segments.bounds, segments.owner
    size = np.diff(bounds)
    ahead = next_symbols(units, bounds)
    rank = dense_ranks(ahead)
    before = [rank[_ahead(bounds, -CHUNK)]] * (length // CHUNK)
    if rest := length % CHUNK:
        before.insert(0, dense_ranks(ahead[_ahead(bounds, -rest)] >> np.uint64(8 * (CHUNK - rest))))
    cut = np.searchsorted(bounds, bounds[-1] * np.arange(1, SHARDS) // SHARDS)
    edges = np.unique(np.concatenate(([0], cut, [len(size)])))
    shards, orders = [], []
    for a, b in zip(edges[:-1], edges[1:]):
        low, high = bounds[a], bounds[b]
        order = sort_rotations(rank[low:high], bounds[a:b + 1] - low, length) + low
        shards.append([column[order] for column in before])
        orders.append(order)
    source, group = merged_groups(shards)
    place = np.empty(len(units), np.int64)
    for k, order in enumerate(orders):
        place[source == k] = order
    # suffixes too short for a window wrap around their text and own nothing
    holder = np.full(len(units), np.iinfo(np.int64).max)
    starts = ranges(bounds[:-1], size - length + 1)
    holder[starts] = np.repeat(owner, size - length + 1)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(holder[place], first)
    holder[place] = least[group]
    return holder[starts]


def _bytes(column: pa.ChunkedArray) -> Units:
    return Units(*text_bytes(column), BYTE_VALUES)


def drop_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text",
                        length: int = 50) -> DataFrame:
    """Cut every ``length``-byte string that also starts in a document with a smaller id.

    Returns one row per document: its id, ``n_bytes``, ``spans`` (the removed
    byte ranges, maximal) and ``kept`` (the remaining bytes, which may split a
    character).  Strings are judged on the texts as given and never cross
    documents.  NULL and empty texts give no spans and empty bytes; documents
    shorter than ``length`` stay whole; rows that repeat an id count as one
    document, and so do rows without an id, which comes before all others.
    Other columns are ignored.
    """

    def finish(table: pa.Table, removed: np.ndarray) -> pa.Table:
        data, bounds = text_bytes(table["text"])
        edge = np.diff(removed.astype(np.int8), prepend=0, append=0)
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        cuts = np.unique(cuts[removed[cuts - 1] & removed[cuts]])  # runs end with their document
        start = np.sort(np.concatenate((np.flatnonzero(edge == 1), cuts)))
        stop = np.sort(np.concatenate((np.flatnonzero(edge == -1), cuts)))
        row = np.searchsorted(bounds, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - bounds[row]), pa.array(stop - bounds[row])],
                                           ["start", "stop"])
        total = np.append(0, np.cumsum(~removed))
        return pa.table({
            id_column: table["id"],
            "n_bytes": pa.array(np.diff(bounds)),
            "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds).astype(np.int32)), spans),
            "kept": text_column(data[~removed], total[bounds], binary=True),
        })

    return mark_repeats(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column_name).alias("text")), "id", "text",
        length=length, gram=16, read=_bytes, index=earliest_owners, first_stays=True, finish=finish,
        schema=f"`{id_column}` long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


def byte_dedup_report(spark, data_dir: str) -> DataFrame:
    """What stays of every document once strings of 50 bytes seen in earlier ones are cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = F.col("spans")
    return drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes",
        F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
