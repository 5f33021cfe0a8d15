"""Text columns as numpy arrays: raw bytes, and words with their hashes.

These helpers run inside Spark tasks on Arrow data.  NULL reads as empty text.
Words are maximal runs of characters other than space and ``\\x09-\\x0D``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stellate.llm.anchors import BYTE_VALUES, MIX, mixed

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte values that read A-Z as a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
#: Everything but letters, digits and bytes of longer characters, for words without their punctuation.
PARTS_WORDS = np.array([not (chr(b).isalnum() and b < 128 or b >= 128) for b in range(256)])
_INVERSE = np.uint64(pow(int(MIX), -1, 2**64))
_SLICE = 1 << 16


class Words(NamedTuple):
    """Word ``j`` is ``data[start[j]:stop[j]]``; document ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    stop: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and where each row begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # no chunks at all, or too large for one
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("" if pa.types.is_string(column.type) else b"", column.type))
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def text_column(data: np.ndarray, bounds: np.ndarray, binary: bool = False) -> pa.Array:
    """The inverse of :func:`text_bytes`."""
    return pa.Array.from_buffers(pa.binary() if binary else pa.string(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", MIX), ("down", _INVERSE)):
            out = np.full(n + n // 4, base, np.uint64)
            out[:1] = 1
            _POWERS[name] = np.multiply.accumulate(out)
    return _POWERS["up"], _POWERS["down"]


def split_words(data: np.ndarray, bounds: np.ndarray, values: np.ndarray = BYTE_VALUES,
                between: np.ndarray = IS_SPACE) -> Words:
    """Find and hash the words of every row; ``between`` marks the bytes that part them."""
    starts, stops, hashes, counts = [], [], [], []
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(int(np.searchsorted(bounds, bounds[first] + _SLICE, "right")) - 1, first + 1)
        low, high = int(bounds[first]), int(bounds[last])
        part = data[low:high]
        n = high - low
        up, down = powers(max(n, 4 * _SLICE))
        inside = np.zeros(n + 2, bool)
        np.logical_not(between[part], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        edges = bounds[first + 1:last] - low
        edges = edges[(edges > 0) & (edges < n)]
        joined = edges[inside[edges] & inside[edges + 1]]  # the next document begins inside a run of letters
        begins[joined] = True
        ends[joined] = True
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[part] * up[:n], out=sums[1:])
        h = (sums[end] - sums[begin]) * down[begin]
        starts.append(begin + low)
        stops.append(end + low)
        hashes.append(mixed(h))
        counts.append(np.searchsorted(begin, bounds[first:last] - low) + sum(map(len, starts[:-1])))
        first = last
    if not starts:
        none = np.empty(0, np.int64)
        return Words(none, none, np.empty(0, np.uint64), np.zeros(rows + 1, np.int64))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(stops), np.concatenate(hashes),
                 np.append(np.concatenate(counts), len(start)))


def kept_words(data: np.ndarray, bounds: np.ndarray, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of every row joined by one space, as bytes and row bounds."""
    chosen = np.flatnonzero(keep)
    row = np.searchsorted(words.bounds, chosen, "right") - 1
    steps = np.zeros(len(data) + 1, np.int8)
    steps[words.start[chosen]] += 1
    steps[words.stop[chosen]] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
    gap = words.stop[chosen[:-1][row[1:] == row[:-1]]]  # the space after a word that is not its row's last
    inside[gap] = True
    spaced = data.copy()
    spaced[gap] = 32
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=total[1:])
    return spaced[inside], total[bounds]
