"""Content-defined anchors: which places of a text may hold a repeated window.

A window is ``length`` consecutive units (bytes, or words by their hash).  Its
anchor is the smallest hash among the ``gram``-unit strings inside it, so equal
windows have equal anchors wherever they stand.  Consecutive windows mostly
share an anchor; such a run of windows is a *segment*.  Looking for repeats
among segments with equal anchors therefore finds every repeated window, while
each worker only sees the texts that may match.

All functions work on numpy arrays inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                                0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93)]
#: Random 64-bit value of each byte, the same in every task.
BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
#: Units handled at a time; the arrays of one slice stay in the processor's cache.
SLICE = 1 << 16


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place)."""
    h ^= h >> np.uint64(29)
    h *= MIX
    h ^= h >> np.uint64(32)
    return h


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` units (a power of two) that start at each position."""
    h, width = units, 1
    for step in STEPS:
        if width >= gram:
            break
        nxt = h[:-width] * step
        nxt += h[width:]
        h, width = nxt, 2 * width
    return mixed(h if h is not units else units.copy())


def sliding_min(h: np.ndarray, span: int) -> np.ndarray:
    """Smallest of the ``span`` values that start at each position."""
    width = 1
    while 2 * width <= span:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    rest = span - width
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def _slices(bounds: np.ndarray):
    """Ranges of documents holding about SLICE units each."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + SLICE, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def segments(units: np.ndarray, bounds: np.ndarray, length: int, gram: int,
             values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, start, windows)`` of every segment.

    Document ``i`` holds ``units[bounds[i]:bounds[i + 1]]``; windows never cross
    documents.  ``values`` maps small units (bytes) to their hashes.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for first, last in _slices(bounds):
        low, high = int(bounds[first]), int(bounds[last])
        if high - low < length:
            continue
        part = units[low:high]
        grams = gram_hashes(part if values is None else values[part], gram)
        anchor = sliding_min(grams, length - gram + 1)
        n = len(anchor)
        # a new segment begins when the anchor changes, or when its leftmost occurrence drops out
        change = anchor[1:] != anchor[:-1]
        change |= grams[:n - 1] == anchor[:-1]
        # windows that would run into the next document belong to no segment
        ends = bounds[first + 1:last] - low
        keep = np.ones(n, bool) if len(ends) else None
        if len(ends):
            tails = (ends[:, None] - np.arange(length - 1, 0, -1)).ravel()
            tails = tails[(tails >= 0) & (tails < n)]
            keep[tails] = False
            change |= keep[1:] != keep[:-1]
            inner = ends[(ends > 0) & (ends < n)]
            change[inner - 1] = True
        start = np.concatenate(([0], np.flatnonzero(change) + 1))
        count = np.diff(np.append(start, n))
        if keep is not None:
            good = keep[start]
            start, count = start[good], count[good]
        found.append((anchor[start], start + low, count))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))
