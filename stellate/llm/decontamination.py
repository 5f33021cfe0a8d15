"""Find benchmark items that leaked into training documents.

The items form an inverted index with BM25 impacts, each as a share of the score
that the item itself would get.  Every passage of every document is a query
against it.  Block-max WAND skips items whose upper bounds cannot reach the
threshold and returns all others, which are then checked word for word: the
passage must hold most of the item's question and of its answer.

How rare a word is and how long items are on average is counted over the whole
benchmark.  The length of a passage depends on the item it is compared with, so
long items do not widen the search for short ones.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.texts import LOWER_VALUES, PARTS_WORDS, Words, split_words, text_bytes

#: Bytes of items searched in one pass over the documents, and items in one index.
PASS_BYTES = 2 << 20
INDEX_ITEMS = 1024
#: Items or postings under one block maximum.
BLOCK = 4
SHINGLE = 5
#: Words in the shortest stride; longer items have strides of twice, four times, ... as many.
STRIDE = 32


class Postings(NamedTuple):
    """Items that hold a term, ascending, with their impacts and the largest impact of all and of each block."""

    items: list[int]
    impacts: list[float]
    upper: float
    block_upper: list[float]


class Item(NamedTuple):
    item_id: int
    question: frozenset
    answer: frozenset


class Rarity(NamedTuple):
    """Items of the whole benchmark, their mean length in words, and the items that hold each word (by hash)."""

    items: int
    mean: float
    frequency: dict[int, int]


class ItemIndex(NamedTuple):
    """Terms by hash; ``range_upper`` has each term's largest impact on every ``BLOCK`` neighbouring items.

    Passages start every ``stride`` words and are twice as long, so each item lies whole in one of them.
    """

    items: list[Item]
    hashes: np.ndarray
    postings: list[Postings]
    range_upper: np.ndarray
    stride: int


def item_words(texts: list[str | None]) -> list[list[int]]:
    """The words of each text as hashes, without case and punctuation."""
    words = split_words(*text_bytes(pa.array(texts, pa.string())), LOWER_VALUES, PARTS_WORDS)
    return [words.hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def shingles(words: list[int]) -> frozenset:
    """All runs of five words; a shorter text is one run."""
    return frozenset(tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))) if words else frozenset()


def stride_for(length: int) -> int:
    """The stride of the passages that an item of ``length`` words is compared with."""
    return max(STRIDE, 1 << (length - 1).bit_length())


def build_index(rows: list[tuple[int, str | None]], rarity: Rarity | None = None, k1: float = 1.2,
                b: float = 0.75) -> ItemIndex:
    """Index items given as ``(id, text)``; the last sentence counts as the answer.

    Without ``rarity`` the items are taken for the whole benchmark.
    """
    whole = item_words([t for _, t in rows])
    rows, whole = zip(*[(r, w) for r, w in zip(rows, whole) if w]) if any(whole) else ((), ())
    parts = [re.split(r"(?<=[.!?\n])\s+(?=\S[^.!?\n]*[.!?\n]*\s*$)", t, maxsplit=1) for _, t in rows]
    questions, answers = item_words([p[0] for p in parts]), item_words([p[-1] for p in parts])
    items = [Item(i, shingles(q), shingles(a)) for (i, _), q, a in zip(rows, questions, answers)]
    if rarity is None:
        rarity = Rarity(len(whole), sum(map(len, whole)) / max(1, len(whole)), Counter(t for w in whole for t in set(w)))
    found: dict[int, list[tuple[int, float]]] = {}
    for n, w in enumerate(whole):
        worth = lambda t: math.log(1 + (rarity.items - rarity.frequency[t] + 0.5) / (rarity.frequency[t] + 0.5))
        damping = k1 * (1 - b + b * len(w) / rarity.mean)
        impact = {t: worth(t) * c * (k1 + 1) / (c + damping) for t, c in Counter(w).items()}
        total = sum(impact.values())
        for t, x in impact.items():
            found.setdefault(t, []).append((n, x / total))
    hashes = sorted(found)
    postings = []
    for t in hashes:
        ids, impacts = map(list, zip(*found[t]))
        postings.append(Postings(ids, impacts, max(impacts),
                                 [max(impacts[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]))
    range_upper = np.zeros((len(hashes), -(-len(items) // BLOCK)), np.float32)
    for t, p in enumerate(postings):
        np.maximum.at(range_upper[t], np.array(p.items) // BLOCK, p.impacts)
    return ItemIndex(items, np.array(hashes, np.uint64), postings, range_upper,
                     stride_for(max(map(len, whole), default=1)))


def block_max_wand(lists: list[Postings], least: float) -> list[tuple[int, float]]:
    """Every item whose impacts over ``lists`` add up to ``least`` or more, with its score."""
    least -= 1e-9  # sums in different orders differ slightly
    out, cursors = [], [[p.items[0], 0, p] for p in lists]

    def advance(cursor: list, item: int) -> None:
        cursor[1] = bisect_left(cursor[2].items, item, cursor[1])
        cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else math.inf

    while True:
        cursors = sorted((c for c in cursors if c[0] < math.inf), key=lambda c: c[0])
        bound, pivot = 0.0, None
        for c in cursors:
            bound += c[2].upper
            if bound >= least:
                pivot = c[0]
                break
        if pivot is None:
            return out
        ahead = [c for c in cursors if c[0] <= pivot]
        places = [bisect_left(c[2].items, pivot, c[1]) for c in ahead]
        inside = [(c, i // BLOCK) for c, i in zip(ahead, places) if i < len(c[2].items)]
        if sum(c[2].block_upper[k] for c, k in inside) < least:
            # nothing up to the end of the nearest block, or the next list's item, can reach the threshold
            ends = [c[2].items[min((k + 1) * BLOCK, len(c[2].items)) - 1] + 1 for c, k in inside]
            ends += [c[0] for c in cursors if c[0] > pivot]
            target = max(min(ends), pivot + 1)
            for c in ahead:
                advance(c, target)
        elif cursors[0][0] == pivot:
            score = sum(c[2].impacts[c[1]] for c in ahead)
            if score >= least:
                out.append((pivot, score))
            for c in ahead:
                advance(c, pivot + 1)
        else:
            for c in ahead:
                advance(c, pivot)


def hopeful_passages(piece: np.ndarray, term: np.ndarray, index: ItemIndex, least: float):
    """``(passage, its terms)`` wherever the bound of some block of items reaches ``least``."""
    first = np.flatnonzero(np.diff(piece, prepend=-1))
    edges = np.append(first, len(piece))
    for i in range(0, len(first), 1000):
        low, high = edges[i], edges[min(i + 1000, len(first))]
        bound = np.add.reduceat(index.range_upper[term[low:high]], first[i:i + 1000] - low, axis=0).max(axis=1)
        for k in (i + np.flatnonzero(bound >= least - 1e-4)).tolist():
            yield int(piece[edges[k]]), term[edges[k]:edges[k + 1]]


def leaks_in(words: Words, index: ItemIndex, least_score: float, least_overlap: float) -> dict:
    """``(row, item): (score, question share, answer share)`` for every verified leak."""
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    if not index.items:
        return found
    stride = index.stride
    place = np.minimum(np.searchsorted(index.hashes, words.hashes), len(index.hashes) - 1)
    known = np.flatnonzero(index.hashes[place] == words.hashes)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[known]
    first_piece = np.append(0, np.cumsum(np.diff(words.bounds) // stride + 1))
    nth = (known - words.bounds[row]) // stride
    pairs = first_piece[row] + nth << 32 | place[known]
    pairs = np.sort(np.concatenate((pairs, (pairs - (1 << 32))[nth > 0])))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    for p, terms in hopeful_passages(pairs >> 32, pairs & 0xFFFFFFFF, index, least_score):
        r = int(np.searchsorted(first_piece, p, "right")) - 1
        at = int(words.bounds[r] + (p - first_piece[r]) * stride)
        passage = None
        for n, score in block_max_wand([index.postings[t] for t in terms], least_score):
            if passage is None:
                text = words.hashes[at:min(at + 2 * stride, int(words.bounds[r + 1]))].tolist()
                passage = {size: {tuple(text[i:i + size]) for i in range(len(text) - size + 1)}
                           for size in range(1, SHINGLE + 1)}
            item = index.items[n]
            share = lambda part: sum(s in passage[len(s)] for s in part) / len(part) if part else 1.0
            whole = item.question | item.answer
            if share(whole) >= least_overlap and min(share(item.question), share(item.answer)) >= least_overlap / 2:
                result = (score, share(item.question), share(item.answer))
                found[r, item.item_id] = max(found.get((r, item.item_id), result), result)
    return found


def item_terms(batches):
    """Items that have words, with their number of words and the different ones."""
    for batch in batches:
        words = split_words(*text_bytes(batch.column("text")), LOWER_VALUES, PARTS_WORDS)
        length = np.diff(words.bounds)
        terms = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        whole = pa.record_batch([*batch.columns, pa.array(length, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                                ["part", "item", "text", "length", "terms"])
        yield whole.filter(pa.array(length > 0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text", least_score: float = 0.5,
               least_overlap: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``score`` is the passage's BM25 score as a share of the item's own;
    ``question_overlap`` and ``answer_overlap`` are the shares of five-word runs
    found in the passage.  A leak holds ``least_overlap`` of the item's runs and
    half that share of its question and of its answer.  Case and punctuation
    are ignored; NULL and wordless documents and items never match.  Equal
    items are reported each, and so are repeated rows of ``docs``.  A missing id
    stays NULL in the result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // PASS_BYTES))
    terms = items.select(F.pmod(F.xxhash64("item", "text"), F.lit(parts)).alias("part"), "item", "text").mapInArrow(
        item_terms, "part long, item long, text string, length long, terms array<long>")
    size = terms.agg(F.count("*").alias("items"), F.avg("length").alias("mean")).first()
    frequency = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held_by"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def search(part: int) -> DataFrame:
        chosen = terms.where(F.col("part") == part)  # about PASS_BYTES of text, and so are its words
        held = sorted((stride_for(r.length), r.item is not None, r.item or 0, r.text)
                      for r in chosen.select("item", "text", "length").collect())
        words = frequency.join(chosen.select(F.explode("terms").alias("term")), "term", "left_semi").toArrow()
        rarity = Rarity(size["items"], size["mean"], dict(zip(
            words["term"].to_numpy().view(np.uint64).tolist(), words["held_by"].to_pylist())))
        indexes = []
        for _, alike in groupby(held, key=lambda r: r[0]):
            alike = [(item if known else None, text) for _, known, item, text in alike]
            indexes += [build_index(alike[i:i + INDEX_ITEMS], rarity) for i in range(0, len(alike), INDEX_ITEMS)]
        shared = spark.sparkContext.broadcast(indexes)

        def run(batches):
            for batch in batches:
                words = split_words(*text_bytes(batch.column("text")), LOWER_VALUES, PARTS_WORDS)
                found = {}
                for index in shared.value:
                    found |= leaks_in(words, index, least_score, least_overlap)
                ids = batch.column("id")
                yield pa.record_batch(
                    [ids.take(pa.array([r for r, _ in found], pa.int64())), pa.array([i for _, i in found], pa.int64())]
                    + [pa.array([v[k] for v in found.values()], pa.float64()) for k in range(3)],
                    [id_column, item_column, "score", "question_overlap", "answer_overlap"])

        return rows.mapInArrow(run, f"`{id_column}` long, `{item_column}` long, score double, question_overlap double, "
                                    "answer_overlap double")

    return reduce(DataFrame.unionAll, [search(part) for part in range(parts)])


def leak_report(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
