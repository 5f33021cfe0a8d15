"""Score texts with a smoothed word-bigram model run as a backoff automaton.

The model has one state per known word, one for the start of a text and a root.
A state has an arc for each word seen after it; any other word takes the
failure arc, which costs the state's backoff weight and leads to the root.  One
left-to-right pass carries the state and adds up log-probabilities.

Counts cover the whole training part of the corpus and never meet in one place.
Documents are dealt into blocks; each block asks for the counts of the n-grams
it holds, once each, and builds the part of the automaton that its texts can
reach.  Probabilities are Dirichlet-smoothed: with backoff strength ``k``, a
word ``w`` after ``v`` has ``(c(vw) + k p(w)) / (c(v) + k)``, and ``p(w)`` gives
unseen words the share that absolute discounting takes from the seen ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.anchors import MIX, mixed
from stellate.llm.repeats import into_blocks, pack, unpack
from stellate.llm.texts import LOWER_VALUES, split_words, text_bytes
from stellate.sources.storage import stage

BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 12 << 20
#: Text split into words in one go.
SPLIT_BYTES = 1 << 20
#: Words scored in one go; longer texts continue in the state the last word led to.
PIECE = 2048
START, END = np.uint64(0x1234567), np.uint64(0x89ABCDE)
_ONE = np.uint64(1)


class Totals(NamedTuple):
    """Training tokens, distinct ones, and those met once and twice."""

    tokens: int
    types: int
    once: int
    twice: int


class Tokens(NamedTuple):
    """Every document's words and one end token, as positions in the block's n-grams.

    ``grams`` holds ``words`` sorted word keys (even), then the sorted pair keys
    (odd); ``word`` and ``pair`` point into it for each token, ``bounds``
    delimits documents.
    """

    grams: np.ndarray
    words: int
    word: np.ndarray
    pair: np.ndarray
    bounds: np.ndarray


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and each key's place among them in 32 bits."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    keys = keys[new]
    rank = np.cumsum(new, dtype=np.int32)
    rank -= 1
    place = np.empty(len(order), np.int32)
    place[order] = rank
    return keys, place


def hashed_words(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each row's begin; where words stand in the text is not kept."""
    data, ends = text_bytes(column)
    rows = len(ends) - 1
    hashes, starts = [np.empty(0, np.uint64)], np.zeros(rows + 1, np.int64)
    first = 0
    while first < rows:
        last = max(int(np.searchsorted(ends, ends[first] + SPLIT_BYTES, "right")) - 1, first + 1)
        words = split_words(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], LOWER_VALUES)
        starts[first + 1:last + 1] = starts[first] + words.bounds[1:]
        hashes.append(words.hashes)
        first = last
    return np.concatenate(hashes), starts


def read_tokens(column: pa.ChunkedArray) -> Tokens:
    hashes, starts = hashed_words(column)
    rows = len(starts) - 1
    bounds = starts + np.arange(rows + 1)
    keys = np.full(bounds[-1], END, np.uint64)
    inside = np.ones(len(keys), bool)
    inside[bounds[1:] - 1] = False
    keys[inside] = hashes
    del hashes, inside
    pairs = np.empty_like(keys)
    pairs[1:] = keys[:-1]
    pairs[bounds[:-1]] = START
    pairs *= MIX
    pairs += keys
    pairs = mixed(pairs)
    pairs |= _ONE
    keys &= ~_ONE
    names, word = distinct(keys)
    del keys
    grams, pair = distinct(pairs)
    pair += len(names)
    return Tokens(np.concatenate((names, grams)), len(names), word, pair, bounds)


def score_tokens(tokens: Tokens, count: np.ndarray, totals: Totals, strength: float) -> np.ndarray:
    """Walk the automaton over all documents together; the log10 probability of each."""
    n, bounds, known = tokens.words, tokens.bounds, count[:tokens.words]
    discount = (totals.once + 1) / (totals.once + 2 * totals.twice + 2)
    seen = np.maximum(known, 1) - discount
    unseen = discount * totals.types if totals.tokens else 1
    root = np.where(known > 0, seen, unseen) / max(totals.tokens, 1)  # the root's arc for each word
    # States: the word just read, n for the start of a text, n + 1 for the root
    context = np.concatenate((known, [known[np.searchsorted(tokens.grams[:n], END & ~_ONE)] if n else 0, 0])) + 0.0
    failure = np.log10(strength / (context + strength))
    failure[-1] = 0
    root_log = np.log10(root)
    size = np.diff(bounds)
    pieces = -(-size // PIECE)
    owner = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = bounds[owner] + nth * PIECE
    stop = np.minimum(at + PIECE, bounds[owner + 1])
    order = np.argsort(at - stop, kind="stable")  # longest first, so that active pieces stay in front
    owner, at, stop = owner[order], at[order], stop[order]
    last = tokens.word[np.maximum(at - 1, 0)]
    state = np.where(at == bounds[owner], n, np.where(count[last] > 0, last, n + 1))
    score = np.zeros(len(owner))
    active = np.searchsorted(at - stop, -np.arange((stop - at).max(initial=0)), "left")
    for live in active:
        here, now = at[:live], state[:live]
        word, pair = tokens.word[here], count[tokens.pair[here]]
        arc = np.log10((pair + strength * root[word]) / (context[now] + strength))
        score[:live] += np.where((pair > 0) & (now <= n), arc, failure[now] + root_log[word])
        state[:live] = np.where(count[word] > 0, word, n + 1)
        at[:live] += 1
    return np.bincount(owner, score, len(size))


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                strength: float = 200.0) -> DataFrame:
    """Train on the documents where ``training`` holds and score every document.

    Returns the id, ``training``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (an add-one unigram model, for
    comparison) and ``score``, both log10 probabilities of the text and its end.
    A-Z are lower-cased.  NULL and blank texts are just an end token.  Without
    training texts every token is unknown.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    blocks, total, home = into_blocks(rows, "id", "text", BLOCK_BYTES)
    buckets = max(1, -(-total // BUCKET_BYTES))

    def parts_of(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = ((grams >> _ONE) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def ask(table: pa.Table) -> pa.Table:
        tokens = read_tokens(table["text"])
        learn = np.repeat(table["training"].to_numpy(), np.diff(tokens.bounds))
        n = len(tokens.grams)
        count = np.bincount(tokens.word[learn], minlength=n).astype(np.uint32)
        count += np.bincount(tokens.pair[learn], minlength=n).astype(np.uint32)
        order, cut = parts_of(tokens.grams)
        grams, count = tokens.grams[order], count[order]
        some = np.flatnonzero(np.diff(cut))
        return pa.table({
            "bucket": pa.array(some), "block": pa.array(np.full(len(some), table[home][0].as_py())),
            "grams": pa.array([pack(grams[cut[i]:cut[i + 1]]) for i in some], pa.binary()),
            "count": pa.array([pack(count[cut[i]:cut[i + 1]]) for i in some], pa.binary())})

    def total_counts(table: pa.Table) -> pa.Table:
        grams, sizes = unpack(table["grams"], np.uint64)
        names, place = distinct(grams)
        del grams
        count = np.bincount(place, unpack(table["count"], np.uint32)[0], len(names)).astype(np.int64)
        words = count[names & _ONE == 0]
        first = np.arange(table.num_rows) == 0  # the bucket's totals stand in one of its rows
        cuts = np.cumsum(sizes)[:-1]
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "count": pa.array([pack(x) for x in np.split(count[place], cuts)], pa.binary()),
            "tokens": words.sum() * first, "types": (words > 0).sum() * first,
            "once": (words == 1).sum() * first, "twice": (words == 2).sum() * first})

    asked = blocks.groupBy(home).applyInArrow(ask, "bucket long, block long, grams binary, count binary")
    counted, _ = stage(asked.groupBy("bucket").applyInArrow(
        total_counts, "block long, bucket long, count binary, tokens long, types long, once long, twice long"),
        "ngram_counts")
    totals = Totals(*(x or 0 for x in counted.agg(*[F.sum(c) for c in Totals._fields]).first()))

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = read_tokens(table["text"])
        order, _ = parts_of(tokens.grams)
        count = np.zeros(len(order), np.int64)
        count[order] = unpack(replies.sort_by("bucket")["count"], np.int64)[0]
        del order
        size, own = np.diff(tokens.bounds), count[:tokens.words]
        base = np.log10((own + 1) / (totals.tokens + totals.types + 1))  # of each distinct word
        return pa.table({
            id_column: table["id"], "training": table["training"], "n_tokens": size,
            "n_known": np.add.reduceat((own > 0)[tokens.word], tokens.bounds[:-1], dtype=np.int64),
            "train_tokens": np.full(len(size), totals.tokens),
            "base_score": np.add.reduceat(base[tokens.word], tokens.bounds[:-1]),
            "score": score_tokens(tokens, count, totals, strength)})

    return blocks.groupBy(home).cogroup(counted.select("block", "bucket", "count").groupBy("block")).applyInArrow(
        score, f"`{id_column}` long, training boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def corpus_language_scores(spark, data_dir: str) -> DataFrame:
    """Log-probability of every document under a bigram model that a seventh of them had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
