import os
import random
from itertools import combinations

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from stellate.llm.packing import (SPLIT, best_boundaries, pack_by_length, pack_by_tokens, read_ranks,
                                  token_lengths)


def padding(lengths, counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))


def test_boundaries_are_optimal():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lengths = np.unique(rng.integers(1, 60, rng.integers(1, 10)))
        counts = rng.integers(1, 9, len(lengths))
        for k in (1, 2, 3, 5):
            found = best_boundaries(lengths, counts, lengths * counts, k)
            tries = [c for m in range(1, k + 1) for c in combinations(lengths.tolist(), m) if c[-1] == lengths[-1]]
            assert len(found) <= k
            assert padding(lengths, counts, found) == min(padding(lengths, counts, c) for c in tries)
    assert best_boundaries(np.array([], int), np.array([], int), np.array([], int), 3) == []


def test_lengths_are_those_of_the_tokenizer(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    long = "".join(rng.choice(["word", "é語", "  ", " ", "\n", "3.5%", "it's", "<|endoftext|>"]) for _ in range(90_000))
    texts = [None, "", "  \n ", "it's 3.5%", "a " * 9, long, "ab" * 40_000]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(3, "it's 3.5%", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    got = sorted((r.doc_id or 0, r.n_tokens) for r in token_lengths(docs, ranks).collect())
    assert got == sorted((i or 0, len(whole.encode_ordinary(t or ""))) for i, t, _ in rows)
    spaces = spark.createDataFrame([(1, " " * 3_000_000 + "a")], "doc_id long, text string")
    assert token_lengths(spaces, ranks).first().n_tokens > 0
    assert pack_by_tokens(docs).count() == len(rows) and pack_by_tokens(docs.where("false")).count() == 0


def test_batches_hold_every_document_once_within_budget(spark):
    rows = [(i, i % 90, i) for i in range(2000)] + [(5000, None, 1), (5001, 0, 1), (5002, 9000, 1), (None, 7, 1), (3, 3, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, size int, bucket int")
    got = pack_by_length(docs, F.col("size"), budget=500, buckets=6).toPandas()
    assert sorted(got.doc_id.fillna(-1)) == sorted(-1 if r[0] is None else r[0] for r in rows)
    assert (got.n_tokens <= got.bucket).all() and got.bucket[got.n_tokens > 0].nunique() <= 6
    size = got.groupby(["bucket", "batch"]).agg(rows=("doc_id", "size"), tokens=("batch_tokens", "max"))
    assert (size.rows * size.index.get_level_values(0) == size.tokens).all()
    assert ((size.tokens <= 500) | (size.rows == 1)).all()
    full = size[size.index.get_level_values(0) > 0]
    assert (full.rows < 500 // full.index.get_level_values(0)).groupby(level=0).sum().max() <= 1
    assert pack_by_length(docs.where("false"), F.col("size")).count() == 0
