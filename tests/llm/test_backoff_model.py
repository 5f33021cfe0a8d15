import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stellate.llm.backoff_model import PIECE, score_texts


def expected(texts, training, k):
    """The same model from plain dictionaries, one word at a time."""
    tokens = {i: [w.lower() for w in (t or "").split()] + [None] for i, t in texts.items()}
    learn = [tokens[i] for i in texts if i in training]
    word = Counter(w for t in learn for w in t)
    pair = Counter(p for t in learn for p in zip(["<start>"] + t, t))
    n, types = sum(word.values()), len(word)
    once, twice = (sum(c == m for c in word.values()) for m in (1, 2))
    d = (once + 1) / (once + 2 * twice + 2)
    p = lambda w: (word[w] - d) / n if word[w] else (d * types / n if n else 1)
    out = {}
    for i, t in tokens.items():
        score = 0
        for v, w in zip(["<start>"] + t, t):
            c = len(learn) if v == "<start>" else word[v]
            score += math.log10((pair[v, w] + k * p(w)) / (c + k))
        out[i] = (len(t), sum(word[w] > 0 for w in t), n, sum(math.log10((word[w] + 1) / (n + types + 1)) for w in t), score)
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented word texts, with a long one and odd rows."""
    rng = random.Random(8)
    make = lambda n: " ".join(rng.choice(["the", "The", "of", "é", "w%d" % rng.randrange(90)]) for _ in range(n))
    return {i: make(rng.randrange(1, 80)) for i in range(60)} | {60: None, 61: "", 62: " \n ", 63: make(2 * PIECE + 5),
                                                                64: make(PIECE - 1), 65: "the the the"}


def test_matches_plain_model(spark, texts):
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, training int")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0, strength=5.0).collect()}
    want = expected(texts, {i for i in texts if i % 3}, 5.0)
    assert set(got) == set(want)
    for i, w in want.items():
        assert tuple(got[i])[2:5] == w[:3]
        assert got[i].base_score == pytest.approx(w[3]) and got[i].score == pytest.approx(w[4])


def test_without_training_texts_or_rows(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == len(texts) and all(r.n_known == 0 and r.score == r.base_score == 0 for r in rows)
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0
