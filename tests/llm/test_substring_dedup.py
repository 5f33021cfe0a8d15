import random
from collections import Counter
from functools import partial

import numpy as np

from stellate.llm import substring_dedup
from stellate.llm.fm_index import FMIndex
from stellate.llm.repeats import INDEX_UNITS, mark_repeats
from stellate.llm.substring_dedup import drop_repeated_passages


def expected(texts, length):
    """Count every window of the corpus and cut those counted twice."""
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    spots = lambda w: [tuple(w[i:i + length]) for i in range(len(w) - length + 1)]
    count = Counter(x for w in words.values() for x in spots(w))
    out = {}
    for k, w in words.items():
        gone = {j for i, x in enumerate(spots(w)) if count[x] > 1 for j in range(i, i + length)}
        out[k] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    return out


def invented_texts(seed):
    """Invented word texts with copies, shared passages, periodic runs and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice(["da", "é", "no", "x1", "Vor"]) + rng.choice([" ", "\n", "  ", "\t"])
                              for _ in range(n))
    passage, copied = prose(52), prose(300)
    near = copied.split()
    texts = {i: prose(rng.randrange(0, 200)) for i in range(40)} | {100 + i: copied for i in range(4)}
    texts |= {200 + i: " ".join(near[:i * 31] + ["new"] + near[i * 31 + 1:]) for i in range(8)}
    texts |= {300 + i: prose(20) + passage + prose(20) for i in range(4)}
    return texts | {400: None, 401: "", 402: "no " * 90, 403: "a b " * 40, 404: " \n", 405: prose(20_000),
                    406: passage + "  " + passage, 407: " ".join("w%d" % i for i in range(36)),
                    408: "same " * 35, 409: "once " * 36}


def test_matches_brute_force(spark):
    for seed, length in ((1, 35), (2, 35), (3, 20), (5, 120)):
        texts = invented_texts(seed)
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs, length=length).collect()}
        assert got == expected(texts, length)
    assert drop_repeated_passages(docs.where("false")).count() == 0


def test_crowded_anchors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "mark_repeats", partial(mark_repeats, anchor_segments=2, block_bytes=9000))
    texts = invented_texts(4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs).collect()}
    assert got == expected(texts, 35)


def test_a_passage_quoted_everywhere_fits_the_index(spark, monkeypatch):
    """Invented documents that all quote one passage amid words of their own."""
    def watched(*args, index, **options):
        def small_index(segments, length):
            assert len(segments.units) < 2 * INDEX_UNITS
            return index(segments, length)

        return mark_repeats(*args, index=small_index, **options)

    monkeypatch.setattr(substring_dedup, "mark_repeats", watched)
    rng = random.Random(6)
    own = lambda: " ".join(str(rng.randrange(10**12)) for _ in range(30))
    passage = " ".join("w%d" % i for i in range(40))
    texts = {i: f"{own()} {passage} {own()}" for i in range(5000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.n_removed for r in drop_repeated_passages(docs).collect()} == {40}


def test_matching_statistics_against_search():
    rng = np.random.default_rng(5)
    texts = [list(rng.integers(1, 4, n)) for n in (1, 5, 30, 40, 40, 12)] + [[1, 1, 1, 1, 1, 1]]
    times = np.array([1, 1, 1, 2, 1, 1, 1])
    bounds = np.cumsum([0] + [len(t) for t in texts])
    found = FMIndex(np.concatenate(texts).astype(np.int32), bounds, times).matching_statistics()

    def count(piece):
        return sum(n * (t[i:i + len(piece)] == piece) for t, n in zip(texts, times) for i in range(len(t)))

    want = [next(m for m in range(len(t) - i, -1, -1) if m == 0 or count(t[i:i + m]) >= 2)
            for t in texts for i in range(len(t))]
    assert found.tolist() == want
