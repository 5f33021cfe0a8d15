import hashlib
import random
from functools import partial

from stellate.llm import suffix_merge
from stellate.llm.repeats import mark_repeats
from stellate.llm.suffix_merge import drop_repeated_bytes


def expected(texts, length):
    """Check every window of every document against all earlier documents."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        raw = (text or "").encode()
        windows = [raw[i:i + length] for i in range(len(raw) - length + 1)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + length)}
        seen.update(windows)
        out[doc_id] = (len(raw), len(gone), bytes(b for j, b in enumerate(raw) if j not in gone))
    return out


def invented_texts(seed):
    """Invented texts with copies, shared passages, periodic runs and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcé \n") for _ in range(n))
    passage, copied = prose(70), prose(400)
    texts = {i: prose(rng.randrange(0, 300)) for i in range(40)}
    texts |= {100 + i: copied for i in range(5)}
    texts |= {200 + i: copied[:i * 40] + "X" + copied[i * 40 + 1:] for i in range(8)}
    texts |= {300 + i: prose(30) + passage + prose(30) for i in range(5)}
    return texts | {400: None, 401: "", 402: "a" * 500, 403: "a" * 49, 404: "ab" * 90, 405: "a" * 60,
                    406: passage + passage, -7: passage[:55], 407: prose(9000), 408: "b" + passage + copied}


def test_matches_brute_force(spark):
    for seed in (1, 2):
        texts = invented_texts(seed)
        docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, block string")
        rows = drop_repeated_bytes(docs).collect()
        want = expected(texts, 50)
        got = {r.doc_id: (r.n_bytes, sum(s.stop - s.start for s in r.spans), bytes(r.kept)) for r in rows}
        assert got == want
        for r in rows:
            assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_odd_window_length_and_empty_table(spark):
    texts = invented_texts(3)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: hashlib.sha256(r.kept).digest() for r in drop_repeated_bytes(docs, length=33).collect()}
    assert got == {k: hashlib.sha256(v[2]).digest() for k, v in expected(texts, 33).items()}
    assert drop_repeated_bytes(docs.where("false")).count() == 0


def test_crowded_anchors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_merge, "mark_repeats", partial(mark_repeats, anchor_segments=2, block_bytes=5000))
    texts = invented_texts(4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, sum(s.stop - s.start for s in r.spans), bytes(r.kept))
           for r in drop_repeated_bytes(docs).collect()}
    assert got == expected(texts, 50)


def test_long_windows_and_rows_without_id(spark, monkeypatch):
    monkeypatch.setattr(suffix_merge, "mark_repeats", partial(mark_repeats, block_bytes=5000))
    texts = invented_texts(5)
    texts[-99] = texts[100] + texts[300]
    docs = spark.createDataFrame([(None if k == -99 else k, v) for k, v in texts.items()], "doc_id long, text string")
    for length in (50, 120):
        got = {-99 if r.doc_id is None else r.doc_id: bytes(r.kept)
               for r in drop_repeated_bytes(docs, length=length).collect()}
        assert got == {k: v[2] for k, v in expected(texts, length).items()}
