import random

import numpy as np
import xxhash

from stellate.llm.simhash import near_duplicate_groups, trie_self_join


def expected(texts, width=4, budget=4):
    """Fingerprints bit by bit, and links from comparing all pairs."""
    prints = {}
    for k, t in texts.items():
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").encode().split()
        shingles = [b" ".join(w[i:i + width]) for i in range(max(1, len(w) - width + 1))] if w else []
        h = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    label = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= budget and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {k: (f"{prints[k]:016x}", label[k]) for k in texts}


def invented_texts():
    """Invented texts: unrelated ones, chains of small edits, copies, short and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(5))
    texts = {i: " ".join(word() for _ in range(rng.randrange(1, 60))) for i in range(50)}
    base = [word() for _ in range(400)]
    for i in range(30):
        base[rng.randrange(400)] = word()
        texts[100 + i] = " ".join(base)
    return texts | {200: None, 201: "", 202: " \n", 203: "One two", 204: "one  TWO", 205: texts[7], 206: "one two three"}


def test_matches_brute_force(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, print int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == expected(texts)
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_trie_join_links_all_close_values():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 3), dtype=np.uint64)
    values = np.unique(base[rng.integers(0, 30, 600)] ^ np.bitwise_xor.reduce(flips, axis=1))
    root = trie_self_join(values, np.zeros(len(values), np.int64), 4)
    want = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    for _ in values:
        want = np.where(close, want[None, :], len(values)).min(axis=1)
    assert root.tolist() == want.tolist()


def test_rows_without_id_and_repeated_rows(spark):
    alone, base = "nobody else writes this text here", " ".join(f"word{i}" for i in range(300))
    rows = [(None, alone), (None, base), (7, base + " more"), (7, base + " more"), (9, base), (9, "quite another text there")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = expected({i: t for i, (_, t) in enumerate(rows)})
    label = {g: min((rows[i][0] for i, (_, x) in prints.items() if x == g and rows[i][0] is not None), default=None)
             for _, g in prints.values()}
    want = [(rows[i][0], p, label[g]) for i, (p, g) in prints.items()]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {(r.doc_id, r.component_id) for r in got} >= {(None, None), (None, 7), (9, 7)}
