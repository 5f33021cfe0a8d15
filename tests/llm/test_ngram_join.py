import random

import numpy as np

from stellate.llm import ngram_join
from stellate.llm.ngram_join import part_keys, similar_documents, similar_sets


def expected(rows, width=3, percent=90):
    """Shingle counts and links from comparing all pairs of rows."""
    sets = []
    for _, text in rows:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({b" ".join(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {g: min((i for (i, _), x in zip(rows, label) if x == g and i is not None), default=None) for g in label}
    return [(i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, label)]


def invented(seed):
    """Invented texts: chains of small edits, a passage that many share, copies, and unrelated ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(5))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(40)]
    for start, length in ((100, 90), (200, 250), (300, 21)):
        base = [word() for _ in range(length)]
        for i in range(40):
            base[rng.randrange(length)] = word()
            rows.append((start + i, " ".join(base)))
    passage = " ".join(word() for _ in range(40))
    return rows + [(400 + i, f"{passage} {word()} {word()} " + word() * i) for i in range(30)] + rows[:3]


def check(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, name string")
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, similar_documents(df.repartition(4)).collect()), key=key) == sorted(expected(rows), key=key)


def test_matches_all_pairs(spark):
    check(spark, invented(1))


def test_groups_too_large_for_a_task(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 1500)
    check(spark, invented(2))


def test_odd_rows(spark):
    long = "word " * 3 + " ".join(map(str, range(60_000)))
    check(spark, [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "one"),
                  (None, "one two"), (None, "only here"), (4, "other text"), (4, "One two"), (8, long), (9, long + " end")])
    df = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(df).collect() == []


def test_trie_links_all_similar_sets():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60).astype(np.uint64)
    sets = [np.unique(np.append(base[rng.random(60) > 0.06], rng.integers(0, 50, rng.integers(0, 4)).astype(np.uint64)))
            for _ in range(300)]
    found = similar_sets(sets, 90)
    want = list(range(len(sets)))
    held = [set(s.tolist()) for s in sets]
    for i, a in enumerate(held):
        for j, b in enumerate(held[:i]):
            if 100 * len(a & b) >= 90 * len(a | b) and want[i] != want[j]:
                old, new = want[i], want[j]
                want = [new if x == old else x for x in want]
    same = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == g) for g in labels}
    assert same(found.tolist()) == same(want)


def test_similar_sets_share_the_key_of_a_part():
    rng = np.random.default_rng(8)
    for n in [*range(9, 40), 300, 2000]:
        for _ in range(20):
            grams = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
            a = grams[:n]
            dropped = rng.integers(0, n // 10 + 1)
            added = rng.integers(0, (100 * (n - dropped) - 90 * n) // 90 + 1)
            b = grams[dropped:n + added]
            if dropped + added:
                keys, rows = part_keys(np.append(a, b), np.array([0, n, n + len(b)]), 90)
                assert set(keys[rows == 0]) & set(keys[rows == 1])
