import random

import numpy as np

from stellate.llm import decontamination
from stellate.llm.decontamination import block_max_wand, build_index, find_leaks, item_words


def invented_items(rng, n):
    word = lambda: rng.choice(["the", "of", "and", "is"]) if rng.random() < 0.4 else "".join(rng.choices("aeilmnost", k=6))
    sentence = lambda k: " ".join(word() for _ in range(k)).capitalize() + "."
    return [sentence(rng.randrange(8, 25)) + " " + sentence(rng.randrange(3, 12)) for _ in range(n)], sentence


def test_wand_returns_all_items_above_the_threshold():
    rng = random.Random(1)
    texts, sentence = invented_items(rng, 300)
    index = build_index(list(enumerate(texts)))
    place = {h: i for i, h in enumerate(index.hashes.tolist())}
    for k in range(60):
        query = (texts[k] if k % 2 else "") + sentence(60) + texts[-k][:40]
        terms = {place[h] for h in item_words([query])[0] if h in place}
        for least in (0.05, 0.2, 0.6):
            scores = np.zeros(len(texts))
            for t in terms:
                scores[index.postings[t].items] += index.postings[t].impacts
            got = dict(block_max_wand([index.postings[t] for t in terms], least))
            assert sorted(got) == np.flatnonzero(scores >= least).tolist()
            assert all(abs(scores[i] - s) < 1e-9 for i, s in got.items())


def test_planted_items_are_found_and_nothing_else(spark):
    """Invented documents, some with whole, altered or partial benchmark items."""
    rng = random.Random(2)
    texts, sentence = invented_items(rng, 120)
    prose = lambda k: " ".join(sentence(12) for _ in range(k))
    rows, want = [(i, prose(rng.randrange(1, 40)), "x") for i in range(80)], set()
    for i in range(100):
        rows.append((100 + i, prose(rng.randrange(0, 30)) + " " + texts[i].upper() + " " + prose(rng.randrange(0, 9)), "x"))
        want.add((100 + i, i))
    rows += [(300, None, "x"), (301, "", "x"), (302, texts[5].split(". ")[0], "x"), (303, " ".join(texts[:9]), "x")]
    want |= {(303, i) for i in range(9)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(list(enumerate(texts)) + [(500, None), (501, " . ")], "item_id long, text string")
    got = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert find_leaks(docs, items.where("false")).count() == find_leaks(docs.where("false"), items).count() == 0


def test_unrelated_long_items_change_nothing(spark):
    """Invented documents that hold whole items, or all pieces of one far apart."""
    rng = random.Random(4)
    texts, sentence = invented_items(rng, 30)
    filler = lambda: " ".join(sentence(12) for _ in range(12))
    rows = [(i, f"{filler()} {t} {filler()}") for i, t in enumerate(texts)]
    for i, t in enumerate(texts):
        words = t.split()
        rows.append((100 + i, " ".join(" ".join(words[k:k + 7]) + " " + filler() for k in range(0, len(words), 7))))
    docs = spark.createDataFrame(rows + [(None, texts[3]), (7, rows[7][1])], "doc_id long, text string")
    leaks = lambda items: sorted((r.doc_id is None, r.doc_id or 0, r.item_id) for r in find_leaks(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    items = list(enumerate(texts))
    want = sorted([(False, i, i) for i in range(30)] + [(False, 7, 7), (True, 0, 3)])
    assert leaks(items) == leaks(items + [(900, " ".join(sentence(15) for _ in range(200)))]) == want


def test_a_benchmark_searched_in_parts_gives_the_same_scores(spark, monkeypatch):
    rng = random.Random(5)
    texts, sentence = invented_items(rng, 60)
    docs = spark.createDataFrame([(i, sentence(40) + " " + t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    whole = {tuple(r) for r in find_leaks(docs, items).collect()}
    monkeypatch.setattr(decontamination, "PASS_BYTES", 3000)
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 7)
    assert {tuple(r) for r in find_leaks(docs, items).collect()} == whole and len(whole) >= 60
