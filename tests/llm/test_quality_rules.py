import math
import random
import re

import pytest

from stellate.llm.quality_rules import judge_quality


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_counts_and_verdict(spark):
    """Invented texts in one language, some with repeats, signs or no language, and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "and", "is"] + ["w" + "".join(rng.choices("aeioné", k=4)) for _ in range(8)])
    prose = lambda n: "".join(word() + rng.choice([" ", " ", ", ", ". ", "\n", "\t "]) for _ in range(n))
    texts = {i: prose(rng.randrange(1, 200)) for i in range(60)}
    line = prose(12).replace("\n", " ") + "\n"
    texts |= {100 + i: prose(80) + line * i + prose(60) for i in range(6)}
    texts |= {200: None, 201: "", 202: " \n", 203: "a " * 40, 204: "a b c d e " * 3, 205: "| 12 | $ 9 |\n" * 3 + "#%& 123 " * 60,
              206: " ".join(str(rng.random()) for _ in range(200)), 207: "x\n x\nx\n\n\n", 208: "a b c d e f " + "a b c d e"}
    rows = [(k, v, None if k % 9 == 0 else "en", 1) for k, v in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert {k: tuple(r)[1:7] for k, r in got.items()} == {k: expected(t) for k, t in texts.items()}
    assert not got[205].kept and not got[206].kept and got[206].kind_distance > 0.3
    assert all(got[i].kept for i in range(60) if not got[i].base_failed)
    assert all(0 <= r.kind_distance <= 1 and not math.isnan(r.word_distance) for r in got.values())
    assert judge_quality(docs.where("false")).count() == 0


def test_distance_of_known_histograms(spark):
    from pyspark.sql import functions as F

    from stellate.llm.quality_rules import distance
    h = lambda *x: F.array(*map(F.lit, x))
    row = spark.range(1).select(distance(h(1, 1), h(5, 5)), distance(h(3, 0), h(0, 2)),
                                distance(h(1, 0), h(1, 1))).first()
    assert tuple(row) == pytest.approx((0, 1, math.sqrt(0.5 * (math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5))))
