import random
from hashlib import sha256

from stellate.llm import conversation_trie
from stellate.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int, node string"


def expected(conversations):
    """Every prefix with its members, by plain enumeration."""
    paths = [(i, [(r or "", t or "") for r, t in turns or []]) for i, turns in conversations]
    members = {}
    for i, path in paths:
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append((i, len(path)))
    least = {p: min((i for i, _ in m if i is not None), default=None) for p, m in members.items()}
    found = []
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(r[:len(q)] == q and len(r) > len(q) for r in below)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode().split()) for q in below if q)
        ends = ",".join(str(i) for i in sorted(i for i, n in m if n == len(p) and i is not None))
        found.append((least[p], len(p), least[p[:-1]] if p else None, len(m), len(children), len(leaves), saved,
                      sha256(ends.encode()).hexdigest()))
    return found


def check(spark, conversations, shards):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in conversations], SCHEMA).repartition(3)
    key = lambda r: tuple(str(v) for v in r)
    got = sorted(map(tuple, prefix_trie(df, shards=shards).collect()), key=key)
    assert got == sorted(expected(conversations), key=key)


def invented(seed, n):
    """Invented chat turns: a few openings that most conversations share, and copies."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["a b", "hi", "", None, "é  x\ty"]))
    made = [(i, [turn() for _ in range(rng.randrange(6))]) for i in rng.sample(range(10 * n), n)]
    return made + [(10 * n + i, made[0][1] + [("user", "same")]) for i in range(n)]


def test_matches_enumeration(spark):
    for shards in (1, 7):
        check(spark, invented(shards, 60), shards)


def test_copies_over_many_shards_and_ids_over_many_rows(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_IN_ROW", 3)
    check(spark, [(i, [("user", "hello there"), ("bot", "ok")]) for i in range(90)] + [(200, [("user", "new")])], 9)


def test_long_splitters_are_cut(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SKELETON_TURNS", 16)
    long = [("user", f"turn {i}") for i in range(40)]
    check(spark, [(i, long[:20 + i % 20]) for i in range(60)], 8)


def test_odd_rows(spark):
    check(spark, [(None, None), (None, [("a", "b")]), (5, None), (5, [("a", "b")]), (5, [("a", "b")]), (3, []),
                  (8, [("user", "word " * 50_000)]), (9, [(None, None)])], 3)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
