import random
from hashlib import sha256

from stellate.llm.merkle_manifest import check_rows

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [*row[:4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root of a list of nodes and each node's siblings, bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for path, i in zip(paths, at):
            path.append((runs[i // 3], i % 3))
        at = [i // 3 for i in at]
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def expected(rows):
    """Every row's result, from whole trees in memory."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, row[5])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: tree([r[2] for r in sorted(groups[g])]) for g in order}
    root, outer = tree([inner[g][0] for g in order])
    found = []
    for g, upper in zip(order, outer):
        for (has_id, doc_id, own, sent), lower in zip(sorted(groups[g]), inner[g][1]):
            value, beside = sent, []
            for run, place in lower + upper:
                beside += run[:place] + run[place + 1:]
                value = digest(*run[:place], value, *run[place + 1:])
            found.append((doc_id if has_id else None, own, inner[g][0], root, digest(*beside), value, value == root))
    return found


def rows_of(sizes, seed=1):
    """Invented rows per source; every third text comes back changed."""
    rng, rows = random.Random(seed), []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "é\nb", "x " * rng.randrange(2000)])
            back = text if rng.random() < 0.7 or text is None else text.replace("\n", "") + "!"
            rows.append((rng.randrange(10**6), source, rng.choice([None, "en"]), rng.randrange(99), text, back))
    return rows


def check(spark, rows, **options):
    df = spark.createDataFrame(
        [(*r, "other", 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, "
                                          "back string, leaf string, tree int").repartition(5)
    got = check_rows(df, COLUMNS, received={"text": "back"}, **options)
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(rows), key=key)


def test_matches_whole_trees(spark):
    check(spark, rows_of({None: 4, "": 1, "b": 100, "a": 28, "é": 9, "z": 3}), block_levels=2)


def test_lone_rows_repeated_rows_and_rows_without_id(spark):
    check(spark, rows_of({"only": 1}))
    rows = rows_of({"a": 5, "b": 1, "c": 1, "d": 1})
    check(spark, rows + rows[:3] + [(None, "a", None, None, None, None), (None, "a", None, None, "t", "t")])


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert check_rows(df).collect() == []
