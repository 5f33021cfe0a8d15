"""Buckets, histories, shared dimensions and size checks on small tables made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stellate import Dimension
from stellate.operators.constellation import build_constellation
from stellate.operators.dimensions import SpecError, attach_key
from stellate.operators.history import join_valid, member_versions
from stellate.plans.orders import build_order_lines, revenue_by_priority
from stellate.sources.buckets import read_bucketed, write_bucketed
from stellate.sources.ingest import read_source, write_text_copy
from stellate.sources.sizes import if_small, memory_bytes


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_joining_equal_buckets_moves_no_rows(spark, small, workdir):
    lines, orders = build_order_lines(spark, small, f"{workdir}/star")
    joined = lines.join(orders.hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
    assert "Exchange" not in plan_of(joined) and "SortMergeJoin" in plan_of(joined)
    assert plan_of(revenue_by_priority(lines, orders)).count("Exchange") == 1
    assert joined.count() == spark.read.parquet(f"{small}/lineitem.parquet").count()


def test_buckets_keep_rows_and_odd_names(spark, workdir):
    df = spark.createDataFrame([(1, "a", [1]), (None, "b'", None), (1, None, [])], "`a key` int, `b``c` string, d array<int>")
    write_bucketed(df, f"{workdir}/it's", "a key", 3)
    key = lambda r: str(tuple(r))
    assert sorted(read_bucketed(spark, f"{workdir}/it's").collect(), key=key) == sorted(df.collect(), key=key)


def test_valid_versions_match_brute_force(spark):
    rng = random.Random(3)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(500))
    weeks = sorted({(rng.choice("ab"), rng.choice(["x", None]), day()) for _ in range(80)}, key=str)
    records = [(*w, rng.choice(["p", "q", None])) for w in weeks]
    rows = [(i, rng.choice("abc"), rng.choice(["x", None]), rng.choice([None, day(), day()])) for i in range(300)]
    versions = member_versions(spark.createDataFrame(records, "k string, l string, at date, v string"), ["k", "l"], "at", ["v"])
    stretches = {}
    for k, l, at, v in sorted(records, key=lambda r: (r[0], str(r[1]), r[2])):
        known = stretches.setdefault((k, l), [])
        if not known or known[-1][1] != v:
            known.append((at, v))
    want = []
    for i, k, l, at in rows:
        known = [(a, v) for a, v in stretches.get((k, l), []) if at and a <= at]
        after = [a for a, _ in stretches.get((k, l), []) if at and a > at]
        want.append((i, *(known[-1][::-1] if known else (None, None)), min(after, default=None) if known else None))
    df = spark.createDataFrame(rows, "i int, k string, l string, at date")
    got = join_valid(df, versions, ["k", "l"], "at").select("i", "v", "valid_from", "valid_to")
    assert sorted(map(tuple, got.collect())) == want
    assert join_valid(df.where("at is null"), versions, ["k", "l"], "at").columns[-3:] == ["v", "valid_from", "valid_to"]


def test_facts_share_stored_dimensions(spark, workdir):
    a = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "place string, n int")
    b = spark.createDataFrame([("y", "t"), (None, "u")], "place string, note string")
    wh = build_constellation({"a": a, "b": b}, [Dimension("place", ["place"])], f"{workdir}/w")
    assert {tuple(r) for r in wh.dimension("place").collect()} == {(None, 0), ("x", 1), ("y", 2)}
    assert sorted(map(tuple, wh.facts["a"].collect())) == [(1, 1), (1, 1), (2, 0)]
    assert sorted(map(tuple, wh.facts["b"].collect())) == [("t", 2), ("u", 0)]
    assert {r.table_name: r.row_count for r in wh.listing().collect()} == {"a": 3, "b": 2, "place": 3}
    with pytest.raises(LookupError):
        wh.fact
    with pytest.raises(SpecError):
        build_constellation({"place": a}, [Dimension("place", ["place"])], f"{workdir}/v")
    empty = build_constellation({"a": a.where("false")}, [Dimension("place", ["place"])], f"{workdir}/e")
    assert empty.fact.count() == 0 and empty.dimension("place").count() == 0


def test_size_in_memory_decides_a_broadcast(spark, workdir):
    # one long text, many times over: a few kilobytes stored, megabytes in memory
    dim = spark.range(4000).select(F.repeat(F.lit("x"), 1000).alias("a"), F.col("id").alias("a_id"))
    size = memory_bytes(dim)
    assert size == 4000 * (16 + 2 * 8 + 1000)
    rows = spark.createDataFrame([("x",)], "a string")
    joined = lambda limit: plan_of(attach_key(rows, dim, ["a"], "a_id", size, limit))
    assert "Broadcast" in joined(size)
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString()
    assert hinted(if_small(dim, None, size)) and not hinted(if_small(dim, None, size - 1))


def test_text_copies_have_files_of_bounded_size(spark, workdir):
    df = spark.range(100, numPartitions=1).selectExpr("cast(id as string) as id", "'a\nb' as t")
    path = write_text_copy(df, f"{workdir}/csv", rows_per_file=30)
    back = read_source(spark, path, "csv", options={"multiLine": "true"})
    assert len(back.inputFiles()) == 4 and sorted(back.collect()) == sorted(df.collect())
