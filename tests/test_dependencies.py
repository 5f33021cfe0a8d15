"""Dimensions found in flat tables, and type plans that grow, on rows made up for the test."""

import datetime as dt
import os
import random
from collections import Counter

from stellate.operators import build, dependencies
from stellate.operators.dependencies import choose_dimensions, determined_columns
from stellate.operators.dimensions import Dimension, extract_members
from stellate.operators.type_state import add_new_deliveries, type_changes
from stellate.plans.automatic import build_automatic_star
from stellate.sources import storage

SALES = "day string, shop int, town string, land string, item string, kind string, price double, unit string"


def sales(n=300):
    """Shops lie in towns, towns in lands; items have a kind, unknown for one of them."""
    rng = random.Random(4)
    rows = []
    for _ in range(n):
        shop, item = rng.randrange(12), rng.choice("pqrs")
        rows.append((f"d{rng.randrange(9)}", shop, f"t{shop % 6}", f"l{shop % 2}", item,
                     {"p": "food", "q": "food", "r": None, "s": "tool"}[item], rng.random(), "kg"))
    return rows


def test_finds_planted_dependencies_only(spark):
    df = spark.createDataFrame(sales(), SALES)
    found = determined_columns(df)
    assert found == {"day": set(), "shop": {"town", "land"}, "town": {"land"}, "land": set(), "item": {"kind"}, "kind": set()}
    assert choose_dimensions(df.columns, found) == [Dimension("shop", ["shop", "town", "land"]),
                                                    Dimension("item", ["item", "kind"])]
    assert determined_columns(df.where("false")) == {}


def test_equal_columns_and_columns_of_two_heads():
    columns = ["code", "a", "name", "b", "x"]
    determines = {"code": {"name", "x"}, "name": {"code", "x"}, "a": {"x"}, "b": set(), "x": set()}
    assert choose_dimensions(columns, determines) == [Dimension("code", ["code", "name", "x"])]


def test_star_restores_every_row(spark, workdir):
    rows = sales() + sales()[:5]
    wh = build_automatic_star(spark.createDataFrame(rows, SALES), f"{workdir}/star")
    back = wh.restore().select([f.split()[0] for f in SALES.split(", ")])
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_members_are_taken_from_the_values_compared(spark, workdir, monkeypatch):
    monkeypatch.setattr(storage, "shared_dir", lambda _: f"{workdir}/shared")
    read = []
    monkeypatch.setattr(build, "extract_members",
                        lambda df, attrs: read.append(df.inputFiles()) or extract_members(df, attrs))
    wh = build_automatic_star(spark.createDataFrame(sales(), SALES), f"{workdir}/star")
    assert {n: d.count() for n, d in wh.dimensions.items()} == {"shop": 12, "item": 4}
    assert len(read) == 2 and all("/column_values/" in f for files in read for f in files)
    assert [f for _, _, files in os.walk(f"{workdir}/shared") for f in files] == []


def test_star_of_rows_without_dimensions(spark, workdir):
    tables = [spark.createDataFrame(sales(), SALES).where("shop < 0"),
              spark.createDataFrame([(None, None)] * 3, "a int, b string"),
              spark.createDataFrame([(0.5,), (None,)], "a double")]
    for i, df in enumerate(tables):
        wh = build_automatic_star(df, f"{workdir}/star{i}")
        assert wh.dimensions == {} and wh.fact.columns == df.columns and wh.fact.count() == df.count()


def test_types_follow_new_files_only(spark, workdir):
    schema = spark.createDataFrame([], "file string, n string, at timestamp_ntz").schema
    files = [("b", ["1", None]), ("a", ["2", "3.5"]), ("c", ["x"]), ("d", ["4"])]

    def land(i):
        name, values = files[i]
        spark.createDataFrame([(name, v, dt.datetime(2020, 1, 1 + i)) for v in values], schema).write.parquet(
            f"{workdir}/in/{name}")
        return add_new_deliveries(spark, f"{workdir}/in", f"{workdir}/store", schema, "file", "at")

    assert [land(0), land(1)] == [["b"], ["a"]]
    assert add_new_deliveries(spark, f"{workdir}/in", f"{workdir}/store", schema, "file", "at") == []
    assert [land(2), land(3)] == [["c"], ["d"]]
    assert sorted(map(tuple, type_changes(spark, f"{workdir}/store").collect()), key=str) == [
        (1, "b", "file", None, "string"), (1, "b", "n", None, "int"), (2, "a", "n", "int", "double"),
        (3, "c", "n", "double", "string")]


def test_one_exception_among_many_rows_counts(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "REFUTING_ROWS", 20)
    rows = [(i % 700, f"n{i % 700}", i % 7, i % 3) for i in range(4200)]
    schema = "code int, name string, kind int, other int"
    whole = {"code": {"name", "kind"}, "name": {"code", "kind"}, "kind": set(), "other": set()}
    assert determined_columns(spark.createDataFrame(rows, schema)) == whole
    rows.append((5, "n5", None, 2))
    assert determined_columns(spark.createDataFrame(rows, schema)) == {
        "code": {"name"}, "name": {"code"}, "kind": set(), "other": set()}
