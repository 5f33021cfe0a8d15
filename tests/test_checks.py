"""Comparing tables as multisets, and the room that comparisons take."""

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from stellate.operators.checks import multiset_difference, sum_rows
from stellate.operators.inference import value_class
from stellate.plans.ingest import multi_format_roundtrip
from stellate.sources import ingest, storage

SCHEMA = "a string, b string, c array<string>"


def test_difference_counts_repeats_and_tells_null_from_blank(spark):
    left = [("x", None, ["1"]), ("x", None, ["1"]), (None, "x", ["1"]), ("", "y", [None, "1"]), ("z", "z", None)]
    right = [("x", None, ["1"]), ("x", None, ["1"]), ("x", None, ["1"]), (None, "y", ["1", None]), ("z", "z", None)]
    a, b = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    assert tuple(multiset_difference(a, b).first()) == (5, 5, 2, 2)
    assert tuple(multiset_difference(a, a.repartition(3)).first()) == (5, 5, 0, 0)
    assert tuple(multiset_difference(a, b.limit(0)).first()) == (5, 0, 5, 0)


def test_equal_sums_spare_reading_the_first_table(spark):
    rows = [("x", None, ["1"]), ("x", None, ["1"]), (None, "x", None), ("", "y", [None, "1"])]
    a, unread = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)

    def sums(df, changed=None):
        seen = Observation()
        assert sum_rows(df, seen, changed).collect() == df.collect()
        return seen.get

    assert tuple(multiset_difference(unread, a.repartition(3), left_sums=sums(a)).first()) == (4, 4, 0, 0)
    assert tuple(multiset_difference(unread, unread, left_sums=sums(unread)).first()) == (0, 0, 0, 0)
    # Unequal rows, repeats and blanks are still compared one by one.
    for b in (a.distinct(), a.fillna("", ["b"]), a.replace("", None, ["a"]), a.limit(0)):
        assert multiset_difference(a, b, left_sums=sums(a)).first() == multiset_difference(a, b).first()
    no_blanks = {"a": F.when(F.col("a") != "", F.col("a"))}
    diff = multiset_difference(unread, a.withColumns(no_blanks), left_sums=sums(a, no_blanks))
    assert tuple(diff.first()) == (4, 4, 0, 0)


def test_format_copies_are_removed_once_compared(spark, tmp_path, monkeypatch):
    rows = [(str(i), f'a,"{i}"\n') for i in range(20)]
    spark.createDataFrame(rows, "sno string, province_state string").write.parquet(f"{tmp_path}/observations.parquet")
    monkeypatch.setattr(storage, "shared_dir", lambda _: f"{tmp_path}/work")
    found = multi_format_roundtrip(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [(f, 20, 0) for f in ("csv", "json", "orc", "parquet")]
    left = [f for _, _, files in os.walk(f"{tmp_path}/work") for f in files]
    assert left == []


def test_altered_values_of_a_copy_are_counted(spark, tmp_path, monkeypatch):
    rows = [("1", ""), ("2", None), ("2", None), (None, " b ")]
    spark.createDataFrame(rows, "sno string, province_state string").write.parquet(f"{tmp_path}/observations.parquet")
    read = ingest.read_source
    monkeypatch.setattr(ingest, "read_source", lambda spark, path, fmt, **more: read(spark, path, fmt, **more).replace(
        {"csv": "1", "orc": "2"}.get(fmt, "-"), "0", ["sno"]))
    found = multi_format_roundtrip(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("csv", 4, 1), ("json", 4, 0), ("orc", 4, 2), ("parquet", 4, 0)]


def test_classes_of_values_that_nearly_fit(spark):
    values = {"1-2-2020.csv": 5, "007": 5, "+12": 2, "2147483648": 3, "9223372036854775808": 5, "1.5e3": 4, "5.": 5,
              "2/29/2020": 0, "2/30/2020": 5, "2020-1-2T3:04": 1, "2020-1-2 24:00": 5, "12:30": 5, "": None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.k for r in df.select("v", value_class(df.v).alias("k")).collect()} == values
