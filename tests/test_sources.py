"""Reading and writing sources: text round trips and spreading small inputs."""

import os

import pytest
from pyspark.sql import functions as F

from stellate.sources.ingest import as_text, drop_columns, read_source, write_text_copy

# Awkward text values, made up for the test: separators, quotes, accents,
# surrounding blanks, an empty string and a NULL.
ROWS = [
    ("1", 'Bonn, "Nord"', "Köln ", " ünd"),
    ("2", "", None, "a,b,c"),
    ("3", "x" * 5000, '""', "tab\tinside"),
]


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet"])
def test_text_round_trip(spark, workdir, fmt):
    df = spark.createDataFrame(ROWS, "id string, a string, b string, c string")
    path = write_text_copy(df, os.path.join(workdir, fmt), fmt)
    back = read_source(spark, path, fmt, schema=df.schema if fmt == "json" else None)
    expected = df
    if fmt == "csv":
        expected = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_filter_applies_to_raw_text(spark, workdir):
    df = spark.createDataFrame([("a", "null"), ("b", None), ("c", "x")], "k string, p string")
    path = os.path.join(workdir, "src")
    df.write.parquet(path)
    kept = read_source(spark, path, "parquet", "p <> 'null'")
    assert [r["k"] for r in kept.collect()] == ["c"]
    assert read_source(spark, path, "parquet", "  ").count() == 3


def test_drop_columns_exact_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, B int, c int")
    assert drop_columns(df, " a ,b, zz").columns == ["B", "c"]
    assert drop_columns(df, ["c"]).columns == ["a", "B"]


def test_timestamps_render_as_text(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2021-04-14 03:49:31' AS t, 5 AS n")
    assert as_text(df).collect()[0] == ("2021-04-14 03:49:31", "5")


def test_line_breaks_in_csv_values_survive(spark, workdir):
    df = spark.createDataFrame([("a\nb", "1"), ('"q"\r\n,', "2")], "x string, y string")
    path = write_text_copy(df, os.path.join(workdir, "lines"), "csv")
    back = read_source(spark, path, "csv", options={"multiLine": "true"})
    assert sorted(back.collect()) == sorted(df.collect())
