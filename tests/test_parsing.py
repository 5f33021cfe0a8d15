"""Type inference and conversion rules on single text columns."""

import datetime as dt

import pytest

from stellate.functions.parsing import is_plain_date, parse_date, parse_timestamp, to_double, to_integer, to_whole
from stellate.functions.text import clean
from stellate.operators.inference import apply_types, auto_format, infer_types

# (values of one text column, expected inferred type)
CASES = [
    (["1", "42"], "int"),
    (["-5", "7"], "int"),
    ([" 7 ", "", "8"], "int"),
    (["9999999999"], "bigint"),
    (["99999999999999999999"], "string"),
    (["007", "012"], "string"),
    (["1.5", "2.25"], "double"),
    (["1", "2.5"], "double"),
    (["-1.5", "1.0E7"], "double"),
    (["1", "abc"], "string"),
    (["01/22/2020", "1/2/2020"], "date"),
    (["2020-01-22", "2020/1/2", "1-2-2020"], "date"),
    (["02/30/2020"], "string"),
    (["due 01/22/2020"], "string"),
    (["1/22/2020 17:00"], "timestamp_ntz"),
    (["1/22/2020 7:00", "1/22/2020 17:00:30"], "timestamp_ntz"),
    (["2020-02-02T23:43:02.5"], "timestamp_ntz"),
    (["1/22/2020", "1/22/2020 17:00"], "timestamp_ntz"),
    (["1/23/20 17:00"], "string"),
    ([None, "3"], "int"),
    ([None, None], "string"),
    ([], "string"),
    (["NaN", "Infinity"], "string"),
    (["1.", ".5"], "string"),
    (["1e5"], "string"),
    (["1/1/2020 24:00"], "string"),
]


@pytest.mark.parametrize("values,expected", CASES)
def test_inferred_type(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    plan = infer_types(df).collect()
    assert plan[0]["inferred_type"] == expected


def test_plan_covers_every_column_and_keeps_typed_ones(spark):
    df = spark.createDataFrame([(1, ["a"], "x", "5")], "id bigint, tags array<string>, kind string, n string")
    plan = [(r["position"], r["column_name"], r["inferred_type"]) for r in infer_types(df).orderBy("position").collect()]
    assert plan == [(0, "id", "bigint"), (1, "tags", "array<string>"), (2, "kind", "string"), (3, "n", "int")]


def test_conversion_keeps_rows_names_and_order(spark):
    rows = [(" 1 ", "1/2/2020", "x"), ("", "2020-01-03", None), (None, None, "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = auto_format(df)
    assert out.columns == ["a", "b", "c"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "date", "string"]
    got = out.collect()
    assert [r["a"] for r in got] == [1, None, None]
    assert [r["b"] for r in got] == [dt.date(2020, 1, 2), dt.date(2020, 1, 3), None]
    assert [r["c"] for r in got] == ["x", None, "y"]


def test_first_row_guess_turns_later_misfits_into_null(spark):
    df = spark.createDataFrame([("1",), ("2.5",)], "c string").coalesce(1)
    out = auto_format(df, inference="first_row")
    assert out.schema["c"].dataType.simpleString() == "int"
    assert sorted(r["c"] for r in out.collect() if r["c"] is not None) == [1]


def test_truncating_mode_cuts_toward_zero(spark):
    df = spark.createDataFrame([("12.9",), ("-1.5",), ("1.2e-05",)], "c string")
    out = auto_format(df, fractional="truncate")
    assert [r["c"] for r in out.collect()] == [12, -1, 0]


def test_overrides_and_extra_layouts(spark):
    df = spark.createDataFrame([("31.12.2020", "007"), ("1/2/2021", "40-49")], "d string, age string")
    out = auto_format(df, layouts={"d": ("dd.MM.yyyy",)}, overrides={"age": "int"})
    assert [(r["d"], r["age"]) for r in out.collect()] == [(dt.date(2020, 12, 31), 7), (dt.date(2021, 1, 2), None)]


def test_column_helpers(spark):
    df = spark.createDataFrame([("2/29/2020 7:05:09.25",), ("2/30/2020 1:00",), ("+12",), (" 3.5 ",), (None,)],
                               "t string")
    out = df.select(
        parse_timestamp(clean("t")).alias("ts"), parse_date(clean("t")).alias("d"),
        to_integer(clean("t"), 32).alias("i"), to_double(clean("t")).alias("x"), to_whole(clean("t")).alias("w"),
    ).collect()
    assert out[0]["ts"] == dt.datetime(2020, 2, 29, 7, 5, 9, 250000)
    assert out[1]["ts"] is None
    assert out[2]["i"] == 12 and out[2]["x"] == 12.0
    assert out[3]["x"] == 3.5 and out[3]["w"] == 3
    assert all(v is None for v in out[4])


def test_names_with_punctuation(spark):
    df = spark.createDataFrame([("1", "2")], "`Province/State` string, `a.b` string")
    out = auto_format(df)
    assert out.columns == ["Province/State", "a.b"]
    assert out.collect()[0] == (1, 2)


def test_types_found_over_all_rows_are_not_tested_again(spark):
    # values made up for the test, each in a column whose type it fits
    columns = {"d": ["1/2/2020", "2020-01-02", "12-31-2020", " 2020/1/2 ", "", None, "02.01.2020"],
               "t": ["1/2/2020 5:07", "2020-01-02T05:07:09.5", "1-12-2020", "2020/1/2", " ", None, "02.01.2020 05:07"],
               "n": ["1", "-2.50", "+3.0e2", "007.5", "", None, "9223372036854775807"],
               "b": ["1", "-2", "+3", "0", " ", None, "9223372036854775807"], "s": ["a", "1", "", None, "1/2/2020", "01", "5."]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    layouts = {"d": ["dd.MM.yyyy"], "t": ["dd.MM.yyyy"]}
    found = auto_format(df, layouts=layouts)
    assert [k for _, k in found.dtypes] == ["date", "timestamp_ntz", "double", "bigint", "string"]
    assert found.collect() == apply_types(df, found.dtypes, layouts=layouts).collect()
    assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_plain_dates_are_told_without_conversion_and_convert(spark):
    days = {"1/28/2020": True, "12-01-2021": True, "2020/2/3": True, "2020-10-28": True, "2/29/2020": False,
            "13/1/2020": False, "0/1/2020": False, "1/0/2020": False, "0999-1-1": False, "1-2/2020": False}
    times = {" 7:05": True, "T23:59:59.5": True, " 24:00": False, "": False}
    for values, parse, timed in ((days, parse_date, False), (
            {d + t: plain and at for d, plain in days.items() for t, at in times.items()}, parse_timestamp, True)):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        rows = df.select("v", is_plain_date("v", timed=timed).alias("plain"), parse("v").isNotNull().alias("fits")).collect()
        assert {r.v: r.plain for r in rows} == values
        assert all(r.fits for r in rows if r.plain)
