"""Join columns and date orders of small tables made up for the test."""

from stellate.operators.discovery import date_orders, join_columns


def links(tables):
    return sorted(tuple(r) for r in join_columns(tables).collect())


def test_columns_link_to_the_smallest_key_that_holds_all_their_values(spark):
    nation = spark.createDataFrame([(1, "A", None), (2, "B", 1), (3, "C", 1)], "id int, name string, rank int")
    wide = spark.createDataFrame([(i, str(i)) for i in range(1, 9)], "id long, code string")
    people = spark.createDataFrame([(10, 2, "B", "2"), (11, 2, "C", None), (12, None, "B", "3")],
                                   "id long, nation long, name string, code string")
    assert links({"nation": nation, "wide": wide, "people": people}) == [
        ("nation", "id", "wide", "id", 3, 3 / 8), ("nation", "rank", "wide", "id", 1, 1 / 8),
        ("people", "code", "wide", "code", 2, 2 / 8), ("people", "name", "nation", "name", 2, 2 / 3),
        ("people", "nation", "nation", "id", 1, 1 / 3)]


def test_keys_with_nulls_or_repeats_and_empty_columns_do_not_link(spark):
    a = spark.createDataFrame([(1, None), (1, None)], "x int, y string")
    b = spark.createDataFrame([(1,), (None,)], "x int")
    assert links({"a": a, "b": b}) == []
    assert links({"a": a.where("false"), "b": b.where("false")}) == []
    assert links({"a": a.selectExpr("1.5 as z")}) == []


def test_date_orders(spark):
    rows = [("12/31/2020", "31.12.2020", "1-2-2020", "13/13/2020"), (" 1/2/2020 5:30", "1.2.2020", "2-1-2020", "31/12/2020"),
            ("2/30/2020", None, "x 1-2-2020", "12/31/2020"), ("1/2-2020", "", "1-2-20", None)]
    found = {tuple(r) for r in date_orders(spark.createDataFrame(rows, "a string, b string, c string, d string")).collect()}
    assert found == {("a", "/", 1, 0, 1, 1, "month_first"), ("b", ".", 0, 1, 1, 0, "day_first"),
                     ("c", "-", 0, 0, 2, 0, "undecidable"), ("d", "/", 1, 1, 0, 1, "mixed")}
