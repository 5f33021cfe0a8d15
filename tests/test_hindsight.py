import datetime as dt

from pyspark.sql import functions as F

from stellate.plans.corrections import version_history
from stellate.plans.hindsight import monthly_figures, with_known_figures

CASES = "case_id string, country_key string, province_key string, case_day date"
REPORTS = "country_key string, province_key string, obs_date date, confirmed double, ingested_at timestamp_ntz"
CAPACITY = ("country_key string, province_key string, week_start date, beds int, icu_beds int, occupancy_rate double, "
            "reported_at timestamp_ntz, record_id long")


def day(n, hour=None):
    d = dt.datetime(2021, 1, n, hour or 0)
    return d.date() if hour is None else d


def test_a_case_sees_only_what_had_arrived(spark):
    cases = spark.createDataFrame([("a", "x", None, day(5)), ("b", "x", None, day(6)), ("c", "x", "p", day(6)),
                                   ("d", "x", None, None), ("e", None, None, day(9)), ("f", "x", None, day(9))], CASES)
    reports = spark.createDataFrame([
        ("x", None, day(3), 10.0, day(4, 23)), ("x", None, day(4), 7.0, day(5, 1)), ("x", None, day(4), 9.0, day(8, 1)),
        ("x", None, day(2), 99.0, day(8, 2)), ("x", None, day(9), 50.0, day(9, 1)), (None, None, day(1), 1.0, day(1, 1)),
        ("x", None, day(9), 1.0, None)], REPORTS)
    capacity = spark.createDataFrame([
        ("x", None, day(4), 5, None, None, day(5, 3), 1), ("x", None, day(4), 6, 2, 0.5, day(5, 3), 2),
        ("x", "p", day(4), 8, 1, 0.1, day(7, 3), 3)], CAPACITY)
    got = {r.case_id: tuple(r)[4:] for r in with_known_figures(cases, reports, capacity).collect()}
    beds, nothing = (day(4), 6, 2, 0.5), (None,) * 6
    assert got == {"a": (day(3), 10.0, None, None, None, None), "b": (day(4), 7.0, *beds), "c": nothing, "d": nothing,
                   "e": nothing, "f": (day(4), 9.0, *beds)}


def test_months_keep_what_was_known_then(spark):
    reports = spark.createDataFrame(
        [("1", "01/05/2021", "p", " X", "10", "0", "0", dt.datetime(2021, 1, 6))] * 2
        + [("2", "01/09/2021", "p", "x", "", "0", "0", dt.datetime(2021, 3, 1))],
        "sno string, observation_date string, province_state string, country_region string, confirmed string, "
        "deaths string, recovered string, ingested_at timestamp_ntz")
    change = lambda i, sno, kind, n, at: (i, sno, kind, "01/05/2021", "p", "x", n, None, None, at)
    corrections = spark.createDataFrame(
        [change(1, "1", "update", "30", dt.datetime(2021, 2, 1)), change(2, "1", "delete", None, dt.datetime(2021, 4, 2))],
        "correction_id long, sno string, change string, observation_date string, province_state string, "
        "country_region string, confirmed string, deaths string, recovered string, delivered_at timestamp_ntz")
    history = version_history(reports, corrections, "ingested_at")
    got = monthly_figures(history, F.lit(dt.date(2021, 4, 1))).collect()
    month = lambda m: dt.date(2021, m, 1)
    assert sorted(map(tuple, got), key=str) == [
        ("x", month(1), month(1), 1, 10.0), ("x", month(1), month(2), 1, 30.0), ("x", month(1), month(3), 2, 30.0),
        ("x", month(1), month(4), 1, None)]
    assert monthly_figures(history.where("false"), F.lit(None).cast("date")).count() == 0
