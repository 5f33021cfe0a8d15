"""Corrections merged into a small stored star, with results written by hand."""

import datetime as dt
import os

from stellate.operators.build import build_star
from stellate.operators.dimensions import Dimension
from stellate.operators.inference import auto_format
from stellate.plans.corrections import member_drift, merge_into_star
from stellate.sources.storage import shared_dir

DIMENSIONS = (Dimension("time", ("observation_date",)), Dimension("location", ("country_region", "province_state")))
WHERE = "province_state <> 'Unknown'"

# Invented reports: serial, day, province, confirmed, area code.
REPORTS = [("1", "01/01/2021", "P", "5", "01001"), ("2", "01/02/2021", "P", "6", "01002"),
           ("2", "01/02/2021", "P", "6", "01002"), ("3", "01/01/2021", "Unknown", "9", "01003"),
           ("4", "01/03/2021", "Q", "4", "01004")]
# Invented corrections: serial, change, day, province, confirmed.
CHANGES = [("2", "update", "01/02/2021", "P", "7.0"), ("3", "update", "01/01/2021", "R", "8"),
           ("4", "delete", "01/03/2021", "Q", None), ("9", "insert", "01/05/2021", "P", "1")]


def _work_copies(spark):
    folders = [os.path.join(shared_dir(spark), "stellate", job) for job in ("ranked_members", "corrected_reports")]
    return {name for folder in folders if os.path.isdir(folder) for name in os.listdir(folder)}


def test_merge_keeps_keys_and_completes_rows(spark, workdir):
    reports = spark.createDataFrame(
        [(s, d, p, "C", c, None, None, f) for s, d, p, c, f in REPORTS],
        "sno string, observation_date string, province_state string, country_region string, confirmed string, "
        "deaths string, recovered string, fips string")
    changes = spark.createDataFrame(
        [(i, s, k, d, p, "C", c, None, None, dt.datetime(2021, 2, 1)) for i, (s, k, d, p, c) in enumerate(CHANGES)],
        "correction_id bigint, sno string, change string, observation_date string, province_state string, "
        "country_region string, confirmed string, deaths string, recovered string, delivered_at timestamp_ntz")
    typed = auto_format(reports.where(WHERE), overrides={"sno": "string", "fips": "string", "confirmed": "int"})
    before = _work_copies(spark)
    base = build_star(typed, DIMENSIONS, f"{workdir}/base")
    merged = merge_into_star(spark, base, reports, changes, f"{workdir}/merged", DIMENSIONS, WHERE)

    rows = merged.fact.select("sno", "confirmed", "fips", "time_id", "location_id").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("1", 5, "01001", 0, 0), ("2", 7, "01002", 1, 0), ("2", 7, "01002", 1, 0), ("3", 8, "01003", 0, 2),
        ("9", 1, None, 3, 0)]
    assert merged.fact.schema == base.fact.schema
    assert os.path.exists(f"{workdir}/merged/_STAR.json") and not os.path.exists(f"{workdir}/merged/_BUILDING")
    assert _work_copies(spark) == before

    drift = member_drift(base.dimension("location"), merged.dimension("location"), DIMENSIONS[1])
    assert [tuple(r) for r in drift.collect()] == [("location", "added", 2, "C", "R")]
    assert member_drift(base.dimension("time"), base.dimension("time"), DIMENSIONS[0]).isEmpty()


def test_summary_and_preview_cover_every_table(spark, workdir):
    wh = build_star(spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "x string, n int"),
                    [Dimension("letter", ("x",))], f"{workdir}/letters")
    assert sorted(map(tuple, wh.summary().collect())) == [
        ("fact", 0, "n", "int", 3), ("fact", 1, "letter_id", "bigint", 3),
        ("letter", 0, "x", "string", 2), ("letter", 1, "letter_id", "bigint", 2)]
    shown = wh.preview(2)
    assert {r.table_name: r["count"] for r in shown.groupBy("table_name").count().collect()} == {"fact": 2, "letter": 2}
    assert shown.where("table_name = 'letter' AND n IS NOT NULL").isEmpty()
