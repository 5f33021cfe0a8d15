"""Lookups read only a part of the stored rows and find the same as a full scan."""

from pyspark.sql import functions as F

from stellate.plans import hospitals
from stellate.sources import lookup


def test_blocks_and_pages_without_a_member_are_skipped(spark, workdir):
    """Serial numbers made up for the test do not follow the order of the table."""
    rows = spark.range(200_000).select((F.col("id") % 500).alias("place"), F.col("id").alias("day"),
                                       F.sha2(F.col("id").cast("string"), 256).alias("serial"))
    stored = lookup.write_for_lookup(rows, f"{workdir}/by_place", ["place", "day"], ["serial"], block_bytes=1 << 20)
    assert stored.count() == 200_000
    serial = rows.where("id = 77777").first().serial
    by_serial = lookup.any_of(stored, [F.col("serial") == serial])
    assert [r.day for r in by_serial.collect()] == [77777]
    assert 0 < lookup.rows_read(by_serial) < 100_000
    by_place = lookup.any_of(stored, [F.col("place") == p for p in (3, 400)])
    assert by_place.count() == 800 and 800 <= lookup.rows_read(by_place) <= 4 * lookup.PAGE_ROWS
    assert lookup.any_of(stored, []).count() == 0
    assert lookup.any_of(stored, [F.col("place") == p for p in range(600)]).count() == 200_000


def test_more_weeks_than_conditions_find_the_same(spark, small, workdir, monkeypatch):
    reports = hospitals.store_reports(spark, small, f"{workdir}/reports")
    weeks = hospitals.overfull_weeks(spark.read.parquet(f"{small}/hospital_capacity.parquet").withColumn(
        "occupancy_rate", F.lit(1.5)).where("record_id % 7 = 0"))
    found = sorted(map(str, hospitals.reports_in_weeks(reports, weeks).collect()))
    monkeypatch.setattr(hospitals, "any_of", lambda stored, conditions: stored)
    assert found and found == sorted(map(str, hospitals.reports_in_weeks(reports, weeks).collect()))
