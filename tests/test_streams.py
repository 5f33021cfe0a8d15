"""Streams over small hand-made files, stopped and restarted, arriving out of order."""

import datetime as dt

import pytest

from stellate.sources import storage
from stellate.streaming import reports as streams

DAY = dt.datetime(2021, 2, 1)


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _report(sno, deaths):
    # invented reports of one place and day
    return (sno, "01/05/2021", "P", "C", None, "3", deaths, None, None, None, "f", DAY)


def test_reports_count_once_across_restarts(spark, workdir):
    for rows in ([_report("1", "1"), _report("2", None)], [_report("1", "1"), _report("3", "2.0")]):
        _land(spark, f"{workdir}/in", rows, streams.REPORT_SCHEMA)
        streams.append_typed_reports(spark, f"{workdir}/in", f"{workdir}/typed", f"{workdir}/c1")
        streams.reports_per_day_stream(spark, f"{workdir}/in", f"{workdir}/days", f"{workdir}/c2")
    typed = spark.read.parquet(f"{workdir}/typed").select("sno", "observation_date", "deaths")
    day = dt.date(2021, 1, 5)
    assert sorted(map(tuple, typed.collect())) == [("1", day, 1.0), ("2", day, None), ("3", day, 2.0)]
    assert [tuple(r) for r in streams.read_reports_per_day(spark, f"{workdir}/days").collect()] == [(day, 3, 3.0, DAY)]


def test_state_has_few_parts_for_each_core(spark, workdir):
    cores, setting = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 5 * cores)
    try:
        _land(spark, f"{workdir}/in", [_report("1", "1"), _report("1", "1")], streams.REPORT_SCHEMA)
        streams.append_typed_reports(spark, f"{workdir}/in", f"{workdir}/typed", f"{workdir}/c")
        assert spark.conf.get(setting) == str(5 * cores)
    finally:
        spark.conf.set(setting, before)
    parts = [name for name, _ in storage.list_children(spark, f"{workdir}/c/state/0") if name.isdigit()]
    assert len(parts) == 2 * cores
    assert spark.read.parquet(f"{workdir}/typed").count() == 1


@pytest.mark.parametrize("gather_every", [2, 20])
def test_latest_correction_wins_in_any_order(spark, workdir, monkeypatch, gather_every):
    monkeypatch.setattr(streams, "GATHER_EVERY", gather_every)
    # invented corrections: the latest delivery of serial 1 arrives first
    batches = [[(3, "1", "update", 3, "30"), (4, "2", "insert", 1, "5")], [(1, "1", "update", 1, "10")],
               [(2, "1", "delete", 2, None), (5, "2", "what", 9, "6")], [(6, "3", "delete", 1, None)]]
    sizes = []
    for rows in batches:
        _land(spark, f"{workdir}/in", [(i, s, k, "01/05/2021", "P", "C", c, None, None, DAY + dt.timedelta(days=d))
                                       for i, s, k, d, c in rows], streams.CORRECTION_SCHEMA)
        streams.corrections_stream(spark, f"{workdir}/in", f"{workdir}/state", f"{workdir}/bad", f"{workdir}/c")
        version = f"{workdir}/state/v={len(sizes):020d}"
        sizes.append(spark.read.parquet(version).count())
    assert sizes == ([2, 1, 2, 1] if gather_every == 2 else [2, 1, 1, 1])
    reports = spark.createDataFrame([_report("1", None), _report("3", None), _report("4", None)], streams.REPORT_SCHEMA)
    merged = streams.merged_reports(spark, reports, f"{workdir}/state").select("sno", "confirmed", "corrected")
    assert sorted(map(tuple, merged.collect())) == [("1", "30", True), ("2", "5", True), ("4", "3", False)]
