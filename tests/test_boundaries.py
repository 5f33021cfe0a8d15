"""Hand-made rows at the limits of types, dates and divisions, with results written by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stellate.functions.parsing import to_whole
from stellate.operators.build import build_star
from stellate.operators.dimensions import Dimension, SpecError
from stellate.operators.graph import connected_components, link_components
from stellate.operators.inference import auto_format, type_plan
from stellate.plans import reports
from stellate.plans.jobs import StarJob, run_star_job
from stellate.sources.storage import shared_dir


def test_long_numbers_are_numbers(spark):
    df = spark.createDataFrame([("1." + "5" * 70,), ("2.5",)], "x string")
    assert type_plan(df) == [("x", "double")]
    assert sorted(r.x for r in auto_format(df).collect()) == [pytest.approx(1.5555555), 2.5]


def test_truncation_covers_the_whole_64_bit_range(spark):
    rows = [("9223372036854774784.0",), ("-9223372036854775808",), ("9223372036854775808.0",), ("-1.9",)]
    df = spark.createDataFrame(rows, "x string").select(to_whole("x"))
    assert [r[0] for r in df.collect()] == [9223372036854774784, -9223372036854775808, None, -1]


def test_forced_types_reach_typed_columns(spark):
    df = spark.createDataFrame([(1, "2")], "a int, b string")
    typed = auto_format(df, overrides={"a": "double", "b": "bigint"})
    assert typed.dtypes == [("a", "double"), ("b", "bigint")] and typed.first() == (1.0, 2)


def _reports(spark, folder, rows):
    columns = ("sno string, observation_date string, province_state string, country_region string, last_update string, "
               "confirmed string, deaths string, recovered string, fips string, incidence_rate string, "
               "source_file string, ingested_at timestamp_ntz")
    full = [(s, d, "P", "C", None, c, None, None, None, None, "f", t) for s, d, c, t in rows]
    spark.createDataFrame(full, columns).write.parquet(os.path.join(folder, "observations.parquet"))


def test_late_means_any_moment_after_thirty_days(spark, workdir):
    due = dt.datetime(2020, 3, 31)
    _reports(spark, workdir, [("1", "03/01/2020", "1", due), ("2", "03/01/2020", "1", due + dt.timedelta(seconds=0.5)),
                              ("n/a", "03/01/2020", "5", due)])
    assert [r.sno for r in reports.late_report_detection(spark, workdir).collect()] == ["2"]
    assert reports.source_file_ingest_summary(spark, workdir).first().late_rows == 1
    assert reports.latest_location_totals(spark, workdir).first().confirmed == 5


def test_forecast_uses_reported_days_across_gaps(spark, workdir):
    day = dt.datetime(2020, 1, 1)
    rows = [(str(i), (day + dt.timedelta(days=20 * i)).strftime("%m/%d/%Y"), str(100 * i), day) for i in range(20)]
    _reports(spark, workdir, rows)
    first = reports.case_growth_forecast(spark, workdir).where("horizon_days = 1").first()
    assert first.history_days == 14 and first.forecast_confirmed == 1905.0


def test_no_beds_means_no_share(spark, workdir):
    spark.sql("SELECT 'C' country_region, DATE'2020-01-06' week_start, 0 beds, 0.5D occupancy_rate").write.parquet(
        os.path.join(workdir, "hospital_capacity.parquet"))
    assert reports.capacity_occupancy_weekly(spark, workdir).first().occupied_share is None


def test_partitioned_fact_has_few_files_and_all_rows(spark, workdir):
    df = spark.range(0, 4000, numPartitions=16).select("id", (F.col("id") % 7).alias("a"), (F.col("id") % 24).alias("m"))
    wh = build_star(df, [Dimension("d", ["a"])], f"{workdir}/star", partition_by=["m"])
    files = [f for f in wh.fact.inputFiles()]
    assert len(files) <= 2 * 24
    assert sorted(r.id for r in wh.fact.collect()) == list(range(4000))


def test_rejected_job_stages_nothing(spark, workdir):
    spark.createDataFrame([("1", "2")], "a string, b string").write.option("header", True).csv(f"{workdir}/in")
    staged = os.path.join(shared_dir(spark), "stellate", "staged_source")
    before = os.listdir(staged) if os.path.isdir(staged) else []
    job = StarJob(source=f"{workdir}/in", format="csv", root=f"{workdir}/out",
                  dimensions=(Dimension("x", ["a"]), Dimension("y", ["missing"])))
    with pytest.raises(SpecError):
        run_star_job(spark, job)
    assert (os.listdir(staged) if os.path.isdir(staged) else []) == before


def test_long_chains_of_links(spark):
    chain = spark.range(2000).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    extra = spark.createDataFrame([(5000, 5000), (7000, 6000), (None, 3)], "u long, v long")
    got = {r.node: r.label for r in link_components(chain.union(extra)).collect()}
    assert got == {i: 0 for i in range(2001)} | {5000: 5000, 6000: 6000, 7000: 6000}
    hubs = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2), ("b", 2), ("z", 3)], "node string, hub int")
    assert {r.node: r.label for r in connected_components(hubs).collect()} == {"a": "a", "b": "a", "c": "a", "z": "z"}
