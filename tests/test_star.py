"""Star builds on small hand-made tables: keys, NULL members, specs, storage."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stellate.sources.storage import ensure_checkpoint_dir
from stellate import Dimension, SpecError, Warehouse, auto_format, build_star, read_source
from stellate.operators.build import StarBuild
from stellate.operators.keys import dense_keys
from stellate.plans import stars
from stellate.plans.jobs import StarJob, run_star_job
from stellate.sources.warehouse import UnfinishedRootError

# Daily case reports with unknown provinces and a missing country; all rows are made up for the test.
DEMO_CSV = """SNo,ObservationDate,Province_State,Country_Region,Last_Update,Cases,Rate
1,01/22/2020,North,Alpha,1/22/2020 17:00,1,0.5
2,01/22/2020,South,Alpha,1/22/2020 17:00,14,1.75
3,01/23/2020,North,Alpha,1/23/2020 9:05,3,2.0
4,01/23/2020,North,Beta,1/23/2020 17:00,7,3.25
5,01/23/2020,North,Beta,1/23/2020 17:00,7,3.25
6,01/24/2020,Unknown,Beta,1/24/2020 17:00,2,0.1
7,01/24/2020,,Beta,1/24/2020 17:00,5,0.2
8,01/24/2020,null,Beta,1/24/2020 17:00,6,0.3
9,01/25/2020,East,,1/25/2020 17:00,9,4.5
"""
DEMO_FILTER = "Province_State != 'null' AND Province_State != 'Unknown'"
DEMO_DIMS = [Dimension("time", ["ObservationDate"]), Dimension("location", ["Country_Region", "Province_State"])]


@pytest.fixture()
def demo_csv(workdir):
    path = os.path.join(workdir, "demo.csv")
    with open(path, "w") as f:
        f.write(DEMO_CSV)
    return path


def _demo(spark, demo_csv, workdir, **kw):
    typed = auto_format(read_source(spark, demo_csv, "csv", DEMO_FILTER))
    return build_star(typed, DEMO_DIMS, os.path.join(workdir, "star"), drop="SNo,Last_Update", **kw)


def test_demo_star(spark, demo_csv, workdir):
    wh = _demo(spark, demo_csv, workdir)
    time = sorted(tuple(r) for r in wh.dimension("time").collect())
    assert time == [(dt.date(2020, 1, 22), 0), (dt.date(2020, 1, 23), 1), (dt.date(2020, 1, 25), 2)]
    loc = sorted((tuple(r) for r in wh.dimension("location").collect()), key=lambda r: r[2])
    assert loc == [(None, "East", 0), ("Alpha", "North", 1), ("Alpha", "South", 2), ("Beta", "North", 3)]
    assert wh.fact.columns == ["Cases", "Rate", "time_id", "location_id"]
    fact = sorted(tuple(r) for r in wh.fact.collect())
    assert fact == sorted([(1, 0.5, 0, 1), (14, 1.75, 0, 2), (3, 2.0, 1, 1), (7, 3.25, 1, 3), (7, 3.25, 1, 3),
                           (9, 4.5, 2, 0)])


def test_demo_star_without_null_members(spark, demo_csv, workdir):
    wh = _demo(spark, demo_csv, workdir, nulls="drop")
    assert wh.fact.count() == 5
    assert wh.dimension("time").count() == 2
    assert wh.dimension("location").count() == 3


def test_null_attributes_are_members_and_no_row_is_lost(spark, workdir):
    df = spark.createDataFrame([("a", None, 1), (None, "a", 2), (None, None, 3), (None, None, 4)],
                               "x string, y string, v int")
    wh = build_star(df, [Dimension("d", ["x", "y"])], os.path.join(workdir, "s"))
    assert wh.dimension("d").count() == 3
    assert sorted(r["v"] for r in wh.fact.collect()) == [1, 2, 3, 4]
    assert wh.fact.where(F.col("d_id").isNull()).count() == 0


def test_dense_keys_do_not_depend_on_partitioning(spark):
    ensure_checkpoint_dir(spark)
    base = spark.range(0, 500).select((F.col("id") % 37).cast("string").alias("a"),
                                      F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 3).alias("b"))
    builds = []
    for n in (1, 3, 8):
        members = base.repartition(n).sortWithinPartitions(F.rand(n)).checkpoint().select("a", "b").distinct()
        builds.append(sorted((tuple(r) for r in dense_keys(members, ["a", "b"], "k").collect()),
                             key=lambda r: r[2]))
    assert builds[0] == builds[1] == builds[2]
    assert [r[2] for r in builds[0]] == list(range(len(builds[0])))
    # Rank order: by a as text (so "10" < "9"), then b with NULL first.
    by_rank = [(r[0], r[1]) for r in builds[0]]
    assert by_rank == sorted(by_rank, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    assert builds[0][0] == ("0", None, 0)


def test_sparse_keys_resolve(spark, workdir):
    df = spark.range(0, 300).select((F.col("id") % 11).alias("g"), F.col("id").alias("v")).repartition(4)
    wh = build_star(df, [Dimension("grp", ["g"])], os.path.join(workdir, "s"), keys="monotonic")
    joined = wh.fact.join(wh.dimension("grp"), "grp_id", "left")
    assert joined.where(F.col("g").isNull()).count() == 0
    assert wh.dimension("grp").select("grp_id").distinct().count() == 11


def test_time_dimension_keeps_every_attribute(spark, workdir):
    df = spark.createDataFrame([("d1", 1, 5), ("d1", 2, 6), ("d2", 1, 7)], "day string, hour int, v int")
    wh = build_star(df, [Dimension("time", ["day", "hour"])], os.path.join(workdir, "s"))
    assert wh.dimension("time").columns == ["day", "hour", "time_id"]
    assert wh.dimension("time").count() == 3


def test_odd_names_and_keys_only_fact(spark, workdir):
    df = spark.createDataFrame([("p", "2020", 1), ("q", "2021", 2)], "`Province/State` string, `Last Update` string, `a.b` int")
    wh = build_star(df, [Dimension("place", ["Province/State", "Last Update", "a.b"])], os.path.join(workdir, "s"))
    assert wh.fact.columns == ["place_id"]
    assert wh.fact.count() == 2
    assert wh.dimension("place").columns == ["Province/State", "Last Update", "a.b", "place_id"]


@pytest.mark.parametrize("specs,reason", [
    ([Dimension("user", ["event_type"])], "key_exists"),
    ([Dimension("fact", ["event_type"])], "reserved_name"),
    ([Dimension("nothing", [])], "no_attributes"),
    ([Dimension("a", ["event_type"]), Dimension("a", ["props"])], "duplicate_name"),
    ([Dimension("a", ["event_type"]), Dimension("b", ["event_type", "props"])], "shared_attribute"),
    ([Dimension("a", ["nowhere"])], "unknown_attribute"),
    ([Dimension("a/b", ["props"])], "bad_name"),
])
def test_bad_specs_write_nothing(spark, small, workdir, specs, reason):
    events = spark.read.parquet(f"{small}/events.parquet")
    root = os.path.join(workdir, "never")
    with pytest.raises(SpecError) as err:
        build_star(events, specs, root)
    assert err.value.reason == reason
    assert not os.path.exists(root)


def test_drop_list_is_trimmed_and_ignores_unknown_names(spark, workdir):
    df = spark.createDataFrame([(1, 2, 3, "k")], "a int, b int, c int, d string")
    wh = build_star(df, [Dimension("dd", ["d"])], os.path.join(workdir, "s"), drop=" a, b,missing")
    assert wh.fact.columns == ["c", "dd_id"]


def test_reload_ignores_strays_and_keeps_roots_apart(spark, demo_csv, workdir):
    wh = _demo(spark, demo_csv, workdir)
    with open(os.path.join(wh.root, "notes.txt"), "w") as f:
        f.write("x")
    os.makedirs(os.path.join(wh.root, "_tmp"))
    os.makedirs(os.path.join(wh.root, ".hidden"))
    other_df = spark.createDataFrame([("z", 1)], "k string, v int")
    other = build_star(other_df, [Dimension("kind", ["k"])], os.path.join(workdir, "other"))
    first = Warehouse.load(spark, wh.root)
    second = Warehouse.load(spark, other.root)
    again = Warehouse.load(spark, wh.root)
    assert first.dimension_names == again.dimension_names == ["location", "time"]
    assert second.dimension_names == ["kind"]
    assert first.dimension(0).columns == first.dimension("location").columns
    listing = {r["table_name"]: tuple(r) for r in again.listing().collect()}
    assert listing["fact"] == ("fact", "fact", None, 4, 6)
    assert listing["time"][1:3] == ("dimension", 1)


def test_lookup(spark, demo_csv, workdir):
    wh = _demo(spark, demo_csv, workdir)
    hit = wh.lookup("location", [("Alpha", "South")]).collect()
    assert [r["location_id"] for r in hit] == [2]
    miss = wh.lookup("location", [("Nowhere", "Nothing"), (None, "East")]).collect()
    assert sorted((r["location_id"] is None) for r in miss) == [False, True]
    single = wh.dimension("location").where(
        F.col("Country_Region").eqNullSafe("Gamma") & F.col("Province_State").eqNullSafe("X"))
    assert single.count() == 0


def test_snowflake_fact_keeps_only_the_last_key(spark, small, workdir):
    nation = spark.read.parquet(f"{small}/nation.parquet")
    region = spark.read.parquet(f"{small}/region.parquet")
    flat = nation.join(region, nation.n_regionkey == region.r_regionkey).select("r_name", "n_name")
    wh = build_star(flat, [Dimension("country", ["r_name"]), Dimension("place", ["n_name", "country_id"])],
                    os.path.join(workdir, "s"))
    assert wh.fact.columns == ["place_id"]
    assert wh.restore().select("r_name", "n_name").exceptAll(flat).count() == 0


def test_refuses_a_root_that_holds_the_source(spark, workdir):
    root = os.path.join(workdir, "root")
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(f"{root}/fact")
    source = spark.read.parquet(f"{root}/fact")
    with pytest.raises(ValueError):
        build_star(source, [Dimension("kind", ["k"])], root)
    assert spark.read.parquet(f"{root}/fact").count() == 1


def test_unfinished_root_is_refused_and_a_rerun_completes(spark, demo_csv, workdir):
    typed = auto_format(read_source(spark, demo_csv, "csv", DEMO_FILTER))
    root = os.path.join(workdir, "star")
    stopped = StarBuild(typed, DEMO_DIMS, root, drop="SNo,Last_Update")
    stopped.start()
    stopped.write_dimensions()
    with pytest.raises(UnfinishedRootError):
        Warehouse.load(spark, root)
    wh = StarBuild(typed, DEMO_DIMS, root, drop="SNo,Last_Update").run()
    assert wh.fact.count() == 6


def test_job_config(spark, demo_csv, workdir):
    conf = {"source": demo_csv, "format": "csv", "root": os.path.join(workdir, "star"), "filter": DEMO_FILTER,
            "dimensions": [{"name": "time", "attrs": ["ObservationDate"]},
                           {"name": "location", "attrs": ["Country_Region", "Province_State"]}],
            "drop": "SNo,Last_Update"}
    wh = run_star_job(spark, conf)
    assert StarJob.from_dict(conf).dimensions[1].attrs == ("Country_Region", "Province_State")
    assert wh.fact.count() == 6


def test_job_refuses_a_root_around_its_source(spark, workdir):
    root = os.path.join(workdir, "root")
    spark.createDataFrame([("a", "1")], "k string, v string").write.parquet(f"{root}/raw")
    job = StarJob(source=f"{root}/raw", root=root, dimensions=(Dimension("kind", ["k"]),))
    with pytest.raises(ValueError):
        run_star_job(spark, job)
    assert spark.read.parquet(f"{root}/raw").count() == 1


def test_staged_and_direct_builds_agree(spark, demo_csv, workdir):
    conf = {"source": demo_csv, "format": "csv", "filter": DEMO_FILTER, "drop": "SNo,Last_Update",
            "dimensions": [{"name": "time", "attrs": ["ObservationDate"]},
                           {"name": "location", "attrs": ["Country_Region", "Province_State"]}]}
    staged = run_star_job(spark, {**conf, "root": os.path.join(workdir, "a"), "stage": "always"})
    direct = run_star_job(spark, {**conf, "root": os.path.join(workdir, "b"), "stage": "never"})
    for name in ("fact", "time", "location"):
        a, b = staged.table(name), direct.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_large_dimension_joins_without_its_attributes(spark, workdir, capsys):
    rows = [("a", None, 1), (None, "a", 2), ("a", "a", 3), (None, None, 4), ("a", None, 5)]
    build = StarBuild(spark.createDataFrame(rows, "x string, y string, n int"), [Dimension("d", ["x", "y"])],
                      f"{workdir}/star", broadcast_bytes=0)
    build.start()
    build.write_dimensions()
    build._keyed().explain("extended")
    assert "Join LeftOuter, (__stellate_h" in capsys.readouterr().out
    build.write_fact()
    back = build.finish().restore().select("x", "y", "n").collect()
    assert sorted(map(tuple, back), key=lambda r: r[2]) == rows


def test_dropped_columns_are_not_profiled(spark, workdir):
    spark.createDataFrame([("1", "2", "3")], "a string, b string, c string").write.parquet(f"{workdir}/in")
    job = StarJob(source=f"{workdir}/in", root=f"{workdir}/star", dimensions=(Dimension("d", ("a",)),), drop=("a", "b"))
    assert dict(job.builder(spark).df.dtypes) == {"a": "int", "b": "string", "c": "int"}
    wh = job.builder(spark).run()
    assert dict(wh.fact.dtypes) == {"c": "int", "d_id": "bigint"}


def test_spec_lists_are_checked_with_one_count_of_the_source(spark, workdir, monkeypatch):
    columns = stars.SPEC_CASES["all"][0].attrs
    rows = [columns, (None,) * len(columns)] * 2  # repeated, and without any value
    source = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    source.write.parquet(f"{workdir}/observations.parquet")
    counted, count = [], type(source).count
    monkeypatch.setattr(type(source), "count", lambda df: counted.append(df.columns) or count(df))
    found = {r["case_name"]: r["reason"] for r in stars.star_spec_validation(spark, workdir).collect()}
    assert [name for name, reason in found.items() if reason == "ok"] == ["good", "all"] and len(found) == 8
    assert counted.count(list(columns)) == 1
