"""A star kept up to date by a stream: keys stay, a stopped batch loses and repeats nothing."""

import datetime as dt

import pytest

from stellate.operators.dimensions import Dimension
from stellate.streaming import star
from stellate.streaming.reports import REPORT_SCHEMA
from stellate.streaming.star import add_batch, keep_star, last_commit, load_streamed

DIMENSIONS = (Dimension("time", ("observation_date",)), Dimension("location", ("country_region", "province_state")))
MADE = dt.datetime(2020, 5, 1)


def report(sno, day, country, province, confirmed="1"):
    """A report made up for the test."""
    return (str(sno), day, province, country, "x", confirmed, None, "0", None, None, "f.csv", MADE)


WAVES = [
    [report(1, "5/2/2020", "B", "b"), report(2, None, "A", None), report(1, "5/2/2020", "B", "b")],
    [report(3, "5/1/2020", "A", None), report(1, "5/2/2020", "B", "b"), report(4, "05/02/2020", "b", "b")],
    [],
    [report(5, "5/3/2020", "A", None), report(6, "junk", "C", "c")],
]


def land(spark, folder, rows):
    spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stored(spark, root):
    wh = load_streamed(spark, root)
    facts = wh.fact.join(wh.dimension("time"), "time_id").join(wh.dimension("location"), "location_id")
    return ({r.sno: (str(r.observation_date), r.country_region, r.province_state, r.confirmed) for r in facts.collect()},
            facts.count(), {n: {tuple(r)[:-1]: tuple(r)[-1] for r in wh.dimension(n).collect()} for n in ("time", "location")})


EXPECTED = {"1": ("2020-05-02", "B", "b", 1.0), "2": ("None", "A", None, 1.0), "3": ("2020-05-01", "A", None, 1.0),
            "4": ("2020-05-02", "b", "b", 1.0), "5": ("2020-05-03", "A", None, 1.0), "6": ("None", "C", "c", 1.0)}


def test_keys_stay_and_stopped_batches_are_made_good(spark, workdir, monkeypatch):
    monkeypatch.setattr(star, "GATHER_EVERY", 2)
    run = lambda: keep_star(spark, f"{workdir}/in", f"{workdir}/star", f"{workdir}/progress", DIMENSIONS)
    seen = {"time": {}, "location": {}}
    for i, wave in enumerate(WAVES):
        land(spark, f"{workdir}/in", wave)
        if i in (1, 3):  # stop after the dimensions are written, before the fact; then before the commit
            step = ("attach_key", "storage.publish_text")[i // 3]
            owner, name = (star.storage, "publish_text") if "." in step else (star, step)
            with monkeypatch.context() as broken:
                broken.setattr(owner, name, lambda *a, **k: 1 / 0)
                with pytest.raises(Exception):
                    run()
            assert last_commit(spark, f"{workdir}/star")["batch"] < i
        run()
        rows, count, members = stored(spark, f"{workdir}/star")
        assert count == len(rows)
        for name, keys in members.items():
            assert len(set(keys.values())) == len(keys)
            assert seen[name].items() <= keys.items()
            seen[name] = keys
    assert rows == EXPECTED


def test_a_batch_of_known_members_stores_no_members(spark, workdir):
    schema = "sno string, country_region string, province_state string"
    for i, rows in enumerate([[("1", "A", "a"), ("2", None, None)], [("3", None, None)], [("4", "B", None)]]):
        add_batch(spark.createDataFrame(rows, schema), i, f"{workdir}/star", DIMENSIONS[1:])
        commit = last_commit(spark, f"{workdir}/star")
        assert (len(commit["tables"]["location"]), commit["next_key"]["location"]) == [(1, 2), (1, 2), (2, 3)][i]
    fact = load_streamed(spark, f"{workdir}/star").fact
    assert {tuple(r) for r in fact.select("sno", "location_id").collect()} == {("1", 1), ("2", 0), ("3", 0), ("4", 2)}


def test_a_committed_batch_is_not_added_again(spark, workdir):
    batch = spark.createDataFrame([("1", "A", "a"), ("2", None, None)], "sno string, country_region string, province_state string")
    for _ in range(2):
        add_batch(batch, 7, f"{workdir}/star", DIMENSIONS[1:])
    assert load_streamed(spark, f"{workdir}/star").fact.count() == 2
    with pytest.raises(LookupError):
        load_streamed(spark, f"{workdir}/none")
