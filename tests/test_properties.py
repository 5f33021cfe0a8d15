"""Invariants of the star build over generated tables (Hypothesis)."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stellate import Dimension, auto_format, build_star
from stellate.operators.checks import multiset_difference
from stellate.operators.inference import infer_types

# Small vocabularies with blanks, case variants, NULLs and numbers as text.
WORDS = st.sampled_from(["a", "A", "a ", "", "b", "null", "Unknown", None, "10", "9"])
DAYS = st.sampled_from(["1/2/2020", "01/02/2020", "2020-1-3", "2/30/2020", "", None, "12/31/2021"])
COUNTS = st.sampled_from(["1", "2.5", "007", "", None, "-3", "1.0E3"])
ROWS = st.lists(st.tuples(WORDS, WORDS, DAYS, COUNTS), min_size=1, max_size=30)

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, parts):
    return spark.createDataFrame(rows, "c string, p string, d string, n string").repartition(parts)


def _build(df, keys="dense"):
    root = os.path.join(tempfile.mkdtemp(prefix="stellate-prop-"), "star")
    dims = [Dimension("time", ["d"]), Dimension("location", ["c", "p"])]
    return build_star(auto_format(df), dims, root, keys=keys)


@FAST
@given(rows=ROWS, parts=st.sampled_from([1, 3]))
def test_star_round_trip_keys_and_types(spark, rows, parts):
    df = _frame(spark, rows, parts)
    wh = _build(df)
    # 1. Joining back restores the typed source as a multiset.
    typed = auto_format(df)
    diff = multiset_difference(typed, wh.restore(), typed.columns).first()
    assert diff["missing"] == 0 and diff["extra"] == 0
    # 2. Keys and attribute tuples are unique in each dimension.
    for name, attrs in (("time", ["d"]), ("location", ["c", "p"])):
        dim = wh.dimension(name)
        assert dim.select(f"{name}_id").distinct().count() == dim.count()
        assert dim.groupBy(*attrs).count().where("count > 1").count() == 0
    # 3. Every stored key resolves.
    assert wh.fact.join(wh.dimension("time"), "time_id", "left_anti").count() == 0
    assert wh.fact.join(wh.dimension("location"), "location_id", "left_anti").count() == 0


@FAST
@given(rows=ROWS)
def test_keys_and_types_ignore_row_order(spark, rows):
    one = _frame(spark, rows, 1)
    shuffled = _frame(spark, list(reversed(rows)), 3)
    plan_a = [tuple(r) for r in infer_types(one).orderBy("position").collect()]
    plan_b = [tuple(r) for r in infer_types(shuffled).orderBy("position").collect()]
    assert plan_a == plan_b
    a = _build(one).dimension("location")
    b = _build(shuffled).dimension("location")
    assert multiset_difference(a, b).first()["missing"] == 0


@FAST
@given(rows=ROWS)
def test_formatting_never_loses_a_value(spark, rows):
    df = _frame(spark, rows, 2).withColumn("row", F.monotonically_increasing_id())
    typed = auto_format(df)
    both = df.alias("raw").join(typed.alias("typed"), "row")
    for c in ("c", "p", "d", "n"):
        lost = both.where(F.trim(F.col(f"raw.{c}")) != "").where(F.col(f"typed.{c}").isNull()).count()
        assert lost == 0, c


@FAST
@given(rows=ROWS)
def test_sparse_keys_resolve(spark, rows):
    wh = _build(_frame(spark, rows, 2), keys="monotonic")
    assert wh.fact.where(F.col("time_id").isNull() | F.col("location_id").isNull()).count() == 0
    assert wh.fact.join(wh.dimension("location"), "location_id", "left_anti").count() == 0
