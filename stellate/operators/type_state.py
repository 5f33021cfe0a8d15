"""A type plan that grows with the files of a source.

Of each file only a small state is kept: per text column how many values vote, and
their lowest and highest class (see :mod:`stellate.operators.inference`).  States
merge by sum, minimum and maximum, so the plan over all files never needs old files
again.  A source is a folder with one folder per delivery.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stellate.functions.text import clean, col
from stellate.operators.inference import type_from_classes, value_class
from stellate.operators.profiles import text_columns
from stellate.sources import storage

RUNS = "_runs"


def _known(spark: SparkSession, store: str) -> list[dict]:
    """What each finished run read and where its states are."""
    folder = f"{store}/{RUNS}"
    if not storage.exists(spark, folder):
        return []
    return [json.loads(storage.read_text(spark, f"{folder}/{n}")) for n, _ in storage.list_children(spark, folder)
            if n.endswith(".json")]


def add_new_deliveries(spark: SparkSession, source: str, store: str, schema: StructType, delivery: str,
                       arrival: str) -> list[str]:
    """Read the deliveries in ``source`` that ``store`` does not know and add their states; returns their folders.

    ``delivery`` names the column that tells deliveries apart, ``arrival`` the
    time at which a row came.  The list of folders is written last, so a stopped
    run is repeated as a whole.
    """
    known = {f for run in _known(spark, store) for f in run["folders"]}
    new = sorted(n for n, is_dir in storage.list_children(spark, source)
                 if is_dir and not n.startswith(("_", ".")) and n not in known)
    if not new:
        return []
    rows = spark.read.schema(schema).option("basePath", source).parquet(
        *[f"{source}/{n}" for n in new]).select(*[col(c) for c in schema.names])  # without the folders' own column
    pairs = rows.select(col(delivery).alias("delivery"), col(arrival).alias("arrived"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).alias("v")) for c in text_columns(rows)])))
    trimmed = pairs.withColumn("v", clean("v"))
    states = trimmed.select("delivery", "arrived", "column_name", value_class(F.col("v")).alias("k")).groupBy(
        "delivery", "column_name").agg(
        F.min("arrived").alias("arrived"), F.count("k").alias("votes"), F.min("k").alias("lo"), F.max("k").alias("hi"))
    run = uuid.uuid4().hex
    states.write.parquet(f"{store}/{run}")
    storage.publish_text(spark, f"{store}/{RUNS}/{run}.json", json.dumps({"run": run, "folders": new}))
    return new


def type_changes(spark: SparkSession, store: str) -> DataFrame:
    """Which delivery changed the type of which column, in order of arrival.

    The first delivery sets the type of every column.  Only the stored states are read.
    """
    states = spark.read.parquet(*[f"{store}/{run['run']}" for run in _known(spark, store)])
    # one row per delivery and column, whatever the deliveries hold
    so_far = Window.partitionBy("column_name").orderBy("arrived", F.col("delivery").asc_nulls_first())
    merged = states.select("delivery", "column_name", F.row_number().over(so_far).cast("int").alias("nth"),
                           type_from_classes(F.sum("votes").over(so_far), F.min("lo").over(so_far),
                                             F.max("hi").over(so_far)).alias("new_type"))
    before = Window.partitionBy("column_name").orderBy("nth")
    return merged.withColumn("old_type", F.lag("new_type").over(before)).where(
        "old_type is null or old_type <> new_type").select("nth", "delivery", "column_name", "old_type", "new_type")
