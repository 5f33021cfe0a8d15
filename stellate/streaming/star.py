"""A stored star that a stream of daily reports keeps up to date.

Every micro-batch adds files to the tables and never changes stored ones::

    <root>/<dimension>/v=<batch>   members that the batch brought, with their keys
    <root>/fact/v=<batch>          its fact rows
    <root>/_commits/<batch>.json   written last: the tables' files, and each dimension's next key

One commit file covers all tables.  Readers follow the newest one, so they see a
batch whole or not at all.  A batch that stopped before its commit is run again
with the same rows and the same first free keys, and replaces what it left; a batch
that is already committed is skipped.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.text import col
from stellate.operators.dimensions import FACT, Dimension, attach_key, extract_members
from stellate.operators.keys import dense_keys
from stellate.sources import storage
from stellate.sources.ingest import drop_columns, filter_rows
from stellate.sources.sizes import write_measured
from stellate.sources.warehouse import Warehouse
from stellate.streaming.reports import REPORT_SCHEMA, run_stream, typed_reports

COMMITS = "_commits"
# Every so many batches the members of a dimension are gathered in one version.
GATHER_EVERY = 50


def last_commit(spark: SparkSession, root: str) -> dict:
    """The newest commit of a streamed star, or that of an empty one (batch -1)."""
    folder = f"{root}/{COMMITS}"
    names = [n for n, _ in storage.list_children(spark, folder) if n.endswith(".json")] if storage.exists(
        spark, folder) else []
    if not names:
        return {"batch": -1, "tables": {}, "next_key": {}, "bytes": {}}
    return json.loads(storage.read_text(spark, f"{folder}/{max(names)}"))


def _new_members(rows: DataFrame, dim: Dimension, stored: DataFrame | None) -> DataFrame:
    members = extract_members(rows, dim.attrs)
    if stored is None:
        return members
    known = stored.select(*[col(a).alias(f"__known{i}") for i, a in enumerate(dim.attrs)])
    same = reduce(lambda x, y: x & y, [col(a).eqNullSafe(F.col(f"__known{i}")) for i, a in enumerate(dim.attrs)])
    return members.join(known, same, "left_anti")


def add_batch(batch: DataFrame, batch_id: int, root: str, dimensions: Sequence[Dimension]) -> None:
    """Add the rows of one micro-batch, and the members they bring, to the star in ``root``."""
    spark = batch.sparkSession
    before = last_commit(spark, root)
    if batch_id <= before["batch"]:
        return
    after = {"batch": batch_id, "tables": dict(before["tables"]), "next_key": dict(before["next_key"]),
             "bytes": dict(before["bytes"]), "dimensions": [d.name for d in dimensions]}
    rows, path = storage.stage(batch, "star_batch")  # every later step reads the batch again
    copies, version = [path], f"v={batch_id:020d}"
    try:
        for dim in dimensions:
            files = before["tables"].get(dim.name, [])
            stored = spark.read.parquet(*files) if files else None
            first = before["next_key"].get(dim.name, 0)
            arrived, path = storage.stage(_new_members(rows, dim, stored), "arrived_members")
            copies.append(path)
            gathers = stored is not None and batch_id % GATHER_EVERY == 0
            if stored is None or gathers or not arrived.isEmpty():  # else the stored members are all there are
                fresh = dense_keys(arrived, dim.attrs, "__rank", copies).select(
                    *[col(a) for a in dim.attrs], (F.col("__rank") + first).alias(dim.key))
                place = f"{root}/{dim.name}/{version}"
                size = write_measured(stored.unionByName(fresh) if gathers else fresh, place)
                after["tables"][dim.name] = [place] if gathers else [*files, place]
                after["bytes"][dim.name] = size if gathers else before["bytes"].get(dim.name, 0) + size
                after["next_key"][dim.name] = first + arrived.count()
            members = spark.read.parquet(*after["tables"][dim.name])
            rows = attach_key(rows, members, dim.attrs, dim.key, after["bytes"][dim.name])
        place = f"{root}/{FACT}/{version}"
        rows.write.mode("overwrite").parquet(place)
        after["tables"][FACT] = [*before["tables"].get(FACT, []), place]
        storage.publish_text(spark, f"{root}/{COMMITS}/{batch_id:020d}.json", json.dumps(after))
    finally:
        for copy in copies:
            storage.drop_staged(spark, copy)


def keep_star(spark: SparkSession, source: str, root: str, checkpoint: str, dimensions: Sequence[Dimension],
              where: str | None = None, drop: Sequence[str] = (), max_files_per_trigger: int | None = None,
              available_now: bool = True):
    """Stream arriving reports that pass ``where`` into the star in ``root``, once per serial number."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = typed_reports(filter_rows(reader.parquet(source), where)).dropDuplicates(["sno"])
    writer = drop_columns(reports, drop).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: add_batch(batch, batch_id, root, dimensions))
    return run_stream(spark, writer, available_now)


def load_streamed(spark: SparkSession, root: str) -> Warehouse:
    """The star in ``root`` as of its newest commit."""
    commit = last_commit(spark, root)
    if commit["batch"] < 0:
        raise LookupError(f"star root {root!r} has no finished batch yet")
    tables = {name: spark.read.parquet(*files) for name, files in commit["tables"].items()}
    return Warehouse(spark, root, {FACT: tables.pop(FACT)}, tables, commit["bytes"])
