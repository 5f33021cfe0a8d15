"""Star build: dimensions with surrogate keys, then the fact, written as Parquet.

Plan shape for ``k`` dimensions: one aggregate pass over the source for type
inference (done by the caller), one pruned pass per dimension to extract its
members, and one pass for the fact, which joins each stored dimension (by a
size-checked broadcast, or a shuffle join when the dimension is large).
The source is never re-read per join, unlike a chain of joins on recomputed
dimensions.

Root layout::

    <root>/_BUILDING        present while a build is unfinished
    <root>/_STAR.json       manifest of the finished build (tables and specs)
    <root>/<dimension>/     one Parquet table per dimension
    <root>/fact/            the fact table
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from stellate.functions.text import col
from stellate.operators.dimensions import (
    FACT,
    Dimension,
    attach_key,
    extract_members,
    hashes_tell_apart,
    validate_specs,
)
from stellate.operators.keys import assign_keys
from stellate.operators.passes import SourcePasses
from stellate.sources import storage
from stellate.sources.ingest import parse_drop_list
from stellate.sources.sizes import BROADCAST_BYTES, write_measured
from stellate.sources.warehouse import BUILDING_MARKER, MANIFEST, Warehouse

NULL_MODES = ("keep", "drop")


def refuse_input_root(spark: SparkSession, df: DataFrame, root: str,
                      source_paths: Sequence[str] | None = None) -> None:
    """Raise when ``root`` holds data ``df`` reads: overwriting would destroy it.

    A root that does not exist yet holds nothing, so the (possibly long) list
    of input files is only fetched when the root already exists; callers that
    know their source paths pass them instead.
    """
    prefix = storage.qualify(spark, root).rstrip("/") + "/"
    if source_paths is not None:
        candidates = list(source_paths)
    elif storage.exists(spark, root):
        candidates = df.inputFiles()
    else:
        return
    for f in candidates:
        if (storage.qualify(spark, f).rstrip("/") + "/").startswith(prefix):
            raise ValueError(f"output root {root!r} holds input {f!r}")


def store_members(members: DataFrame, dim: Dimension, root: str, keys: str = "dense") -> int:
    """Give the members of ``dim`` their keys and store them in ``root``; returns their size in memory."""
    ranked: list[str] = []
    try:
        return write_measured(assign_keys(members, dim.attrs, dim.key, keys, ranked), f"{root}/{dim.name}")
    finally:
        for copy in ranked:
            storage.drop_staged(members.sparkSession, copy)


def finish_root(spark: SparkSession, root: str, dimensions: Sequence[Dimension], keys: str = "dense",
                partition_by: Sequence[str] = (), facts: Sequence[str] = (FACT,),
                sizes: Mapping[str, int] | None = None) -> None:
    """Write the manifest of a star whose tables are complete, and open its root to readers.

    ``sizes`` are the dimensions' sizes in memory, which spare readers measuring them.
    """
    sizes = sizes or {}
    manifest = {
        "facts": list(facts),
        "keys": keys,
        "dimensions": [{"name": d.name, "attrs": list(d.attrs), "key": d.key, "bytes": sizes.get(d.name)}
                       for d in dimensions],
        "partition_by": list(partition_by),
    }
    storage.write_text(spark, f"{root}/{MANIFEST}", json.dumps(manifest, indent=1))
    storage.remove_file(spark, f"{root}/{BUILDING_MARKER}")


@dataclass
class StarBuild:
    """One star build into ``root``; :meth:`run` performs every step.

    The steps can also be taken one at a time (:meth:`start`,
    :meth:`write_dimensions`, :meth:`write_fact`, :meth:`finish`); a root is
    marked unfinished from :meth:`start` until :meth:`finish`, and readers
    refuse it meanwhile.  Rerunning a build into the same root overwrites its
    tables, so a stopped build is completed by running it again.

    ``member_rows`` has, by dimension, a smaller table with the same values of its
    attributes as ``df``, which spares a pass over ``df`` for its members.
    """

    df: DataFrame
    dimensions: Sequence[Dimension]
    root: str
    drop: Sequence[str] | str | None = None
    nulls: str = "keep"
    keys: str = "dense"
    partition_by: Sequence[str] | None = None
    derive: Mapping[str, Column] | None = None
    broadcast_bytes: int = BROADCAST_BYTES
    source_paths: Sequence[str] | None = None
    cleanup: Sequence[str] = ()
    passes: SourcePasses | None = None
    member_rows: Mapping[str, DataFrame] = field(default_factory=dict)
    _sizes: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    _hashed: set[str] = field(default_factory=set, init=False, repr=False)

    def __post_init__(self) -> None:
        self.spark = self.df.sparkSession
        self.root = self.root.rstrip("/")
        self.dimensions = [d if isinstance(d, Dimension) else Dimension(*d) for d in self.dimensions]
        if self.nulls not in NULL_MODES:
            raise ValueError(f"nulls must be one of {NULL_MODES}")
        validate_specs(self.dimensions, self.df.columns)
        self.drop_names = parse_drop_list(self.drop)
        extra = list(self.derive or {})
        for p in self.partition_by or ():
            if p not in self.df.columns and p not in extra:
                raise ValueError(f"partition column {p!r} is neither a source nor a derived column")

    def _base(self) -> DataFrame:
        """The source rows; every action of the build takes them anew, so each pass is counted."""
        base = self.df if self.passes is None else self.passes.watch(self.df)
        if self.nulls == "drop":
            base_attrs = [a for d in self.dimensions for a in d.attrs if a in self.df.columns]
            if base_attrs:
                base = base.where(reduce(lambda x, y: x & y, [col(a).isNotNull() for a in base_attrs]))
        if self.derive:
            base = base.withColumns(dict(self.derive))
        return base

    def start(self) -> None:
        refuse_input_root(self.spark, self.df, self.root, self.source_paths)
        storage.write_text(self.spark, f"{self.root}/{BUILDING_MARKER}", "building\n")

    def _keyed(self) -> DataFrame:
        """The source rows with the key of every stored dimension in place of its attributes."""
        rows = self._base()
        for dim in self.dimensions[:len(self._sizes)]:
            stored = self.spark.read.parquet(f"{self.root}/{dim.name}")
            rows = attach_key(rows, stored, dim.attrs, dim.key, self._sizes[dim.name], self.broadcast_bytes,
                              by_hash=dim.name in self._hashed)
        return rows

    def write_dimensions(self) -> None:
        self._sizes.clear()
        self._hashed.clear()
        produced: set[str] = set()
        for dim in self.dimensions:
            # A spec naming an earlier key (snowflake) reads the joined rows;
            # every other spec reads the base rows, so no join is recomputed.
            if dim.name in self.member_rows and self.nulls == "keep":  # rows dropped for a NULL may take members along
                source = self.member_rows[dim.name]
            else:
                source = self._keyed() if produced.intersection(dim.attrs) else self._base()
            self._sizes[dim.name] = store_members(extract_members(source, dim.attrs), dim, self.root, self.keys)
            # Rows need not carry the attributes of a large dimension through the shuffle of its join.
            if self._sizes[dim.name] > self.broadcast_bytes and hashes_tell_apart(
                    self.spark.read.parquet(f"{self.root}/{dim.name}"), dim.attrs):
                self._hashed.add(dim.name)
            produced.add(dim.key)

    def write_fact(self) -> None:
        if not self._sizes:
            self.write_dimensions()
        working = self._keyed()
        fact = working.select(*[col(c) for c in working.columns if c not in self.drop_names])
        if self.partition_by:  # else every task would write a file into every partition
            fact = fact.hint("rebalance", *self.partition_by)
        writer = fact.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{FACT}")

    def finish(self) -> Warehouse:
        finish_root(self.spark, self.root, self.dimensions, self.keys, self.partition_by or (),
                    sizes=self._sizes)
        self.drop_copies()
        return Warehouse.load(self.spark, self.root)

    def drop_copies(self) -> None:
        """Remove the staged copies made for this build, which only the build itself reads."""
        for path in self.cleanup:
            storage.drop_staged(self.spark, path)

    def run(self) -> Warehouse:
        try:
            self.start()
            self.write_dimensions()
            self.write_fact()
            return self.finish()
        except BaseException:
            self.drop_copies()
            raise


def build_star(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    root: str,
    drop: Sequence[str] | str | None = None,
    nulls: str = "keep",
    keys: str = "dense",
    partition_by: Sequence[str] | None = None,
    derive: Mapping[str, Column] | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    member_rows: Mapping[str, DataFrame] | None = None,
) -> Warehouse:
    """Build and store a star from a typed DataFrame; return the stored warehouse.

    ``nulls="drop"`` removes rows with a NULL dimension attribute first;
    ``keys="monotonic"`` gives sparse keys instead of dense ranks;
    ``derive`` adds computed columns before extraction (for example a
    partition column) and ``partition_by`` partitions the stored fact;
    ``member_rows`` are smaller tables to take dimensions' members from.
    """
    return StarBuild(df, dimensions, root, drop, nulls, keys, partition_by, derive, broadcast_bytes,
                     member_rows=member_rows or {}).run()
