"""Loading a stored star back for queries and key lookups."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stellate.functions.text import col
from stellate.operators.summaries import PREVIEW_ROWS, preview, summarize
from stellate.sources import storage
from stellate.sources.sizes import if_small, memory_bytes

BUILDING_MARKER = "_BUILDING"
MANIFEST = "_STAR.json"
FACT_TABLE = "fact"


class UnfinishedRootError(RuntimeError):
    """The root holds a build that has not finished."""


class Warehouse:
    """A stored star: its facts and dimensions as lazy Parquet DataFrames.

    Most stars have one fact; several may share the dimensions.  Dimensions are
    ordered by name and can be addressed by name or position.
    Each instance holds its own tables; loading another root never mixes them.
    """

    def __init__(self, spark: SparkSession, root: str, facts: dict[str, DataFrame],
                 dimensions: dict[str, DataFrame], sizes: dict[str, int] | None = None):
        self.spark = spark
        self.root = root
        self._facts = dict(sorted(facts.items()))
        self._dimensions = dict(sorted(dimensions.items()))
        self._sizes = sizes or {}

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open every table folder of ``root`` through the cluster file system.

        A manifest names the facts and the dimensions; only these are opened.
        Without one, the folder named ``fact`` is the fact and other folders are
        dimensions, but for names starting with ``_`` or ``.``.
        """
        root = root.rstrip("/")
        if storage.exists(spark, f"{root}/{BUILDING_MARKER}"):
            raise UnfinishedRootError(f"star root {root!r} holds an unfinished build")
        folders = [n for n, is_dir in storage.list_children(spark, root)
                   if is_dir and not n.startswith(("_", "."))]
        facts, sizes = [FACT_TABLE], {}
        if storage.exists(spark, f"{root}/{MANIFEST}"):
            listed = json.loads(storage.read_text(spark, f"{root}/{MANIFEST}"))
            facts = listed.get("facts", facts)
            sizes = {d["name"]: d.get("bytes") for d in listed.get("dimensions", [])}
            folders = [n for n in folders if n in facts or n in sizes]
        tables = {n: spark.read.parquet(f"{root}/{n}") for n in folders}
        return cls(spark, root, {n: t for n, t in tables.items() if n in facts},
                   {n: t for n, t in tables.items() if n not in facts}, sizes)

    def reload(self, root: str | None = None) -> "Warehouse":
        return Warehouse.load(self.spark, root or self.root)

    @property
    def fact(self) -> DataFrame:
        """The fact of a star that has one."""
        if len(self._facts) != 1:
            raise LookupError(f"star root {self.root!r} has {len(self._facts) or 'no'} fact tables")
        return next(iter(self._facts.values()))

    @property
    def facts(self) -> dict[str, DataFrame]:
        return dict(self._facts)

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        return dict(self._dimensions)

    @property
    def dimension_names(self) -> list[str]:
        return list(self._dimensions)

    def dimension(self, which: str | int) -> DataFrame:
        """A dimension by name or by position in name order."""
        if isinstance(which, int):
            return list(self._dimensions.values())[which]
        return self._dimensions[which]

    def table(self, name: str) -> DataFrame:
        return self._facts[name] if name in self._facts else self.dimension(name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def key_of(self, name: str) -> str:
        return f"{name}_id"

    def attributes(self, name: str) -> list[str]:
        return [c for c in self.dimension(name).columns if c != self.key_of(name)]

    def select(self, *cols: str | Column, table: str = FACT_TABLE) -> DataFrame:
        """Project names or Column expressions from a stored table."""
        return self.table(table).select(*cols)

    def _small(self, name: str, df: DataFrame) -> DataFrame:
        if self._sizes.get(name) is None:
            self._sizes[name] = memory_bytes(self.dimension(name))
        return if_small(df, self._sizes[name])

    def lookup(self, dimension: str, probes: DataFrame | Iterable[Sequence]) -> DataFrame:
        """Member key for each probe of attribute values, matched null-safely.

        ``probes`` is a DataFrame with the dimension's attribute columns, or a
        list of value tuples in attribute order.  Every probe is returned once
        with the key, NULL when no member matches.
        """
        attrs = self.attributes(dimension)
        key = self.key_of(dimension)
        dim = self.dimension(dimension)
        if not isinstance(probes, DataFrame):
            fields = [StructField(a, dim.schema[a].dataType, True) for a in attrs]
            probes = self.spark.createDataFrame([tuple(p) for p in probes], StructType(fields))
        renamed = [f"__stellate_m{i}" for i in range(len(attrs))]
        right = self._small(dimension, dim.select(*[col(a).alias(r) for a, r in zip(attrs, renamed)], col(key)))
        cond = reduce(lambda x, y: x & y, [col(a).eqNullSafe(F.col(r)) for a, r in zip(attrs, renamed)])
        return probes.join(right, cond, "left").select(*[col(c) for c in probes.columns], col(key))

    def restore(self, dimensions: Sequence[str] | None = None, rows: DataFrame | None = None) -> DataFrame:
        """The fact with keys replaced by their members' attributes (left joins by key).

        ``rows`` stands in for the fact, for example counts already grouped by
        key, so that few rows are joined instead of all.
        """
        out = self.fact if rows is None else rows
        pending = list(dimensions or self.dimension_names)
        # A snowflake dimension's key only appears after its parent is joined.
        while pending:
            ready = [n for n in pending if self.key_of(n) in out.columns]
            if not ready:
                break
            for name in ready:
                key = self.key_of(name)
                out = out.join(self._small(name, self.dimension(name)), key, "left").drop(key)
                pending.remove(name)
        return out

    def _stored(self) -> dict[str, DataFrame]:
        return self._facts | self._dimensions

    def summary(self) -> DataFrame:
        """One row per column of every stored table: its type beside the table's row count."""
        return reduce(DataFrame.unionAll, [
            summarize(df).select(F.lit(name).alias("table_name"), "*") for name, df in self._stored().items()])

    def preview(self, n: int = PREVIEW_ROWS) -> DataFrame:
        """Up to ``n`` rows of every stored table; columns that a table lacks are NULL."""
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            preview(df, n).select(F.lit(name).alias("table_name"), "*") for name, df in self._stored().items()])

    def listing(self) -> DataFrame:
        """One row per table: name, role, position, column and row counts."""
        parts = []
        tables = [(n, "fact", None, f) for n, f in self._facts.items()] + [
            (n, "dimension", i, d) for i, (n, d) in enumerate(self._dimensions.items())]
        for name, role, pos, df in tables:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(role).alias("role"),
                F.lit(pos).cast("int").alias("position"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.col("row_count").cast("bigint").alias("row_count")))
        if not parts:
            return self.spark.createDataFrame(
                [], "table_name string, role string, position int, column_count int, row_count bigint")
        return reduce(DataFrame.unionAll, parts)
