"""Whole-table checks expressed as aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from stellate.functions.text import col

_SIDE = "__stellate_side"
_HASH = "__stellate_hash"
_PART = "__stellate_part"
#: Parts that two tables are compared in; one small row of each reaches the driver.
PARTS = 1024


def scalar_row(spark: SparkSession, **values: Column) -> DataFrame:
    """A one-row DataFrame of named scalar expressions (e.g. scalar subqueries)."""
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


def _with_hashes(df: DataFrame, columns: Sequence[str], changed: Mapping[str, Column] | None = None) -> DataFrame:
    """``df`` with two 64-bit hashes of each row that tell NULL from every value."""
    values = []
    for f in (df.schema[c] for c in columns):
        nested = isinstance(f.dataType, (ArrayType, MapType, StructType))
        value = (changed or {}).get(f.name, col(f.name))
        values += [value.isNull(), F.to_json(F.struct(value.alias(f.name))) if nested else value]
    return df.select("*", *[F.xxhash64(F.lit(i), *values).alias(f"{_HASH}{i}") for i in range(2)])


def _halves() -> list[Column]:
    """The hashes of a row in halves, whose sums cannot overflow."""
    return [half for h in (F.col(f"{_HASH}0"), F.col(f"{_HASH}1"))
            for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(h, 32))]


def _row_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), *[F.sum(h).alias(f"s{i}") for i, h in enumerate(_halves())]]


def sum_rows(df: DataFrame, seen: Observation, changed: Mapping[str, Column] | None = None) -> DataFrame:
    """``df``, whose row hashes the next action adds up in ``seen``, for :func:`multiset_difference`.

    ``changed`` replaces values in the sums only, for comparisons with a changed table.
    """
    return _with_hashes(df, df.columns, changed).observe(seen, *_row_sums()).select(*[col(c) for c in df.columns])


def multiset_difference(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None,
                        left_sums: Mapping[str, Any] | None = None) -> DataFrame:
    """Compare two tables as multisets, NULL equal to NULL.

    One row: ``left_rows``, ``right_rows``, ``missing`` (left rows not matched
    in right, counting multiplicity) and ``extra`` (right rows not in left).

    Rows are dealt into parts by their hash, and each side's 128-bit row hashes are
    added up per part.  Parts with equal sums hold equal rows; only the rows of
    the others are shuffled and compared value by value.  ``left_sums``, taken over
    all of these columns by :func:`sum_rows`, spare reading ``left`` when the sums of
    ``right`` equal them.
    """
    cols = list(columns or left.columns)
    if left_sums:
        right_sums = _with_hashes(right, cols).agg(*_row_sums()).first().asDict()
        if right_sums == left_sums:
            return _difference_row(left.sparkSession, right_sums["rows"], right_sums["rows"], 0, 0)
    a = left.select(*[col(c) for c in cols], F.lit(1).alias(_SIDE))
    b = right.select(*[col(c) for c in cols], F.lit(-1).alias(_SIDE))
    rows = _with_hashes(a.unionByName(b), cols)
    side, halves = F.col(_SIDE), _halves()
    rows = rows.withColumn(_PART, F.pmod(f"{_HASH}0", F.lit(PARTS)))
    met = [F.count_if(side == 1).alias("l"), F.count_if(side == -1).alias("r")]
    parts = rows.groupBy(_PART).agg(*met, *[F.sum(side * h).alias(f"s{i}") for i, h in enumerate(halves)]).collect()
    unequal = [p[_PART] for p in parts if p["l"] != p["r"] or any(p[f"s{i}"] for i in range(len(halves)))]
    missing = extra = 0
    if unequal:
        per_row = rows.where(F.col(_PART).isin(unequal)).groupBy(*[col(c) for c in cols]).agg(*met)
        more = F.col("l") - F.col("r")
        missing, extra = per_row.agg(F.sum(F.greatest(more, F.lit(0))), F.sum(F.greatest(-more, F.lit(0)))).first()
    return _difference_row(left.sparkSession, sum(p["l"] for p in parts), sum(p["r"] for p in parts), missing, extra)


def _difference_row(spark: SparkSession, *counts: int) -> DataFrame:
    return spark.createDataFrame([counts], "left_rows bigint, right_rows bigint, missing bigint, extra bigint")


def duplicate_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, ``duplicates``: rows beyond the first for any value of ``columns``."""
    groups = df.groupBy(*[col(c) for c in columns]).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicates"))
