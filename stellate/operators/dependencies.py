"""Finding the dimensions of a flat table by which columns determine which.

Column X determines Y when every value of X occurs with one value of Y only.  One
counterexample refutes that, so all pairs first face a bounded number of rows: for
each column all rows of some of its values, and some rows of all values.  The few
pairs that survive are then tested exactly, on the distinct values that all rows
have in the columns concerned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from stellate.functions.text import col
from stellate.operators.dimensions import Dimension
from stellate.sources.storage import drop_staged, stage

#: About how many rows are picked for each column, twice, to refute what it might determine.
REFUTING_ROWS = 500_000


def _one_value(y: str) -> Column:
    """Whether a group of rows has one value of ``y``."""
    return F.min(col(y)).eqNullSafe(F.max(col(y))) & F.count(col(y)).isin(F.lit(0), F.count(F.lit(1)))


def _unrefuted(df: DataFrame, names: Sequence[str], share: int) -> dict[str, set[str]]:
    """For every column the others that it may determine, by about two in ``share`` rows for each column."""
    hashes = df.select(*[F.xxhash64(col(c).isNull(), col(c)).alias(f"h{i}") for i, c in enumerate(names)])
    every = [F.col(f"h{i}") for i in range(len(names))]
    some_row = F.pmod(F.xxhash64(*every), F.lit(share)) == 0
    heads = F.filter(F.array(*[F.struct(F.lit(i).alias("x"), h.alias("value")) for i, h in enumerate(every)]),
                     lambda head: some_row | (F.pmod(F.xxhash64(head["value"]), F.lit(share)) == 0))
    groups = hashes.select(F.inline(heads), *every).groupBy("x", "value").agg(
        *[(F.min(h) == F.max(h)).alias(f"one{i}") for i, h in enumerate(every)])
    found = groups.groupBy("x").agg(*[F.every(f"one{i}").alias(f"one{i}") for i in range(len(names))]).collect()
    holds = {names[r["x"]]: {y for i, y in enumerate(names) if r[f"one{i}"]} for r in found}
    return {x: holds.get(x, set(names)) - {x} for x in names}


def _comparable(df: DataFrame) -> list[str]:
    """The columns that may determine others: all but floating-point and nested ones."""
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (DoubleType, FloatType, ArrayType, MapType, StructType))]


def column_summary(df: DataFrame) -> list[Column]:
    """Aggregates that the search for determined columns starts from: the number of rows, and which columns vary."""
    return [F.count(F.lit(1)).alias("rows"),
            *[(~_one_value(c)).alias(f"varies{i}") for i, c in enumerate(_comparable(df))]]


def determined_columns(df: DataFrame, summary: Mapping[str, Any] | None = None,
                       copies: dict[str, DataFrame] | None = None) -> dict[str, set[str]]:
    """For every column the other columns it determines, NULL being a value.

    Floating-point and nested columns, and columns with a single value, are left out.
    ``summary`` has the values of :func:`column_summary` when an earlier pass took them.
    The distinct values in which a column was found to determine others are staged; they
    are added to ``copies`` by their path, for callers that use them and then drop them.
    """
    summary = summary or df.agg(*column_summary(df)).first().asDict()
    names = [c for i, c in enumerate(_comparable(df)) if summary[f"varies{i}"]]
    if not names:
        return {}
    may = _unrefuted(df, names, max(1, summary["rows"] // REFUTING_ROWS))
    found: dict[str, set[str]] = {x: set() for x in names}
    open_heads = sorted((x for x in names if may[x]), key=lambda x: -len(may[x]))
    while open_heads:
        # What holds among the distinct values of some columns holds among all rows.
        together = {open_heads[0]} | may[open_heads[0]]
        inside = [x for x in open_heads if {x} | may[x] <= together]
        open_heads = [x for x in open_heads if x not in inside]
        values, path = stage(df.select(*[col(c) for c in names if c in together]).distinct(), "column_values")
        try:
            parts = []
            for x in inside:
                groups = values.groupBy(col(x)).agg(*[_one_value(y).alias(f"__{i}") for i, y in enumerate(names)
                                                      if y in may[x]])
                parts.append(groups.agg(F.lit(x).alias("x"), F.array(*[
                    F.when(F.every(f"__{i}"), F.lit(i)) for i, y in enumerate(names) if y in may[x]]).alias("held")))
            for r in reduce(DataFrame.unionAll, parts).collect():  # one small row per column
                found[r["x"]] = {names[i] for i in r["held"] if i is not None}
        finally:
            if copies is not None and any(found[x] for x in inside):
                copies[path] = values
            else:
                drop_staged(df.sparkSession, path)
    return found


def choose_dimensions(columns: Sequence[str], determines: Mapping[str, set[str]]) -> list[Dimension]:
    """A dimension for every column that heads others, named after it, in column order.

    A head determines other columns and is itself determined only by later ones
    that mean the same.  A column under several heads goes to the first.
    """
    order = {c: i for i, c in enumerate(columns)}
    heads = [c for c in columns if determines.get(c) and all(
        order[x] > order[c] and x in determines[c] for x, ys in determines.items() if c in ys)]
    taken, found = set(), []
    for head in heads:
        attrs = [c for c in columns if (c == head or c in determines[head]) and c not in taken]
        if len(attrs) > 1:
            taken.update(attrs)
            found.append(Dimension(head, attrs))
    return found
