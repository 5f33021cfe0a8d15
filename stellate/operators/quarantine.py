"""Typed ingest with quarantine: declared types instead of inference.

Every declared column is converted; a row whose non-blank declared value does
not convert goes to quarantine with the names of its failing columns, and
the other rows form the typed table.  Both come from one projection of the
source, so the split costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions.parsing import parse_date, parse_timestamp, to_double, to_integer
from stellate.functions.text import clean, col, has_text


@dataclass(frozen=True)
class Declared:
    """A declared column type; ``layouts`` are the accepted date layouts."""

    type: str
    layouts: Sequence[str] | None = None


def declared_value(name: str, decl: Declared) -> Column:
    """Conversion of raw text column ``name`` by its declaration; misfits are NULL."""
    t = clean(col(name))
    if decl.type == "date":
        return parse_date(t, decl.layouts)
    if decl.type == "timestamp_ntz":
        return parse_timestamp(t, decl.layouts, allow_dates=True)
    if decl.type == "int":
        return to_integer(t, 32, leading_zeros=True)
    if decl.type == "bigint":
        return to_integer(t, 64, leading_zeros=True)
    if decl.type == "double":
        return to_double(t)
    if decl.type == "string":
        return col(name)
    raise ValueError(f"unsupported declared type {decl.type!r}")


_BAD = "__stellate_bad"


def split_typed(df: DataFrame, declared: Mapping[str, Declared]) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantined)``.

    ``typed`` keeps the fitting rows with declared columns converted and the
    others unchanged; ``quarantined`` keeps the raw rows that do not fit plus
    ``bad_columns``: failing column names in declaration order, joined by ','.
    """
    unknown = [c for c in declared if c not in df.columns]
    if unknown:
        raise ValueError(f"declared columns not in the source: {unknown}")
    fails = [F.when(has_text(col(c)) & declared_value(c, d).isNull(), F.lit(c))
             for c, d in declared.items() if d.type != "string"]
    marked = df.withColumn(_BAD, F.concat_ws(",", *fails) if fails else F.lit(""))
    typed = marked.where(F.col(_BAD) == "").select(
        *[declared_value(c, declared[c]).alias(c) if c in declared else col(c) for c in df.columns])
    quarantined = marked.where(F.col(_BAD) != "").withColumnRenamed(_BAD, "bad_columns")
    return typed, quarantined
