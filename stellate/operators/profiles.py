"""Column profiles: per-column counts computed in one aggregate pass.

Columns are unpivoted to ``(column, value)`` pairs and counted in one grouped
aggregate, so the table is read once, every test is generated once whatever
the width of the table, and only a few small rows per partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stellate.functions.parsing import is_int_text, is_number_text, parse_date, parse_timestamp
from stellate.functions.text import clean, col, has_text


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(position, column_name, v)`` for every value of the named text columns."""
    pairs = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), col(c).alias("v"))
             for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*pairs)))


def votes(v: Column) -> Column:
    """Values that are neither NULL nor blank."""
    return F.count_if(has_text(v))


def timestamp_matches(v: Column) -> Column:
    return F.count_if(parse_timestamp(clean(v)).isNotNull())


def date_matches(v: Column) -> Column:
    return F.count_if(parse_date(clean(v)).isNotNull())


def int_matches(v: Column) -> Column:
    return F.count_if(is_int_text(clean(v), 32))


def bigint_matches(v: Column) -> Column:
    return F.count_if(is_int_text(clean(v), 64))


def number_matches(v: Column) -> Column:
    return F.count_if(is_number_text(clean(v)))


def shape_profile(df: DataFrame, measures: Mapping[str, Callable[[Column], Column]],
                  table_name: str | None = None) -> DataFrame:
    """``votes`` plus the given match counts for every text column of ``df``.

    Columns are unpivoted so each test is generated once and every column is
    counted in the same grouped aggregate (partial counts map-side).
    """
    columns = text_columns(df)
    v = F.col("v")
    counts = unpivot_text(df, columns).groupBy("position", "column_name").agg(
        votes(v).alias("votes"), *[fn(v).alias(name) for name, fn in measures.items()])
    labels = [F.lit(table_name).alias("table_name")] if table_name is not None else []
    return counts.select(*labels, "column_name", "votes", *measures)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, blanks, and exact distinct non-blank values.

    The distinct count runs on the unpivoted ``(column, value)`` pairs, so it
    is partitioned by value and no column's values meet in one task.
    """
    pairs = []
    for f in df.schema.fields:
        c = col(f.name)
        text = c if isinstance(f.dataType, StringType) else c.cast("string")
        blank = (clean(c) == "") if isinstance(f.dataType, StringType) else F.lit(False)
        pairs.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("value"), blank.alias("blank")))
    long = df.select(F.inline(F.array(*pairs)))
    per_value = long.groupBy("column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count_if(F.col("value").isNotNull() & ~F.col("blank")).cast("bigint").alias("distinct_values"),
    )


def cardinality_estimate(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-blank values, one pass.

    Values are unpivoted to ``(column, value)`` so each column keeps one sketch
    per partition, merged after a shuffle of sketches only.
    """
    pairs = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, StringType):
            value = F.when(has_text(c), c)
        else:
            value = c.cast("string")
        pairs.append(F.struct(F.lit(f.name).alias("column_name"), value.alias("value")))
    long = df.select(F.inline(F.array(*pairs)))
    return long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))


__all__ = [
    "bigint_matches",
    "cardinality_estimate",
    "date_matches",
    "int_matches",
    "null_profile",
    "number_matches",
    "shape_profile",
    "text_columns",
    "timestamp_matches",
    "unpivot_text",
    "votes",
]
