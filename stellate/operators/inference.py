"""Type inference over whole text columns, and conversion to the inferred types.

Each text value is put in one class, cheapest test first:

====  ==============================================  ==========================
code  the trimmed value is                            types it satisfies
====  ==============================================  ==========================
0     a calendar date in an accepted layout            date, timestamp_ntz
1     a date followed by a time of day                 timestamp_ntz
2     a whole number within 32 bits                    int, bigint, double
3     a whole number within 64 bits                    bigint, double
4     a decimal number, optional exponent              double
5     anything else                                    string
====  ==============================================  ==========================

Because the classes nest, the minimum and maximum class of a column decide its
type, so a whole table is profiled by one aggregate of ``min``/``max`` per
column: a single pass with map-side partial aggregation, no shuffle of data.
Only the tiny per-column plan (one row per column) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stellate.functions.parsing import (
    DEFAULT_DATE_LAYOUTS,
    NUMBER_SHAPE,
    is_plain_date,
    parse_date,
    parse_timestamp,
    to_double,
    to_integer,
    to_whole,
)
from stellate.functions.text import clean, col

# Inferred type names, in the order a column tries them.
TYPE_ORDER = ("date", "timestamp_ntz", "int", "bigint", "double", "string")
FORCEABLE_TYPES = frozenset(TYPE_ORDER)


def column_layouts(
    name: str, extra_layouts: Mapping[str, Sequence[str]] | None
) -> tuple[str, ...]:
    """Date layouts for one column: the defaults plus any caller additions."""
    extra = tuple((extra_layouts or {}).get(name, ()))
    return DEFAULT_DATE_LAYOUTS + tuple(x for x in extra if x not in DEFAULT_DATE_LAYOUTS)


def value_class(t: Column, layouts: Sequence[str] | None = None) -> Column:
    """Class code (see module doc) of one trimmed value; NULL when it does not vote."""
    short = F.length(t) < 10  # fits 32 bits, whatever its digits
    whole = F.when(short | t.try_cast("int").isNotNull(), 2).when(t.try_cast("bigint").isNotNull(), 3)
    # Every non-text shape starts with a digit or sign and ends with a digit, so prose,
    # names and file names are classed as text before any regular expression runs.
    starts = ((t >= "0") & (t < ":")) | t.startswith("+") | t.startswith("-")  # ":" follows "9"
    maybe_typed = starts & F.substring(t, -1, 1).between("0", "9")
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("int"))
        .when(~maybe_typed, 5)
        .when(t.contains(":"), F.when(is_plain_date(t, layouts, timed=True) | parse_timestamp(t, layouts).isNotNull(), 1)
              .otherwise(5))
        .when(~t.contains("/") & t.rlike(NUMBER_SHAPE), F.when(t.contains("."), 4).otherwise(F.coalesce(whole, F.lit(5))))
        .when(is_plain_date(t, layouts) | parse_date(t, layouts).isNotNull(), 0)
        .otherwise(5)
    )


def type_from_classes(votes: Column, lo: Column, hi: Column) -> Column:
    """First type that every voting value satisfies."""
    return (
        F.when(F.coalesce(votes, F.lit(0)) == 0, "string")
        .when(hi == 0, "date")
        .when(hi <= 1, "timestamp_ntz")
        .when((lo >= 2) & (hi == 2), "int")
        .when((lo >= 2) & (hi <= 3), "bigint")
        .when((lo >= 2) & (hi <= 4), "double")
        .otherwise("string")
    )


def _sampled(df: DataFrame, inference: str, fraction: float | None, seed: int | None) -> DataFrame:
    if inference == "all":
        return df
    if inference == "first_row":
        return df.limit(1)
    if inference == "sample":
        if not fraction or not 0 < fraction <= 1:
            raise ValueError("inference='sample' needs 0 < sample_fraction <= 1")
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    raise ValueError(f"inference must be 'all', 'first_row' or 'sample', not {inference!r}")


def infer_types(
    df: DataFrame,
    inference: str = "all",
    layouts: Mapping[str, Sequence[str]] | None = None,
    overrides: Mapping[str, str] | None = None,
    sample_fraction: float | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Type plan of ``df``: one row per column ``(position, column_name, inferred_type)``.

    Text columns are profiled from all rows (``inference="all"``), the first
    row (``"first_row"``, as a single-row guess) or a random sample
    (``"sample"``).  Other columns report their own simple type name.
    ``layouts`` adds date layouts per column; ``overrides`` forces types.

    The text columns are unpivoted to ``(position, value)`` pairs so the
    classification expression is generated once, not once per column, and
    the pairs are reduced by a grouped min/max with map-side partial
    aggregation: one pass, one small row per column and partition shuffled.
    """
    overrides = dict(overrides or {})
    bad = {k: v for k, v in overrides.items() if v not in FORCEABLE_TYPES}
    if bad:
        raise ValueError(f"unsupported forced types: {bad}")
    source = _sampled(df, inference, sample_fraction, seed)
    spark = df.sparkSession
    fixed = []
    by_layouts: dict[tuple[str, ...], list[tuple[int, str]]] = {}
    for pos, field in enumerate(df.schema.fields):
        name = field.name
        if isinstance(field.dataType, StringType) and name not in overrides:
            by_layouts.setdefault(column_layouts(name, layouts), []).append((pos, name))
            fixed.append((pos, name, None))
        else:
            fixed.append((pos, name, overrides.get(name, field.dataType.simpleString())))
    columns = spark.createDataFrame(fixed, "position int, column_name string, fixed_type string")
    parts = []
    for lay, cols in by_layouts.items():
        pairs = F.array(*[F.struct(F.lit(pos).alias("position"), col(name).alias("v")) for pos, name in cols])
        long = source.select(F.inline(pairs)).select("position", clean("v").alias("v"))
        parts.append(long.select("position", value_class(F.col("v"), lay).alias("k")))
    if not parts:
        return columns.select("position", "column_name", F.col("fixed_type").alias("inferred_type"))
    codes = parts[0]
    for p in parts[1:]:
        codes = codes.unionAll(p)
    classes = codes.groupBy("position").agg(F.count("k").alias("votes"), F.min("k").alias("lo"),
                                            F.max("k").alias("hi"))
    kind = F.coalesce(F.col("fixed_type"), type_from_classes(F.col("votes"), F.col("lo"), F.col("hi")))
    return columns.join(F.broadcast(classes), "position", "left").select(
        "position", "column_name", kind.alias("inferred_type"))


def type_plan(df: DataFrame, **kwargs) -> list[tuple[str, str]]:
    """Collect the (small, one row per column) type plan as ``[(column, type)]``."""
    plan = infer_types(df, **kwargs).orderBy("position").collect()
    return [(r["column_name"], r["inferred_type"]) for r in plan]


def convert_column(
    name: str,
    kind: str,
    layouts: Sequence[str] | None = None,
    fractional: str = "double",
    forced: bool = False,
    trimmed: bool = False,
    fits: bool = False,
) -> Column:
    """Conversion of one text column to ``kind``; misfits and blanks become NULL.

    With ``fits`` the column is known to hold no misfits, which spares testing each value's shape.
    """
    t = col(name) if trimmed else clean(col(name))
    if kind == "date":
        out = parse_date(t, layouts, fits)
    elif kind == "timestamp_ntz":
        out = parse_timestamp(t, layouts, allow_dates=True, fits=fits)
    elif fits and (kind in ("int", "bigint") or (kind == "double" and fractional == "double")):
        out = F.when(t != "", t.try_cast(kind))
    elif kind == "int":
        out = to_integer(t, 32, leading_zeros=forced)
    elif kind == "bigint":
        out = to_integer(t, 64, leading_zeros=forced)
    elif kind == "double":
        if fractional == "truncate":
            out = to_whole(t)
        elif fractional == "double":
            out = to_double(t)
        else:
            raise ValueError("fractional must be 'double' or 'truncate'")
    elif kind == "string":
        return col(name)
    else:
        raise ValueError(f"unknown type {kind!r}")
    return out.alias(name)


def apply_types(
    df: DataFrame,
    plan: Sequence[tuple[str, str]],
    layouts: Mapping[str, Sequence[str]] | None = None,
    overrides: Mapping[str, str] | None = None,
    fractional: str = "double",
    fits: bool = False,
) -> DataFrame:
    """Convert ``df`` by a type plan in a single projection, keeping names and order.

    ``fits`` says that the plan was inferred from all rows of ``df``, so that every
    value fits its column's type, unless that type was forced by ``overrides``.
    """
    kinds = dict(plan)
    overrides = overrides or {}
    exprs, trims = [], []
    for field in df.schema.fields:
        name = field.name
        kind = kinds.get(name, "string")
        converts = isinstance(field.dataType, StringType) and kind != "string"
        trims.append(clean(name).alias(name) if converts else col(name))
        if converts:
            exprs.append(convert_column(name, kind, column_layouts(name, layouts), fractional,
                                        forced=name in overrides, trimmed=True,
                                        fits=fits and name not in overrides))
        elif name in overrides and kind != field.dataType.simpleString():
            exprs.append(col(name).try_cast(kind).alias(name))
        else:
            exprs.append(col(name))
    return df.select(*trims).select(*exprs)


def auto_format(
    df: DataFrame,
    inference: str = "all",
    fractional: str = "double",
    layouts: Mapping[str, Sequence[str]] | None = None,
    overrides: Mapping[str, str] | None = None,
    sample_fraction: float | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Infer the types of a raw table and convert it, keeping names, order and rows.

    One aggregate pass profiles the text columns; the conversion is a single
    lazy ``select`` on top of ``df``, so filters and pruning still reach the scan.
    """
    plan = type_plan(df, inference=inference, layouts=layouts, overrides=overrides,
                     sample_fraction=sample_fraction, seed=seed)
    return apply_types(df, plan, layouts=layouts, overrides=overrides, fractional=fractional,
                       fits=inference == "all")
