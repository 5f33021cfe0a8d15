"""Finding out what undocumented tables hold: the order of their dates, and how they join."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from stellate.functions.parsing import TIME_SHAPE
from stellate.functions.text import clean, col
from stellate.operators.profiles import text_columns, unpivot_text
from stellate.sources.storage import drop_staged, stage

# Two short numbers, one separator twice, a four-digit year, and perhaps a time of day.
_NUMERIC_DATE = r"\A(\d{1,2})([/.-])(\d{1,2})\2(\d{4})(?:[ T]" + TIME_SHAPE + r")?\z"


def date_orders(df: DataFrame) -> DataFrame:
    """Whether numeric dates put the month or the day first, per text column and separator.

    One pass counts the values that are real dates only with the month first,
    only with the day first, both ways, or neither way.  Values that fit one
    order only decide it; a column with both kinds is ``mixed``.
    """
    part = lambda i: F.regexp_extract(clean(F.col("v")), _NUMERIC_DATE, i)
    dates = unpivot_text(df, text_columns(df)).where(clean(F.col("v")).rlike(_NUMERIC_DATE)).select(
        "column_name", part(1).alias("a"), part(2).alias("separator"), part(3).alias("b"), part(4).alias("y"))
    real = lambda month, day: F.try_to_date(F.concat_ws("/", month, day, "y"), "M/d/yyyy").isNotNull()
    fits = dates.select("column_name", "separator", real("a", "b").alias("m"), real("b", "a").alias("d"))
    counts = fits.groupBy("column_name", "separator").agg(
        F.count_if(F.expr("m and not d")).alias("month_first"), F.count_if(F.expr("d and not m")).alias("day_first"),
        F.count_if(F.expr("m and d")).alias("both_ways"), F.count_if(F.expr("not m and not d")).alias("impossible"))
    return counts.withColumn("date_order", F.expr(
        "case when month_first > 0 and day_first > 0 then 'mixed' when month_first > 0 then 'month_first' "
        "when day_first > 0 then 'day_first' else 'undecidable' end"))


def join_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which integer and text columns refer to a key column of another table.

    A key column is never NULL and holds no value twice.  A column links to the one
    that holds all its values, of several the one in the smallest table.

    Every distinct value is shuffled once, to where the columns that hold it are
    listed; pairs of columns are then counted from these short lists.  A column is
    contained in a key column when they share as many values as it has.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, parts = [], []
    for table, df in tables.items():
        pairs = []
        for f in df.schema.fields:
            text = isinstance(f.dataType, StringType)
            if text or isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)):
                pairs.append(F.struct(F.lit(len(columns)).alias("c"), F.lit(text).alias("text"),
                                      col(f.name).cast("string").alias("v")))
                columns.append((len(columns), table, f.name))
        if pairs:
            parts.append(df.select(F.inline(F.array(*pairs))).groupBy("c", "text", "v").agg(F.count("*").alias("n")))
    schema = "from_table string, from_column string, to_table string, to_column string, distinct_values bigint, coverage double"
    if not parts:
        return spark.createDataFrame([], schema)
    values, path = stage(reduce(DataFrame.unionAll, parts), "column_values")
    # one row per column of the schemas, whatever the tables hold
    profile = {r.c: r for r in values.groupBy("c").agg(
        F.count("v").alias("distinct"), F.max("n").alias("most"), F.count_if(F.col("v").isNull()).alias("nulls")).collect()}
    keys = [c for c, r in profile.items() if not r.nulls and r.most == 1]
    held = values.where("v is not null").groupBy("text", "v").agg(F.collect_set("c").alias("cs"))
    met = held.select("cs", F.explode(F.filter("cs", lambda c: c.isin(keys))).alias("key")).select(
        F.explode("cs").alias("c"), "key").groupBy("c", "key").agg(F.count("*").alias("n")).collect()
    drop_staged(spark, path)
    found = {}
    for c, key, n in met:
        target = (profile[key].distinct, *columns[key][1:])  # a key column has as many values as its table has rows
        if columns[c][1] != columns[key][1] and n == profile[c].distinct:
            found[c] = min(found.get(c, target), target)
    return spark.createDataFrame(
        [(*columns[c][1:], *target[1:], profile[c].distinct, profile[c].distinct / target[0]) for c, target in found.items()],
        schema)
