"""Reading raw sources and preparing the working table.

Text sources arrive with every column as a string; nothing is typed here.
Typing is a separate, whole-column step (:mod:`stellate.operators.inference`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from stellate.functions.text import col

# CSV options used on read and write: a header line, comma separated, quotes
# doubled inside quoted values (RFC 4180), and surrounding blanks kept, so text
# round-trips exactly (an empty field reads back as NULL).
CSV_DEFAULTS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TEXT_FORMATS = ("csv", "json", "orc", "parquet")

# How timestamps are rendered when a table is written as text.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
PRECISE_TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Rows in one file of a text copy.  Text with line breaks inside its values cannot be
# split, so a file is read by one task.
ROWS_PER_FILE = 500_000


def read_source(
    spark: SparkSession,
    path: str,
    format: str = "csv",
    where: str | Column | None = None,
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a source of any Spark format, then apply the caller's filter.

    CSV is read with a header and without schema inference, so every column
    is text.  The filter is applied to the raw columns, before any typing,
    and Spark pushes it into the scan where the format allows.
    """
    opts = dict(CSV_DEFAULTS) if format == "csv" else {}
    opts.update(options or {})
    reader = spark.read.format(format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return filter_rows(reader.load(path), where)


def filter_rows(df: DataFrame, where: str | Column | None) -> DataFrame:
    """Keep rows where the predicate is true (NULL drops the row); empty keeps all."""
    if where is None or (isinstance(where, str) and not where.strip()):
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def parse_drop_list(names: Sequence[str] | str | None) -> list[str]:
    """Column names from a list or a comma-separated string, trimmed, blanks skipped."""
    if names is None:
        return []
    items = names.split(",") if isinstance(names, str) else list(names)
    return [n.strip() for n in items if n and n.strip()]


def drop_columns(df: DataFrame, names: Sequence[str] | str | None) -> DataFrame:
    """Drop named columns (exact names); names that are not present are ignored."""
    gone = set(parse_drop_list(names))
    return df.select(*[col(c) for c in df.columns if c not in gone])


def as_text(df: DataFrame, timestamp_format: str = TIMESTAMP_TEXT) -> DataFrame:
    """Every column rendered as text; timestamps with ``timestamp_format``."""
    exprs = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, StringType):
            exprs.append(c)
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            exprs.append(F.date_format(c, timestamp_format).alias(f.name))
        else:
            exprs.append(c.cast("string").alias(f.name))
    return df.select(*exprs)


def write_text_copy(df: DataFrame, path: str, format: str = "csv", options: Mapping[str, str] | None = None,
                    timestamp_format: str = TIMESTAMP_TEXT, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` with every column as text in ``format``, in files of bounded size; returns ``path``."""
    if format not in TEXT_FORMATS:
        raise ValueError(f"format must be one of {TEXT_FORMATS}")
    opts = dict(CSV_DEFAULTS) if format == "csv" else {}
    opts.update(options or {})
    as_text(df, timestamp_format).write.mode("overwrite").format(format).options(**opts).option(
        "maxRecordsPerFile", rows_per_file).save(path)
    return path
