"""What a table holds, as DataFrames: its schema with an exact row count, and a few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows shown by a preview unless the caller asks for another number.
PREVIEW_ROWS = 20


def summarize(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type (nested types in full) and the table's row count."""
    rows = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("row_count").alias("row_count"))
            for i, f in enumerate(df.schema.fields)]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(F.array(*rows)))


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows, unchanged; which ones is left to Spark."""
    return df.limit(n)
