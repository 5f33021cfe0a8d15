"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(rows: DataFrame, id_column: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label (all rows of rarer ones), chosen by a hash of their id.

    Only the count of each label is sent around, one row for every class that a
    classifier tells apart; the rows stay where they are.
    """
    chance = F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("class_size"))
    return rows.join(F.broadcast(counts), label).where(chance < size / F.col("class_size")).drop("class_size")
