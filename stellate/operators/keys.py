"""Surrogate keys for dimension members.

Dense keys are the 0-based rank of a member in ascending attribute order
(NULL first, text by code point), computed without moving the dimension into
one task:

1. range-partition the members on the sort columns and sort each partition;
2. write them to the shared work folder, each row tagged with its range
   partition and its position inside that partition.  The write fixes the
   sampled range bounds and survives executor loss; a retried task rewrites
   the same rows, because a range holds the same members in the same order;
3. count rows per partition (one small row per partition), turn the counts
   into start offsets and broadcast them (their size is bounded by the
   partition count, not by the data);
4. key = partition offset + position inside the partition.

The same members always get the same keys, whatever the partitioning or row
order of the input.  Sparse keys (``monotonically_increasing_id``) skip the
ranking and are unique but not dense; they are fixed once the dimension is
written, and facts are always joined to the stored dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.text import col
from stellate.sources.storage import run_dir

KEY_MODES = ("dense", "monotonic")

_PART = "__stellate_part"
_POS = "__stellate_pos"
_BASE = "__stellate_base"


def dense_keys(members: DataFrame, order_by: Sequence[str], key: str,
               staged_paths: list[str] | None = None) -> DataFrame:
    """Add ``key``: the 0-based rank of each (distinct) member by ``order_by``.

    The result reads a copy in the shared work folder.  Its path is added to
    ``staged_paths``, for callers that store the result and then drop the copy.
    """
    spark = members.sparkSession
    sort = [col(c).asc_nulls_first() for c in order_by]
    part = F.spark_partition_id()
    # monotonically_increasing_id is the partition index in the upper bits and
    # the row's position (here: its sorted position) in the lower 33 bits.
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    ranked = members.repartitionByRange(*sort).sortWithinPartitions(*sort).select(
        "*", part.alias(_PART), position.alias(_POS))
    path = run_dir(spark, "ranked_members")
    if staged_paths is not None:
        staged_paths.append(path)
    ranked.write.parquet(path)
    staged = spark.read.parquet(path)
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_BASE))
    return staged.join(F.broadcast(offsets), _PART).select(
        *[col(c) for c in members.columns], (F.col(_BASE) + F.col(_POS)).cast("bigint").alias(key)
    )


def sparse_keys(members: DataFrame, key: str) -> DataFrame:
    """Add ``key``: unique, non-negative, not dense."""
    return members.withColumn(key, F.monotonically_increasing_id())


def assign_keys(members: DataFrame, order_by: Sequence[str], key: str, mode: str = "dense",
                staged_paths: list[str] | None = None) -> DataFrame:
    if mode == "dense":
        return dense_keys(members, order_by, key, staged_paths)
    if mode == "monotonic":
        return sparse_keys(members, key)
    raise ValueError(f"keys must be one of {KEY_MODES}, not {mode!r}")
