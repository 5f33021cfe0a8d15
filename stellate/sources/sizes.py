"""How large a table is in memory, which decides whether a join may broadcast it.

Stored bytes do not tell: Parquet keeps a repeated value once, however often a
join has to hold it.  The size is therefore the sum of all rows' widths.  Builds
observe it while they write a table, which costs no pass of its own.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from stellate.functions.text import col

#: Tables up to this size in memory are broadcast; larger ones go through a shuffle
#: join, where adaptive execution splits hot keys.
BROADCAST_BYTES = 64 * 1024 * 1024
_ROW = 16  # header of a row
_FIXED = 8  # a number, a date, or the place of a longer value


def row_bytes(df: DataFrame) -> Column:
    """The width of a row in memory."""
    width = F.lit(_ROW + _FIXED * len(df.columns)).cast("bigint")
    texts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (StringType, BinaryType)):
            texts.append(col(f.name))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            texts.append(F.to_json(F.struct(col(f.name))))
    return reduce(add, [F.coalesce(F.octet_length(t), F.lit(0)) for t in texts], width)


def _total(df: DataFrame) -> Column:
    return F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes")


def memory_bytes(df: DataFrame) -> int:
    """The size of ``df`` in memory, by a pass over it."""
    return int(df.agg(_total(df)).first()["bytes"])


def write_measured(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet, replacing what is there; returns its size in memory."""
    seen = Observation()
    df.observe(seen, _total(df)).write.mode("overwrite").parquet(path)
    return int(seen.get["bytes"])


def if_small(df: DataFrame, size: int | None = None, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, to be broadcast by a join when its size (measured when not given) is within ``limit``."""
    return F.broadcast(df) if (memory_bytes(df) if size is None else size) <= limit else df
