"""Tables stored in buckets of a key, so that joining them by it moves no rows.

Tables with the same key type and number of buckets keep equal keys in buckets of
the same number.  A join or grouping by the key then works bucket by bucket,
without a shuffle.  That pays where a dimension is too large to be broadcast and
is joined again and again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stellate.sources import storage

LAYOUT = "_BUCKETS.json"  # beside the data files, where readers of plain Parquet skip it
#: Rows in one bucket, which one task joins.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for a table of ``rows`` rows: enough for all cores, and none too large for a task."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_BUCKET))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` under ``path``, one sorted file per bucket of ``key``; returns the stored table.

    Spark writes buckets only through its catalog, so the table has a name there
    while it is written.  The files do not depend on it.
    """
    spark = df.sparkSession
    name = f"stellate_{uuid.uuid4().hex}"
    (df.repartition(buckets, _quoted(key)).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).mode("overwrite").saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    storage.write_text(spark, f"{path}/{LAYOUT}", json.dumps(
        {"key": key, "buckets": buckets, "schema": df.schema.jsonValue()}))
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """A table stored by :func:`write_bucketed`; joins by its key use the buckets."""
    layout = json.loads(storage.read_text(spark, f"{path}/{LAYOUT}"))
    name, key = f"stellate_{uuid.uuid4().hex}", _quoted(layout["key"])
    fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}"
                       for f in StructType.fromJson(layout["schema"]).fields)
    place = storage.qualify(spark, path).replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
              f"INTO {layout['buckets']} BUCKETS LOCATION '{place}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
