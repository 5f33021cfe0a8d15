"""Versioned tables written once per micro-batch.

A micro-batch with id ``b`` writes ``<path>/v=<b>`` (zero padded) from its own
rows and, where the job needs them, committed versions before ``b``.  A replayed batch after a restart
rewrites the same version from the same input, so results never depend on
how often a batch ran.  Readers take versions whose write committed (Spark writes ``_SUCCESS`` last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.sources import storage

_PREFIX = "v="


def version_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{batch_id:020d}"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    if not storage.exists(spark, path):
        return []
    out = []
    for name, is_dir in storage.list_children(spark, path):
        if is_dir and name.startswith(_PREFIX) and storage.exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_before(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """Newest committed version older than ``batch_id`` (any, when None)."""
    versions = [v for v in committed_versions(spark, path) if batch_id is None or v < batch_id]
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


def versions_since_multiple(spark: SparkSession, path: str, every: int,
                            batch_id: int | None = None) -> DataFrame | None:
    """Rows of the committed versions older than ``batch_id``, from the last multiple of ``every`` on."""
    versions = [v for v in committed_versions(spark, path) if batch_id is None or v < batch_id]
    if not versions:
        return None
    start = max((v for v in versions if v % every == 0), default=versions[0])
    return spark.read.parquet(*[version_path(path, v) for v in versions if v >= start])


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(path, batch_id))
