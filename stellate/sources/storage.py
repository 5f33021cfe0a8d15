"""File-system access through Hadoop, so the same calls work on local disk,
HDFS and object stores, and the shared work folder named by the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Work folders named by this process, the only ones it may remove.
_made: set[str] = set()


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_directory)`` for each direct child of ``path``."""
    fs, p = _path(spark, path)
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (markers and manifests)."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all; an existing one is an error."""
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, source = _path(spark, draft)
    if not fs.rename(source, _path(spark, path)[1]):
        remove_file(spark, draft)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete a single file.  Only used for marker files this library wrote."""
    fs, p = _path(spark, path)
    fs.delete(p, False)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder and its contents.  Only used for staging folders this
    library created earlier in the same run, never for a caller's path."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total stored bytes under ``path`` (metadata only, no data read)."""
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a fresh folder, registered as the
    checkpoint directory.  On a cluster such a folder would lie on one machine
    only, so there the setting is required.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="stellate-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere reliable to write."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    path = f"{shared_dir(spark)}/stellate/{job}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def stage(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh shared folder; the table read back, and the folder.

    Unlike a checkpoint, this computes ``df`` once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def drop_staged(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`run_dir` named in this run; any other path is refused."""
    if path not in _made:
        raise ValueError(f"{path!r} was not made by this run")
    remove_tree(spark, path)
