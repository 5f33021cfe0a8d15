"""Helpers shared by the jobs: table access and fresh output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.sources.storage import run_dir


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fresh_root(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` in the shared work folder."""
    return run_dir(spark, job)
