"""Ingest jobs: reading text copies, filtering, dropping columns, previews,
format round trips and adopting typed sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stellate.operators.checks import multiset_difference, sum_rows
from stellate.operators.summaries import preview
from stellate.plans.common import fresh_root, load_table
from stellate.plans.jobs import StarJob
from stellate.sources import ingest as src
from stellate.sources.storage import drop_staged

# Values may hold line breaks, so a file cannot be split; text copies are written in files of bounded size.
MULTILINE = {"multiLine": "true"}


def source_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reports written as header CSV and read back as an all-text table."""
    obs = load_table(spark, data_dir, "observations")
    path = src.write_text_copy(obs, f"{fresh_root(spark, 'reports_csv')}/observations", "csv")
    return src.read_source(spark, path, "csv", options=MULTILINE)


# A caller's predicate on the raw text: known provinces outside the hot country.
SOURCE_FILTER = "province_state <> 'null' AND province_state <> 'Unknown' AND country_region <> 'Valoria'"


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily reports kept only where the caller's predicate is true."""
    return src.read_source(spark, f"{data_dir.rstrip('/')}/observations.parquet", "parquet", SOURCE_FILTER)


# A drop list as a caller writes it: blanks around names and an unknown name.
DROP_LIST = " sno, last_update,missing ,fips"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reports without the columns of a comma-separated drop list."""
    return src.drop_columns(load_table(spark, data_dir, "observations"), DROP_LIST)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty unchanged rows of the daily reports."""
    return preview(load_table(spark, data_dir, "observations"))


def multi_format_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write text copies as CSV, JSON lines, ORC and Parquet; compare what reads back.

    Each copy is removed once it is compared, so only one takes up room at a time.
    The reports are summed up as they are written, so comparing reads a copy only.
    """
    text = src.as_text(load_table(spark, data_dir, "observations"))
    schema = StructType([StructField(c, StringType(), True) for c in text.columns])
    no_blanks = {c: F.when(F.col(c) != "", F.col(c)) for c in text.columns}
    parts, sums = [], {}
    for fmt in src.TEXT_FORMATS:
        packed = {"compression": "gzip"} if fmt in ("csv", "json") else None
        copy = fresh_root(spark, f"{fmt}_roundtrip")
        # CSV cannot tell an empty field from a missing one.
        rule, changed = ("no blanks", no_blanks) if fmt == "csv" else ("exact", {})
        if rule in sums:
            path = src.write_text_copy(text, copy, fmt, packed)
        else:
            seen = Observation()
            path = src.write_text_copy(sum_rows(text, seen, changed), copy, fmt, packed)
            sums[rule] = seen.get
        back = src.read_source(spark, path, fmt, schema=schema if fmt == "json" else None,
                               options=MULTILINE if fmt == "csv" else None)
        diff = multiset_difference(text.withColumns(changed), back.select(*text.columns), left_sums=sums[rule])
        drop_staged(spark, copy)
        parts.append(diff.select(F.lit(fmt).alias("fmt"), F.col("right_rows").alias("rows"),
                                 F.col("missing").alias("mismatched")))
    return reduce(DataFrame.unionAll, parts)


def typed_source_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital capacity adopted as a typed source, with formatting on and off: both leave it as it is."""
    capacity = load_table(spark, data_dir, "hospital_capacity")
    taken = {}
    for formatting in (True, False):
        job = StarJob(source=f"{data_dir.rstrip('/')}/hospital_capacity.parquet", root="", dimensions=(),
                      format_source=formatting)
        taken[formatting] = job.read(spark)
        if taken[formatting].schema != capacity.schema:
            raise AssertionError("adopting a typed source changed its schema")
        diff = multiset_difference(capacity, taken[formatting]).first()
        if diff["missing"] or diff["extra"]:
            raise AssertionError("adopting a typed source changed its rows")
    return taken[True]


# ---- reference SQL (DuckDB) stating the expected results -------------------

_REPORT_TEXT = ("sno", "observation_date", "province_state", "country_region", "last_update", "confirmed",
                "deaths", "recovered", "fips", "incidence_rate", "source_file")

REPORTS_CSV_TEXT_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _REPORT_TEXT)
    + ", strftime(ingested_at, '%Y-%m-%d %H:%M:%S') AS ingested_at FROM observations")

FILTERED_REPORTS_SQL = f"SELECT * FROM observations WHERE {SOURCE_FILTER}"

REPORTS_WITHOUT_DROPPED_SQL = ("SELECT observation_date, province_state, country_region, confirmed, deaths, "
                               "recovered, incidence_rate, source_file, ingested_at FROM observations")

FORMAT_ROUNDTRIP_SQL = ("SELECT fmt, (SELECT count(*) FROM observations) AS rows, CAST(0 AS BIGINT) AS mismatched "
                        "FROM (VALUES ('csv'), ('json'), ('orc'), ('parquet')) AS f(fmt)")

CAPACITY_AS_IS_SQL = "SELECT * FROM hospital_capacity"
