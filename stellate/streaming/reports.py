"""Structured Streaming jobs over arriving daily reports and corrections.

Sources are folders that receive files over time.  Every job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off:

* typed append: declared types (no inference on a stream), one row per serial
  number however far apart its copies arrive (streaming de-duplication), to a
  Parquet table whose commit log makes the append exactly-once;
* reports per day: distinct reports, deaths and latest arrival per day, with
  no watermark, so rows arriving months late still count;
* corrections upsert: each micro-batch stores the winning correction per serial
  among its own rows, and now and then one version gathers all before it; the
  latest-wins rule is associative, so arrival order, batch boundaries and
  gathering do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from stellate.functions.parsing import parse_date, to_double
from stellate.functions.text import clean, col
from stellate.operators import corrections as corr
from stellate.plans import sql_text as sql
from stellate.streaming.versions import latest_before, versions_since_multiple, write_version

# Raw daily reports as they arrive: text columns plus the arrival time.
REPORT_TEXT_COLUMNS = ("sno", "observation_date", "province_state", "country_region", "last_update",
                       "confirmed", "deaths", "recovered", "fips", "incidence_rate", "source_file")
REPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in REPORT_TEXT_COLUMNS]
                           + [StructField("ingested_at", TimestampNTZType(), True)])

CORRECTION_SCHEMA = StructType(
    [StructField("correction_id", LongType(), True)]
    + [StructField(c, StringType(), True) for c in ("sno", "change", "observation_date", "province_state",
                                                    "country_region", "confirmed", "deaths", "recovered")]
    + [StructField("delivered_at", TimestampNTZType(), True)])

# Declared conversions for arriving reports; other columns stay text.
REPORT_DOUBLES = ("confirmed", "deaths", "recovered", "incidence_rate")


def typed_reports(raw: DataFrame) -> DataFrame:
    """Declared types: the report day as a date, counts and rates as doubles."""
    trims, out = [], []
    for c in raw.columns:
        converts = c == "observation_date" or c in REPORT_DOUBLES
        trims.append(clean(c).alias(c) if converts else col(c))
        out.append((parse_date(c) if c == "observation_date" else to_double(c)).alias(c) if converts else col(c))
    return raw.select(*trims).select(*out)


# Parts of a stream's state for each core.  Every part writes files of its own in every batch,
# so that many small parts cost more than the rows they hold.
STATE_PARTS_PER_CORE = 2


def run_stream(spark: SparkSession, writer, available_now: bool = True):
    """Start a stream, and wait for it when it ends with the rows available now.

    Its state gets as many parts as the session has shuffle partitions, or fewer where those
    outnumber the cores by far.  A restarted stream keeps the parts it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    partitions = spark.conf.get(setting)
    spark.conf.set(setting, min(int(partitions), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:  # a started stream has its own copy of the settings
        spark.conf.set(setting, partitions)
    if available_now:
        query.awaitTermination()
    return query


def append_typed_reports(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream reports from ``source`` into the Parquet ``table``, once per serial number."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = typed_reports(reader.parquet(source)).dropDuplicates(["sno"])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return run_stream(spark, writer, available_now)


def reports_per_day_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Per observation day: distinct reports, their deaths and the latest arrival.

    Each micro-batch writes the complete (small, one row per day) result as a
    new version of ``table``; read it with :func:`read_reports_per_day`.
    """
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = typed_reports(reader.parquet(source)).dropDuplicates(["sno"])
    per_day = reports.groupBy("observation_date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.coalesce(F.sum("deaths"), F.lit(0.0)).alias("total_deaths"),
        F.max("ingested_at").alias("last_arrival"))
    writer = (per_day.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_version(batch, table, batch_id)))
    return run_stream(spark, writer, available_now)


def read_reports_per_day(spark: SparkSession, table: str) -> DataFrame:
    latest = latest_before(spark, table)
    if latest is None:
        return spark.createDataFrame(
            [], "observation_date date, n_reports bigint, total_deaths double, last_arrival timestamp_ntz")
    return latest


# Every so many batches, a version gathers the winners of all batches before it.
GATHER_EVERY = 20


def winners_before(spark: SparkSession, state: str, batch_id: int | None = None) -> DataFrame | None:
    """The winning correction per serial over all batches older than ``batch_id`` (all, when None)."""
    recent = versions_since_multiple(spark, state, GATHER_EVERY, batch_id)
    return corr.latest_per_sno(recent) if recent is not None else None


def corrections_stream(spark: SparkSession, source: str, state: str, quarantine: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Store the winners of each batch of arriving corrections as a version of ``state``."""
    reader = spark.readStream.schema(CORRECTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            corr.quarantine(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            gathers = batch_id % GATHER_EVERY == 0
            previous = winners_before(spark, state, batch_id) if gathers else None
            write_version(corr.fold_winners(previous, corr.valid_corrections(batch)), state, batch_id)
        finally:
            batch.unpersist()

    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return run_stream(spark, writer, available_now)


def merged_reports(spark: SparkSession, reports: DataFrame, state: str) -> DataFrame:
    """The reports with the streamed winners applied (as the batch upsert would)."""
    winners = winners_before(spark, state)
    if winners is None:
        winners = spark.createDataFrame([], corr.latest_per_sno(
            corr.valid_corrections(spark.createDataFrame([], CORRECTION_SCHEMA))).schema)
    return corr.apply_winners(reports, winners)


# ---- reference SQL (DuckDB) stating the expected results -------------------

TYPED_REPORTS_ONCE_SQL = (
    f"SELECT DISTINCT sno, {sql.date('trim(observation_date)')} AS observation_date, province_state, "
    f"country_region, last_update, {sql.number('trim(confirmed)')} AS confirmed, "
    f"{sql.number('trim(deaths)')} AS deaths, {sql.number('trim(recovered)')} AS recovered, fips, "
    f"{sql.number('trim(incidence_rate)')} AS incidence_rate, source_file, ingested_at FROM observations")

REPORTS_PER_DAY_SQL = (
    f"WITH r AS (SELECT DISTINCT sno, {sql.date('trim(observation_date)')} AS observation_date, "
    f"{sql.number('trim(deaths)')} AS deaths, ingested_at FROM observations) "
    "SELECT observation_date, count(*) AS n_reports, coalesce(sum(deaths), 0.0) AS total_deaths, "
    "max(ingested_at) AS last_arrival FROM r GROUP BY observation_date")
