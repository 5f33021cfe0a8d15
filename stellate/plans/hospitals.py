"""Reports from places and weeks whose hospitals were over-full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.text import name_key, province_key
from stellate.plans import sql_text as sql
from stellate.plans.common import fresh_root, load_table
from stellate.plans.reports import cleaned_reports
from stellate.sources.lookup import MOST_CONDITIONS, any_of, rows_read, write_for_lookup
from stellate.sources.sizes import if_small

PLACE = ["country_key", "province_key"]
#: A week of one place has a handful of reports, so pages are small: each lookup reads one or two of them.
PAGE_ROWS = 250


def store_reports(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store every report once, by place and day, to be found by these or by its serial number."""
    reports = cleaned_reports(load_table(spark, data_dir, "observations")).dropDuplicates(["sno"])
    return write_for_lookup(reports, path, [*PLACE, "obs_date"], ["sno"], page_rows=PAGE_ROWS)


def overfull_weeks(capacity: DataFrame) -> DataFrame:
    """Recorded weeks with more patients than beds, with cleaned place names."""
    return capacity.where("occupancy_rate > 1").select(
        "record_id", "occupancy_rate", "week_start", name_key("country_region").alias("country_key"),
        province_key("province_state").alias("province_key"))


def reports_to_search(reports: DataFrame, weeks: DataFrame) -> DataFrame:
    """The part of the stored ``reports`` that may belong to ``weeks``.

    At most ``MOST_CONDITIONS`` weeks and one more are taken to the driver to tell the scan what to skip.
    """
    wanted = weeks.select(*PLACE, "week_start").distinct().limit(MOST_CONDITIONS + 1).collect()
    return any_of(reports, [
        (F.col("country_key") == w.country_key)
        & (F.col("province_key").isNull() if w.province_key is None else F.col("province_key") == w.province_key)
        & F.col("obs_date").between(F.lit(w.week_start), F.date_add(F.lit(w.week_start), 6)) for w in wanted])


def reports_in_weeks(reports: DataFrame, weeks: DataFrame) -> DataFrame:
    """Each week with every report of its place from its seven days."""
    r, w = reports_to_search(reports, weeks).alias("r"), if_small(weeks).alias("w")
    same_place = (F.col("r.country_key") == F.col("w.country_key")) & F.col("r.province_key").eqNullSafe(
        F.col("w.province_key"))
    in_week = F.datediff("r.obs_date", "w.week_start").between(0, 6)
    return r.join(w, same_place & in_week).select("record_id", "sno", "occupancy_rate", "obs_date", "confirmed")


def overfull_hospital_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the places and weeks whose hospitals were over-full, looked up in the stored reports."""
    reports = store_reports(spark, data_dir, fresh_root(spark, "reports_by_place"))
    return reports_in_weeks(reports, overfull_weeks(load_table(spark, data_dir, "hospital_capacity")))


def overfull_lookup_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the stored reports that lookup reads."""
    reports = store_reports(spark, data_dir, fresh_root(spark, "reports_by_place"))
    part = reports_to_search(reports, overfull_weeks(load_table(spark, data_dir, "hospital_capacity")))
    return spark.createDataFrame([(rows_read(part), reports.count())], "rows_read long, rows_stored long")


# ---- reference SQL (DuckDB) stating the expected result -------------------

OVERFULL_REPORTS_SQL = (
    f"WITH r AS (SELECT DISTINCT sno, {sql.country_key()} AS ck, {sql.province_key()} AS pk, "
    f"{sql.date('trim(observation_date)')} AS obs_date, {sql.number('trim(confirmed)')} AS confirmed FROM observations), "
    f"w AS (SELECT record_id, occupancy_rate, week_start, {sql.country_key()} AS wck, {sql.province_key()} AS wpk "
    "FROM hospital_capacity WHERE occupancy_rate > 1) "
    "SELECT record_id, sno, occupancy_rate, obs_date, confirmed FROM w JOIN r ON ck = wck "
    "AND pk IS NOT DISTINCT FROM wpk AND obs_date BETWEEN week_start AND week_start + 6")
