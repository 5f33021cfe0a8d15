"""A report star whose places keep their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.text import name_key, province_key
from stellate.operators.build import finish_root, store_members
from stellate.operators.dimensions import FACT, Dimension
from stellate.operators.history import join_valid, member_versions
from stellate.plans import sql_text as sql
from stellate.plans.common import fresh_root, load_table
from stellate.plans.reports import cleaned_reports
from stellate.sources import storage
from stellate.sources.warehouse import BUILDING_MARKER, Warehouse

PLACE = ["country_key", "province_key"]
PLACE_VERSIONS = Dimension("place_version", (*PLACE, "valid_from", "valid_to", "agency"))


def agencies_by_week(capacity: DataFrame) -> DataFrame:
    """Each place's agency in every recorded week, by the record reported last."""
    latest = F.max_by("source.agency", F.struct("reported_at", "record_id")).alias("agency")
    return capacity.groupBy(name_key("country_region").alias("country_key"),
                            province_key("province_state").alias("province_key"), "week_start").agg(latest)


def build_historized_places(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """Store the versions of all places, and the reports with the version that was valid on their day."""
    storage.write_text(spark, f"{root}/{BUILDING_MARKER}", "building\n")
    weeks = agencies_by_week(load_table(spark, data_dir, "hospital_capacity"))
    size = store_members(member_versions(weeks, PLACE, "week_start", ["agency"]), PLACE_VERSIONS, root)
    versions = spark.read.parquet(f"{root}/{PLACE_VERSIONS.name}").select(
        *PLACE, "valid_from", "valid_to", PLACE_VERSIONS.key)
    reports = cleaned_reports(load_table(spark, data_dir, "observations")).dropDuplicates(["sno"])
    join_valid(reports, versions, PLACE, "obs_date").drop("valid_from", "valid_to").write.mode("overwrite").parquet(
        f"{root}/{FACT}")
    finish_root(spark, root, [PLACE_VERSIONS], sizes={PLACE_VERSIONS.name: size})
    return Warehouse.load(spark, root)


def historized_place_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with the version of its place that was valid on its day, from the stored star."""
    wh = build_historized_places(spark, data_dir, fresh_root(spark, "historized_places"))
    keyed = wh.fact.select("sno", "obs_date", "confirmed", F.col(PLACE_VERSIONS.key),
                           F.col(PLACE_VERSIONS.key).alias("of_version"))
    return wh.restore(rows=keyed).select("sno", "obs_date", "confirmed", F.col("of_version").alias(PLACE_VERSIONS.key),
                                         "agency", "valid_from", "valid_to")


# ---- reference SQL (DuckDB) stating the expected result -------------------

REPORT_PLACE_VERSIONS_SQL = (
    f"WITH h AS (SELECT {sql.country_key()} AS ck, {sql.province_key()} AS pk, week_start, source.agency AS agency, "
    "row_number() OVER (PARTITION BY ck, pk, week_start ORDER BY reported_at DESC, record_id DESC) AS rn "
    "FROM hospital_capacity), "
    "c AS (SELECT *, row_number() OVER w AS nth, lag(agency) OVER w AS before FROM h WHERE rn = 1 "
    "WINDOW w AS (PARTITION BY ck, pk ORDER BY week_start)), "
    "v AS (SELECT ck, pk, agency, week_start AS valid_from, "
    "lead(week_start) OVER (PARTITION BY ck, pk ORDER BY week_start) AS valid_to, "
    "row_number() OVER (ORDER BY ck NULLS FIRST, pk NULLS FIRST, week_start) - 1 AS id "
    "FROM c WHERE nth = 1 OR agency IS DISTINCT FROM before), "
    f"r AS (SELECT DISTINCT sno, {sql.country_key()} AS ck, {sql.province_key()} AS pk, "
    f"{sql.date('trim(observation_date)')} AS obs_date, {sql.number('trim(confirmed)')} AS confirmed FROM observations) "
    "SELECT sno, obs_date, confirmed, id AS place_version_id, agency, valid_from, valid_to FROM r LEFT JOIN v "
    "ON r.ck IS NOT DISTINCT FROM v.ck AND r.pk IS NOT DISTINCT FROM v.pk AND obs_date >= valid_from "
    "AND (valid_to IS NULL OR obs_date < valid_to)")
