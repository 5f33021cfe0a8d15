"""Figures as they were known at an earlier time, before later reports and corrections came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.parsing import parse_date, to_double
from stellate.functions.text import clean, name_key, nonblank_or_null, province_key
from stellate.plans import sql_text as sql
from stellate.plans.common import fresh_root, load_table
from stellate.plans.conformed import CASE_DATE_LAYOUTS
from stellate.plans.corrections import REPORT_VERSIONS_SQL, version_history
from stellate.plans.reports import cleaned_reports


def month_of(moment: Column) -> Column:
    """First day of the month."""
    return F.trunc(moment, "month")


def monthly_figures(versions: DataFrame, last_month: Column) -> DataFrame:
    """Per country and reported month, the figures known at the end of every month up to ``last_month``.

    ``versions`` are reports with the span in which each version held.  A version
    without a date, or whose arrival is unknown, is left out.  Versions with equal
    first and last months are added up before they are listed under the months
    between, so the work does not multiply with the length of the history.
    """
    confirmed = to_double(clean("confirmed"))
    until = F.when(F.col("valid_to").isNull(), last_month).otherwise(F.add_months(month_of(F.col("valid_to")), -1))
    spans = versions.select(
        name_key("country_region").alias("country_key"),
        month_of(parse_date(clean("observation_date"))).alias("obs_month"),
        month_of(F.col("valid_from")).alias("since"), until.alias("until"), confirmed.alias("confirmed"))
    summed = spans.where("obs_month is not null and since <= until").groupBy(
        "country_key", "obs_month", "since", "until").agg(
        F.count("*").alias("reports"), F.sum("confirmed").alias("total"), F.count("confirmed").alias("counted"))
    months = F.explode(F.sequence("since", "until", F.expr("interval 1 month")))
    return summed.withColumn("known_month", months).groupBy("country_key", "obs_month", "known_month").agg(
        F.sum("reports").alias("reports"), F.try_divide(F.sum("total"), F.sum("counted")).alias("mean_confirmed"))


def monthly_figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported figures looked at every month end."""
    reports, corrections = (load_table(spark, data_dir, t) for t in ("observations", "report_corrections"))
    latest = reports.agg(F.max("ingested_at").alias("t")).unionAll(corrections.agg(F.max("delivered_at"))).agg(
        month_of(F.max("t"))).first()[0]
    return monthly_figures(version_history(reports, corrections, "ingested_at"), F.lit(latest).cast("date"))


def _latest_by_day(rows: DataFrame, arrival: str, name: str, fields: list[str]) -> DataFrame:
    """Per place and day of arrival, the largest ``fields`` in order, as a struct ``name``."""
    return rows.where(F.col("country_key").isNotNull() & F.col(arrival).isNotNull()).groupBy(
        "country_key", "province_key", F.to_date(arrival).alias("day")).agg(F.max(F.struct(*fields)).alias(name))


def with_known_figures(cases: DataFrame, reports: DataFrame, capacity: DataFrame) -> DataFrame:
    """``cases`` with the latest report and hospital record that had arrived before their ``case_day``.

    All three have ``country_key`` and ``province_key``; missing provinces match
    each other, missing countries nothing.  Arrivals and case days are reduced to
    one row per place and day, and one running maximum over these rows tells what
    was known on each.  A place with very many cases or reports thus stays small.
    """
    seen = _latest_by_day(reports, "ingested_at", "report", ["obs_date", "confirmed"])
    beds = _latest_by_day(capacity, "reported_at", "hospital", [
        "week_start", "reported_at", "record_id", "beds", "icu_beds", "occupancy_rate"])
    asked = cases.select("country_key", "province_key", F.col("case_day").alias("day")).where(
        "country_key is not null and day is not null").distinct()
    days = seen.unionByName(beds, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True).groupBy(
        "country_key", "province_key", "day").agg(
        F.max("report").alias("report"), F.max("hospital").alias("hospital"))
    before = Window.partitionBy("country_key", "province_key").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    known = days.select(F.col("country_key").alias("c"), F.col("province_key").alias("p"), "day",
                        F.max("report").over(before).alias("report"), F.max("hospital").over(before).alias("hospital"))
    same = (F.col("country_key") == F.col("c")) & F.col("province_key").eqNullSafe(F.col("p")) & (
        F.col("case_day") == F.col("day"))
    return cases.join(known, same, "left").select(
        *cases.columns, F.col("report.obs_date").alias("report_date"), "report.confirmed", "hospital.week_start",
        "hospital.beds", "hospital.icu_beds", "hospital.occupancy_rate")


def case_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training table of cases: patient, outcome, and what was known of the place when the case was reported.

    Nothing that arrives later changes a row, so a model trained on it sees what it would have seen then.
    """
    place = (name_key("country_region").alias("country_key"), province_key("province_state").alias("province_key"))
    cases = load_table(spark, data_dir, "case_records").dropDuplicates(["case_id"]).select(
        "case_id", parse_date(clean("reported_date"), CASE_DATE_LAYOUTS).alias("case_day"), "age", "sex",
        "chronic_disease", F.lower(nonblank_or_null("outcome")).alias("outcome"), *place)
    reports = cleaned_reports(load_table(spark, data_dir, "observations")).where(
        "obs_date is not null and confirmed is not null")
    capacity = load_table(spark, data_dir, "hospital_capacity").where("week_start is not null").select("*", *place)
    path = f"{fresh_root(spark, 'case_features')}/cases"
    with_known_figures(cases, reports, capacity).drop("country_key", "province_key").write.parquet(path)
    return spark.read.parquet(path)


# ---- reference SQL (DuckDB) stating the expected results -------------------

MONTHLY_FIGURES_SQL = (
    f"WITH v AS (SELECT h.*, coalesce(valid_from, ingested_at) AS since FROM ({REPORT_VERSIONS_SQL}) h "
    "LEFT JOIN (SELECT sno, max(ingested_at) AS ingested_at FROM observations GROUP BY sno) o ON h.sno = o.sno), "
    "b AS (SELECT min(t) AS lo, max(t) AS hi FROM (SELECT ingested_at AS t FROM observations UNION ALL "
    "SELECT delivered_at FROM report_corrections)), "
    "m AS (SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) "
    "AS DATE) AS known_month FROM b), "
    f"r AS (SELECT {sql.country_key()} AS country_key, "
    f"CAST(date_trunc('month', {sql.date('trim(observation_date)')}) AS DATE) AS obs_month, since, valid_to, "
    f"{sql.number('trim(confirmed)')} AS confirmed FROM v) "
    "SELECT country_key, obs_month, known_month, count(*) AS reports, avg(confirmed) AS mean_confirmed "
    "FROM r JOIN m ON since < known_month + INTERVAL 1 MONTH "
    "AND (valid_to IS NULL OR valid_to >= known_month + INTERVAL 1 MONTH) WHERE obs_month IS NOT NULL GROUP BY ALL")

_KEYS = f"{sql.country_key()} AS ck, {sql.province_key()} AS pk"

CASE_FEATURES_SQL = (
    f"WITH c AS (SELECT DISTINCT case_id, {sql.date('trim(reported_date)', CASE_DATE_LAYOUTS)} AS case_day, age, sex, "
    f"chronic_disease, nullif(lower(trim(outcome)), '') AS outcome, {_KEYS} FROM case_records), "
    f"o AS (SELECT {_KEYS}, {sql.date('trim(observation_date)')} AS report_date, {sql.number('trim(confirmed)')} AS "
    "confirmed, ingested_at FROM observations), "
    "r AS (SELECT case_id, report_date, o.confirmed FROM c JOIN o ON c.ck = o.ck AND c.pk IS NOT DISTINCT FROM o.pk "
    "AND ingested_at < case_day WHERE report_date IS NOT NULL AND o.confirmed IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY report_date DESC, o.confirmed DESC) = 1), "
    f"h AS (SELECT case_id, week_start, beds, icu_beds, occupancy_rate FROM c JOIN (SELECT *, {_KEYS} FROM "
    "hospital_capacity WHERE week_start IS NOT NULL) k ON c.ck = k.ck AND c.pk IS NOT DISTINCT FROM k.pk "
    "AND reported_at < case_day QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY week_start DESC, "
    "reported_at DESC, record_id DESC) = 1) "
    "SELECT case_id, case_day, age, sex, chronic_disease, outcome, report_date, confirmed, week_start, beds, icu_beds, "
    "occupancy_rate FROM c LEFT JOIN r USING (case_id) LEFT JOIN h USING (case_id)")
