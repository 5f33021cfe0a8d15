"""One warehouse for reports, cases and hospital capacity, which share places and days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.parsing import DEFAULT_DATE_LAYOUTS, parse_date, to_double
from stellate.functions.text import clean, name_key, province_key
from stellate.operators.constellation import build_constellation
from stellate.operators.dimensions import Dimension
from stellate.plans import sql_text as sql
from stellate.plans.common import fresh_root, load_table
from stellate.sources.warehouse import Warehouse

SHARED_DIMENSIONS = (Dimension("place", ("country_key", "province_key")), Dimension("time", ("day",)))
CASE_DATE_LAYOUTS = DEFAULT_DATE_LAYOUTS + ("dd.MM.yyyy",)


def _placed(rows: DataFrame, day: Column, day_column: str) -> DataFrame:
    """Rows with cleaned place keys and their day in place of the raw columns."""
    return rows.withColumns({"country_key": name_key("country_region"), "province_key": province_key("province_state"),
                             "day": day}).drop("country_region", "province_state", day_column)


def build_health_warehouse(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """Store daily reports, case records and weekly capacity as facts over the same places and days."""
    reports, cases, capacity = (load_table(spark, data_dir, t) for t in
                                ("observations", "case_records", "hospital_capacity"))
    counts = {c: to_double(clean(c)) for c in ("confirmed", "deaths", "recovered")}
    return build_constellation({
        "reports": _placed(reports, parse_date(clean("observation_date")), "observation_date").withColumns(counts),
        "cases": _placed(cases, parse_date(clean("reported_date"), CASE_DATE_LAYOUTS), "reported_date"),
        "capacity": _placed(capacity, F.col("week_start"), "week_start"),
    }, SHARED_DIMENSIONS, root)


def compare_by_place_and_day(wh: Warehouse) -> DataFrame:
    """Peak confirmed count, cases and beds of every place and day that any fact has.

    Each fact is reduced by its keys first, so the facts are never joined row by row.
    """
    keys = ["place_id", "time_id"]
    parts = [wh.facts["reports"].groupBy(*keys).agg(F.max("confirmed").alias("peak_confirmed")),
             wh.facts["cases"].groupBy(*keys).agg(F.count_distinct("case_id").alias("cases")),
             wh.facts["capacity"].groupBy(*keys).agg(F.sum("beds").alias("beds"))]
    met = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*keys).agg(
        F.max("peak_confirmed").alias("peak_confirmed"), F.coalesce(F.max("cases"), F.lit(0)).alias("cases"),
        F.max("beds").alias("beds"))
    named = met.select("*", *[F.col(k).alias(f"own_{k}") for k in keys])
    return wh.restore(rows=named).select(F.col("own_place_id").alias("place_id"), F.col("own_time_id").alias("time_id"),
                                         "country_key", "province_key", "day", "peak_confirmed", "cases", "beds")


def conformed_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three facts over shared places and days, compared by place and day from the stored tables."""
    return compare_by_place_and_day(build_health_warehouse(spark, data_dir, fresh_root(spark, "conformed")))


# ---- reference SQL (DuckDB) stating the expected result -------------------

_PLACE = f"{sql.country_key()} AS ck, {sql.province_key()} AS pk"
HEALTH_BY_PLACE_AND_DAY_SQL = (
    f"WITH r AS (SELECT {_PLACE}, {sql.date('trim(observation_date)')} AS day, {sql.number('trim(confirmed)')} AS n "
    "FROM observations), "
    f"c AS (SELECT {_PLACE}, {sql.date('trim(reported_date)', CASE_DATE_LAYOUTS)} AS day, case_id FROM case_records), "
    f"h AS (SELECT {_PLACE}, week_start AS day, beds FROM hospital_capacity), "
    "a AS (SELECT ck, pk, day FROM r UNION ALL SELECT ck, pk, day FROM c UNION ALL SELECT ck, pk, day FROM h), "
    "p AS (SELECT *, row_number() OVER (ORDER BY ck NULLS FIRST, pk NULLS FIRST) - 1 AS place_id "
    "FROM (SELECT DISTINCT ck, pk FROM a)), "
    "t AS (SELECT *, row_number() OVER (ORDER BY day NULLS FIRST) - 1 AS time_id FROM (SELECT DISTINCT day FROM a)), "
    "u AS (SELECT ck, pk, day, n, NULL AS case_id, NULL AS beds FROM r UNION ALL SELECT ck, pk, day, NULL, case_id, NULL "
    "FROM c UNION ALL SELECT ck, pk, day, NULL, NULL, beds FROM h) "
    "SELECT place_id, time_id, u.ck AS country_key, u.pk AS province_key, u.day AS day, max(n) AS peak_confirmed, "
    "count(DISTINCT case_id) AS cases, CAST(sum(beds) AS BIGINT) AS beds FROM u "
    "JOIN p ON u.ck IS NOT DISTINCT FROM p.ck AND u.pk IS NOT DISTINCT FROM p.pk "
    "JOIN t ON u.day IS NOT DISTINCT FROM t.day GROUP BY ALL")
