"""Typing jobs: type plans, shape profiles, single-column conversions and
whole-table formatting of the raw text tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.parsing import parse_date, parse_timestamp, to_double, to_integer, to_whole
from stellate.functions.text import clean, col, has_text
from stellate.operators import profiles
from stellate.operators.inference import auto_format, convert_column, infer_types, type_plan
from stellate.operators.summaries import summarize
from stellate.plans import sql_text as sql
from stellate.plans.common import load_table


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type plan of the daily reports from all values: one row per column."""
    return infer_types(load_table(spark, data_dir, "observations"))


def infer_types_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reports typed from a single row; later misfits become NULL."""
    return auto_format(load_table(spark, data_dir, "observations"), inference="first_row")


# Share of rows profiled by the sampled type inference, and its seed.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 17


def sampled_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type plan of the daily reports from a random sample of rows."""
    return infer_types(load_table(spark, data_dir, "observations"), inference="sample",
                       sample_fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)


def detect_timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the daily reports: votes and values that are timestamps."""
    return profiles.shape_profile(load_table(spark, data_dir, "observations"),
                                  {"matches": profiles.timestamp_matches})


def detect_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the reports and the case list: votes and whole dates."""
    parts = [profiles.shape_profile(load_table(spark, data_dir, t), {"matches": profiles.date_matches}, t)
             for t in ("observations", "case_records")]
    return reduce(DataFrame.unionAll, parts)


def detect_int_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the reports and corrections: 32- and 64-bit whole numbers."""
    measures = {"int_matches": profiles.int_matches, "bigint_matches": profiles.bigint_matches}
    parts = [profiles.shape_profile(load_table(spark, data_dir, t), measures, t)
             for t in ("observations", "report_corrections")]
    return reduce(DataFrame.unionAll, parts)


def detect_double_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the daily reports: votes and decimal or float numbers."""
    return profiles.shape_profile(load_table(spark, data_dir, "observations"),
                                  {"matches": profiles.number_matches})


def cast_timestamp_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update times converted with the month-first layouts; misfits are NULL."""
    obs = load_table(spark, data_dir, "observations")
    return obs.select("sno", "last_update", parse_timestamp(clean("last_update")).alias("last_update_ts"))


def cast_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days converted with the four accepted layouts."""
    obs = load_table(spark, data_dir, "observations")
    return obs.select("sno", "observation_date", parse_date(clean("observation_date")).alias("obs_date"))


def cast_int_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case ages converted to 32-bit integers; ranges and fractions are NULL."""
    cases = load_table(spark, data_dir, "case_records")
    return cases.select("case_id", "age", to_integer(clean("age"), 32, leading_zeros=True).alias("age_years"))


def cast_double_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed counts converted to doubles."""
    obs = load_table(spark, data_dir, "observations")
    return obs.select("sno", "confirmed", to_double(clean("confirmed")).alias("confirmed_value"))


def cast_double_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence rates cut toward zero to whole numbers."""
    obs = load_table(spark, data_dir, "observations")
    return obs.select("sno", "incidence_rate", to_whole(clean("incidence_rate")).alias("rate_whole"))


def auto_format_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrections table inferred and converted in one pass."""
    return auto_format(load_table(spark, data_dir, "report_corrections"))


# Case-list formatting: day-first dates are also accepted for the report day,
# and ages are forced to integers.
CASE_LAYOUTS = {"reported_date": ("dd.MM.yyyy",)}
CASE_OVERRIDES = {"age": "int"}


def type_overrides_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case list formatted with an extra date layout and a forced type."""
    return auto_format(load_table(spark, data_dir, "case_records"), layouts=CASE_LAYOUTS,
                       overrides=CASE_OVERRIDES)


def format_no_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: non-blank source values that formatting turned into NULL (expected 0)."""
    obs = load_table(spark, data_dir, "observations")
    plan = type_plan(obs)
    text = set(profiles.text_columns(obs))
    pairs = []
    aggs = []
    rows = []
    for i, (name, kind) in enumerate(plan):
        new = convert_column(name, kind) if name in text else col(name)
        pairs += [col(name).alias(f"raw{i}"), new.alias(f"new{i}")]
        raw = F.col(f"raw{i}")
        present = has_text(raw) if name in text else raw.isNotNull()
        aggs.append(F.count_if(present & F.col(f"new{i}").isNull()).alias(f"lost{i}"))
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                             F.col(f"lost{i}").alias("lost")))
    return obs.select(*pairs).agg(*aggs).select(F.inline(F.array(*rows)))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of the typed daily reports beside their exact row count."""
    return summarize(auto_format(load_table(spark, data_dir, "observations")))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: NULLs, blanks and exact distinct non-blank values."""
    return profiles.null_profile(load_table(spark, data_dir, "observations"))


def dimension_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: approximate distinct non-blank values, within a few percent."""
    return profiles.cardinality_estimate(load_table(spark, data_dir, "observations"))


# ---- reference SQL (DuckDB) stating the expected results -------------------

_OBS_TEXT_EXCLUDE = ("ingested_at",)

INFERRED_REPORT_TYPES_SQL = f"SELECT * FROM {sql.inferred_types('observations', _OBS_TEXT_EXCLUDE)}"


def _shape_profile_sql(table: str, exclude: tuple[str, ...], measures: dict[str, str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {cond}) AS {name}" for name, cond in measures.items())
    return (f"SELECT '{table}' AS table_name, column_name, count(*) FILTER (WHERE trim(v) <> '') AS votes, "
            f"{counts} FROM {sql.unpivot_text(table, exclude)} GROUP BY column_name")


REPORT_TIMESTAMP_SHAPES_SQL = (
    "SELECT column_name, votes, matches FROM ("
    + _shape_profile_sql("observations", _OBS_TEXT_EXCLUDE, {"matches": f"{sql.timestamp('trim(v)')} IS NOT NULL"})
    + ")")

DATE_SHAPES_SQL = (
    _shape_profile_sql("observations", _OBS_TEXT_EXCLUDE, {"matches": f"{sql.date('trim(v)')} IS NOT NULL"})
    + " UNION ALL "
    + _shape_profile_sql("case_records", (), {"matches": f"{sql.date('trim(v)')} IS NOT NULL"}))

_INT_MEASURES = {
    "int_matches": f"regexp_full_match(trim(v), '{sql.INT_RE}') AND TRY_CAST(trim(v) AS INTEGER) IS NOT NULL",
    "bigint_matches": f"regexp_full_match(trim(v), '{sql.INT_RE}') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL",
}
INT_SHAPES_SQL = (
    _shape_profile_sql("observations", _OBS_TEXT_EXCLUDE, _INT_MEASURES)
    + " UNION ALL "
    + _shape_profile_sql("report_corrections", ("correction_id", "delivered_at"), _INT_MEASURES))

REPORT_NUMBER_SHAPES_SQL = (
    "SELECT column_name, votes, matches FROM ("
    + _shape_profile_sql("observations", _OBS_TEXT_EXCLUDE, {"matches": f"{sql.number('trim(v)')} IS NOT NULL"})
    + ")")

UPDATE_TIMES_SQL = (f"SELECT sno, last_update, {sql.timestamp('trim(last_update)')} AS last_update_ts "
                    "FROM observations")
REPORT_DAYS_SQL = (f"SELECT sno, observation_date, {sql.date('trim(observation_date)')} AS obs_date "
                   "FROM observations")
CASE_AGES_SQL = (f"SELECT case_id, age, {sql.whole('trim(age)', 32, leading_zeros=True)} AS age_years "
                 "FROM case_records")
CONFIRMED_VALUES_SQL = (f"SELECT sno, confirmed, {sql.number('trim(confirmed)')} AS confirmed_value "
                        "FROM observations")
WHOLE_RATES_SQL = (
    "SELECT sno, incidence_rate, CASE WHEN x >= -9223372036854775808e0 AND x < 9223372036854775808e0 THEN CAST(trunc(x) AS BIGINT) END "
    f"AS rate_whole FROM (SELECT *, {sql.number('trim(incidence_rate)')} AS x FROM observations)")

FORMATTED_CORRECTIONS_SQL = (
    f"SELECT correction_id, {sql.whole('trim(sno)', 64)} AS sno, change, "
    f"{sql.date('trim(observation_date)')} AS observation_date, province_state, country_region, "
    f"{sql.number('trim(confirmed)')} AS confirmed, {sql.number('trim(deaths)')} AS deaths, "
    f"{sql.number('trim(recovered)')} AS recovered, delivered_at FROM report_corrections")

FORMATTED_CASES_SQL = (
    f"SELECT {sql.whole('trim(case_id)', 64)} AS case_id, "
    f"{sql.date('trim(reported_date)', sql.DEFAULT_LAYOUTS + ('dd.MM.yyyy',))} AS reported_date, "
    f"{sql.whole('trim(age)', 32, leading_zeros=True)} AS age, sex, country_region, province_state, "
    "symptom_onset, symptoms, travel_history, chronic_disease, outcome FROM case_records")

NO_LOSS_SQL = (f"SELECT column_name, inferred_type AS data_type, CAST(0 AS BIGINT) AS lost "
               f"FROM {sql.inferred_types('observations', _OBS_TEXT_EXCLUDE)}")

REPORT_SUMMARY_SQL = (f"SELECT position, column_name, inferred_type AS data_type, "
                      f"(SELECT count(*) FROM observations) AS row_count "
                      f"FROM {sql.inferred_types('observations', _OBS_TEXT_EXCLUDE)}")

REPORT_NULL_PROFILE_SQL = (
    "SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS nulls, "
    "count(*) FILTER (WHERE trim(v) = '') AS blanks, "
    "count(DISTINCT v) FILTER (WHERE trim(v) <> '') AS distinct_values FROM "
    "(SELECT * REPLACE (CAST(ingested_at AS VARCHAR) AS ingested_at) FROM observations) "
    "UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY column_name")
