"""Every job that has reference SQL returns exactly what DuckDB computes from it."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from stellate.plans import cases, conformed, corrections, discovery, formats, hindsight, hospitals, ingest, orders, places, reports, stars

JOBS = {
    "observations_star_build": (stars.observations_star_build, stars.REPORT_FACT_SQL),
    "star_build_from_csv_stage": (stars.star_build_from_csv_stage, stars.STAGED_REPORT_FACT_SQL),
    "star_source_passes": (stars.star_source_passes, stars.SOURCE_PASSES_SQL),
    "conformed_star_build": (conformed.conformed_star_build, conformed.HEALTH_BY_PLACE_AND_DAY_SQL),
    "order_line_star_build": (orders.order_line_star_build, orders.REVENUE_BY_PRIORITY_SQL),
    "overfull_hospital_reports": (hospitals.overfull_hospital_reports, hospitals.OVERFULL_REPORTS_SQL),
    "historized_place_star_build": (places.historized_place_star_build, places.REPORT_PLACE_VERSIONS_SQL),
    "date_order_discovery": (discovery.date_order_discovery, discovery.DATE_ORDERS_SQL),
    "new_cases_subtotals": (reports.new_cases_subtotals, reports.NEW_CASES_SUBTOTALS_SQL),
    "monthly_figures_as_known": (hindsight.monthly_figures_as_known, hindsight.MONTHLY_FIGURES_SQL),
    "case_feature_table": (hindsight.case_feature_table, hindsight.CASE_FEATURES_SQL),
    "time_dimension": (stars.time_dimension, stars.REPORT_TIME_MEMBERS_SQL),
    "dense_surrogate_keys": (stars.dense_surrogate_keys, stars.PROFILE_MEMBERS_SQL),
    "dimension_extract": (stars.dimension_extract, stars.RAW_PLACES_SQL),
    "key_join": (stars.key_join, stars.CAPACITY_KEYED_SQL),
    "confirmed_by_country_month": (stars.confirmed_by_country_month, stars.MONTHLY_PEAKS_SQL),
    "fact_select": (stars.fact_select, stars.ACTIVE_CASES_SQL),
    "value_to_id": (stars.value_to_id, stars.PROBE_KEYS_SQL),
    "bulk_key_lookup": (stars.bulk_key_lookup, stars.CASE_LOCATION_KEYS_SQL),
    "warehouse_reload": (stars.warehouse_reload, stars.REPORT_TABLE_LISTING_SQL),
    "star_rebuild_after_stop": (stars.star_rebuild_after_stop, stars.REPORT_TABLE_LISTING_SQL),
    "key_stability_check": (stars.key_stability_check, stars.KEY_STABILITY_SQL),
    "star_roundtrip_check": (stars.star_roundtrip_check, stars.ROUNDTRIP_SQL),
    "orphan_key_check": (stars.orphan_key_check, stars.ORPHAN_KEYS_SQL),
    "dimension_uniqueness_check": (stars.dimension_uniqueness_check, stars.DIMENSION_UNIQUENESS_SQL),
    "star_spec_validation": (stars.star_spec_validation, stars.SPEC_DECISIONS_SQL),
    "star_build_drop_null_members": (stars.star_build_drop_null_members, stars.NO_NULL_MEMBER_COUNTS_SQL),
    "star_build_monotonic_keys": (stars.star_build_monotonic_keys, stars.MEMBER_FACT_ROWS_SQL),
    "partitioned_fact_write": (stars.partitioned_fact_write, stars.PARTITION_ROWS_SQL),
    "snowflake_place_build": (stars.snowflake_place_build, stars.PLACE_MEMBERS_SQL),
    "case_records_star_build": (stars.case_records_star_build, stars.CASE_FACT_SQL),
    "capacity_star_build": (stars.capacity_star_build, stars.CAPACITY_FACT_SQL),
    "flat_orders_star_build": (stars.flat_orders_star_build, stars.FLAT_ORDERS_FACT_SQL),
    "revenue_by_region_year": (stars.revenue_by_region_year, stars.REVENUE_BY_REGION_YEAR_SQL),
    "warehouse_summary": (stars.warehouse_summary, stars.CAPACITY_SUMMARY_SQL),
    "infer_column_types": (formats.infer_column_types, formats.INFERRED_REPORT_TYPES_SQL),
    "detect_timestamp_profile": (formats.detect_timestamp_profile, formats.REPORT_TIMESTAMP_SHAPES_SQL),
    "detect_date_profile": (formats.detect_date_profile, formats.DATE_SHAPES_SQL),
    "detect_int_profile": (formats.detect_int_profile, formats.INT_SHAPES_SQL),
    "detect_double_profile": (formats.detect_double_profile, formats.REPORT_NUMBER_SHAPES_SQL),
    "cast_timestamp_column": (formats.cast_timestamp_column, formats.UPDATE_TIMES_SQL),
    "cast_date_column": (formats.cast_date_column, formats.REPORT_DAYS_SQL),
    "cast_int_column": (formats.cast_int_column, formats.CASE_AGES_SQL),
    "cast_double_column": (formats.cast_double_column, formats.CONFIRMED_VALUES_SQL),
    "cast_double_truncate": (formats.cast_double_truncate, formats.WHOLE_RATES_SQL),
    "auto_format_table": (formats.auto_format_table, formats.FORMATTED_CORRECTIONS_SQL),
    "type_overrides_format": (formats.type_overrides_format, formats.FORMATTED_CASES_SQL),
    "format_no_loss_check": (formats.format_no_loss_check, formats.NO_LOSS_SQL),
    "table_summary": (formats.table_summary, formats.REPORT_SUMMARY_SQL),
    "column_null_profile": (formats.column_null_profile, formats.REPORT_NULL_PROFILE_SQL),
    "source_csv_read": (ingest.source_csv_read, ingest.REPORTS_CSV_TEXT_SQL),
    "filter_source": (ingest.filter_source, ingest.FILTERED_REPORTS_SQL),
    "drop_columns": (ingest.drop_columns, ingest.REPORTS_WITHOUT_DROPPED_SQL),
    "multi_format_roundtrip": (ingest.multi_format_roundtrip, ingest.FORMAT_ROUNDTRIP_SQL),
    "typed_source_passthrough": (ingest.typed_source_passthrough, ingest.CAPACITY_AS_IS_SQL),
    "daily_new_cases": (reports.daily_new_cases, reports.DAILY_NEW_CASES_SQL),
    "seven_day_incidence": (reports.seven_day_incidence, reports.SEVEN_DAY_INCIDENCE_SQL),
    "latest_location_totals": (reports.latest_location_totals, reports.LATEST_PLACE_TOTALS_SQL),
    "duplicate_report_detection": (reports.duplicate_report_detection, reports.DUPLICATE_SERIALS_SQL),
    "conflicting_reports": (reports.conflicting_reports, reports.CONFLICTING_DAYS_SQL),
    "late_report_detection": (reports.late_report_detection, reports.LATE_REPORTS_SQL),
    "top_locations_by_rows": (reports.top_locations_by_rows, reports.TOP_PLACES_SQL),
    "capacity_vs_reports_weekly": (reports.capacity_vs_reports_weekly, reports.WEEKLY_CAPACITY_SQL),
    "heavy_hitter_countries": (reports.heavy_hitter_countries, reports.HEAVY_COUNTRIES_SQL),
    "location_dimension_normalized": (reports.location_dimension_normalized, reports.NORMALIZED_LOCATIONS_SQL),
    "country_enrichment_join": (reports.country_enrichment_join, reports.ENRICHED_LOCATIONS_SQL),
    "location_alias_groups": (reports.location_alias_groups, reports.ALIAS_GROUPS_SQL),
    "capacity_occupancy_weekly": (reports.capacity_occupancy_weekly, reports.OCCUPANCY_WEEKLY_SQL),
    "source_file_ingest_summary": (reports.source_file_ingest_summary, reports.FILE_INGEST_SQL),
    "case_outcome_rates": (cases.case_outcome_rates, cases.OUTCOME_RATES_SQL),
    "symptom_frequency": (cases.symptom_frequency, cases.SYMPTOM_COUNTS_SQL),
    "typed_ingest_with_quarantine": (cases.typed_ingest_with_quarantine, cases.CASE_QUARANTINE_SQL),
    "corrections_quarantine": (corrections.corrections_quarantine, corrections.QUARANTINED_CORRECTIONS_SQL),
    "corrections_upsert": (corrections.corrections_upsert, corrections.MERGED_REPORTS_SQL),
    "report_version_history": (corrections.report_version_history, corrections.REPORT_VERSIONS_SQL),
    "dimension_member_drift": (corrections.dimension_member_drift, corrections.MEMBER_DRIFT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, query = JOBS[name]
    expected = con.execute(query)
    columns = [c[0] for c in expected.description]
    want = rows_of(expected.fetchall())
    df = job(spark, folder)
    assert df.columns == columns
    assert rows_of(df.collect()) == want
