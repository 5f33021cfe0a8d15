"""Jobs without an exact answer, checked against brute force or their stated bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stellate.operators.profiles import null_profile
from stellate.plans import cases, corrections, formats, ingest, reports
from stellate.plans.common import load_table


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


def test_cardinality_estimates_within_five_percent(spark, mid):
    est = {r["column_name"]: r["approx_distinct"] for r in formats.dimension_cardinality_estimate(spark, mid).collect()}
    exact = {r["column_name"]: r["distinct_values"]
             for r in null_profile(load_table(spark, mid, "observations")).collect()}
    assert set(est) == set(exact)
    for name, n in exact.items():
        assert abs(est[name] - n) <= 0.05 * n, name


def test_quantiles_within_one_percent_of_rank(spark, mid):
    got = {r["country_key"]: r for r in reports.measure_quantiles_approx(spark, mid).collect()}
    rows = reports.cleaned_reports(load_table(spark, mid, "observations")).where(
        F.col("confirmed").isNotNull()).select("country_key", "confirmed").toPandas()
    for key, values in rows.groupby("country_key")["confirmed"]:
        ordered = np.sort(values.to_numpy())
        n = len(ordered)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = np.nonzero(ordered == got[key][col])[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n), (key, col)


def test_forecast_matches_least_squares(spark, mid):
    fc = reports.case_growth_forecast(spark, mid).toPandas()
    daily = reports.daily_new_cases(spark, mid).toPandas()
    sample = fc.drop_duplicates(["country_key", "province_key"]).head(15)
    for _, row in sample.iterrows():
        mask = (daily.country_key == row.country_key) & (
            daily.province_key.isna() if row.province_key is None else daily.province_key == row.province_key)
        hist = daily[mask].sort_values("obs_date")
        x = np.array([(d - hist.obs_date.iloc[-1]).days for d in hist.obs_date])
        keep = slice(-reports.FORECAST_HISTORY_DAYS, None)  # the last reported days, gaps or not
        xs, ys = x[keep], hist.confirmed.to_numpy()[keep]
        last = ys[-1]
        if len(xs) >= 2 and np.ptp(xs) > 0:
            slope, intercept = np.polyfit(xs, ys, 1)
            expected = max(intercept + slope * 1, last)
        else:
            expected = last
        got = fc[(fc.country_key == row.country_key) & (fc.province_key.isna() if row.province_key is None
                                                         else fc.province_key == row.province_key)
                 & (fc.horizon_days == 1)].forecast_confirmed.iloc[0]
        assert abs(got - expected) <= 0.05 + 1e-6 * abs(expected)


def test_classifier_beats_chance_on_held_out_cases(spark, mid):
    _, recall = cases.train_outcome_model(load_table(spark, mid, "case_records"))
    assert recall >= 0.40
    preds = cases.case_outcome_classifier(spark, mid)
    assert set(r[0] for r in preds.select("predicted_outcome").distinct().collect()) <= set(cases.OUTCOMES)
    unlabeled = load_table(spark, mid, "case_records").where(cases.outcome_label().isNull()).select(
        "case_id").distinct().count()
    assert preds.count() == unlabeled


def test_preview_is_a_sub_multiset(spark, small):
    table = load_table(spark, small, "observations")
    preview = ingest.table_preview(spark, small)
    assert preview.count() == min(20, table.count())
    assert preview.exceptAll(table).count() == 0


def test_sampled_and_first_row_typing_keep_shape(spark, small):
    plan = formats.sampled_type_inference(spark, small).orderBy("position").collect()
    assert [r["column_name"] for r in plan] == load_table(spark, small, "observations").columns
    first = formats.infer_types_first_row(spark, small)
    assert first.count() == load_table(spark, small, "observations").count()


def test_incremental_merge_keeps_existing_keys(spark, small, workdir):
    from stellate.plans.stars import build_reports_star
    base = build_reports_star(spark, small, drop=("last_update",), overrides={"sno": "string"})
    source = load_table(spark, small, "observations")
    merged = corrections.merge_into_star(spark, base, source, load_table(spark, small, "report_corrections"),
                                         f"{workdir}/merged")
    for name in ("time", "location"):
        assert base.dimension(name).exceptAll(merged.dimension(name)).count() == 0
        key = f"{name}_id"
        assert merged.dimension(name).groupBy(key).count().where("count > 1").count() == 0
    # Serials without a valid correction keep all their stored rows; updated or
    # inserted serials come back as often as reported when they pass the star's filter.
    from stellate.operators import corrections as corr
    winners = corr.latest_per_sno(corr.valid_corrections(load_table(spark, small, "report_corrections")))
    kept = base.fact.join(winners.select("sno"), "sno", "left_anti").count()
    added = winners.where("change IN ('update', 'insert') AND province_state <> 'null' "
                          "AND province_state <> 'Unknown'").join(source.select("sno"), "sno", "left").count()
    assert merged.fact.count() == kept + added
    assert merged.fact.where(F.col("time_id").isNull() | F.col("location_id").isNull()).count() == 0


def test_upsert_rerun_changes_nothing(spark, small, workdir):
    reports_df = load_table(spark, small, "observations")
    fixes = load_table(spark, small, "report_corrections")
    first = sorted(tuple(r) for r in corrections.upsert_reports(spark, reports_df, fixes, workdir).collect())
    again = sorted(tuple(r) for r in corrections.upsert_reports(spark, reports_df, fixes, workdir).collect())
    assert first == again
