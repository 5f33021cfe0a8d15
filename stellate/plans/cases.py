"""Jobs over the individual case line list: outcome rates, symptom counts,
typed ingest with quarantine, and an outcome classifier.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.text import clean, col, has_text, name_key
from stellate.operators.quarantine import Declared, split_typed
from stellate.plans import sql_text as sql
from stellate.plans.common import fresh_root, load_table
from stellate.sources import storage

# Outcome labels of the case list, as they read after trimming and lower-casing.
OUTCOMES = ("recovered", "hospitalized", "died")


def outcome_label(c: str = "outcome"):
    """Trimmed, lower-cased outcome; NULL when blank (unlabeled)."""
    o = F.lower(clean(c))
    return F.when(o != "", o)


def case_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: labeled cases by outcome and the share that died."""
    cases = load_table(spark, data_dir, "case_records")
    # Copies of a case are identical: reduce to one row per case first.
    per_case = cases.groupBy(name_key("country_region").alias("country_key"), "case_id").agg(
        F.max(outcome_label()).alias("outcome"))
    labeled = per_case.where(F.col("outcome").isNotNull())
    counts = labeled.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("labeled"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("died", "hospitalized", "recovered")])
    return counts.select("country_key", "labeled", "died", "hospitalized", "recovered",
                         (F.col("died") / F.col("labeled")).alias("death_rate"))


def symptom_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symptom named in the free-text lists: cases naming it and their share."""
    cases = load_table(spark, data_dir, "case_records").select("case_id", "symptoms")
    pieces = F.array_distinct(F.filter(
        F.transform(F.split(F.col("symptoms"), "[,;]"), lambda p: F.lower(clean(p))), lambda p: p != ""))
    named = cases.select("case_id", F.explode(pieces).alias("symptom"))
    counts = named.groupBy("symptom").agg(F.count_distinct("case_id").alias("cases"))
    with_text = cases.where(has_text("symptoms")).agg(F.count_distinct("case_id")).scalar()
    return counts.select("symptom", "cases", (F.col("cases") / with_text).alias("share"))


# Declared types of the case list for typed ingest; other columns stay text.
CASE_DECLARED = {
    "case_id": Declared("bigint"),
    "reported_date": Declared("date", ("M/d/yyyy", "M-d-yyyy", "yyyy-M-d", "dd.MM.yyyy")),
    "age": Declared("int"),
    "symptom_onset": Declared("date", ("M/d/yyyy",)),
}


def typed_case_ingest(spark: SparkSession, data_dir: str, root: str) -> tuple[str, str]:
    """Write fitting case rows as a typed table and misfits with their reasons."""
    typed, quarantined = split_typed(load_table(spark, data_dir, "case_records"), CASE_DECLARED)
    typed.write.mode("overwrite").parquet(f"{root}/typed")
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    return f"{root}/typed", f"{root}/quarantine"


def typed_ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined case rows: case number and the declared columns that failed."""
    _, bad = typed_case_ingest(spark, data_dir, fresh_root(spark, "case_ingest"))
    return spark.read.parquet(bad).select(col("case_id").cast("string").alias("case_id"), "bad_columns")


# ---- outcome classifier ---------------------------------------------------

# One record in this many, chosen by a hash of the case number, is held out.
HOLDOUT_BUCKETS = 5
# Texts become model inputs by their hash, so no list of distinct values is ever gathered.
HASHED_INPUTS = 2048


def case_features(cases: DataFrame) -> DataFrame:
    """One row per case with model inputs; ``outcome`` is NULL for unlabeled cases."""
    age_text = clean("age")
    lo = F.regexp_extract(age_text, r"\A(\d+)(?:\.\d+)?(?:\s*-\s*(\d+))?\z", 1)
    hi = F.regexp_extract(age_text, r"\A(\d+)(?:\.\d+)?(?:\s*-\s*(\d+))?\z", 2)
    age = F.when(lo != "", (lo.cast("double") + F.coalesce(F.nullif(hi, F.lit("")).cast("double"),
                                                           lo.cast("double"))) / 2)
    sex = F.lower(F.substring(clean("sex"), 1, 1))
    symptoms = F.array_distinct(F.filter(
        F.transform(F.split(F.coalesce(col("symptoms"), F.lit("")), "[,;]"), lambda p: F.lower(clean(p))),
        lambda p: p != ""))
    per_case = cases.select(
        "case_id",
        F.coalesce(age, F.lit(-1.0)).alias("age_value"),
        age.isNull().cast("double").alias("age_missing"),
        has_text("travel_history").cast("double").alias("travelled"),
        F.concat(F.transform(symptoms, lambda s: F.concat(F.lit("symptom "), s)), F.array(
            F.concat(F.lit("sex "), F.coalesce(F.nullif(sex, F.lit("")), F.lit("?"))),
            F.concat(F.lit("chronic "), F.coalesce(F.lower(clean("chronic_disease")), F.lit("?"))),
            F.concat(F.lit("country "), F.coalesce(name_key("country_region"), F.lit("?"))))).alias("traits"),
        F.size(symptoms).cast("double").alias("n_symptoms"),
        outcome_label().alias("outcome"),
    )
    return per_case.dropDuplicates(["case_id"])


def _pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, VectorAssembler

    traits = HashingTF(inputCol="traits", outputCol="trait_vec", numFeatures=HASHED_INPUTS)
    assemble = VectorAssembler(inputCols=["age_value", "age_missing", "travelled", "n_symptoms", "trait_vec"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                               family="multinomial", weightCol="weight")
    return Pipeline(stages=[traits, assemble, model])


def _balanced(labeled: DataFrame) -> DataFrame:
    """Weight each class inversely to its frequency so rare outcomes count."""
    freq = labeled.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    total = freq.agg(F.sum("n")).scalar()
    weights = freq.select("outcome", (total / (F.lit(len(OUTCOMES)) * F.col("n"))).alias("weight"))
    return labeled.join(F.broadcast(weights), "outcome")


def macro_recall(predictions: DataFrame) -> float:
    """Mean over the outcome classes of the share of their records predicted right."""
    per_class = predictions.groupBy("outcome").agg(
        F.avg((F.col("outcome") == F.col("predicted_outcome")).cast("double")).alias("recall"))
    return float(per_class.agg(F.avg("recall")).first()[0] or 0.0)


def _with_label(frame: DataFrame) -> DataFrame:
    """Numeric class label: the outcome's position in :data:`OUTCOMES`."""
    names = F.array(*[F.lit(x) for x in OUTCOMES])
    return frame.withColumn("label", (F.array_position(names, F.col("outcome")) - 1).cast("double"))


def _predict(model, frame: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(x) for x in OUTCOMES])
    pred = model.transform(frame)
    return pred.withColumn("predicted_outcome", F.element_at(names, F.col("prediction").cast("int") + 1))


def train_outcome_model(cases: DataFrame):
    """Fit on the labeled records outside the held-out fifth; return model and recall."""
    return fit_outcomes(storage.stage(case_features(cases), "case_features")[0])


def fit_outcomes(features: DataFrame):
    """The same for stored :func:`case_features`, which training reads several times."""
    labeled = _with_label(features.where(F.col("outcome").isin(*OUTCOMES)))
    bucket = F.pmod(F.xxhash64("case_id"), F.lit(HOLDOUT_BUCKETS))
    train = _balanced(labeled.where(bucket != 0))
    held = labeled.where(bucket == 0)
    model = _pipeline().fit(train)
    recall = macro_recall(_predict(model, held.withColumn("weight", F.lit(1.0))))
    return model, recall


def case_outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted outcome for every unlabeled case; held-out recall is recorded."""
    features, _ = storage.stage(case_features(load_table(spark, data_dir, "case_records")), "case_features")
    model, recall = fit_outcomes(features)
    logging.getLogger(__name__).info("held-out macro-averaged recall: %.3f", recall)
    root = fresh_root(spark, "outcome_model")
    storage.write_text(spark, f"{root}/metrics.json",
                       json.dumps({"heldout_macro_recall": recall, "holdout": f"1/{HOLDOUT_BUCKETS}"}))
    unlabeled = features.where(F.col("outcome").isNull()).withColumn("weight", F.lit(1.0))
    return _predict(model, unlabeled).select("case_id", "predicted_outcome")


# ---- reference SQL (DuckDB) stating the expected results -------------------

OUTCOME_RATES_SQL = (
    f"WITH c AS (SELECT DISTINCT {sql.country_key()} AS country_key, case_id, "
    "CASE WHEN lower(trim(outcome)) <> '' THEN lower(trim(outcome)) END AS outcome FROM case_records) "
    "SELECT country_key, count(*) AS labeled, count(*) FILTER (WHERE outcome = 'died') AS died, "
    "count(*) FILTER (WHERE outcome = 'hospitalized') AS hospitalized, "
    "count(*) FILTER (WHERE outcome = 'recovered') AS recovered, "
    "count(*) FILTER (WHERE outcome = 'died') / count(*) AS death_rate "
    "FROM c WHERE outcome IS NOT NULL GROUP BY country_key")

SYMPTOM_COUNTS_SQL = (
    "WITH c AS (SELECT DISTINCT case_id, symptoms FROM case_records), "
    "p AS (SELECT DISTINCT case_id, lower(trim(s)) AS symptom FROM "
    "(SELECT case_id, unnest(regexp_split_to_array(symptoms, '[,;]')) AS s FROM c) WHERE lower(trim(s)) <> '') "
    "SELECT symptom, count(*) AS cases, count(*) / (SELECT count(DISTINCT case_id) FROM c "
    "WHERE trim(symptoms) <> '') AS share FROM p GROUP BY symptom")


def _misfit(column: str, value_sql: str) -> str:
    return f"CASE WHEN trim({column}) <> '' AND {value_sql} IS NULL THEN '{column}' END"


CASE_QUARANTINE_SQL = (
    "SELECT case_id, bad_columns FROM (SELECT case_id, concat_ws(',', "
    + ", ".join([
        _misfit("case_id", sql.whole("trim(case_id)", 64, leading_zeros=True)),
        _misfit("reported_date", sql.date("trim(reported_date)", CASE_DECLARED["reported_date"].layouts)),
        _misfit("age", sql.whole("trim(age)", 32, leading_zeros=True)),
        _misfit("symptom_onset", sql.date("trim(symptom_onset)", CASE_DECLARED["symptom_onset"].layouts)),
    ])
    + ") AS bad_columns FROM case_records) WHERE bad_columns <> ''")
