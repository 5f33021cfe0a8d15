from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from stellate.sources.storage import stage


def test_every_stage_takes_effect_and_keeps_the_columns(spark, small):
    docs = source = spark.read.parquet(f"{small}/documents.parquet").withColumn("block", F.lit("x"))
    for k, (name, step) in enumerate(STAGES):
        before = docs
        docs, _ = stage(step(spark, before, small), "stage_test")
        if k < len(STAGES) - 1:
            assert docs.columns == source.columns
        assert docs.select("doc_id").distinct().count() == docs.count() <= before.count()
    assert 0.5 * source.count() < docs.count() < source.count()


def test_repeated_rows_and_missing_ids(spark, small):
    """A repeated row ends up as one document, and a document without an id stays."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    plain = docs
    for _, step in STAGES[:-1]:
        plain, _ = stage(step(spark, plain, small), "stage_test")
    want = {r.doc_id: r.text for r in plain.collect()}
    twice, unnamed = sorted(k for k, text in want.items() if text)[:2]
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") != unnamed, F.col("doc_id")))
    odd = odd.unionAll(odd.where(F.col("doc_id") == twice))
    most = 2
    for name, step in STAGES:
        odd, _ = stage(step(spark, odd, small), "stage_test")
        if name == "near-duplicate removal":
            most = 1
        assert odd.where(F.col("doc_id") == twice).count() == most
        assert odd.where("doc_id is null").count() == 1
        if name == STAGES[-2][0]:
            assert {unnamed if r.doc_id is None else r.doc_id: r.text for r in odd.collect()} == want


def test_each_stage_alone_keeps_the_number_of_repeated_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("length(text) > 500").limit(20)
    docs, _ = stage(docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id"))), "stage_test")
    for name, step in STAGES:
        once, again = (step(spark, rows, small).count() for rows in (docs, docs.unionAll(docs)))
        if name == "near-duplicate removal":
            assert again == once
        else:
            assert again == 2 * once
