"""Clean a text corpus for training, stage by stage, and pack what is left.

Each stage reads the documents that the previous one kept, written as Parquet
in between.  ``run`` applies all stages to a folder of tables.

Ids may be missing or repeated.  Every row is judged by its own text; of the
rows that share an id, near-duplicate removal keeps one.  Rows without an id are
documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.decontamination import find_leaks
from stellate.llm.packing import pack_by_tokens
from stellate.llm.quality_rules import judge_quality
from stellate.llm.simhash import near_duplicate_groups
from stellate.llm.substring_dedup import drop_repeated_passages
from stellate.sources.storage import stage


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` that only rows of equal id, text and language share."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text", "lang"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = with_row_key(docs)
    good = judge_quality(rows, "row_key").where("kept").select("row_key")
    return rows.join(good, "row_key", "left_semi").drop("row_key")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once.

    Documents without an id come after all others, in an order that their texts decide.
    """
    late = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    rows = with_row_key(docs).withColumn("rank", F.coalesce(F.col("doc_id").cast("long"), late))
    nth = F.row_number().over(Window.partitionBy("rank").orderBy("row_key"))
    single, _ = stage(rows.withColumn("nth", nth).where("nth = 1").drop("nth", "row_key"), "corpus_single_rows")
    groups = near_duplicate_groups(single, "rank")
    return single.join(groups.where("rank = component_id").select("rank"), "rank", "left_semi").drop("rank")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that stand more than once; texts without any stay as they are."""
    rows = with_row_key(docs)
    cut = drop_repeated_passages(rows, "row_key").where("n_removed > 0").select(
        "row_key", F.col("kept").alias("shorter")).dropDuplicates(["row_key"])
    text = F.coalesce("shorter", "text")
    return rows.join(cut, "row_key", "left").select(
        *[text.alias("text") if c == "text" else F.when(F.col("shorter").isNull(), F.col(c)).otherwise(
            F.length("shorter")).cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c)
          for c in docs.columns])


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_row_key(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row_key")
    return rows.join(leaks.select("row_key").distinct(), "row_key", "left_anti").drop("row_key")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The length bucket and batch of every document."""
    return pack_by_tokens(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs, _ = stage(step(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
