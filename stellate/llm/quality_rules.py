"""Reject documents whose letters and words are not spread like their language's.

Each document is counted into two histograms: kinds of characters, and the
language's most common words against all others.  The Jensen-Shannon distance to
the same histograms of all documents in its language tells how far it strays.
Short documents are excused from the histograms they are too short for.  Plain
rules on length and repetition come first.  Everything is built from Spark's
own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.sources.storage import stage

#: Frequent short words of English, French, German and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "de", "la", "le", "les", "et", "des", "en", "que",
                "der", "die", "und", "den", "von", "el", "los", "y"]
BLANK = "[\\x20\\x09-\\x0D]+"
WINDOW = 5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a five-word window found twice or more."""
    n = F.size(words)
    windows = F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(found: Column) -> Column:
        # Sorting each window's hash with its place in the low bits brings equal windows together.
        low = F.length(F.bin(n.cast("long")))
        place = lambda k: F.pmod(k, F.call_function("shiftleft", F.lit(1).cast("long"), low))
        keys = F.sort_array(F.transform(found, lambda h, i: F.call_function("shiftleft", h, low) + i))
        same = lambda a, b: F.coalesce(F.call_function("shiftright", a, low) == F.call_function("shiftright", b, low),
                                       F.lit(False))
        twice = lambda all_keys: F.filter(all_keys, lambda k, i: same(k, F.get(all_keys, i + 1)) | same(
            k, F.get(all_keys, i - 1)))
        starts = F.sort_array(F.transform(_with(keys, twice), place))
        step = lambda a, p: F.struct((p + WINDOW).alias("stop"),
                                     (a["total"] + WINDOW - F.greatest(a["stop"] - p, F.lit(0))).alias("total"))
        none = F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(starts, none, step)["total"]

    some = _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(n > WINDOW, some).otherwise(0).cast("long")


def measures(docs: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and its two histograms."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(language_column).alias("lang"), text.alias("text"),
        F.array_remove(F.split(text, BLANK), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))
    found = split.select("*", F.filter("words", lambda w: w.isin(COMMON_WORDS)).alias("common"))
    count = lambda signs: F.regexp_count("text", F.lit(signs)).cast("long")
    times = lambda word: (F.size("common") - F.size(F.array_remove("common", word))).cast("long")
    counted = found.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("chars"), count("[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        count("[0-9]").alias("digits"), count("[.,;:!?'\"()-]").alias("marks"),
        F.size("common").cast("long").alias("n_common"),
        *[times(word).alias(f"w{i}") for i, word in enumerate(COMMON_WORDS)])
    plain = F.col("word_chars") - F.col("digits") - F.col("marks") - F.col("n_symbols")
    return counted.select(
        "id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(F.col("chars") - F.col("word_chars"), "digits", "marks", "n_symbols", plain).alias("kinds"),
        F.array(*[f"w{i}" for i in range(len(COMMON_WORDS))], F.col("n_words") - F.col("n_common")).alias("frequent"))


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms."""
    add = lambda total, x: total + x
    total = lambda h: F.greatest(F.aggregate(h, F.lit(0.0), add), F.lit(1.0))
    shares = lambda h: _with(total(h), lambda t: F.transform(h, lambda x: x / t))
    gain = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(shares(counts), shares(reference), lambda p, q: gain(p, q) + gain(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), add) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", most_kinds: float = 0.3, least_chars: int = 100,
                  both_kinds: float = 0.125, both_words: float = 0.2, least_words: int = 50) -> DataFrame:
    """Counts, distances and a verdict for every document.

    ``base_failed`` marks documents of fewer than ten words or with over a
    fifth of their words in repeated five-word windows.  The others are kept
    unless their characters alone are far off (``kind_distance`` over
    ``most_kinds``, texts of ``least_chars`` characters or more), or characters
    and words both are somewhat off (over ``both_kinds`` and ``both_words``,
    texts of ``least_words`` words or more).  A document without a language is compared
    with all documents.  NULL and blank texts have no words and fail.
    """
    rows, _ = stage(measures(docs, id_column, text_column, language_column), "text_measures")
    add = lambda name, size: F.array(*[F.sum(F.col(name)[i]) for i in range(size)])
    sizes = {"kinds": 5, "frequent": len(COMMON_WORDS) + 1}
    sums = [add(name, size).alias(f"{name}_reference") for name, size in sizes.items()]
    reference = rows.where("lang is not null").groupBy("lang").agg(*sums).unionByName(
        rows.agg(*sums).withColumn("lang", F.lit(None).cast("string")))
    judged = rows.join(reference.withColumnRenamed("lang", "reference"),
                       F.col("lang").eqNullSafe(F.col("reference")), "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        *[distance(F.col(name), F.col(f"{name}_reference")).alias(out) for name, out in
          zip(sizes, ("kind_distance", "word_distance"))])
    strays = ((F.col("word_chars") >= least_chars) & (F.col("kind_distance") > most_kinds)
              | (F.col("n_words") >= least_words) & (F.col("kind_distance") > both_kinds)
              & (F.col("word_distance") > both_words))
    return judged.select(*judged.columns[:7], (~F.col("base_failed") & ~F.coalesce(strays, F.lit(False))).alias("kept"),
                         "kind_distance", "word_distance")


def quality_report(spark, data_dir: str) -> DataFrame:
    """The quality verdict on every document and the counts behind it."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
