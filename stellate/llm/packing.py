"""Batch documents of similar length so that little padding is needed.

Lengths fall into a few buckets, and every document of a batch is padded to its
bucket's upper length.  Dynamic programming over the histogram of all lengths
picks the bucket boundaries with the least total padding.  Batches of a fixed
token budget then form inside each bucket.  Lengths are those that a byte-pair
tokenizer gives, so a batch holds as many tokens as it says.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.sources.storage import stage

#: Lengths up to this one are told apart; longer ones by their leading eleven or twelve bits.
EXACT = 4096
#: Documents of a bucket that are numbered together.
SLICE_ROWS = 50_000


#: How texts are parted before byte pairs merge, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts that end with a word, where a token ends in any case.
PARTS = re.compile(r"(?s).{1,65536}(?<=\S)(?=\s|\Z)|.{1,65536}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one line each, in base 64, with its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_lengths(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``n_tokens``, its length in byte-pair tokens.

    NULL and empty texts have none.  Only a run of over 65,536 characters
    without the end of a word may count a token more than the tokenizer gives.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            sizes = [sum(len(encoding.encode_ordinary(part)) for part in PARTS.findall(text)) for text in texts]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64())], [id_column, "n_tokens"])

    return docs.select(F.col(id_column).cast("long").alias(id_column), text_column).mapInArrow(
        run, f"`{id_column}` long, n_tokens long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` that need the least padding as upper bounds.

    The cost of a range is linear in its upper bound, so each round of the
    dynamic program walks the lower envelope of one line per earlier boundary.
    """
    n = len(lengths)
    rows, held = np.append(0, np.cumsum(counts)).tolist(), np.append(0, np.cumsum(tokens)).tolist()
    size = [0] + lengths.tolist()
    cost: list[float] = [0.0] + [float("inf")] * n
    back: list[list[int]] = []
    for _ in range(min(buckets, n)):
        hull: list[int] = []
        now, chosen, at = [0.0] + [float("inf")] * n, [0] * (n + 1), 0
        for i in range(1, n + 1):
            j = i - 1
            if cost[j] < float("inf"):  # the line y = cost[j] - rows[j] * x joins the envelope
                while len(hull) > 1 and ((cost[j] - cost[hull[-2]]) * (rows[hull[-1]] - rows[hull[-2]])
                                         <= (cost[hull[-1]] - cost[hull[-2]]) * (rows[j] - rows[hull[-2]])):
                    hull.pop()
                hull.append(j)
                at = min(at, len(hull) - 1)
            value = lambda k: cost[k] + size[i] * (rows[i] - rows[k])
            while at + 1 < len(hull) and value(hull[at + 1]) <= value(hull[at]):
                at += 1
            if hull:
                now[i], chosen[i] = value(hull[at]), hull[at]
        back.append(chosen)
        if now[n] >= cost[n]:
            back.pop()
            break
        cost = now
    picked, i = [], n
    for chosen in reversed(back):
        if i == 0:
            break
        picked.append(int(lengths[i - 1]))
        i = chosen[i]
    return picked[::-1]


def pack_by_length(docs: DataFrame, length: Column, id_column: str = "doc_id", budget: int = 16_384,
                   buckets: int = 16) -> DataFrame:
    """Place every document in a length bucket and a batch.

    Returns the id, ``n_tokens``, ``bucket`` (the length its members are padded
    to), ``batch`` (unique within the bucket) and ``batch_tokens`` (with
    padding).  A batch holds as many documents as fit ``budget`` when padded;
    one longer than the budget is a batch of its own.  Documents without tokens
    (NULL lengths count as zero) need no padding and form the bucket 0.  Rows
    without an id and repeated rows each keep a place.  Other columns are ignored.
    """
    rows, _ = stage(docs.select(F.col(id_column).cast("long").alias("id"),
                                F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    # Long lengths are grouped by their leading bits, so the histogram stays small however long texts get.
    step = F.when(F.col("n_tokens") < EXACT, 1).otherwise(
        F.pow(F.lit(2.0), F.floor(F.log2("n_tokens")) - 11)).cast("long")
    grouped = F.col("n_tokens") - F.col("n_tokens") % step
    histogram = rows.where("n_tokens > 0").groupBy(grouped.alias("key")).agg(
        F.max("n_tokens").alias("upper"), F.count("*").alias("rows"), F.sum("n_tokens").alias("tokens")).toPandas()
    histogram = histogram.sort_values("upper")
    bounds = best_boundaries(*(histogram[c].to_numpy() for c in ("upper", "rows", "tokens")), buckets)
    upper = F.lit(0).cast("long")
    for bound in reversed(bounds):
        upper = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(upper)
    upper = F.when(F.col("n_tokens") == 0, F.lit(0).cast("long")).otherwise(upper)
    slices = max(1, -(-int(histogram["rows"].sum()) // SLICE_ROWS))
    fit = F.greatest(F.floor(F.lit(budget) / F.greatest("bucket", F.lit(1))), F.lit(1))
    # Buckets are numbered in slices, each of which may end with one unfilled batch.
    placed = rows.select("id", "n_tokens", upper.alias("bucket"),
                         F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"))
    order = Window.partitionBy("bucket", "slice").orderBy("n_tokens", "id")
    number = F.floor((F.row_number().over(order) - 1) / fit)
    batched = placed.withColumn("number", number)
    whole = Window.partitionBy("bucket", "slice", "number")
    return batched.select(
        F.col("id").alias(id_column), "n_tokens", "bucket", F.concat_ws("-", "slice", "number").alias("batch"),
        (F.count("*").over(whole) * F.col("bucket")).alias("batch_tokens"))


def pack_by_tokens(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Batches of 16,384 tokens in 16 buckets, for a tokenizer given by its rank file.

    The default is the vocabulary for many languages in ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return pack_by_length(token_lengths(docs, ranks), F.col("n_tokens"))


def packing_plan(spark, data_dir: str) -> DataFrame:
    """The length bucket and batch of every document."""
    return pack_by_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
