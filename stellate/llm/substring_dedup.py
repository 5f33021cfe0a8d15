"""Remove passages of words that stand more than once in a corpus.

Texts that may share a passage meet in one bucket (see
:mod:`stellate.llm.repeats`).  Each bucket builds a compressed FM-index of its
texts and streams them through it; the matching statistics tell how far each
position repeats, and every interval of at least the window's length is
reported back to the documents that hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.fm_index import FMIndex
from stellate.llm.repeats import Segments, Units, mark_repeats, ranges
from stellate.llm.texts import kept_words, split_words, text_bytes, text_column


def repeated_windows(segments: Segments, length: int) -> np.ndarray:
    """-1 for each window that occurs at least twice, the largest integer for any other."""
    names, symbols = np.unique(segments.units, return_inverse=True)
    index = FMIndex(symbols.astype(np.int32) + 1, segments.bounds, segments.times)
    starts = ranges(segments.bounds[:-1], np.diff(segments.bounds) - length + 1)
    return np.where(index.matching_statistics()[starts] >= length, -1, np.iinfo(np.int64).max)


def _words(column: pa.ChunkedArray) -> Units:
    words = split_words(*text_bytes(column))
    return Units(words.hashes, words.bounds, None)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text",
                           length: int = 35) -> DataFrame:
    """Cut every run of ``length`` words that stands anywhere else, in all its places.

    Returns one row per document: its id, ``n_words``, ``n_removed`` and
    ``kept`` (the remaining words joined by one space).  Windows are judged on
    the texts as given, within one document as well as across documents.  NULL
    and blank texts have no words and keep an empty text; documents shorter
    than ``length`` words stay whole.  Other columns are ignored.
    """

    def finish(table: pa.Table, removed: np.ndarray) -> pa.Table:
        data, bounds = text_bytes(table["text"])
        words = split_words(data, bounds)
        total = np.append(0, np.cumsum(removed))[words.bounds]
        return pa.table({
            id_column: table["id"],
            "n_words": pa.array(np.diff(words.bounds)),
            "n_removed": pa.array(np.diff(total)),
            "kept": text_column(*kept_words(data, bounds, words, ~removed)),
        })

    return mark_repeats(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column_name).alias("text")), "id", "text",
        length=length, gram=16, read=_words, index=repeated_windows, first_stays=False, finish=finish,
        schema=f"`{id_column}` long, n_words long, n_removed long, kept string")


def passage_dedup_report(spark, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 35 words that repeat are cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                               F.sha2("kept", 256).alias("kept_sha256"))
