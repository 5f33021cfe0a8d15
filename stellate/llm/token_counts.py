"""Count the tokens a unigram tokenizer would make, without making them.

An Aho-Corasick automaton over the vocabulary finds every piece inside a word;
dynamic programming carries only the best score and its number of pieces.  Ties
go to the segmentation whose last piece is longest, as the tokenizers do it.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.texts import split_words, text_bytes

#: Stands for the space before a word.
SPACE = "▁"
#: Added to a merge rank before its logarithm is taken; keeps the first few pieces from outweighing all others.
RANK_OFFSET = 100
#: Words whose counts a task remembers.
KNOWN_WORDS = 1 << 17


class Vocabulary(NamedTuple):
    """Pieces with their scores, and whether unknown characters become one token a byte."""

    pieces: dict[str, float]
    byte_fallback: bool


def scores_by_rank(ranks: dict[str, float]) -> dict[str, float]:
    """Log-probabilities for pieces that only have a merge rank (0, -1, -2 ...), by Zipf's law.

    Pieces are merged in the order of their frequency, and the frequency of
    the r-th most frequent one is about proportional to 1 / r.
    """
    weight = {piece: 1 / (RANK_OFFSET - rank) for piece, rank in ranks.items()}
    total = sum(weight.values())
    return {piece: math.log(w / total) for piece, w in weight.items()}


def read_vocabulary(path: str) -> Vocabulary:
    """The plain pieces of a SentencePiece model file.

    Unigram models store log-probabilities, which are used as they are.  Merge
    models store ranks, which are whole numbers; see :func:`scores_by_rank`.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if all(score.is_integer() for score in pieces.values()):
        pieces = scores_by_rank(pieces)
    return Vocabulary(pieces, any(map(model.is_byte, ids)))


class PieceCounter:
    """Counts the pieces of single words."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary.pieces:
            self.automaton.make_automaton()
        self.unknown = min(vocabulary.pieces.values(), default=0.0) - 10  # the tokenizers' penalty
        self.byte_fallback = vocabulary.byte_fallback

    def count(self, word: str) -> int:
        text = SPACE + word
        n = len(text)
        found: list[list] = [[] for _ in range(n)]
        if len(self.automaton):
            for end, piece in self.automaton.iter(text):  # the longest piece first, at each end
                found[end].append(piece)
        best, pieces, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end, matches in enumerate(found, 1):
            top, count, lost = None, 0, False
            for length, score in matches:
                score += best[end - length]
                if top is None or score > top:
                    top, count = score, pieces[end - length] + 1
            if not matches or matches[-1][0] > 1:  # this character is no piece by itself
                score = best[end - 1] + self.unknown
                if top is None or score > top:
                    top, lost = score, True
                    if self.byte_fallback:
                        count = pieces[end - 1] + len(text[end - 1].encode())
                    else:  # neighbouring unknown characters make one token
                        count = pieces[end - 1] + (not unknown[end - 1])
            best[end], pieces[end], unknown[end] = top, count, lost
        return pieces[n]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``n_tokens``.

    Words are parted by white space, and each is tokenized with one space in
    front.  NULL and blank texts have no tokens.  Rows without an id and repeated
    rows are counted like any other.  Other columns are ignored.
    The vocabulary travels to every executor; tokenizers hold at most a few
    hundred thousand pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        count = lru_cache(KNOWN_WORDS)(PieceCounter(shared.value).count)
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            words = split_words(data, bounds)
            _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            raw = data.tobytes()
            counts = np.array([count(raw[a:b].decode()) for a, b in
                               zip(words.start[first].tolist(), words.stop[first].tolist())], np.int64)
            total = np.append(0, np.cumsum(counts[place])) if len(first) else np.zeros(1, np.int64)
            yield pa.record_batch([batch.column(0), pa.array(np.diff(words.bounds)),
                                   pa.array(np.diff(total[words.bounds]))], [id_column, "n_words", "n_tokens"])

    return docs.select(F.col(id_column).cast("long").alias(id_column), text_column).mapInArrow(
        run, f"`{id_column}` long, n_words long, n_tokens long")


def token_count_report(spark, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document with the 32,000-piece vocabulary in ``TOKENIZER_DIR``, or another one."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary(path))
