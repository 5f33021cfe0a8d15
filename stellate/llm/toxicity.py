"""Find toxic documents, and the sentences that make them so, from document labels alone.

A document is a bag of sentences and counts as toxic if any of them is.  Each
sentence gets a probability from its words; the document's is their noisy-or,
``1 - prod(1 - p)``.  Training fits the word weights to document labels through
that formula, so blame settles on the sentences that explain the labels.  Training
documents set aside for it decide which probability separates the labels best;
scores are moved so that this one becomes a half.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.anchors import MIX, mixed
from stellate.llm.repeats import pack
from stellate.llm.sampling import per_class
from stellate.llm.texts import LOWER_VALUES, PARTS_WORDS, split_words, text_bytes

#: Words are told apart by this many bits of their hash.
WORD_BITS = 20
STEM = 4
#: Penalties on word weights to choose from; the more documents there are to learn from, the smaller the best one.
PENALTIES = (3e-5, 1e-4, 3e-4, 1e-3, 3e-3)
#: One training document in so many is set aside while the penalty is chosen.
TRIAL = 4
#: Bytes that end a sentence.
ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))


class Sentences(NamedTuple):
    """Sentence ``i`` has ``words[first[i]:first[i + 1]]``; ``bounds`` delimits each document's sentences.

    Every word counts twice: as it stands, and by its first ``STEM`` bytes, so
    that inflected forms share what is learned.
    """

    words: np.ndarray
    first: np.ndarray
    bounds: np.ndarray


class Model(NamedTuple):
    """``cut``: log-odds of a document from which on it more likely counts as toxic."""

    weights: np.ndarray
    bias: float
    cut: float = 0.0


def read_sentences(column: pa.ChunkedArray | pa.Array) -> Sentences:
    data, bounds = text_bytes(column)
    words = split_words(data, bounds, LOWER_VALUES, PARTS_WORDS)
    ends = np.append(0, np.cumsum(ENDS_SENTENCE[data], dtype=np.int32))[words.start]
    new = np.diff(ends, prepend=-1) != 0
    new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    first = np.append(np.flatnonzero(new), len(new))
    stem = np.zeros(len(words.start), np.uint64)
    for k in range(STEM):
        at = words.start + k
        letter = LOWER_VALUES[data[np.minimum(at, len(data) - 1)]] if len(data) else stem
        stem = np.where(at < words.stop, stem * MIX + letter, stem)
    both = np.stack((words.hashes, mixed(stem)), axis=1).ravel() >> np.uint64(64 - WORD_BITS)
    return Sentences(both.astype(np.int32), 2 * first, np.searchsorted(first, words.bounds))


def sentence_odds(s: Sentences, model: Model) -> np.ndarray:
    """Log-odds of each sentence."""
    if not len(s.words):
        return np.empty(0)
    return np.add.reduceat(model.weights[s.words], s.first[:-1]) + model.bias


def document_scores(s: Sentences, odds: np.ndarray) -> np.ndarray:
    """Noisy-or of each document's sentences; zero without any."""
    clean = np.append(0, np.cumsum(-np.logaddexp(0, odds)))[s.bounds]
    return np.clip(-np.expm1(np.diff(clean)), 0, 1)


def moved(score: np.ndarray, cut: float) -> np.ndarray:
    """Scores with ``cut`` taken from their log-odds; 0 and 1 stay."""
    return score / (score + (1 - score) * np.exp(cut))


def best_cut(score: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> float:
    """The log-odds that separate the labels with the highest F1; the nearest to zero of equally good ones."""
    order = np.argsort(score)
    odds = np.clip(score[order], 1e-6, 1 - 1e-6)
    odds = np.log(odds / (1 - odds))
    guilty, clean = share[order] * toxic[order], share[order] * (1 - toxic[order])
    hit, wrong = guilty.sum() - np.cumsum(guilty)[:-1], clean.sum() - np.cumsum(clean)[:-1]
    good = np.where(np.diff(odds) > 0, 2 * hit / (hit + wrong + guilty.sum()), 0)
    cuts = (odds[1:] + odds[:-1]) / 2
    return float(min(zip(-good.round(9), np.abs(cuts), cuts))[2]) if good.any() else 0.0


def blame(s: Sentences, odds: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How fast the likelihood of the labels grows with the log-odds of each sentence."""
    whole = np.clip(document_scores(s, odds), 1e-9, 1)
    per_doc = share * np.where(toxic > 0, (1 - whole) / whole, -1)
    return np.exp(-np.logaddexp(0, -odds)) * np.repeat(per_doc, np.diff(s.bounds))


def fit(s: Sentences, toxic: np.ndarray, share: np.ndarray, penalty: float, steps: int = 60,
        rate: float = 0.6) -> Model:
    """Maximise the noisy-or likelihood of the labels by AdaGrad over all documents.

    ``share`` weighs each document, to make up for uneven sampling.  Every step
    moves each weight towards zero by ``penalty`` times its step length, so a
    word keeps a weight only if the labels speak for it more than that.
    """
    size = 1 << WORD_BITS
    sentence = np.repeat(np.arange(len(s.first) - 1), np.diff(s.first))
    met = np.flatnonzero(np.bincount(s.words, minlength=size))
    place = np.zeros(size, np.int64)
    place[met] = np.arange(len(met))
    word = place[s.words]
    weights, bias, grown = np.zeros(len(met)), -5.0, np.full(len(met) + 1, 1e-6)
    for _ in range(steps):
        pull = blame(s, np.bincount(sentence, weights[word], len(s.first) - 1) + bias, toxic, share)
        slope = np.append(np.bincount(word, pull[sentence], len(met)), pull.sum()) / share.sum()
        grown += slope ** 2
        step = rate / np.sqrt(grown)
        weights, bias = weights + (step * slope)[:-1], bias + step[-1] * slope[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty * step[:-1], 0)
    model = np.zeros(size, np.float32)
    model[met] = weights
    return Model(model, float(bias))


def loss(s: Sentences, toxic: np.ndarray, share: np.ndarray, model: Model) -> float:
    """How badly the model's scores explain the labels (weighted logarithmic loss)."""
    score = np.clip(document_scores(s, sentence_odds(s, model)), 1e-6, 1 - 1e-6)
    return float(-(share * np.log(np.where(toxic > 0, score, 1 - score))).sum())


def train(words: list[np.ndarray], sizes: list[np.ndarray], toxic: np.ndarray, share: np.ndarray,
          trial: np.ndarray) -> Model:
    """Fit all documents with the penalty that, fitted without the ``trial`` ones, explains those best.

    Document ``i`` has ``words[i]`` in sentences of ``sizes[i]`` words.  Where
    either part lacks a label there is nothing to compare, and the middle
    penalty and a cut of zero are taken.
    """

    def part(chosen: np.ndarray) -> tuple[Sentences, np.ndarray, np.ndarray]:
        rows = np.flatnonzero(chosen)
        s = Sentences(np.concatenate([words[i] for i in rows]),
                      np.append(0, np.cumsum(np.concatenate([sizes[i] for i in rows]))).astype(np.int64),
                      np.append(0, np.cumsum([len(sizes[i]) for i in rows])))
        return s, toxic[rows], share[rows]

    best, cut = PENALTIES[len(PENALTIES) // 2], 0.0
    if len(np.unique(toxic[trial])) == len(np.unique(toxic[~trial])) == 2:
        rest, tried = part(~trial), part(trial)
        models = {penalty: fit(*rest, penalty) for penalty in PENALTIES}
        best = min(PENALTIES, key=lambda penalty: loss(*tried, models[penalty]))
        cut = best_cut(document_scores(tried[0], sentence_odds(tried[0], models[best])), *tried[1:])
    return fit(*part(np.ones(len(toxic), bool)), best)._replace(cut=cut)


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic", sample: int = 4000) -> DataFrame:
    """Score every document after training on labelled ones where ``training`` holds.

    About ``sample`` documents of each label are read to fit the model; without
    any toxic example all scores are near zero.  Returns the id, ``score``, and
    the likeliest toxic sentence as ``worst_sentence`` (its place among the
    document's sentences that have words) with its own ``sentence_score``.
    NULL texts and texts without words score 0 and have no sentence.  Of equally
    bad sentences the first is named.  Repeated rows are scored each; a missing
    id stays NULL, and such rows are never learned from.  Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = labels.where(training & F.col(label_column).isin(0, 1)).groupBy(
        F.col(id_column).cast("long").alias("id")).agg(F.max(label_column).cast("int").alias("label"))
    chosen = F.broadcast(per_class(known, "id", "label", sample))  # two labels of about `sample` small rows each

    def features(batches):
        for batch in batches:
            s = read_sentences(batch.column("text"))
            rows = range(batch.num_rows)
            yield pa.record_batch([
                batch.column("label"), batch.column("trial"),
                pa.array([pack(s.words[s.first[s.bounds[i]]:s.first[s.bounds[i + 1]]]) for i in rows], pa.binary()),
                pa.array([pack(np.diff(s.first[s.bounds[i]:s.bounds[i + 1] + 1])) for i in rows], pa.binary())],
                ["label", "trial", "words", "sizes"])

    trial = F.pmod(F.xxhash64("id", F.lit("trial")), F.lit(TRIAL)) == 0
    seen = rows.join(chosen, "id").select("label", trial.alias("trial"), "text").mapInArrow(
        features, "label int, trial boolean, words binary, sizes binary").toArrow()
    words = [np.frombuffer(x, np.int32) for x in seen["words"].to_pylist()]
    sizes = [np.frombuffer(x, np.int64) for x in seen["sizes"].to_pylist()]
    model = Model(np.zeros(1 << WORD_BITS, np.float32), -20.0)
    if words:
        label = seen["label"].to_numpy()
        total = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
        share = np.array([total[k] for k in (0, 1) if k in total])
        share = share[np.searchsorted(sorted(total), label)] / np.bincount(label)[label]
        model = train(words, sizes, label, share, seen["trial"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)  # always 2**WORD_BITS weights

    def score(batches):
        for batch in batches:
            s = read_sentences(batch.column("text"))
            odds = sentence_odds(s, shared.value)
            full = np.diff(s.bounds) > 0
            top = np.maximum.reduceat(odds, s.bounds[:-1][full]) if full.any() else odds
            at = np.zeros(len(full), np.int64)
            best = np.zeros(len(full))
            best[full] = np.exp(-np.logaddexp(0, -top))
            hits = np.flatnonzero(odds == np.repeat(top, np.diff(s.bounds)[full]))
            owner = np.searchsorted(s.bounds, hits, "right") - 1
            at[owner[::-1]] = (hits - s.bounds[owner])[::-1]  # the first of equals
            yield pa.record_batch([batch.column("id"), pa.array(moved(document_scores(s, odds), shared.value.cut)),
                                   pa.array(at, mask=~full), pa.array(best, mask=~full)],
                                  [id_column, "score", "worst_sentence", "sentence_score"])

    return rows.mapInArrow(score, f"`{id_column}` long, score double, worst_sentence long, sentence_score double")


def toxicity_report(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias(
        "predicted"), "worst_sentence", "sentence_score")
