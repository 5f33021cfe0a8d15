"""Held-out accuracy of the trained models on small invented corpora, with odd rows."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stellate.llm.language_id import HIDDEN, Network, identify_languages, label_positions, slopes
from stellate.llm.toxicity import (Model, best_cut, blame, document_scores, loss, moved, read_sentences,
                                   score_toxicity, sentence_odds)

ODD = {900: None, 901: "", 902: " \n", 903: "12 345 --"}


def test_toxic_documents_and_sentences(spark):
    """Invented texts; the words "grubby" and "foulest" stand for insults."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abdeilmnorst", k=4))
    vocabulary = [word() for _ in range(60)]
    texts, labels = dict(ODD), {900: 0, 901: 0}
    for i in range(600):
        sentences = [" ".join(rng.choices(vocabulary, k=8)) for _ in range(rng.randrange(2, 9))]
        if i % 3 == 0:
            sentences[i % len(sentences)] += " grubby foulest " + word()
        texts[i], labels[i] = ". ".join(sentences), int(i % 3 == 0)
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, score string")
    marks = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, marks, F.col("doc_id") % 5 != 0).collect()}
    assert set(got) == set(texts) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [i for i in range(0, 600, 5)]
    assert sum((got[i].score >= 0.5) == bool(labels[i]) for i in held_out) >= 0.97 * len(held_out)
    guilty = [i for i in held_out if labels[i]]
    assert all(got[i].worst_sentence == i % (texts[i].count(". ") + 1) for i in guilty)
    assert got[900].score == got[901].score == 0 and got[900].worst_sentence is None
    assert score_toxicity(docs, marks.where("false"), F.lit(True)).agg(F.max("score")).first()[0] < 0.01
    assert score_toxicity(docs.where("false"), marks, F.lit(True)).count() == 0


def test_few_toxic_examples_suffice(spark):
    """Invented texts; "grubby" and "foulest" stand for insults, each met in about a dozen training documents."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abdeilmnorst", k=4)) for _ in range(300)]
    rows = []
    for i in range(300):
        sentences = [" ".join(rng.choices(vocabulary, k=8)) for _ in range(4)]
        if i % 10 == 0:
            sentences[i // 10 % 4] += (" grubby", " foulest")[i // 10 % 2]
        rows.append((i, ". ".join(sentences), int(i % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = F.col("doc_id") % 60 < 12
    got = {r.doc_id: r.score >= 0.5 for r in score_toxicity(docs, docs, ~held_out).where(held_out).collect()}
    assert len(got) == 60 and all(got[i] == (i % 10 == 0) for i in got)


def test_languages(spark):
    """Invented words after the letters of three made-up languages."""
    rng = random.Random(2)
    letters = {"aa": ("the", "ing", "wh", "nd"), "bb": ("sch", "ein", "ü", "keit"), "cc": ("ción", "ll", "ñ", "os")}
    rows = [(k, t, None) for k, t in ODD.items()]
    for i in range(450):
        lang = sorted(letters)[i % 3]
        text = " ".join("".join(rng.choices(letters[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 200)))
        rows.append((i, text, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [r for r in rows if r[0] % 5 == 0 and r[2]]
    assert sum(got[i].lang_pred == lang for i, _, lang in held_out) >= 0.97 * len(held_out)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in ODD)
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.where("false"), F.lit(True)).count() == 0


def test_noisy_or_and_its_gradient():
    """Scores equal a plain loop, and blame equals finite differences of the loss."""
    rng = np.random.default_rng(4)
    texts = ["one two. three one! four", "two", None, "three three three. two four. one", " . "]
    s = read_sentences(pa.array(texts))
    weights = np.zeros(1 << 20, np.float64)
    weights[np.unique(s.words)] = rng.normal(0, 1, len(np.unique(s.words)))
    odds = sentence_odds(s, Model(weights, -0.5))
    plain = []
    for a, b in zip(s.bounds[:-1], s.bounds[1:]):
        clean = 1.0
        for i in range(a, b):
            clean *= 1 - 1 / (1 + math.exp(0.5 - sum(weights[w] for w in s.words[s.first[i]:s.first[i + 1]])))
        plain.append(1 - clean)
    assert [b - a for a, b in zip(s.bounds[:-1], s.bounds[1:])] == [3, 1, 0, 3, 0]
    assert np.allclose(document_scores(s, odds), plain)
    toxic, share, step = np.array([1, 0, 0, 0, 0]), np.array([1.0, 2.0, 1.0, 0.5, 1.0]), 1e-5
    pull = blame(s, odds, toxic, share)
    for w in np.unique(s.words):
        up, down = weights.copy(), weights.copy()
        up[w] += step
        down[w] -= step
        grown = (loss(s, toxic, share, Model(down, -0.5)) - loss(s, toxic, share, Model(up, -0.5))) / (2 * step)
        uses = [np.count_nonzero(s.words[a:b] == w) for a, b in zip(s.first[:-1], s.first[1:])]
        assert abs(grown - np.dot(pull, uses)) < 1e-6


def test_the_best_cut_becomes_a_half():
    score, toxic = np.array([0.01, 0.3, 0.02, 0.2, 0.9]), np.array([0, 1, 0, 0, 1])
    cut = best_cut(score, toxic, np.ones(5))
    assert ((moved(score, cut) >= 0.5) == toxic).all()
    assert moved(np.array([0.0, 1.0]), cut).tolist() == [0.0, 1.0]
    assert best_cut(np.full(4, 0.3), np.array([0, 1, 0, 1]), np.ones(4)) == 0


def test_network_gradients_equal_finite_differences():
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.5, shape).astype(np.float32)
    weights = [draw(256, 3 * HIDDEN), draw(256, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN),
               draw(2 * HIDDEN, 3), draw(3)]
    steps, labels = rng.integers(97, 100, (7, 5)), np.array([0, 1, 2, 1, 0])

    def mean_loss() -> float:
        chance = label_positions(Network(weights[:2], weights[2:4], weights[4], weights[5]), steps)
        return -float(np.log(chance[:, np.arange(5), labels].astype(np.float64)).mean())

    for weight, slope in zip(weights, slopes(weights, steps, labels)):
        for place in np.argsort(-np.abs(slope), axis=None)[:12]:
            at = np.unravel_index(place, weight.shape)
            kept = weight[at]
            weight[at] = kept + 0.01
            above = mean_loss()
            weight[at] = kept - 0.01
            below = mean_loss()
            weight[at] = kept
            assert abs((above - below) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4


def test_missing_ids_and_repeated_rows(spark):
    """Invented rows: every one is answered, with its id as it was."""
    rows = [(i % 40, f"word{i % 7} stone river. {'vile' if i % 4 == 0 else 'kind'}", i % 2, "aa") for i in range(80)]
    rows += [(None, "kind stone", 0, "aa"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    want = sorted(r[0] if r[0] is not None else -1 for r in rows)
    for found in (score_toxicity(docs, docs, F.lit(True)), identify_languages(docs, F.lit(True))):
        assert sorted(r.doc_id if r.doc_id is not None else -1 for r in found.collect()) == want
