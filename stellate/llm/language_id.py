"""Tell the language of a text with a bidirectional recurrent network over its bytes.

A small gated recurrent network reads the bytes forwards and another backwards;
together they label every position, and a document's probabilities are the mean
over its positions.  Texts are cut into stretches of fixed length that run side
by side, so whole documents of any size are read.  The network is trained in
numpy by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.repeats import ranges
from stellate.llm.sampling import per_class
from stellate.llm.texts import text_bytes

#: Bytes per stretch, hidden units per direction, and stretches that run side by side.
STRETCH, HIDDEN, SIDE_BY_SIDE = 64, 8, 2048


class Network(NamedTuple):
    """Per direction, input gates for each byte value and recurrent weights; then the output layer."""

    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def _gate(x: np.ndarray) -> np.ndarray:
    """A piecewise linear sigmoid."""
    x *= np.float32(0.25)
    x += np.float32(0.5)
    return np.clip(x, 0, 1, out=x)


def run_direction(inputs: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states ``(time, rows, units)`` after each of ``steps`` (bytes, ``(time, rows)``)."""
    h = np.zeros((steps.shape[1], HIDDEN), np.float32)
    states = np.empty((*steps.shape, HIDDEN), np.float32)
    for t, symbols in enumerate(steps):
        x, u = inputs[symbols], h @ recurrent
        gates = _gate(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((h, gates, u[:, 2 * HIDDEN:], new))
        h = new + keep * (h - new)
        states[t] = h
    return states


def label_positions(net: Network, steps: np.ndarray) -> np.ndarray:
    """Language probabilities ``(time, rows, languages)`` of every position."""
    forward = run_direction(net.inputs[0], net.recurrent[0], steps)
    backward = run_direction(net.inputs[1], net.recurrent[1], steps[::-1])[::-1]
    z = forward @ net.output[:HIDDEN] + backward @ net.output[HIDDEN:] + net.bias
    np.exp(z - z.max(axis=-1, keepdims=True), out=z)
    return z / z.sum(axis=-1, keepdims=True)


def _back(recurrent: np.ndarray, steps: np.ndarray, trace: list, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights, from those of its states."""
    inputs_slope, recurrent_slope = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
    carried = np.zeros_like(pull[0])
    for t in range(len(steps) - 1, -1, -1):
        h, gates, inner, new = trace[t]
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        dh = carried + pull[t]
        d_new = dh * (1 - keep) * (1 - new * new)
        d_gates = np.concatenate((dh * (h - new), d_new * inner), axis=1)
        d_gates *= np.float32(0.25) * ((gates > 0) & (gates < 1))
        through = np.concatenate((d_gates, d_new * reset), axis=1)
        np.add.at(inputs_slope, steps[t], np.concatenate((d_gates, d_new), axis=1))
        recurrent_slope += h.T @ through
        carried = dh * keep + through @ recurrent.T
    return inputs_slope, recurrent_slope


def slopes(weights: list[np.ndarray], steps: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean loss over all positions of ``steps`` (bytes, ``(time, rows)``) by each weight."""
    traces: tuple[list, list] = ([], [])
    states = np.concatenate((run_direction(weights[0], weights[2], steps, traces[0]),
                             run_direction(weights[1], weights[3], steps[::-1], traces[1])[::-1]), axis=2)
    z = states @ weights[4] + weights[5]
    z = np.exp(z - z.max(axis=-1, keepdims=True))
    z /= z.sum(axis=-1, keepdims=True)
    z[:, np.arange(len(labels)), labels] -= 1
    z /= z.shape[0] * len(labels)
    pull = z @ weights[4].T
    forward = _back(weights[2], steps, traces[0], pull[..., :HIDDEN])
    backward = _back(weights[3], steps[::-1], traces[1], pull[::-1, :, HIDDEN:])
    return [forward[0], backward[0], forward[1], backward[1],
            states.reshape(-1, 2 * HIDDEN).T @ z.reshape(-1, len(weights[5])), z.sum(axis=(0, 1))]


def train(stretches: np.ndarray, labels: np.ndarray, languages: int, rounds: int = 300, batch: int = 256,
          rate: float = 0.02) -> Network:
    """Fit the network to ``stretches`` (rows of bytes) by Adam."""
    rng = np.random.default_rng(11)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    weights = [draw(256, 3 * HIDDEN), draw(256, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN),
               draw(2 * HIDDEN, languages), np.zeros(languages, np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1):
        chosen = rng.integers(0, len(labels), batch)
        for w, s, m, v in zip(weights, slopes(weights, stretches[chosen].T, labels[chosen]), mean, square):
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            w -= rate * (1 - k / (rounds + 1)) * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    return Network(weights[:2], weights[2:4], weights[4], weights[5])


def document_probabilities(net: Network, column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Mean language probabilities over all positions of each text; zeros for empty ones."""
    data, bounds = text_bytes(column)
    size = np.diff(bounds)
    pieces = -(-size // STRETCH)
    owner = np.repeat(np.arange(len(size)), pieces)
    start = ranges(np.zeros_like(pieces), pieces) * STRETCH + bounds[owner]
    held = np.minimum(bounds[owner + 1] - start, STRETCH)
    total = np.zeros((len(size), len(net.bias)))
    clock = np.arange(STRETCH)[:, None]
    for i in range(0, len(owner), SIDE_BY_SIDE):
        at, count = start[i:i + SIDE_BY_SIDE], held[i:i + SIDE_BY_SIDE]
        # short stretches repeat their last byte; those positions do not count
        chance = label_positions(net, data[at + np.minimum(clock, count - 1)])
        chance *= (clock < count)[..., None]
        np.add.at(total, owner[i:i + SIDE_BY_SIDE], chance.sum(axis=0))
    return total / np.maximum(size, 1)[:, None]


def identify_languages(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "lang", sample: int = 1500) -> DataFrame:
    """Predict the language of every document after training where ``training`` holds.

    About ``sample`` documents of each language, one stretch of each at a place
    given by a hash, are read to fit the network.  Returns the id,
    ``lang_pred`` and ``score``, the mean probability of that language.  Texts
    that are NULL or hold no letter are ``und`` with score 0, and so is
    everything when no labelled text has a letter.  Repeated rows are answered
    each; a missing id stays NULL.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(text_column).rlike("\\p{L}"), F.lit(False)).alias("lettered"),
                       F.col(label_column).alias("lang"), training.alias("training"))
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - STRETCH, F.lit(1))) + 1
    stretches = rows.where("training and lettered and lang is not null").select(
        "id", "lang", F.substring("text", place.cast("int"), F.lit(STRETCH)).alias("text"))
    seen = per_class(stretches, "id", "lang", sample).orderBy("lang", "text").toArrow()
    names = sorted(set(seen["lang"].to_pylist())) or ["und"]
    net = None
    if seen.num_rows:
        texts = [t.encode()[:STRETCH] for t in seen["text"].to_pylist()]
        stretches = np.frombuffer(b"".join(t + t[-1:] * (STRETCH - len(t)) for t in texts), np.uint8)
        net = train(stretches.reshape(-1, STRETCH), np.searchsorted(names, seen["lang"].to_pylist()), len(names))

    def predict(batches):
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & (net is not None)
            chance = document_probabilities(net, batch.column("text")) if net else np.zeros((batch.num_rows, 1))
            best = chance.argmax(axis=1)
            yield pa.record_batch([
                batch.column("id"), pa.array([names[i] if ok else "und" for i, ok in zip(best, lettered)], pa.string()),
                pa.array(np.where(lettered, np.clip(chance.max(axis=1), 0, 1), 0.0))], [id_column, "lang_pred", "score"])

    return rows.select("id", "text", "lettered").mapInArrow(
        predict, f"`{id_column}` long, lang_pred string, score double")


def language_report(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
