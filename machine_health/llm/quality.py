"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random *index vector*; its *context vector* is
the sum of the index vectors of the words around it in the training texts.  A
document is the mean of the context vectors of its words.  Besides each word
itself, its shape (letter case, trailing symbols, length, repetition of the
word before) takes part as a second unit, so unseen words still carry
information.  A network of two layers, trained with numpy, turns the pooled
vectors into a probability, whose temperature is fitted on rows held back from
training.

Words share a fixed number of vector slots by hash, so the model has a fixed
size whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machine_health.llm.sampling import labelled_sample
from machine_health.llm.words import Words, row_sums, split_words, text_chunks

SLOTS, SHAPE_SLOTS, DIMENSIONS, NONZEROS, WINDOW = 1 << 15, 1 << 12, 32, 4, 2
HIDDEN = 32
#: Tasks that gather context vectors; each returns one table of fixed size.
GATHERING_TASKS = 8


@dataclass(frozen=True)
class QualityModel:
    """Context vectors by slot, feature scaling, the layers and the temperature."""

    contexts: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _units(data: np.ndarray, words: Words) -> np.ndarray:
    """Slots of each word (first column) and of its shape (second column)."""
    kind = np.full(256, 4, np.uint8)
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 1, 2, 3, 0
    kind = kind[data]
    first, last = words.start, words.end - 1
    second = np.minimum(first + 1, last)
    again = np.zeros(len(first), np.int64)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    shape = ((kind[first].astype(np.int64) * 5 + kind[second]) * 5 + kind[last]) * 16 + np.minimum(last - first, 15)
    return np.stack([(words.hash % np.uint64(SLOTS)).astype(np.int64), SLOTS + (shape * 2 + again) % SHAPE_SLOTS], 1)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Dimensions and signs of the nonzero entries of every slot's index vector."""
    rng = np.random.default_rng(5)
    size = (SLOTS + SHAPE_SLOTS, NONZEROS)
    return rng.integers(0, DIMENSIONS, size), rng.choice([-1.0, 1.0], size)


def _gather_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    where, sign = _index_vectors()
    total = np.zeros((SLOTS + SHAPE_SLOTS) * DIMENSIONS)
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            words = split_words(data, offsets, fold_case=False)
            units = _units(data, words)
            for shift in range(1, WINDOW + 1):
                near = np.flatnonzero(words.row[shift:] == words.row[:-shift])
                for a, b in ((near, near + shift), (near + shift, near)):
                    for mine in units.T:
                        for theirs in units.T:
                            for k in range(NONZEROS):
                                slot = theirs[b]
                                total += np.bincount(
                                    mine[a] * DIMENSIONS + where[slot, k], sign[slot, k], minlength=len(total)
                                )
    yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["contexts"])


def pooled_vectors(column: pa.Array, contexts: np.ndarray) -> np.ndarray:
    """Mean context vector of the words and of the shapes of each text, and its length."""
    out = np.zeros((len(column), 2 * DIMENSIONS + 1))
    for row, data, offsets in text_chunks(column):
        words = split_words(data, offsets, fold_case=False)
        n = len(offsets) - 1
        count = np.bincount(words.row, minlength=n)
        for k, slots in enumerate(_units(data, words).T):
            sums = row_sums(contexts[slots], words.row, n)
            out[row : row + n, k * DIMENSIONS : (k + 1) * DIMENSIONS] = sums / np.maximum(count, 1)[:, None]
        out[row : row + n, -1] = np.log1p(count)
    return out


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, (hidden @ w2 + b2)[:, 0]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, decay: float = 1e-3) -> tuple[np.ndarray, ...]:
    """Fit two layers to 0/1 labels by Adam on the logistic loss."""
    rng = np.random.default_rng(7)
    layers = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, 1)), np.zeros(1),
    ]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for rows in np.array_split(order, max(1, len(x) // 128)):
            hidden, z = _forward(x[rows], tuple(layers))
            error = ((_sigmoid(z) - y[rows]) / len(rows))[:, None]
            back = (error @ layers[2].T) * (hidden > 0)
            grads = [x[rows].T @ back + decay * layers[0], back.sum(0), hidden.T @ error + decay * layers[2], error.sum(0)]
            step += 1
            for p, g, m, v in zip(layers, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the smallest logistic loss."""
    options = np.geomspace(0.25, 8, 61)
    losses = [np.mean(np.logaddexp(0, z / t) - y * z / t) for t in options]
    return float(options[int(np.argmin(losses))]) if len(z) else 1.0


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit a model to at most ``max_rows`` labelled documents (``labels.quality``).

    Without any labelled text the model gives every document 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    tables = sample.select("text").repartition(GATHERING_TASKS).mapInArrow(_gather_contexts, "contexts binary")
    contexts = np.zeros((SLOTS + SHAPE_SLOTS, DIMENSIONS), np.float32)
    for (table,) in tables.toLocalIterator():
        contexts += np.frombuffer(table, np.float32).reshape(contexts.shape)
    contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1e-9)

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        return pa.array(list(pooled_vectors(text, contexts)), pa.list_(pa.float64()))

    rows = sample.select("doc_id", "label", features("text").alias("x")).toPandas().sort_values("doc_id")
    width = 2 * DIMENSIONS + 1
    x = np.stack(rows.x.to_numpy()) if len(rows) else np.zeros((0, width))
    y = rows.label.to_numpy(float)
    if not len(rows):
        zero = (np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1))
        return QualityModel(contexts, np.zeros(width), np.ones(width), zero, 1.0)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    held = np.random.default_rng(3).random(len(x)) < 0.2
    layers = train_network(x[~held], y[~held]) if (~held).any() else train_network(x, y)
    return QualityModel(contexts, mean, scale, layers, fit_temperature(_forward(x[held], layers)[1], y[held]))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Calibrated probability that a text is of good quality.

    Reads nothing but the text; a null or empty text is scored like a text
    without words.
    """

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        x = (pooled_vectors(column, model.contexts) - model.mean) / model.scale
        return pa.array(_sigmoid(_forward(x, model.layers)[1] / model.temperature))

    return score(F.col(text))
