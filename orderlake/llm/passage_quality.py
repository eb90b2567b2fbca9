"""Document quality from attention-based multiple-instance learning.

A document is a bag of passages and only the document is labelled. Every passage is
encoded by a small network over its character mix and word repetition. Gated
attention learns which passages decide the label, and the document is scored on the
attention-weighted mean of its passage encodings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.labelled import shuffled
from orderlake.llm.words import WHITE_SPACE, text_slices, utf8, word_hashes, word_starts

PASSAGE_WORDS = 64

#: Character classes: each ASCII punctuation mark alone, then digits, upper case,
#: lower case, spaces, line breaks, other control characters and bytes over 127.
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.zeros(256, np.int64)
for _i, _b in enumerate(_PUNCTUATION):
    _CLASS[_b] = _i
for _i, _chars in enumerate((range(48, 58), range(65, 91), range(97, 123), b" \t", b"\n", [*range(9), *range(11, 32), 127], range(128, 256))):
    _CLASS[list(_chars)] = len(_PUNCTUATION) + _i
_CLASS[9] = _CLASS[32]
_CLASSES = len(_PUNCTUATION) + 7
N_FEATURES = _CLASSES + 5


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage and, per text, the range of its passages.

    A passage is a run of ``PASSAGE_WORDS`` words; the last of a text may be shorter.
    A text without words has one passage with all features zero.
    """
    data, offsets = utf8(texts)
    hashes, word_at = word_hashes(texts)
    n_words = np.diff(word_at)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n_passages)])
    features = np.zeros((first[-1], N_FEATURES), np.float32)
    if not len(hashes):
        return features, first
    starts = word_starts(data, offsets, WHITE_SPACE)
    place = np.arange(len(hashes)) - np.repeat(word_at[:-1], n_words)
    passage = np.repeat(first[:-1], n_words) + place // PASSAGE_WORDS
    cuts = np.flatnonzero(place % PASSAGE_WORDS == 0)
    begins = np.append(starts[cuts], len(data))
    for a in range(0, len(cuts), 256):  # keeps the counters of a block in the CPU's cache
        b = min(a + 256, len(cuts))
        owner = np.repeat(np.arange(b - a), np.diff(begins[a : b + 1])) * _CLASSES
        counts = np.bincount(owner + _CLASS[data[begins[a] : begins[b]]], minlength=(b - a) * _CLASSES)
        features[passage[cuts[a:b]], :_CLASSES] = counts.reshape(b - a, _CLASSES)
    size = np.bincount(passage, minlength=len(features)).astype(np.float32)
    n_bytes = np.maximum(1, features[:, :_CLASSES].sum(axis=1))
    features[:, :_CLASSES] = np.sqrt(features[:, :_CLASSES] / n_bytes[:, None])
    grid = np.full((len(features), PASSAGE_WORDS), np.iinfo(np.uint32).max, np.uint32)
    grid[passage, place % PASSAGE_WORDS] = hashes >> np.uint64(33)
    grid.sort(axis=1)
    distinct = 1 + (np.diff(grid.astype(np.int64), axis=1) != 0).sum(axis=1) - (size < PASSAGE_WORDS)
    full = np.maximum(1, size)
    extra = features[:, _CLASSES:]
    extra[:, 0] = distinct / full
    for k in (1, 2):
        same = (hashes[k:] == hashes[:-k]) & (passage[k:] == passage[:-k])
        extra[:, k] = np.bincount(passage[k:], same, len(features)) / full
    extra[:, 3] = np.log(n_bytes / full) / 4
    extra[:, 4] = size / PASSAGE_WORDS
    return features, first


@dataclass(frozen=True)
class MilSettings:
    width: int = 24
    attention: int = 16
    epochs: int = 40
    batch: int = 64
    rate: float = 4e-3
    decay: float = 1e-4


Weights = dict[str, np.ndarray]


def _forward(w: Weights, x: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """cuts: where each document's passages begin; every document has one at least."""
    h = np.tanh(x @ w["encode"] + w["encode_b"])
    t, g = np.tanh(h @ w["v"]), 1 / (1 + np.exp(-(h @ w["u"])))
    energy = (t * g) @ w["a"]
    sizes = np.diff(np.append(cuts, len(x)))
    energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, cuts), sizes))
    attention = energy / np.repeat(np.add.reduceat(energy, cuts), sizes)
    bag = np.add.reduceat(attention[:, None] * h, cuts)
    return h, t, g, attention, sizes, bag, bag @ w["out"] + w["out_b"][0]


def train_mil(texts: pa.Array, labels: np.ndarray, settings: MilSettings) -> Weights:
    """Fit encoder, attention and classifier together by Adam on the log loss of documents."""
    parts = [passage_features(p) for p in text_slices(texts)]
    x = np.concatenate([p[0] for p in parts])
    sizes = np.concatenate([np.diff(p[1]) for p in parts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    rng = np.random.default_rng(11)
    mean, std = x.mean(axis=0), x.std(axis=0) + 0.02
    x = (x - mean) / std
    shapes = {"encode": (N_FEATURES, settings.width), "encode_b": (settings.width,), "v": (settings.width, settings.attention), "u": (settings.width, settings.attention), "a": (settings.attention,), "out": (settings.width,), "out_b": (1,)}
    w = {k: np.zeros(s, np.float32) if k.endswith("_b") else rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shapes.items()}
    m1, m2, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for epoch in range(settings.epochs):
        order = rng.permutation(len(labels))
        rate = settings.rate * (1 - epoch / settings.epochs)
        for at in range(0, len(order), settings.batch):
            docs = order[at : at + settings.batch]
            cuts = np.concatenate([[0], np.cumsum(sizes[docs])[:-1]])
            rows = np.arange(sizes[docs].sum()) + np.repeat(first[docs] - cuts, sizes[docs])
            xb = x[rows]
            h, t, g, attention, n, bag, logit = _forward(w, xb, cuts)
            error = (1 / (1 + np.exp(-logit)) - labels[docs]) / len(docs)
            d_bag = np.repeat(error[:, None] * w["out"], n, axis=0)
            d_attention = (d_bag * h).sum(axis=1)
            d_energy = attention * (d_attention - np.repeat(np.add.reduceat(attention * d_attention, cuts), n))
            d_t = d_energy[:, None] * w["a"] * g * (1 - t * t)
            d_g = d_energy[:, None] * w["a"] * t * g * (1 - g)
            d_h = (attention[:, None] * d_bag + d_t @ w["v"].T + d_g @ w["u"].T) * (1 - h * h)
            gradient = {"encode": xb.T @ d_h, "encode_b": d_h.sum(axis=0), "v": h.T @ d_t, "u": h.T @ d_g, "a": (t * g).T @ d_energy, "out": bag.T @ error, "out_b": np.array([error.sum()])}
            step += 1
            for k, d in gradient.items():
                d = d + settings.decay * w[k]
                m1[k] = 0.9 * m1[k] + 0.1 * d
                m2[k] = 0.999 * m2[k] + 0.001 * d * d
                w[k] = (w[k] - rate * (m1[k] / (1 - 0.9**step)) / (np.sqrt(m2[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    w["encode_b"] = w["encode_b"] - (mean / std) @ w["encode"]
    w["encode"] = w["encode"] / std[:, None]
    return w


def quality_model(training: DataFrame, settings: MilSettings = MilSettings()) -> Weights:
    """Train on a bounded (order, text, label) table in one task.

    Without labelled documents the model is empty and scores every text 0.5.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shuffled(batches)
        if rows.num_rows:
            w = train_mil(rows["text"].combine_chunks(), rows["label"].to_numpy(), settings)
            yield pa.RecordBatch.from_pydict({
                "name": list(w), "shape": [list(v.shape) for v in w.values()],
                "weights": [v.ravel().astype(np.float64).tolist() for v in w.values()],
            })

    rows = training.select("order", "text", "label").repartition(1).mapInArrow(
        train, "name string, shape array<long>, weights array<double>"
    )
    return {r.name: np.array(r.weights, np.float32).reshape(r.shape) for r in rows.collect()}


def score_texts(model: Weights, texts: pa.Array) -> np.ndarray:
    if not model:
        return np.full(len(texts), 0.5)
    scores = [np.zeros(0)]
    for part in text_slices(texts):
        features, first = passage_features(part)
        logit = _forward(model, features, first[:-1])[-1].astype(np.float64)
        scores.append(1 / (1 + np.exp(-np.clip(logit, -500, 500))))
    return np.concatenate(scores)


def quality_score(model: Weights) -> Callable[[Column], Column]:
    """A column function from text to the probability of good quality.

    Null and empty texts are scored as one passage without words.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, texts), pa.float64())

    return F.arrow_udf(score, T.DoubleType())
