"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is trained with FTRL-proximal: every feature has its own learning rate,
and the L1 term keeps the weights of uninformative features at exactly zero. The
few weights that remain are sent to the executors, which score whole texts.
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
from orderlake.llm.words import NON_LETTERS, WHITE_SPACE, mix, text_slices, word_hashes

SEPARATORS = bytes(sorted({*WHITE_SPACE, *NON_LETTERS}))


@dataclass(frozen=True)
class FtrlSettings:
    """``bits``: size of the feature table as a power of two; ``l1`` drops weak features."""

    bits: int = 22
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 6


def hashed_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, word pairs and pairs with one word skipped, and their texts.

    Repeats are not removed. No pair spans two texts.
    """
    words, offsets = word_hashes(texts, SEPARATORS)
    number = lambda hashes: (hashes >> np.uint64(64 - bits)).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    grams, owners = [number(words)], [doc]
    for gap, salt in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        same = doc[gap:] == doc[:-gap]
        grams.append(number(mix(words[:-gap][same] * np.uint64(salt) + words[gap:][same])))
        owners.append(doc[gap:][same])
    return np.concatenate(grams), np.concatenate(owners)


def train_ftrl(texts: pa.Array, labels: np.ndarray, settings: FtrlSettings) -> dict[int, float]:
    """Weights by feature number; -1 holds the intercept. Texts are visited in the given order."""
    features: list[np.ndarray] = []
    for part in text_slices(texts):
        grams, owners = hashed_ngrams(part, settings.bits)
        key = np.unique(owners << settings.bits | grams)
        cuts = np.searchsorted(key >> settings.bits, np.arange(len(part) + 1))
        numbers = (key & ((1 << settings.bits) - 1)).astype(np.int32)
        features += [numbers[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    bias = 1 << settings.bits
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == bias, 0, settings.l1), 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for at, label in zip(features, labels):
            at = np.append(at, bias)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    seen = np.flatnonzero(n)
    w = weights(seen)
    return {int(k) if k != bias else -1: float(v) for k, v in zip(seen[w != 0], w[w != 0])}


def toxicity_model(training: DataFrame, settings: FtrlSettings = FtrlSettings()) -> dict[int, float]:
    """Train on a bounded (order, text, label) table in one task and return the sparse weights.

    Without labelled documents the model is empty and scores every text 0.5; with one
    class only, it learns that class's base rate.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shuffled(batches)
        if not rows.num_rows:
            return
        weights = train_ftrl(rows["text"].combine_chunks(), rows["label"].to_numpy(), settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(weights), pa.int64()), pa.array(list(weights.values()), pa.float64())],
            ["feature", "weight"],
        )

    rows = training.select("order", "text", "label").repartition(1).mapInArrow(train, "feature long, weight double")
    return {r.feature: r.weight for r in rows.collect()}


def toxicity_score(model: dict[int, float], settings: FtrlSettings = FtrlSettings()) -> Callable[[Column], Column]:
    """A column function from text to the probability that it is toxic.

    Null and empty texts get the score of a text without any known feature.
    """
    spark_side = np.array(sorted(k for k in model if k >= 0), np.int64)
    values = np.array([model[k] for k in spark_side.tolist()])
    bias = model.get(-1, 0.0)

    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << settings.bits, np.float32)
        table[spark_side] = values
        logits = []
        for part in text_slices(texts):
            grams, owners = hashed_ngrams(part, settings.bits)
            known = np.flatnonzero(table[grams])
            key = np.unique(owners[known] << settings.bits | grams[known])
            weight = table[key & ((1 << settings.bits) - 1)].astype(np.float64)
            logits.append(np.bincount(key >> settings.bits, weight, len(part)))
        total = np.clip(bias + np.concatenate(logits or [np.zeros(0)]), -500, 500)
        return pa.array(1 / (1 + np.exp(-total)), pa.float64())

    return F.arrow_udf(score, T.DoubleType())
