"""Importance resampling of documents towards a target distribution.

Word n-grams are hashed into buckets by the CRC-32 of their bytes. An Aho-Corasick
automaton over delimited words finds every word of a text in one scan and yields the
CRC and length it stored with the word. The CRC of an n-gram is composed from those of
its adjacent words, so no n-gram is ever built as text. Buckets that are more frequent
in the target texts than in the corpus raise a document's weight, and documents are
drawn without replacement by weight plus seeded Gumbel noise.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.words import text_slices, utf8

BUCKETS = 10_000
SEED = 2024
#: Words a worker's automaton holds. Other words are hashed where they are met.
DICTIONARY_WORDS = 100_000
_LONGEST = 64  # bytes of a word in the automaton

#: A-Z become a-z; ASCII characters other than letters and digits separate words.
_FOLDED = bytes(b + 32 if chr(b).isupper() else b if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_MATCH = np.dtype([("end", np.int64), ("word", np.int64)])


class _Shifts:
    """CRC-32 of texts followed by others, from the CRCs and lengths of both alone."""

    def __init__(self):
        one = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        follow = np.vectorize(lambda crc: zlib.crc32(b"\0", int(crc)) ^ zlib.crc32(b"\0"), otypes=[np.uint32])
        self._tables = [follow(one)]

    @staticmethod
    def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]

    def join(self, crc: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
        """CRCs of the texts behind ``crc`` with those behind ``other``, of ``length`` bytes, appended."""
        for bit in range(int(length.max(initial=0)).bit_length()):
            if bit == len(self._tables):
                self._tables.append(self._apply(self._tables[-1], self._tables[-1]))
            crc = np.where(length >> bit & 1, self._apply(self._tables[bit], crc), crc)
        return crc ^ other


class WordScanner:
    """Finds the words of texts with an automaton that learns them as they come."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._crc, self._length = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._new: dict[bytes, int] = {}
        self._shifts = _Shifts()

    def _learn(self) -> None:
        """Add the new words once there are enough of them to be worth a new automaton."""
        room = DICTIONARY_WORDS - len(self._crc)
        if len(self._new) <= len(self._crc) // 4 or room <= 0:
            return
        words = list(self._new)[:room]
        for number, word in enumerate(words, len(self._crc)):
            self._automaton.add_word(f" {word.decode('latin-1')} ", number)
        self._automaton.make_automaton()
        self._crc = np.append(self._crc, np.array([self._new[w] for w in words], np.uint32))
        self._length = np.append(self._length, np.array([len(w) for w in words], np.int64))
        self._new = {}

    def words(self, text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """CRC and length of the words that begin at ``starts`` in a text delimited by spaces."""
        crc, length = np.zeros(len(starts), np.uint32), np.zeros(len(starts), np.int64)
        if len(self._crc):
            # As Latin-1 every byte is one character, so places count bytes.
            found = np.fromiter(self._automaton.iter(text.decode("latin-1")), _MATCH)
            of_word = self._length[found["word"]]
            place = slice(None) if len(found) == len(starts) else np.searchsorted(starts, found["end"] - of_word)
            crc[place], length[place] = self._crc[found["word"]], of_word
        for k in np.flatnonzero(length == 0):
            word = text[starts[k] : text.index(b" ", starts[k])]
            length[k], crc[k] = len(word), zlib.crc32(word)
            if len(word) <= _LONGEST and len(self._new) < DICTIONARY_WORDS:
                self._new[word] = crc[k]
        self._learn()
        return crc, length

    def features(self, texts: pa.Array, max_words: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per text, its number of words and the CRCs of all runs of one to ``max_words`` words."""
        for part in text_slices(texts):
            data, offsets = utf8(part)
            data = data.tobytes().translate(_FOLDED)
            text = b" ".join([b"", *(data[a:b] for a, b in zip(offsets, offsets[1:])), b""])
            blank = np.frombuffer(text, np.uint8) == 32
            starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
            first = np.searchsorted(starts, offsets + np.arange(1, len(offsets) + 1))
            crc, length = self.words(text, starts)
            runs = [crc]
            for n in range(1, max_words):
                spaced = self._shifts.join(runs[-1][:-1], np.uint32(zlib.crc32(b" ")), np.ones(max(0, len(crc) - n), np.int64))
                runs.append(self._shifts.join(spaced, crc[n:], length[n:]))
            for a, b in zip(first.tolist(), first[1:].tolist()):
                yield b - a, np.concatenate([run[a : max(a, b - n)] for n, run in enumerate(runs)])


@lru_cache(maxsize=1)
def _scanner() -> WordScanner:
    """The scanner of a worker, kept with its words for later tasks."""
    return WordScanner()


def hashed_features(docs: DataFrame, *, max_words: int = 1, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, features) of every row; features are buckets as 32-bit integers.

    Null texts, and texts without words, have none. ``max_words`` is the longest run of
    words that counts as a feature.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, len(crcs), (crcs % np.uint32(buckets)).tobytes()) for n, crcs in _scanner().features(batch["text"], max_words)]
            columns = list(zip(*rows)) or [[]] * 3
            types = [pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(columns, types))], ["id", "n_words", "n_features", "features"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, features binary")


def _buckets_of(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows in one array, and where each row's begin."""
    data, offsets = utf8(features)
    return np.frombuffer(data.tobytes(), np.uint32), offsets // 4


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all rows. Every task adds up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_buckets_of(batch["features"])[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to all counts."""
    ratio = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``.

    Drawn are the ``percent`` of the documents of at least ``min_words`` words with the
    highest scores, equal scores in the order of their ids; ``rank`` is their place and
    null for all others. A document without words weighs 0. Rows that repeat an id are
    scored and ranked one by one; a null id comes before all others. Without target texts
    every bucket counts by its rarity in the corpus alone.
    """
    features = stored(hashed_features(docs, max_words=max_words, buckets=buckets, id_col=id_col, text_col=text_col), "features")
    of_target = hashed_features(target.select(F.lit(0).alias("id"), text_col), max_words=max_words, buckets=buckets, id_col="id", text_col=text_col)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(of_target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, offsets = _buckets_of(batch["features"])
            sums = np.concatenate([[0], np.cumsum(gains[found])])[offsets]
            weight = (sums[1:] - sums[:-1]) // np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "n_words", "n_features")), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    kind = features.schema["id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)), "scores")

    # Scores are whole numbers in a narrow range, so this table stays small however many documents there are.
    every = Window.orderBy(F.desc("level"))
    levels = scored.where(F.col("n_words") >= min_words).groupBy(F.col("score").alias("level")).agg(F.count("*").alias("n"))
    levels = levels.select(
        "level",
        F.coalesce(F.sum("n").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.expr(f"sum(n) over () * {int(percent)} div 100").alias("drawn"),
    )
    levels = stored(levels.where("before < drawn"), "levels")
    reached = (F.col("score") == F.col("level")) & (F.col("n_words") >= min_words)
    place = F.col("before") + F.row_number().over(Window.partitionBy("level").orderBy("id", "n_features", "weight"))
    ahead = scored.join(levels, reached).withColumn("place", place)
    ahead = ahead.withColumn("rank", F.when(F.col("place") <= F.col("drawn"), F.col("place")))
    others = scored.join(levels, reached, "left_anti").withColumn("rank", F.lit(None).cast("long"))
    columns = ["id", "n_features", "weight", "score", "rank"]
    return ahead.select(*columns).unionAll(others.select(*columns))
