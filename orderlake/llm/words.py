"""Vectorised word hashing over Arrow string columns.

Texts stay in Arrow's UTF-8 buffer: words are found and hashed with array
operations over its bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: ASCII bytes that are neither letters, digits nor apostrophes.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) != "'")

_SLICE_BYTES = 1 << 16
_LONGEST = 1 << 12  # bytes; longer words are hashed one by one
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


#: The hash of a word is the sum of byte * base ** place, so bytes can be weighted by
#: their place in a slice and each sum shifted back by the inverse power.
_UP = _powers(_BASE, _SLICE_BYTES + _LONGEST + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _SLICE_BYTES + _LONGEST + 1)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and the offsets of each text; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a column with about ``max_bytes`` each, one text at least.

    Array operations over the words of a slice take some thirty times its size in memory.
    """
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_starts(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> np.ndarray:
    """Byte positions at which a word begins; a text's end also ends its last word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    return np.flatnonzero(begins)


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z as a-z, and per text the range of its words.

    Returns the hashes of all words in order and ``len(texts) + 1`` offsets into them.
    """
    data, offsets = utf8(texts)
    starts = word_starts(data, offsets, separators)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    value = np.arange(1, 257, dtype=np.uint64)
    value[65:91] += np.uint64(32)
    value[list(separators)] = 0
    ends = np.append(starts[1:], len(data))
    hashes = np.zeros(len(starts), np.uint64)
    long = np.flatnonzero(ends - starts > _LONGEST)
    bounds = np.concatenate([[-1], long, [len(starts)]])
    for before, after in zip(bounds[:-1], bounds[1:]):
        at = before + 1
        while at < after:
            to = max(at + 1, int(np.searchsorted(ends[:after], starts[at] + _SLICE_BYTES)))
            low, high = starts[at], ends[to - 1]
            terms = value[data[low:high]] * _UP[: high - low]
            begin = starts[at:to] - low
            hashes[at:to] = np.add.reduceat(terms, begin) * _DOWN[begin]
            at = to
    for i in long:
        word = data[starts[i] : ends[i]].tobytes().rstrip(separators).lower()
        if len(word) > _LONGEST:
            hashes[i] = xxhash.xxh64_intdigest(word)
        else:
            hashes[i] = np.sum(value[np.frombuffer(word, np.uint8)] * _UP[: len(word)])
    return mix(hashes), np.searchsorted(starts, offsets)
