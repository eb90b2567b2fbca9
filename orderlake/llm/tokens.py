"""Token ids of whole texts, with words encoded once and remembered.

The ids are those of the tokenizers library. A vocabulary that drops white space
encodes every word alone, so a worker asks the library for a word's ids only the
first time it meets the word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlake.llm.words import text_slices, utf8

#: Words a worker remembers; words met later are encoded each time.
REMEMBERED_WORDS = 300_000
_SEGMENT = 2 << 20
_TOGETHER = 2048  # words encoded in one call, whose results take far more memory than their ids
_GAP = re.compile(rb"[ \t-\r]")
_ONLY_LETTERS = re.compile(rb"[a-z]+").fullmatch


def read_vocabulary(path: str) -> bytes:
    """The definition of a vocabulary, read where the job is started and sent to its tasks."""
    with open(path, "rb") as file:
        return file.read()


class TextEncoder:
    """Encodes UTF-8 texts without special tokens of its own, padding or truncation."""

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_str(definition.decode())
        self.library.no_padding()
        self.library.no_truncation()
        self._known: dict[bytes, bytes] = {}
        ids = lambda *texts: [self._pack(e.ids) for e in self.library.encode_batch_fast(list(texts), add_special_tokens=False)]
        letters = [chr(97 + i) for i in range(26)]
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # What the vocabulary does with white space, capitals, a final stop and plain letters
        # decides which of the short cuts below give its exact ids.
        self._by_word = ids(" ab \n\t c\r\v\f d ")[0] == b"".join(ids("ab", "c", "d")) and not any(re.search(r"\s", t) for t in special)
        self._folds = ids(*letters) == ids(*(c.upper() for c in letters))
        self._stops = {s: p for s, p, both in zip((b".", b","), ids(".", ","), ids("ab.", "ab,")) if both == ids("ab")[0] + p}
        sample = ["strength", "zqxj", "information"]
        self._direct = [self._letters(w) for w in sample] == ids(*sample)
        self._special = [t.lower().encode() for t in special]

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        return self._pack([t.id for t in self.library.model.tokenize(word)])

    def _segments(self, text: bytes) -> Iterator[list[bytes]]:
        """The words of a text, some megabytes at a time."""
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > _SEGMENT and (gap := _GAP.search(text, at + _SEGMENT)):
                end = gap.start()
            part = text[at:end]
            folded = part.lower() if self._folds else part
            if self._folds and any(s in folded for s in self._special):
                folded = part  # a special token counts only as it is written
            yield folded.split()
            at = end

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        new: dict[bytes, bytes] = {}
        stems = {w: w[:-1] for w in words if w[-1:] in self._stops and w[-2:-1].isalnum()}
        ask = {stems.get(w, w) for w in words}
        rest = []
        for word in ask:
            if word in self._known:
                new[word] = self._known[word]
            elif self._direct and _ONLY_LETTERS(word):
                new[word] = self._letters(word.decode())
            else:
                rest.append(word)
        for at in range(0, len(rest), _TOGETHER):
            some = rest[at : at + _TOGETHER]
            encoded = self.library.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            new.update((w, self._pack(e.ids)) for w, e in zip(some, encoded))
        new.update((w, new[stem] + self._stops[w[-1:]]) for w, stem in stems.items())
        if len(self._known) < REMEMBERED_WORDS:
            self._known.update(new)
        return new

    def _join(self, texts: list[list[bytes]]) -> list[bytes]:
        words = set().union(*texts)
        known = self._known
        if missing := words.difference(known):
            new = self._learn(missing)
            if not missing <= known.keys():
                known = {w: known[w] for w in words.difference(missing)} | new
        return [b"".join(map(known.__getitem__, words)) for words in texts]

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return self._pack(self.library.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids)
        return b"".join(self._join([words])[0] for words in self._segments(text))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text of a column; a null text is empty."""
        for part in text_slices(texts, _SEGMENT):
            data, offsets = utf8(part)
            data, offsets = memoryview(data), offsets.tolist()
            whole = [bytes(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            if self._by_word and len(data) <= _SEGMENT:
                yield from self._join([next(self._segments(t), []) for t in whole])
            else:
                yield from map(self.encode, whole)


@lru_cache(maxsize=2)
def text_encoder(definition: bytes) -> TextEncoder:
    """The encoder of a vocabulary, kept with its remembered words for later tasks of a worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    return TextEncoder(definition)
