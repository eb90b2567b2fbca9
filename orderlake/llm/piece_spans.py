"""SentencePiece encoding that keeps the place of every piece in the original text.

The model's compiled character map is applied by longest-prefix match, and each byte of
the normalised text remembers the original byte it stems from. The lengths of the
encoded pieces then project every piece to a span of original bytes.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from orderlake.llm.tokens import read_vocabulary

_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()  # stands for a space in pieces


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes):
        self._units: list[int] = []
        self._texts = b""
        if compiled:
            (size,) = struct.unpack_from("<I", compiled)
            self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
            self._texts = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << (8 if unit & 0x200 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """The length of the longest mapped string that begins here, and its replacement."""
        found = None
        if not self._units:
            return found
        node = self._children(self._units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self._units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                start = self._units[node] & 0x7FFFFFFF
                found = end + 1 - at, self._texts[start : self._texts.index(b"\0", start)]
        return found

    def __bool__(self) -> bool:
        return bool(self._units)


class SpanEncoder:
    """Encodes texts as the sentencepiece library does and finds the span of each piece."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        if not proto.trainer_spec.byte_fallback or not proto.normalizer_spec.escape_whitespaces:
            raise ValueError("spans need a model with byte fallback and escaped white space")
        if any(p.type == p.USER_DEFINED for p in proto.pieces) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("spans do not cover user-defined pieces or white space kept as suffix")
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.lengths = np.array(
            [1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else len(p.piece.encode()) for p in proto.pieces]
        )

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the original byte."""
        if not self.map and not self.spec.remove_extra_whitespaces:
            return self._only_spaces(text)
        out, origin, at = bytearray(), [], 0
        trim = self.spec.remove_extra_whitespaces
        after_space = trim
        kept_end = 0
        if text and not trim and self.spec.add_dummy_prefix:  # even if the map leaves nothing of the text
            out += _MARK
            origin += [0] * len(_MARK)
        while at < len(text):
            match = self.map.longest(text, at)
            if match:
                size, part = match
            else:
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                part = text[at : at + size]
            if after_space:
                part = part.lstrip(b" ")
            if part:
                if not out and self.spec.add_dummy_prefix:
                    out += _MARK
                    origin += [at] * len(_MARK)
                escaped = part.replace(b" ", _MARK)
                out += escaped
                origin += [at] * len(escaped)
                after_space = trim and part.endswith(b" ")
                if not (trim and part.strip(b" ") == b""):
                    kept_end = at + size
            at += size
        if trim:
            while out.endswith(_MARK):
                del out[-len(_MARK) :], origin[-len(_MARK) :]
        return bytes(out), np.array([*origin, kept_end if trim else len(text)], np.int64)

    def _only_spaces(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Without a character map only spaces change, which needs no walk over the text."""
        prefix = _MARK if text and self.spec.add_dummy_prefix else b""
        widths = np.where(np.frombuffer(text, np.uint8) == 32, len(_MARK), 1)
        origin = np.concatenate([np.zeros(len(prefix), np.int64), np.repeat(np.arange(len(text)), widths), [len(text)]])
        return prefix + text.replace(b" ", _MARK), origin

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids with an end id, and the first and the next-to-last byte of each piece's span.

        The span of a piece that stems from inserted characters only is empty, as is the
        end id's. Spans follow each other without gaps unless white space was removed.
        """
        ids = self.library.encode(text, add_eos=True)
        normalised, origin = self.normalise(text.encode())
        ends = np.cumsum(self.lengths[ids])
        if ends[-1] != len(normalised):
            raise ValueError("the pieces do not cover the normalised text")
        begins = origin[ends - self.lengths[ids]]
        return ids, begins, np.maximum(begins, origin[ends])


@lru_cache(maxsize=2)
def span_encoder(model: bytes) -> SpanEncoder:
    return SpanEncoder(model)


def encode_pieces(docs: DataFrame, model: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, begins, ends) per row of ``docs``: piece ids and their spans in the UTF-8 text.

    Null and empty texts have the end id only.
    """
    proto = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = span_encoder(proto.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, begins, ends = zip(*(encoder.encode(t or "") for t in part["text"].to_pylist()))
                lists = [pa.array(x, pa.list_(t)) for x, t in ((ids, pa.int32()), (begins, pa.int64()), (ends, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part["id"], *lists], ["id", "ids", "begins", "ends"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, begins array<long>, ends array<long>")


def piece_digests(docs: DataFrame, model: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, project and decode every text, and return digests instead of the pieces.

    (id, n_tokens, ids_sha256, decoded_sha256, n_covered): the SHA-256 of the ids as
    decimals joined by spaces and of the decoded text, and the bytes covered by spans.
    Digests let two encodings of a corpus be compared without moving either.
    """
    proto = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model))
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = span_encoder(proto.value)
        decimal = [str(i) for i in range(len(encoder.lengths))]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids, begins, ends = encoder.encode(text.as_py() or "")
                joined = " ".join([decimal[i] for i in ids])
                rows.append((len(ids), sha256(joined), sha256(encoder.library.decode(ids)), int((ends - begins).sum())))
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256", "n_covered"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, n_covered long")
