"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text's chunks are spliced where both encodings begin a new pre-token: splitting goes
left to right, so from such a place on they agree with the encoding of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from orderlake.llm.tokens import read_vocabulary, text_encoder
from orderlake.llm.words import utf8

#: Texts of more bytes are encoded in chunks of as many characters.
CHUNK = 32_768
OVERLAP = 256
#: Characters at a chunk's edge whose tokens may depend on what lies beyond it: cut
#: special tokens, composed characters and look-ahead of the splitting pattern.
EDGE = 48


def _new_words(encoding: Encoding, start: int) -> dict[int, int]:
    """Text positions at which a pre-token begins, with the number of tokens before each."""
    words = np.array([-1 if w is None else w for w in encoding.word_ids])
    first = np.flatnonzero(np.diff(words, prepend=-2))
    offsets = encoding.offsets
    return {start + offsets[k][0]: int(k) for k in first if words[k] >= 0}


def count_in_chunks(text: str, library: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, equal to that of encoding it at once.

    If no common boundary lies in an overlap, it is doubled, and the chunk with it once
    the overlap fills half of it. A text without any boundary ends up in one chunk.
    """
    encode = lambda a, b: library.encode(text[a:b], add_special_tokens=False)
    at, skip, total = 0, 0, 0  # the current chunk's start and its tokens already counted
    size = chunk
    current = encode(at, at + size)
    while at + size < len(text):
        end, shared = at + size, overlap
        while True:
            if 2 * shared > size:
                size *= 2
                current = encode(at, at + size)
                break
            begin = end - shared
            following = encode(begin, begin + chunk)
            left, right = _new_words(current, at), _new_words(following, begin)
            common = [p for p in left.keys() & right.keys() if begin + EDGE <= p <= end - EDGE and left[p] >= skip]
            if common:
                place = max(common)
                total += left[place] - skip
                at, size, current, skip = begin, chunk, following, right[place]
                break
            shared *= 2
    return total + len(current) - skip


def token_counts(
    docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``; null and empty texts have none."""
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for batch in batches:
            n_bytes = np.diff(utf8(batch["text"])[1])
            huge = n_bytes > CHUNK
            n_tokens = np.zeros(len(n_bytes), np.int64)
            short = batch["text"].filter(pa.array(~huge))
            n_tokens[~huge] = [len(ids) // 4 for ids in encoder.encode_all(short)]
            n_tokens[huge] = [count_in_chunks(t, encoder.library) for t in batch["text"].filter(pa.array(huge)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n_bytes), pa.array(n_tokens)], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
