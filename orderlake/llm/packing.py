"""Packing of tokenised documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its smallest piece
is swapped for two others if they fill the gap more tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.tokens import read_vocabulary, text_encoder

SEQUENCE_TOKENS = 4096
#: Pieces packed together by one task. Each group leaves at most about one sequence part full.
GROUP_PIECES = 8192


def best_two_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece lengths; each length is from 1 to ``capacity``."""
    counts = np.bincount(np.fromiter(lengths, np.int64), minlength=capacity + 1).tolist()
    left = sum(1 << n for n, count in enumerate(counts) if count)  # bit n: a piece of length n is left

    def longest(room: int) -> int:
        return max(0, (left & ((2 << room) - 1)).bit_length() - 1)

    def take(n: int) -> int:
        nonlocal left
        counts[n] -= 1
        if not counts[n]:
            left ^= 1 << n
        return n

    sequences = []
    while left:
        sequence, gap = [], capacity
        while n := longest(gap):
            sequence.append(take(n))
            gap -= n
        if gap and left and len(sequence) > 1:
            smallest = sequence[-1]
            room, best = gap + smallest, (smallest, 0, 0)
            a = longest(room - 1)
            while 2 * a > best[0]:
                b = longest(min(a, room - a))
                if b == a and counts[a] < 2:
                    b = longest(a - 1)
                if b:
                    best = max(best, (a + b, a, b))
                if best[0] == room:
                    break
                a = longest(a - 1)
            if best[1]:
                counts[smallest] += 1
                left |= 1 << smallest
                sequence[-1:] = [take(best[1]), take(best[2])]
        sequences.append(sequence)
    return sequences


def token_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, *, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every document's tokens, and the ids if asked for.

    ``end_id`` closes each document, null and empty texts too. Only documents of more
    than ``capacity`` tokens are cut.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"].to_pylist(), encoder.encode_all(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
            columns = zip(*rows) if rows else [[]] * len(names)
            types = [batch["id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    The table is stored first, so that its size decides the number of groups and a task
    that runs again finds the same rows. A hash deals the pieces to groups, so each has
    the same mix of lengths, and no group grows with the input.
    """
    pieces = stored(pieces.withColumn("place", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, sort_keys=[("length", "ascending"), ("place", "ascending")])
        lengths = group["length"].to_numpy()[order.to_numpy()]
        following = np.searchsorted(lengths, np.arange(capacity + 1)).tolist()
        row, sequence_id, offset = [], [], []
        base = group["group"][0].as_py() << 32
        for number, sequence in enumerate(best_two_fit(lengths.tolist(), capacity)):
            at = 0
            for length in sequence:
                row.append(following[length])
                following[length] += 1
                sequence_id.append(base + number)
                offset.append(at)
                at += length
        places = group["place"].take(order.take(pa.array(row, pa.int64())))
        return pa.table({"place": places, "sequence_id": pa.array(sequence_id, pa.int64()), "offset": pa.array(offset, pa.int64())})

    # Lengths alone are packed. The pieces with their ids only meet their places in a join, which can spill.
    dealt = pieces.select("place", "length", F.pmod(F.xxhash64("place"), F.lit(groups)).alias("group"))
    packed = dealt.groupBy("group").applyInArrow(pack, "place long, sequence_id long, offset long")
    return pieces.join(packed, "place").drop("place")
