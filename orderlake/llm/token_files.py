"""Tokenised corpora as binary files with random access to single documents.

A file is a sequence of independent zstandard frames, one per document, followed by a
seek table, so a reader decompresses only the documents it is asked for:

    frame             ids as little-endian unsigned integers, 2 or 4 bytes each
    separator         an empty skippable frame, after every frame
    seek table        a skippable frame: per document its id, the frame's size, the
                      number of tokens and the CRC-32 of the uncompressed ids; then the
                      number of documents, the bytes per id and a format mark

Every part is a valid zstandard frame, so ``zstd -d`` also reads a whole file. Spark's
text writer stores the frames as lines, with the separator as line end, and commits
each file as a whole: a task that is run again leaves no partial file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tokens import read_vocabulary, text_encoder

#: Documents per file, so that a file fits into a task's memory.
DOCS_PER_FILE = 20_000

_SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
_TABLE_MAGIC = 0x184D2A5E
_ENTRY = np.dtype([("id", "<i8"), ("size", "<u4"), ("tokens", "<u4"), ("crc", "<u4")])
_FOOTER = struct.Struct("<II8s")
_MARK = b"tokens-1"
_NO_ID = np.iinfo(np.int64).min


class DamagedTokenFile(ValueError):
    """A file without a seek table, or a frame whose ids do not match their checksum."""


def seek_table(entries: list[tuple[int, int, int, int]], id_bytes: int) -> bytes:
    payload = np.array(entries, _ENTRY).tobytes() + _FOOTER.pack(len(entries), id_bytes, _MARK)
    return struct.pack("<II", _TABLE_MAGIC, len(payload)) + payload


def read_seek_table(content: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """The entries of a file, where their frames begin, and the bytes per id."""
    end = len(content) - len(_SEPARATOR)
    if end < _FOOTER.size:
        raise DamagedTokenFile("no seek table")
    n, id_bytes, mark = _FOOTER.unpack(content[end - _FOOTER.size : end])
    start = end - _FOOTER.size - n * _ENTRY.itemsize
    if mark != _MARK or start < 0:
        raise DamagedTokenFile("no seek table")
    entries = np.frombuffer(content, _ENTRY, n, start)
    sizes = entries["size"].astype(np.int64) + len(_SEPARATOR)
    return entries, np.cumsum(sizes) - sizes, id_bytes


def read_ids(content: bytes, entry: np.void, start: int, id_bytes: int) -> np.ndarray:
    """Decompress and check the frame of one document."""
    raw = zstandard.decompress(content[start : start + entry["size"]], max_output_size=int(entry["tokens"]) * id_bytes)
    if zlib.crc32(raw) != entry["crc"]:
        raise DamagedTokenFile(f"the ids of document {entry['id']} do not match their checksum")
    return np.frombuffer(raw, f"<u{id_bytes}").astype("<u4")


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every text, each closed by ``end_id``, in ascending order of id.

    Rows with a null id come first, rows with equal ids in the order they are stored in.
    Null and empty texts have the end id only. An empty table yields files without
    documents.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        id_bytes = 2 if max(end_id, encoder.library.get_vocab_size() - 1) < 1 << 16 else 4
        compressor, entries = zstandard.ZstdCompressor(level=1), []
        for batch in batches:
            frames = []
            for doc, ids in zip(batch["id"].fill_null(_NO_ID).to_pylist(), encoder.encode_all(batch["text"])):
                raw = np.frombuffer(ids + end, "<u4").astype(f"<u{id_bytes}").tobytes()
                frames.append(compressor.compress(raw))
                entries.append((doc, len(frames[-1]), len(raw) // id_bytes, zlib.crc32(raw)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
        yield pa.RecordBatch.from_arrays([pa.array([seek_table(entries, id_bytes)], pa.binary())], ["frame"])

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("place"), F.col(text_col).alias("text")
    )
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = max(shuffles, -(-docs.count() // DOCS_PER_FILE))
    rows = rows.repartitionByRange(files, "id", "place").sortWithinPartitions("id", "place")
    frames = rows.select("id", "text").mapInArrow(write, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _SEPARATOR.decode()).text(path)


def read_token_files(spark: SparkSession, path: str, wanted: Collection[int] | None = None) -> DataFrame:
    """(id, start, n_tokens, ids) of every document, or of the ``wanted`` ids only.

    ``start`` counts the tokens of all documents before it, over all files. ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    chosen = None if wanted is None else np.array(sorted(wanted), np.int64)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [int(read_seek_table(c)[0]["tokens"].sum(dtype=np.int64)) for c in batch["content"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(totals, pa.int64())], ["file", "tokens"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                content = content.as_py()
                entries, frames, id_bytes = read_seek_table(content)
                before = np.cumsum(entries["tokens"], dtype=np.int64) - entries["tokens"]
                places = np.arange(len(entries)) if chosen is None else np.flatnonzero(np.isin(entries["id"], chosen))
                for some in np.array_split(places, -(-len(places) // 1024) or 1):
                    docs = [int(i) if i != _NO_ID else None for i in entries["id"][some]]
                    ids = [read_ids(content, entries[k], int(frames[k]), id_bytes).tobytes() for k in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * len(some), pa.string()), pa.array(docs, pa.int64()), pa.array(before[some]),
                         pa.array(entries["tokens"][some].astype(np.int64)), pa.array(ids, pa.binary())],
                        ["file", "id", "before", "n_tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    totals = files.mapInArrow(sizes, "file string, tokens long")
    # One row per file. Names carry the number of the part, of five digits or more.
    part = F.regexp_extract("file", r"part-([0-9]+)[^/]*$", 1).cast("long")
    order = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("offset"))
    found = files.mapInArrow(read, "file string, id long, before long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "file").select("id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
