"""Removal of passages that occur more than once in a corpus, byte for byte.

A passage is any string of ``span`` bytes. Comparing all of them at once would put the
whole corpus into one order, so equal passages are first brought together: each is named
by the least hash among its substrings of ``ANCHOR`` bytes, which equal passages share.
Neighbouring passages of one name form a segment. Names that occur once hold no repeats,
and equal segments are reduced to one.

What is left is compared by Burrows-Wheeler transforms. Segments are dealt by name to
groups, each group's shards are transformed one by one, and the transforms are merged: the
interleaving of the shards is refined word by word until it is sorted by the whole length
of a passage. Where neighbours still agree by then, their common prefix is long enough, and
the passages are repeated. No suffix is sorted again for the merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.words import mix, text_slices, utf8

SPAN = 400
#: Bytes of the substrings that name a passage.
ANCHOR = 100
#: A passage is compared as this many words of equal length.
WORDS = 4
#: Text compared in one group, and transformed at once.
GROUP_BYTES, SHARD_BYTES = 2 << 20, 1 << 19
_STRETCH = 1 << 18  # passages of one text that are named at once

_BASE = 0x9E3779B97F4A7C15
_LENGTH = _STRETCH + (1 << 16)


def _powers(base: int) -> np.ndarray:
    factors = np.full(_LENGTH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class _Hashes:
    """Hashes of any substrings of a text, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self._sums[starts + lengths] - self._sums[starts]) * _DOWN[starts])

    def all(self, length: int) -> np.ndarray:
        """The hash of every substring of one length."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * _DOWN[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, in time that does not depend on the width."""
    grid = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    grid[: len(values)] = values
    grid = grid.reshape(-1, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(grid, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def segments(data: np.ndarray, ends: np.ndarray, span: int = SPAN, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(start, passages, name, digest, periodic) of the segments of texts that end at ``ends``.

    ``periodic`` segments hold the substring that names them several times, so they can
    repeat within themselves.
    """
    width = span - anchor + 1
    hashes = _Hashes(data)
    place_bits = np.uint64((1 << 20) - 1)
    of_anchor = hashes.all(anchor)
    least = sliding_minimum((of_anchor & ~place_bits) | np.arange(len(of_anchor), dtype=np.uint64), width)
    place = (least & place_bits).astype(np.int64)
    least &= ~place_bits
    whole = np.ones(len(least) + 1, bool)
    whole[-1] = False
    for end in ends[:-1]:
        whole[max(0, end - span + 1) : end] = False
    new = whole[:-1].copy()
    new[1:] &= ~whole[:-2] | (least[1:] != least[:-1])
    start = np.flatnonzero(new)
    name = of_anchor[place[start]]
    new = np.append(new, True)
    last = np.flatnonzero(whole[:-1] & (new[1:] | ~whole[1:]))
    periodic = place[start] != place[last]
    # Only periodic segments are longer than the reach of one substring; they are cut to it.
    count = last - start + 1
    parts = -(-count // width)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, count, name, periodic = (np.repeat(x, parts) for x in (start, count, name, periodic))
    start, count = start + part * width, np.minimum(width, count - part * width)
    return start, count, name, hashes(start, count + span - 1), periodic


def _named(span: int, anchor: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in text_slices(batch["text"], _STRETCH):
                data, offsets = utf8(part)
                for at in range(0, max(1, len(data) - span + 1), _STRETCH) if len(part) == 1 else [0]:
                    piece = data[at : at + _STRETCH + span - 1] if len(part) == 1 else data
                    ends = np.array([len(piece)]) if len(part) == 1 else offsets[1:]
                    if len(piece) < span:
                        continue
                    start, count, names, digest, periodic = segments(piece, ends, span, anchor)
                    text = np.searchsorted(ends, start, "right")
                    first = at + start - (0 if len(part) == 1 else offsets[text])
                    rows = pa.array(row + text)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(rows), batch["mark"].take(rows), pa.array(first), pa.array(count.astype(np.int32)),
                         pa.array(names.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(periodic)],
                        ["id", "mark", "start", "passages", "name", "digest", "periodic"],
                    )
                row += len(part)

    return name


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of keys below 2 ** 32."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Collection:
    """Strings as chains of words: suffix ``i`` begins with the word at ``i`` and goes on at ``i + word``.

    Every string has one suffix per byte and one at its end. Those too short for a word end
    a chain.
    """

    def __init__(self, strings: list[bytes], word: int):
        lengths = np.array([len(s) for s in strings])
        self.first = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.place = np.arange(self.first[-1]) - np.repeat(self.first[:-1], lengths + 1)
        self.rest = np.repeat(lengths, lengths + 1) - self.place
        self.word = word
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        values = np.zeros(len(data), np.uint64)
        for at in range(0, len(data), _STRETCH):
            some = _Hashes(data[at : at + _STRETCH + word - 1]).all(word)
            values[at : at + len(some)] = some
        self.values = values

    def ranks(self) -> np.ndarray:
        """A number from 1 for the word at each suffix, equal for equal words; 0 where a chain ends."""
        ranks = np.zeros(len(self.values), np.int64)
        long = self.rest >= self.word
        ranks[long] = np.unique(self.values[long], return_inverse=True)[1] + 1
        return ranks


def transform(ranks: np.ndarray, place: np.ndarray, word: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a shard in sorted order, and the word before each (0 before a string's start)."""
    before = np.zeros(len(ranks), np.int64)
    inner = np.flatnonzero(place >= word)
    before[inner] = ranks[inner - word]
    ends = np.flatnonzero(ranks == 0)
    order = np.arange(len(ranks))
    for _ in range(int(place.max(initial=0)) // word + 1):
        follow = order[before[order] > 0]
        order = np.concatenate([ends, follow[_order(before[follow])] - word])
    return order, before[order]


def merged_blocks(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the transforms of shards by the first ``depth`` words of their suffixes.

    Returns the shard of each suffix in the merged order, and whether its first ``depth``
    words differ from those of the suffix before it. Each pass deals the suffixes to the
    words before them, as they follow in the present order, which sorts by one word more.
    """
    symbols = np.concatenate(shards)
    shard = np.repeat(np.arange(len(shards)), [len(s) for s in shards])
    # Every chain ends once and starts once, so the ends of a shard are as many as its starts.
    ends = np.repeat(np.arange(len(shards)), [np.count_nonzero(s == 0) for s in shards])
    differs = np.zeros(len(shard), bool)
    for _ in range(depth):
        merged = np.empty_like(symbols)
        merged[_order(shard)] = symbols
        block = np.cumsum(differs)
        follow = np.flatnonzero(merged)
        follow = follow[_order(merged[follow])]
        word, block = merged[follow], block[follow]
        new = np.ones(len(follow), bool)
        new[1:] = (word[1:] != word[:-1]) | (block[1:] != block[:-1])
        shard = np.concatenate([ends, shard[follow]])
        differs = np.concatenate([np.zeros(len(ends), bool), new])
    return shard, differs


def repeated_starts(strings: list[bytes], span: int = SPAN, words: int = WORDS, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """Per string, where passages start that also start elsewhere in the strings."""
    word = span // words
    whole = Collection(strings, word)
    ranks = whole.ranks()
    bounds = np.searchsorted(whole.first, [*range(0, whole.first[-1], shard_bytes), whole.first[-1]])
    bounds = whole.first[np.unique(bounds)]
    orders, symbols = [], []
    for a, b in zip(bounds[:-1], bounds[1:]):
        order, before = transform(ranks[a:b], whole.place[a:b], word)
        orders.append(order + a)
        symbols.append(before)
    shard, differs = merged_blocks(symbols, words)
    suffix = np.empty(len(shard), np.int64)
    suffix[_order(shard)] = np.concatenate(orders)
    alone = differs & np.append(differs[1:], True)
    found = np.sort(suffix[~alone & (whole.rest[suffix] >= span)])
    return np.split(whole.place[found], np.searchsorted(found, whole.first[1:-1]))


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    gaps = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate([[0], gaps + 1])], starts[np.append(gaps, len(starts) - 1)]


def _compare(span: int):
    def compare(group: pa.Table) -> pa.Table:
        found = []
        if group.num_rows:
            starts = repeated_starts(group["content"].to_pylist(), span)
            for name, digest, single, of in zip(*(group[c].to_pylist() for c in ("name", "digest", "single")), starts):
                if single and len(of):
                    found += [(name, digest, int(a), int(b)) for a, b in zip(*_runs(of))]
        return pa.table({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("name", "digest", "first", "last"))})

    return compare


def _cut(span: int):
    """The bytes of the segments asked for in each text."""
    kinds = {"name": pa.int64(), "digest": pa.int64(), "single": pa.bool_(), "crowded": pa.bool_()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data, wanted = text.as_py().encode(), wanted.as_py()
                content = [data[w["start"] : w["start"] + w["passages"] + span - 1] for w in wanted]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([w[c] for w in wanted], t) for c, t in kinds.items()), pa.array(content, pa.binary())], [*kinds, "content"]
                )

    return cut


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The removed spans of each text and the bytes between them."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
            data, spans = text.as_py().encode(), []
            for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            bounds = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
            sizes.append(len(data))
            removed.append(spans)
            kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"]
        )


def _repeated_one_by_one(crowded: DataFrame, span: int) -> DataFrame:
    """Repeated passages of segments whose name is too common for one group, counted one by one."""
    passage = F.expr(f"substring(content, cast(first as int) + 1, {span})")
    passages = crowded.select("name", "digest", "single", "content", F.explode(F.expr(f"sequence(0L, length(content) - {span})")).alias("first"))
    passages = stored(passages.select("name", "digest", "single", "first", F.xxhash64(passage).alias("a"), F.xxhash64(F.lit(1), passage).alias("b")), "passages")
    repeated = stored(passages.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1"), "passages")
    return passages.where("single").join(repeated, ["a", "b"], "left_semi").select("name", "digest", "first", F.col("first").alias("last"))


def without_repeated_passages(docs: DataFrame, *, span: int = SPAN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept) of every row: the spans removed from its text and the bytes left.

    Removed is every byte of a string of ``span`` bytes that also starts anywhere else, in
    the same text or another; the first occurrence goes too. Strings are judged on the
    whole corpus as it is given. Places count bytes of UTF-8. Null texts are empty, and
    texts of fewer than ``span`` bytes stay whole. Rows that repeat an id are separate
    texts. What is left may begin or end inside a character.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    of_text = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["mark"] == b["mark"])
    named = rows.mapInArrow(
        _named(span, ANCHOR), "id long, mark long, start long, passages int, name long, digest long, periodic boolean"
    )
    shared = named.groupBy("name").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic")).where("n > 1 or periodic")
    found = stored(named.join(stored(shared.select("name"), "names"), "name", "left_semi"), "segments")
    contents = found.groupBy("name", "digest").agg(
        F.count("*").alias("copies"), F.max("periodic").alias("periodic"), F.min(F.struct("id", "mark", "start", "passages")).alias("at")
    )
    contents = stored(contents, "contents")

    # Copies of a whole segment are repeated already; others are compared if their name has several contents.
    contested = contents.groupBy("name").agg(
        F.sum(F.col("at.passages") + span).alias("size"), F.count("*").alias("members"), F.min("copies").alias("least"), F.max("periodic").alias("periodic")
    )
    contested = stored(contested.where("least = 1 and (members > 1 or periodic)").select("name", (F.col("size") > GROUP_BYTES // 4).alias("crowded")), "contested")
    wanted = contents.join(contested, "name").groupBy("at.id", "at.mark").agg(
        F.collect_list(F.struct("name", "digest", (F.col("copies") == 1).alias("single"), "crowded", "at.start", "at.passages")).alias("wanted")
    )
    cut = rows.join(wanted, of_text(rows, wanted)).select("text", "wanted").mapInArrow(
        _cut(span), "name long, digest long, single boolean, crowded boolean, content binary"
    )
    cut = stored(cut, "contents")
    groups = max(1, -(-(cut.agg(F.sum(F.length("content"))).first()[0] or 0) // GROUP_BYTES))
    compared = cut.where("not crowded").groupBy(F.pmod(F.xxhash64("name"), F.lit(groups)).alias("group"))
    compared = compared.applyInArrow(_compare(span), "name long, digest long, first long, last long")
    copied = contents.where("copies > 1").select("name", "digest", F.lit(0).cast("long").alias("first"), (F.col("at.passages") - 1).cast("long").alias("last"))
    repeated = stored(copied.unionAll(compared).unionAll(_repeated_one_by_one(cut.where("crowded"), span)), "repeated")

    ranges = found.join(repeated, ["name", "digest"]).groupBy("id", "mark").agg(
        F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + span).alias("end"))).alias("ranges")
    )
    return rows.join(ranges, of_text(rows, ranges), "left").select(rows["id"], "text", "ranges").mapInArrow(
        _without, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
