"""Near-duplicate documents by b-bit MinHash over word shingles.

Banded minima propose pairs, the packed low bits of the minima estimate their
similarity, and every proposed link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.stored import stored
from orderlake.llm.words import mix, text_slices, word_hashes

SHINGLE_WORDS = 5
#: Documents are linked when they share at least this percentage of their shingles.
SIMILARITY_PERCENT = 75
#: 32 bands of 4 minima miss a pair at 75 % similarity with probability 5e-6.
BANDS, ROWS = 32, 4
#: Low bits kept of each minimum; 16 of them fill a signature word.
LOW_BITS = 4
#: Pairs are dropped before the exact check only if their estimated similarity lies five
#: standard errors under the threshold.
MARGIN = 0.2
#: Documents compared with each other in one task at most, per side.
BLOCK = 1024

_RANDOM = np.random.PCG64(40_961).random_raw(2 * BANDS * ROWS)
_SCALE = (_RANDOM[: BANDS * ROWS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFT = (_RANDOM[BANDS * ROWS :] >> np.uint64(32)).astype(np.uint32)
_PLACES = np.random.PCG64(40_962).random_raw(SHINGLE_WORDS) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word shingles.

    A shorter text has its whole word sequence as its only shingle; one without words has none.
    """
    for part in text_slices(texts):
        words, offsets = word_hashes(part)
        for start, end in zip(offsets[:-1], offsets[1:]):
            size = min(SHINGLE_WORDS, end - start)
            if not size:
                yield np.zeros(0, np.uint64)
                continue
            count = end - start - size + 1
            total = np.full(count, size, np.uint64)
            for k in range(size):
                total += words[start + k : start + k + count] * _PLACES[k]
            yield np.unique(mix(total))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the random permutations."""
    low = np.full(len(_SCALE), np.iinfo(np.uint32).max, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        permuted = _SCALE[:, None] * values[None, at : at + 1024] + _SHIFT[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
    return low


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_salt = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    place = (np.arange(BANDS * ROWS) % 16 * LOW_BITS).astype(np.uint64)
    for batch in batches:
        sizes, marks, low = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            marks.append((int(shingles.sum()), int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum())))
            low.append(minima(shingles))
        if not sizes:
            continue
        low = np.array(low).astype(np.uint64)
        bits = (low & np.uint64((1 << LOW_BITS) - 1)) << place
        packed = np.bitwise_or.reduce(bits.reshape(len(low), -1, 16), axis=2)
        bands = np.zeros((len(low), BANDS), np.uint64)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(31) + low[:, row::ROWS] + band_salt)
        as_lists = lambda x: pa.ListArray.from_arrays(
            pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel().view(np.int64))
        )
        marks = np.array(marks, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["id"], pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), as_lists(packed), as_lists(bands)],
            ["key", "id", "n_shingles", "mark_a", "mark_b", "signature", "bands"],
        )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures, corrected for equal low bits of unequal minima."""
    ones = F.lit(0x1111111111111111)
    differing = F.lit(0)
    for word in range(BANDS * ROWS // 16):
        x = a[word].bitwiseXOR(b[word])
        for shift in (2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing += F.bit_count(x.bitwiseAND(ones))
    return 1 - differing / (BANDS * ROWS * (1 - 2.0**-LOW_BITS))


def _confirm(percent: int):
    """Compare each text with the centre's text, which precedes it in the sorted rows."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, of_centre = None, np.zeros(0, np.uint64)
        for batch in batches:
            links: list[tuple[int, int]] = []
            columns = (batch[c].to_pylist() for c in ("centre", "node", "mark"))
            for of, node, mark, shingles in zip(*columns, shingle_sets(batch["text"])):
                if int(shingles.sum().astype(np.int64)) != mark:
                    continue  # another text of a repeated id
                if node == of:
                    centre, of_centre = of, shingles
                elif of == centre:
                    shared = len(np.intersect1d(shingles, of_centre, assume_unique=True))
                    if 100 * shared >= percent * (len(shingles) + len(of_centre) - shared):
                        links.append((of, node))
                else:
                    raise ValueError("a candidate came without its centre")
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return confirm


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of sets that are similar enough in full.

    The candidates of a set are dealt to runs of about ``BLOCK``, each with a copy of
    its text, so a set with very many candidates is spread over many tasks.
    """
    runs = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("runs"))
    dealt = pairs.join(runs, "a").select(
        F.col("a").alias("centre"), F.pmod(F.xxhash64("b"), F.col("runs")).alias("run"), F.col("b").alias("node")
    )
    centres = dealt.select("centre", "run", F.col("centre").alias("node")).distinct()
    rows = dealt.unionAll(centres).join(sets.select("node", "id", F.col("mark_a").alias("mark")), "node")
    rows = rows.join(texts, "id").withColumn("later", F.col("node") != F.col("centre"))
    rows = rows.repartition("centre", "run").sortWithinPartitions("centre", "run", "later")
    return rows.select("centre", "node", "mark", "text").mapInArrow(_confirm(percent), "a long, b long")


def _similar(percent: int) -> Column:
    return estimated_similarity(F.col("x.signature"), F.col("y.signature")) >= percent / 100 - MARGIN


def _families(sets: DataFrame) -> DataFrame:
    """(centre, node): every set that shares a bucket with another, under the bucket's centre.

    The centre is the set with the most bucket mates over all bands, which in a group of
    edited copies is the text they stem from. The buckets of such a group have the same
    centre, so their members appear once and not once per band.
    """
    buckets = sets.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "bucket"), "buckets")
    mates = members.groupBy("node").agg(F.sum("n").alias("mates"))
    centres = members.join(mates, "node").groupBy("bucket").agg(F.max(F.struct("mates", "node"))["node"].alias("centre"))
    return stored(members.join(centres, "bucket").select("centre", "node").distinct(), "families")


def _compare_blocks(percent: int):
    """Link the sets of one side to those of the other that belong to other components."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        sets = list(shingle_sets(block["text"].combine_chunks())) if block.num_rows else []
        marks = np.array([int(s.sum().astype(np.int64)) for s in sets])
        usable = marks == block["mark"].to_numpy()  # the others are further texts of a repeated id
        nodes, component, left = (block[c].to_numpy() for c in ("node", "component", "left"))
        component = component.copy()
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        right = np.flatnonzero(usable & ~left)
        links: list[tuple[int, int]] = []
        if len(right):
            of_right = np.concatenate([places[ends[k] - sizes[k] : ends[k]] for k in right])
            starts = np.cumsum(sizes[right]) - sizes[right]
            present = np.zeros(len(known), bool)
            for k in np.flatnonzero(usable & left):
                own = places[ends[k] - sizes[k] : ends[k]]
                present[own] = True
                shared = np.add.reduceat(present[of_right], starts, dtype=np.int64)
                present[own] = False
                similar = 100 * shared >= percent * (sizes[k] + sizes[right] - shared)
                linked = right[similar & (component[right] != component[k])]
                # One link joins two components; all further ones between them are implied.
                joined, first = np.unique(component[linked], return_index=True)
                links += [(int(nodes[k]), int(nodes[m])) for m in linked[first]]
                component[np.isin(component, joined)] = component[k]
        return pa.table({c: pa.array([x[i] for x in links], pa.int64()) for i, c in enumerate("ab")})

    return compare


def _links_across(families: DataFrame, sets: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one family that belong to different components.

    Per family, only the sets outside its largest component are compared with the
    others. Both sides are cut into blocks, so a hot family is spread over many tasks.
    Sets without an estimated match are left out before any text is moved, and a block
    returns no more links than it joins components.
    """
    rows = families.join(components, "node", "left").select(
        "centre", "node", F.coalesce("component", "node").alias("component")
    )
    largest = (
        rows.groupBy("centre", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("centre")
        .agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"))
        .where("parts > 1")
        .select(
            "centre",
            F.col("top.component").alias("top"),
            F.ceil((F.col("n") - F.col("top.n")) / BLOCK).alias("x_blocks"),
            F.ceil(F.col("n") / BLOCK).alias("y_blocks"),
        )
    )
    rows = stored(rows.join(largest, "centre").join(sets.select("node", "id", "mark_a", "signature"), "node"), "contested")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    columns = ["centre", "node", "id", "mark_a", "component", "signature"]
    x = rows.where("component != top").select(*columns, own("x_blocks").alias("i"), every("y_blocks").alias("j"))
    y = rows.select(*columns, every("x_blocks").alias("i"), own("y_blocks").alias("j"))
    met = [*(F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("centre", "i", "j")), F.col("x.component") != F.col("y.component")]
    near = [*met, _similar(percent)]
    x = stored(x.alias("x").join(y.alias("y"), near, "left_semi"), "contested")
    y = y.alias("y").join(x.alias("x"), near, "left_semi")
    both = x.withColumn("left", F.lit(True)).unionAll(y.withColumn("left", F.lit(False)))
    blocks = both.select("centre", "i", "j", "left", "node", "id", "component", F.col("mark_a").alias("mark")).join(texts, "id")
    return blocks.groupBy("centre", "i", "j").applyInArrow(_compare_blocks(percent), "a long, b long")


def near_duplicates(
    docs: DataFrame, *, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are in one component when a chain of links joins them. It is named for
    its smallest id, the document that is kept. Null and empty texts have no shingles
    and are linked with nothing. Rows that repeat an id count as one document with the
    links of each of its texts. Rows with a null id are kept and have no component.

    Copies with equal shingle sets are first reduced to one row. Sets that share a band's
    bucket are then compared with the bucket's centre, which joins most groups without
    listing their pairs. What is still apart is compared in blocks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "key long, id long, n_shingles long, mark_a long, mark_b long, signature array<long>, bands array<long>"
    keyed = rows.select(F.monotonically_increasing_id().alias("key"), "id", "text")
    sketches = stored(keyed.mapInArrow(_sketch, schema), "sketches")

    same = ["n_shingles", "mark_a", "mark_b"]
    usable = sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    sets = usable.groupBy(*same).agg(
        F.min(F.struct("id", "key")).alias("first"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    )
    sets = stored(sets.select(F.col("first.key").alias("node"), F.col("first.id").alias("id"), *same, "signature", "bands"), "sets")

    families = _families(sets)
    by_centre = stored(
        families.where("node != centre")
        .select(F.col("centre").alias("a"), F.col("node").alias("b"))
        .join(sets.select(F.col("node").alias("a"), "signature").alias("x"), "a")
        .join(sets.select(F.col("node").alias("b"), "signature").alias("y"), "b")
        .where(_similar(percent))
        .select("a", "b"),
        "pairs",
    )
    links = stored(_confirmed(by_centre, sets, rows, percent), "links")
    links = links.unionAll(_links_across(families, sets, connected_components(links), rows, percent))

    of_set = usable.select("key", "id", *same).join(sets.select("node", *same), same).select("key", "id", "node")
    of_set = stored(of_set, "copies")
    texts_of_id = of_set.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    repeated = of_set.join(texts_of_id, "id").select("a", F.col("node").alias("b"))
    components = connected_components(links.unionAll(repeated))

    placed = of_set.join(components, "node", "left").select("key", "id", F.coalesce("component", "node").alias("group"))
    names = placed.groupBy("group").agg(F.min("id").alias("component_id"))
    placed = placed.join(names, "group").select("key", "component_id")
    component_id = F.coalesce("component_id", "id")
    return sketches.select("key", "id", "n_shingles").join(placed, "key", "left").select(
        "id", "n_shingles", component_id.alias("component_id"), F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(
    docs: DataFrame, *, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one of smallest id.

    Each row is compared by its own text, so rows that repeat an id all stay unless their
    texts are near-duplicates. Rows with a null id stay.
    """
    # Stored, so that every later read finds the same key at the same row.
    rows = stored(docs.withColumn("row key", F.monotonically_increasing_id()), "rows")
    named = rows.where(F.col(id_col).isNotNull())
    found = near_duplicates(named, percent=percent, id_col="row key", text_col=text_col)
    # Of a group's rows that share the smallest id, the text's hash chooses, whatever the order of the rows.
    rank = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"), F.col("row key").alias("key"))
    ranks = named.select("row key", rank.alias("rank"))
    groups = found.select(F.col("id").alias("row key"), "component_id").join(ranks, "row key").groupBy("component_id")
    kept = groups.agg(F.min("rank")["key"].alias("row key"))
    return named.join(kept, "row key", "left_semi").unionByName(rows.where(F.col(id_col).isNull())).drop("row key")
