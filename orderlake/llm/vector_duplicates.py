"""Near-duplicate embeddings by exact, PCA-ordered tile comparison.

Vectors are turned so that their leading dimensions carry the most variance and are
laid out in tiles along the first of them. Tiles too far apart to hold a link never
meet. In a pair of tiles, products are summed over the leading dimensions first; the
norms of the remaining dimensions bound what they can add, and pairs that cannot
reach the threshold are dropped before the rest is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.components import connected_components
from orderlake.llm.stored import stored

MIN_COSINE = 0.95
#: The axes are fitted on this many vectors. They affect speed only, never a result.
PCA_SAMPLE = 4096
TILE = 8192
_BLOCK = 1024
#: Dimensions summed before each bound is tested.
_STEPS = (16, 32)
#: Single-precision error allowed for in a bound.
_SLACK = 1e-4


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision; all vectors have the same size."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal columns by falling share of the (uncentred) second moment."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


class _Side:
    """One tile: keys, exact unit vectors, turned vectors and the norms left after each step."""

    def __init__(self, keys: np.ndarray, units: np.ndarray, axes: np.ndarray):
        self.keys, self.units = keys, units
        turned = units @ axes
        self.left = [np.linalg.norm(turned[:, m:], axis=1).astype(np.float32) for m in _STEPS]
        self.turned = turned.astype(np.float32)


def _linked(a: _Side, b: _Side, x: slice, y: slice, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a, rows of b, and which of their pairs are links."""
    rows, columns = np.arange(len(a.keys))[x], np.arange(len(b.keys))[y]
    partial, done = np.zeros((len(rows), len(columns)), np.float32), 0
    for step, left_a, left_b in zip(_STEPS, a.left, b.left):
        partial += a.turned[rows, done:step] @ b.turned[columns, done:step].T
        alive = partial + left_a[rows, None] * left_b[columns] >= cosine - _SLACK
        keep_a, keep_b = alive.any(axis=1), alive.any(axis=0)
        rows, columns, partial, done = rows[keep_a], columns[keep_b], partial[keep_a][:, keep_b], step
        if not len(rows):
            break
    return rows, columns, a.units[rows] @ b.units[columns].T >= cosine


def compare_tiles(a: _Side, b: _Side | None, cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Links of each row of a and of b, and key pairs that connect what the links connect.

    Without b, a is compared with itself. A group of thousands of copies yields one pair
    per member and block, not all of its links.
    """
    other = b or a
    count_a, count_b = np.zeros(len(a.keys), np.int64), np.zeros(len(other.keys), np.int64)
    pairs = []
    for i in range(0, len(a.keys), _BLOCK):
        for j in range(0 if b else i, len(other.keys), _BLOCK):
            rows, columns, links = _linked(a, other, slice(i, i + _BLOCK), slice(j, j + _BLOCK), cosine)
            if b is None and i == j:
                links &= rows[:, None] != columns
            if not links.any():
                continue
            count_a[rows] += links.sum(axis=1)
            if b or i != j:
                count_b[columns] += links.sum(axis=0)
            low_a, low_b, none = a.keys[rows], other.keys[columns], np.iinfo(np.int64).max
            while True:
                next_a = np.minimum(low_a, np.where(links, low_b, none).min(axis=1))
                next_b = np.minimum(low_b, np.where(links, next_a[:, None], none).min(axis=0))
                if (next_a == low_a).all() and (next_b == low_b).all():
                    break
                low_a, low_b = next_a, next_b
            pairs += [(a.keys[rows], low_a), (other.keys[columns], low_b)]
    if b is None:
        return count_a + count_b, np.zeros(0, np.int64), pairs
    return count_a, count_b, pairs


def usable_vector(vector: Column) -> Column:
    """Not null, not zero, and without null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_duplicates(
    vectors: DataFrame, *, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``, and
    ``component_id`` is the smallest id reachable over links. Vectors that are null,
    zero or not finite, rows with a null id, and vectors of different sizes have no
    links. Rows that repeat an id are separate vectors of that name.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    rows = stored(rows, "vectors")
    usable = rows.where(F.col("id").isNotNull() & usable_vector(F.col("vector")))
    found = [
        _links_of_size(usable.where(F.size("vector") == r.size), r.n, min_cosine)
        for r in usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy("size").collect()
    ]
    if not found:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    links = stored(links, "links")
    counts = links.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n_links"))
    components = connected_components(links.where("b is not null").select("a", "b"))
    placed = rows.select("key", "id").join(components, F.col("key") == F.col("node")).select("key", "id", "component")
    names = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    placed = placed.join(names, "component").select("key", "component_id")
    component_id = F.coalesce("component_id", "id")
    return rows.select("key", "id").join(counts, "key", "left").join(placed, "key", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links_of_size(rows: DataFrame, n: int, cosine: float) -> DataFrame:
    """(a, b, n): a row's link count in a pair of tiles, or a pair of connected rows."""
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(PCA_SAMPLE).select("vector").toArrow()
    axes = principal_axes(unit_vectors(sample["vector"].combine_chunks()))

    def lead(vectors: pa.Array) -> pa.Array:
        return pa.array(unit_vectors(vectors) @ axes[:, 0] if len(vectors) else [], pa.float64())

    place = F.arrow_udf(lead, T.DoubleType())(F.col("vector"))
    tiles = -(-n // TILE)
    edges = np.array([-np.inf, np.inf])
    if tiles > 1:
        shares = [k / tiles for k in range(1, tiles)]
        inner = rows.select(place.alias("at")).agg(F.percentile_approx("at", shares, 100 * tiles)).first()[0]
        edges = np.array([-np.inf, *inner, np.inf])
    reach = np.sqrt(2 - 2 * cosine) + _SLACK  # linked unit vectors lie within this distance
    first = np.searchsorted(edges[1:], edges[:-1] - reach)
    last = np.searchsorted(edges[:-1], edges[1:] + reach, "right") - 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, keys = unit_vectors(batch["vector"]) @ axes[:, 0], batch["key"].to_numpy()
            # Equal places can fill several tiles; the key chooses among them.
            low = np.searchsorted(edges[1:-1], at, "left")
            high = np.searchsorted(edges[1:-1], at, "right")
            tile = low + keys % (high - low + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["vector"], pa.array(tile), pa.array(first[tile]), pa.array(last[tile])],
                ["key", "vector", "tile", "first", "last"],
            )

    def compare(group: pa.Table) -> pa.Table:
        sides = []
        for tile in sorted({group["i"][0].as_py(), group["j"][0].as_py()}):
            of = group.filter(pc.equal(group["tile"], tile)).combine_chunks()
            sides.append(_Side(of["key"].to_numpy(), unit_vectors(of["vector"].combine_chunks()), axes) if len(of) else None)
        if None in sides:
            return pa.table({k: pa.array([], pa.int64()) for k in "abn"})
        a, b = sides[0], sides[1] if len(sides) > 1 else None
        count_a, count_b, pairs = compare_tiles(a, b, cosine)
        keys = np.concatenate([a.keys, b.keys]) if b else a.keys
        counts = np.concatenate([count_a, count_b])
        keys, counts = keys[counts > 0], counts[counts > 0]
        ends = [np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1)]
        return pa.table({
            "a": pa.array(np.concatenate([keys, ends[0]])),
            "b": pa.concat_arrays([pa.nulls(len(keys), pa.int64()), pa.array(ends[1])]),
            "n": pa.array(np.concatenate([counts, np.zeros(len(ends[0]), np.int64)])),
        })

    kind = rows.schema["vector"].dataType.simpleString()
    dealt = rows.select("key", "vector").mapInArrow(deal, f"key long, vector {kind}, tile long, first long, last long")
    met = dealt.select("key", "vector", "tile", F.explode(F.sequence("first", "last")).alias("other"))
    met = met.select("key", "vector", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    return met.groupBy("i", "j").applyInArrow(compare, "a long, b long, n long")
