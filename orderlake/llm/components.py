"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stored import stored


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by one link from every node to its smallest known peer."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            top = node
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while parent[node] != top:
                parent[node], node = top, parent[node]
            return top

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        pairs = [(node, root(node)) for node in parent]
        pairs = [(node, top) for node, top in pairs if node != top]
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())}
        )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps: nodes attach to the smallest node among
    their neighbours until every component is a star. Only minima and links are
    shuffled, so no task ever holds a component. Null ends and links of a node to
    itself are ignored; without links the result is empty.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    links = links.where(F.col("a") != F.col("b")).mapInArrow(_contract, "a long, b long")
    links = stored(links.distinct(), "links")  # a > b from here on
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.where(F.col("a") != F.col("b")).unionAll(least.select("a", F.col("low").alias("b")))
        links = stored(small.distinct(), "links")
