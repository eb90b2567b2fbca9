"""Bounded, deterministic samples of labelled documents for training classifiers."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PER_CLASS = 6_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose CRC32 of the id's text falls into the held-out fold.

    A null id counts as an empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def training_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    folds: int,
    fold: int,
    max_per_class: int = MAX_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(order, text, label) of at most ``max_per_class`` documents of either class.

    Held-out ids, null labels and ids labelled both ways are left out. Ids are taken
    in the order of a hash, so the sample is the same in every run. It is bounded, so
    it is broadcast to the scan and no other text is moved.
    """
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id"), folds, fold))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where(F.col("label") == F.col("other"))
        .select("id", "label", F.xxhash64("id").alias("order"))
    )
    of_class = [known.where(F.col("label") == k).orderBy("order", "id").limit(max_per_class) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(of_class[0].unionAll(of_class[1])), "id").select("order", "text", "label")


def shuffled(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """All training rows of a task in an order that mixes the classes and never varies."""
    schema = pa.schema([("order", pa.int64()), ("text", pa.string()), ("label", pa.int32())])
    rows = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
    places = pc.sort_indices(rows, sort_keys=[("order", "ascending"), ("text", "ascending")])
    return rows.take(places.take(pa.array(np.random.default_rng(7).permutation(rows.num_rows))))
