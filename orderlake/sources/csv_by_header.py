"""Loads of CSV files whose columns move, appear or go missing from file to file.

Fields bind by header name, ignoring case. Each load stores only its own file's rows, so a
new column costs no rewrite of earlier ones; they read NULL there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import pin_utc
from orderlake.sources.csv_load import CSV_OPTIONS
from orderlake.sources.extracts import parse_fields
from orderlake.sources.schemas import ENTITIES
from orderlake.sources.tables import TableStore


class MissingColumnError(RuntimeError):
    """A file's header lacks a column that its rows can't do without."""


def append_by_header(store: TableStore, path: str, raw_table: str, table: str, run_no: int, required: Sequence[str]) -> None:
    """Add a file of ``raw_table`` to ``table`` as load ``run_no``.

    Declared columns get their declared types, NULL where the file lacks them. Other columns
    keep their text, under their name in lower case. A file without a ``required`` column is
    refused before anything is written. Loading a run again replaces its rows.
    """
    text = pin_utc(store.spark).read.options(**CSV_OPTIONS).csv(path)
    text = text.toDF(*(c.strip().lower() for c in text.columns))
    if missing := set(required) - set(text.columns):
        raise MissingColumnError(f"{path} has no column {sorted(missing)}")
    lacking = [c for c in ENTITIES[raw_table][0].fieldNames() if c not in text.columns]
    rows = parse_fields(text.withColumns({c: F.lit(None).cast("string") for c in lacking}), raw_table)
    store.write(rows.select(F.lit(run_no).cast("bigint").alias("run_no"), "*"), table, run_no, replace_schema=True)


def appended_rows(store: TableStore, table: str) -> DataFrame:
    """The rows of all loads of ``table``, with every column that any of them has."""
    loads = [store.read_load(table, k) for k in sorted(store.committed(table))]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), loads)
