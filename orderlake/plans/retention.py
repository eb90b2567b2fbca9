"""Removal of old loads, so that storage doesn't grow with every run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.plans.erasure import FilesLeftError
from orderlake.sources.tables import TableStore


def keep_latest_loads(store: TableStore, keep: int = 3) -> DataFrame:
    """Keep the ``keep`` latest loads of every stored table and delete the files of the others.

    Returns (table_name, load_no, row_count, removed) of every load stored before. Reading a
    removed load raises. Each load holds its whole table, so those that stay need no other.
    Files that another application wrote are not deleted here: their loads become
    unreadable, and then an error names the files.
    """
    if keep < 1:
        raise ValueError(f"keep must be at least 1, not {keep}")
    removed = {(name, load) for name in store.names() for load in sorted(store.committed(name))[:-keep]}
    # One row per load, counted while its files are there.
    rows = [(r.table_name, r.load_no, r.row_count, (r.table_name, r.load_no) in removed) for r in store.readable_loads().collect()]
    for at in sorted(removed):
        store.withdraw(*at)
    if left := [path for name in sorted({name for name, _ in removed}) for path in store.discard_unread(name)]:
        raise FilesLeftError(f"delete these files to free their storage: {left}")
    store.register_views()
    return store.spark.createDataFrame(rows, "table_name string, load_no bigint, row_count bigint, removed boolean")
