"""Erasure of customers from every stored load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import marts as M
from orderlake.session import new_work_dir
from orderlake.sources.tables import TableStore

#: Tables about customers lose the rows; tables about orders keep them without the customer.
DELETED_FROM = ("bronze_customers", "silver_customers")
BLANKED_IN = ("bronze_orders", "silver_orders")


class FilesLeftError(RuntimeError):
    """Files of another application still hold rows that were erased."""


def erase_customers(store: TableStore, customers: DataFrame) -> DataFrame:
    """Erase the given ``customer_id`` values from every load of the stored tables.

    Every load that holds one of them is written again and its old files are deleted. Then
    the city totals are rewritten; sales figures by category and day keep their values.
    Returns (table_name, load_no, rows_deleted, rows_blanked) of each changed load. Old
    files that another application wrote are not deleted here: all loads are rewritten
    first, and then an error names those files.
    """
    # Kept as a table for a moment, because it is joined with every load.
    requests = TableStore(store.spark, new_work_dir(store.spark, "erasure"))
    requests.write(customers.where("customer_id is not null").select("customer_id").distinct(), "customers", 0)
    try:
        return _erase(store, requests.read("customers"))
    finally:
        requests.withdraw("customers", 0)
        requests.discard_unread("customers")


def _erase(store: TableStore, erased: DataFrame) -> DataFrame:
    spark = store.spark
    loads = [(table, load) for table in (*DELETED_FROM, *BLANKED_IN) for load in sorted(store.committed(table))]
    found = [
        store.read_load(table, load).join(erased, "customer_id", "left_semi")
        .agg(F.lit(table).alias("table_name"), F.lit(load).cast("bigint").alias("load_no"), F.count("*").alias("n"))
        for table, load in loads
    ]
    # One row per load.
    changed = [tuple(r) for r in reduce(DataFrame.unionAll, found).where("n > 0").collect()] if found else []
    for table, load, _ in changed:
        rows = store.read_load(table, load)
        if table in DELETED_FROM:
            rows = rows.join(erased, "customer_id", "left_anti").select(*rows.columns)
        else:
            gone = erased.select(F.col("customer_id").alias("erased_id"))
            rows = rows.join(gone, F.col("customer_id") == F.col("erased_id"), "left").withColumn(
                "customer_id", F.when(F.col("erased_id").isNull(), F.col("customer_id"))
            ).select(*rows.columns)
        store.write(rows, table, load)
    latest = store.latest_load("gold_customer_city")
    if changed and latest is not None:
        cities = M.gold_customer_city(store.read("silver_orders", latest), store.read("silver_customers", latest))
        store.write(M.sort_by_key(cities, "city"), "gold_customer_city", latest)
    if left := [path for table in (*DELETED_FROM, *BLANKED_IN) for path in store.discard_unread(table)]:
        raise FilesLeftError(f"delete these files to complete the erasure: {left}")
    rows = [(t, load, n if t in DELETED_FROM else 0, n if t in BLANKED_IN else 0) for t, load, n in changed]
    return spark.createDataFrame(rows, "table_name string, load_no bigint, rows_deleted bigint, rows_blanked bigint")
