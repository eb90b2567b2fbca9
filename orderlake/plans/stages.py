"""The three stages of a scheduled run and the run itself.

Each stage reads only stored tables of the stage before it and commits its
own tables one by one as load ``run_no`` of a :class:`TableStore`. A rerun of
a load writes a new attempt and merges from the last load before it, so a run
that stopped partway is restarted by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import marts as M
from orderlake.operators import quality as Q
from orderlake.operators.cleanse import SNAPSHOT_COLUMNS, customer_snapshots, products_dimension
from orderlake.operators.facts import order_fact_build, payments_per_order
from orderlake.operators.merge import AmbiguousMergeError
from orderlake.plans.replay import merge_customer_run, merge_fact_run
from orderlake.session import stored
from orderlake.sources.csv_load import bronze_load, bronze_table_of
from orderlake.sources.extracts import RAW_TABLES
from orderlake.sources.tables import TableStore

BRONZE_TABLES = tuple(bronze_table_of(t) for t in RAW_TABLES)
SILVER_TABLES = ("silver_customers", "silver_products", "silver_orders")
GOLD_TABLES = ("gold_category", "gold_customer_city", "gold_orders")


@dataclass(frozen=True)
class Run:
    """One scheduled run: its number, date, start time and landing file per raw table."""

    run_no: int
    run_date: dt.date
    started_at: dt.datetime
    files: dict[str, str]


def _counts(spark: SparkSession, store: TableStore, tables, run_no: int | None = None) -> DataFrame:
    """One row per table with its stored row count; lazy, so nothing runs unless it is read."""
    parts = [
        store.read(t, at_or_before=run_no).select(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def bronze_stage_run(spark: SparkSession, store: TableStore, run: Run) -> DataFrame:
    """Load the five landing files of a run, each replacing its bronze table.

    Tables commit one by one, each refusing rows whose columns differ from the
    stored ones. Returns each table's row count as read back, with the run's
    ingestion time.
    """
    for raw_table in RAW_TABLES:
        df = bronze_load(spark, run.files[raw_table], raw_table, run.started_at)
        store.write(df, bronze_table_of(raw_table), run.run_no)
    return _counts(spark, store, BRONZE_TABLES, run.run_no).withColumn(
        "ingestion_timestamp", F.lit(run.started_at).cast("timestamp")
    )


def _bronze(store: TableStore, raw_table: str, run_no: int) -> DataFrame:
    return store.read(bronze_table_of(raw_table), at_or_before=run_no)


def silver_stage_run(spark: SparkSession, store: TableStore, run: Run, gate_unique: bool = False) -> DataFrame:
    """Merge customers, replace products, load or merge the fact, then gate on the fact checks.

    An ambiguous fact merge raises at once: the fact keeps its previous state, and what
    the stage wrote before stays.
    """
    k = run.run_no
    bc = _bronze(store, "crm_customers", k).select(
        "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state", F.lit(k).alias("run_no")
    )
    runs = spark.createDataFrame([(k, run.run_date)], "run_no bigint, run_date date")
    # Stored, because both the history and the fact read it.
    snapshot = stored(customer_snapshots(bc, runs).select(*SNAPSHOT_COLUMNS), "snapshot")
    merge_customer_run(store, snapshot, k, run.run_date, "silver_customers", standard=False)

    store.write(products_dimension(_bronze(store, "catalog_products", k)), "silver_products", k, replace_schema=True)
    products = store.read("silver_products", at_or_before=k)

    orders = _bronze(store, "shop_orders", k).select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_approved_at").alias("approved_ts"),
    )
    fact = order_fact_build(
        orders,
        _bronze(store, "shop_order_items", k),
        payments_per_order(_bronze(store, "shop_payments", k)),
        snapshot.select("customer_id"),
        products,
    )
    # Stored, because the merge reads its source twice: to check the match and to apply it.
    merge_fact_run(store, stored(fact, "fact-source"), k)
    gated = ["not_empty", "key_not_null"] + (["key_unique"] if gate_unique else [])
    Q.dq_gate(Q.fact_checks(store.read("silver_orders", at_or_before=k)), gated)
    return _counts(spark, store, SILVER_TABLES, k)


def gold_stage_run(spark: SparkSession, store: TableStore, run_no: int) -> DataFrame:
    """Rewrite the three gold tables from stored silver tables, sorted by key, then gate."""
    fact = store.read("silver_orders", at_or_before=run_no)
    tables = {
        "gold_category": M.sort_by_key(
            M.gold_category(fact, store.read("silver_products", at_or_before=run_no)), "category"
        ),
        "gold_customer_city": M.sort_by_key(
            M.gold_customer_city(fact, store.read("silver_customers", at_or_before=run_no)), "city"
        ),
        "gold_orders": M.sort_by_key(M.gold_orders(fact), "order_date"),
    }
    # The three tables are independent; write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(store.write, df, name, run_no, True) for name, df in tables.items()]:
            done.result()
    Q.dq_gate(Q.dq_all_not_empty({n: store.read(n, at_or_before=run_no) for n in GOLD_TABLES}))
    return _counts(spark, store, GOLD_TABLES, run_no)


REFRESH_COLUMNS = (
    "run_no",
    "silver_customers_rows",
    "silver_products_rows",
    "silver_orders_rows",
    "gold_category_rows",
    "gold_customer_city_rows",
    "gold_orders_rows",
)


def table_sizes(spark: SparkSession, store: TableStore, run_no: int) -> DataFrame:
    """One row: the run number and the stored silver and gold row counts as of the run.

    Each count is a scalar subquery over the committed snapshot, so the row is
    computed only when read; a table not stored yet counts 0.
    """
    counts = []
    for t, col in zip((*SILVER_TABLES, *GOLD_TABLES), REFRESH_COLUMNS[1:]):
        if store.exists(t, run_no):
            value = store.read(t, at_or_before=run_no).select(F.count(F.lit(1))).scalar()
        else:
            value = F.lit(0)
        counts.append(value.cast("bigint").alias(col))
    return spark.range(1).select(F.lit(run_no).cast("bigint").alias("run_no"), *counts)


def scheduled_refresh_run(spark: SparkSession, store: TableStore, run: Run) -> DataFrame:
    """Bronze, silver and gold for one run, with the quality gates between stages.

    A failed gate or an ambiguous fact merge stops the run with an error. What it wrote
    before stays, and the tables of later steps keep their previous state.
    """
    bronze_stage_run(spark, store, run)
    silver_stage_run(spark, store, run)
    gold_stage_run(spark, store, run.run_no)
    return table_sizes(spark, store, run.run_no)


#: What ends a run without ending the application: the next run starts from what is stored.
RUN_FAILURES = (AmbiguousMergeError, Q.QualityGateError)


def withdraw_run(spark: SparkSession, store: TableStore, run_no: int, runs: Sequence[Run]) -> None:
    """Rebuild the stored tables as if run ``run_no`` had never delivered.

    All loads from that run on are withdrawn first, so readers see the state before it.
    Then each later run's silver and gold stages are applied again, in order, from its own
    bronze tables. A later run that fails leaves its tables as they are after the one
    before. Reading the withdrawn load raises. Withdrawing it again changes nothing.
    """
    if not any(run_no in store.committed(t) for t in BRONZE_TABLES):
        return
    for table in (*SILVER_TABLES, *GOLD_TABLES):
        for load in store.committed(table):
            if load >= run_no:
                store.withdraw(table, load)
    for table in BRONZE_TABLES:
        store.withdraw(table, run_no)
    for run in sorted(runs, key=lambda r: r.run_no):
        if run.run_no > run_no:
            try:
                silver_stage_run(spark, store, run)
                gold_stage_run(spark, store, run.run_no)
            except RUN_FAILURES:
                pass
