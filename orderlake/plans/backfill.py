"""Rebuilding the stored fact for a range of purchase dates, for example after failed merges."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.facts import FACT_COLUMNS, order_fact_build, order_lines_latest, payments_per_order
from orderlake.plans.stages import gold_stage_run
from orderlake.session import stored
from orderlake.sources.tables import TableStore


def _delivered(store: TableStore, table: str) -> DataFrame:
    """The rows of every load of a bronze table, with the run that delivered them."""
    loads = [store.read_load(table, k).withColumn("run_no", F.lit(k).cast("bigint")) for k in sorted(store.committed(table))]
    return reduce(DataFrame.unionByName, loads)


def backfill_purchase_dates(spark: SparkSession, store: TableStore, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the orders bought from ``first`` to ``last`` (UTC) by their latest delivery, then rewrite gold.

    All other orders keep their rows, as do rows without an order id. The result is stored
    as the latest delivered run's load, which the next run merges into. Returns, per purchase
    day, the orders and their fact rows and revenue before and after. A second backfill of
    the same dates changes nothing.
    """
    orders = _delivered(store, "bronze_orders").withColumnsRenamed(
        {"order_purchase_timestamp": "purchase_ts", "order_approved_at": "approved_ts"}
    )
    items = _delivered(store, "bronze_order_items")
    day = F.to_date("purchase_ts")
    lines = order_lines_latest(orders, items).where(day.between(F.lit(first), F.lit(last)))
    wanted = stored(lines.select("order_id", "run_no", day.alias("day")).distinct(), "backfilled-orders")
    customers = _delivered(store, "bronze_customers").where("customer_id is not null").select("run_no", "customer_id")
    rebuilt = order_fact_build(
        orders.join(wanted, ["order_id", "run_no"], "left_semi"),
        items,
        payments_per_order(_delivered(store, "bronze_payments"), by_run=True),
        # Stored, so that Spark can split the join of a hot customer.
        stored(customers.distinct(), "customers-by-run"),
        store.read("silver_products"),
        by_run=True,
    )
    before = store.read("silver_orders").select(*FACT_COLUMNS)
    load = store.latest_load("bronze_orders")
    store.write(before.join(wanted, "order_id", "left_anti").unionByName(rebuilt.select(*FACT_COLUMNS)), "silver_orders", load)
    gold_stage_run(spark, store, load)

    def per_day(fact: DataFrame, when: str) -> DataFrame:
        revenue = F.sum(F.coalesce("item_revenue", F.lit(0.0)))
        return fact.join(wanted, "order_id").groupBy("day").agg(F.count("*").alias(f"rows_{when}"), revenue.alias(f"revenue_{when}"))

    report = wanted.groupBy("day").agg(F.count("*").alias("orders"))
    for fact, when in ((before, "before"), (store.read("silver_orders"), "after")):
        report = report.join(per_day(fact, when), "day", "left")
    columns = ("day", "orders", "rows_before", "rows_after", "revenue_before", "revenue_after")
    # Stored, because the files of the earlier state may be deleted later.
    return stored(report.fillna(0).select(*columns), "backfill-report")
