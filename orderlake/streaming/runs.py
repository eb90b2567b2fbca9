"""Applying landed runs strictly in order from a stream, exactly once.

Each micro-batch first stages its rows per entity and run as committed tables.
Then every run whose files have all landed is applied in run order, once the
run before it has been applied. A run's result is committed as load ``run`` of
the target tables and logged in ``run_log``; every merge reads the committed
state of the run before, so a batch replayed after a stop recomputes the same
loads and never applies a run twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleanse import SNAPSHOT_COLUMNS, customer_snapshots, dedup_first, products_dimension
from orderlake.operators.facts import order_fact_build, payments_per_order
from orderlake.operators.merge import AmbiguousMergeError
from orderlake.plans.replay import merge_customer_run, merge_fact_run
from orderlake.sources.tables import TableStore
from orderlake.streaming.landing import empty_landing_file, entity_rows, landing_stream

RunHandler = Callable[[int, Mapping[str, DataFrame]], str]


class RunApplier:
    """foreachBatch body that stages landed files and applies complete runs in order."""

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        needs: Sequence[str],
        apply_run: RunHandler,
        runs: Sequence[int],
        catalog: bool = False,
    ):
        self.spark, self.store, self.needs = spark, store, tuple(needs)
        self.apply_run, self.runs, self.catalog = apply_run, sorted(runs), catalog
        self.landing_dir: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(batch, "landed_batches", batch_id, replace_schema=True)
        self._stage(self.store.read_load("landed_batches", batch_id))
        self._apply_ready()

    def _stage(self, batch: DataFrame) -> None:
        present = batch.select("file_name", "run_no").distinct().collect()
        for raw_table in (*self.needs, *(("catalog_products",) if self.catalog else ())):
            rows = entity_rows(batch, raw_table)
            for r in present:
                if r.file_name != _file_of(raw_table):
                    continue
                load = 0 if r.run_no is None else int(r.run_no)
                part = rows.where(F.col("run_no").eqNullSafe(r.run_no))
                self.store.write(part, f"landed_{raw_table}", load, replace_schema=True)

    def applied(self) -> set[int]:
        return set(self.store.committed("run_log"))

    def _landed(self, raw_table: str, run_no: int) -> bool:
        return run_no in self.store.committed(f"landed_{raw_table}") or self._landed_empty(raw_table, run_no)

    def _landed_empty(self, raw_table: str, run_no: int) -> bool:
        """Stage a landed file that has a header only: it brings no rows, yet its run is complete."""
        if self.landing_dir is None:
            return False
        file = empty_landing_file(self.spark, self.landing_dir, _file_of(raw_table), run_no)
        if file is None:
            return False
        self.store.write(entity_rows(file, raw_table), f"landed_{raw_table}", run_no, replace_schema=True)
        return True

    def _apply_ready(self) -> None:
        done = self.applied()
        if self.catalog and not self.store.exists("landed_catalog_products"):
            return
        for k in self.runs:
            if k in done:
                continue
            if not all(self._landed(t, k) for t in self.needs):
                return
            inputs = {t: self.store.read_load(f"landed_{t}", k) for t in self.needs}
            if self.catalog:
                inputs["catalog_products"] = self.store.read("landed_catalog_products")
            status = self.apply_run(k, inputs)
            log = self.spark.createDataFrame([(k, status)], "run_no bigint, status string")
            self.store.write(log, "run_log", k, replace_schema=True)


def _file_of(raw_table: str) -> str:
    from orderlake.sources.schemas import ENTITIES

    return ENTITIES[raw_table][1]


def start_run_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    applier: RunApplier,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the landing-folder stream feeding ``applier``; ``available_now`` processes what has landed and stops."""
    applier.landing_dir = landing_dir
    writer = landing_stream(spark, landing_dir).writeStream.foreachBatch(applier).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def customer_history_applier(
    spark: SparkSession, store: TableStore, run_dates: Mapping[int, dt.date]
) -> RunApplier:
    """Standard type-2 customer history, one merge per landed customer file."""

    def apply(k: int, inputs: Mapping[str, DataFrame]) -> str:
        runs = spark.createDataFrame([(k, run_dates[k])], "run_no bigint, run_date date")
        snap = customer_snapshots(inputs["crm_customers"].withColumn("run_no", F.lit(k).cast("bigint")), runs)
        merge_customer_run(store, snap.select(*SNAPSHOT_COLUMNS), k, run_dates[k],
                           "silver_customers_standard", standard=True)
        return "applied"

    return RunApplier(spark, store, ["crm_customers"], apply, list(run_dates))


def fact_upsert_applier(
    spark: SparkSession, store: TableStore, run_dates: Mapping[int, dt.date]
) -> RunApplier:
    """The order fact, merged run by run as the batch replay does."""

    def apply(k: int, inputs: Mapping[str, DataFrame]) -> str:
        runs = spark.createDataFrame([(k, run_dates[k])], "run_no bigint, run_date date")
        snap = customer_snapshots(inputs["crm_customers"].withColumn("run_no", F.lit(k).cast("bigint")), runs)
        orders = inputs["shop_orders"].select(
            "order_id", "customer_id",
            F.col("order_purchase_timestamp").alias("purchase_ts"),
            F.col("order_approved_at").alias("approved_ts"),
        )
        fact = order_fact_build(
            orders,
            inputs["shop_order_items"],
            payments_per_order(inputs["shop_payments"]),
            snap.select("customer_id"),
            products_dimension(inputs["catalog_products"]),
        )
        store.write(fact, "fact_source", k, replace_schema=True)
        try:
            merge_fact_run(store, store.read_load("fact_source", k), k)
        except AmbiguousMergeError:
            return "failed: ambiguous merge"
        return "applied"

    return RunApplier(
        spark, store, ["crm_customers", "shop_orders", "shop_order_items", "shop_payments"],
        apply, list(run_dates), catalog=True,
    )


def daily_revenue_applier(spark: SparkSession, store: TableStore, runs: Sequence[int]) -> RunApplier:
    """Daily lines, orders and revenue over each order's latest delivery.

    The state is one row per order (its day, lines and revenue). A run's
    orders replace their earlier state whole, lines or not, so re-sent orders
    move their revenue and late deliveries update past days.
    """

    def apply(k: int, inputs: Mapping[str, DataFrame]) -> str:
        orders = inputs["shop_orders"].where(F.col("order_id").isNotNull())
        header = dedup_first(
            orders, ["order_id"],
            [F.col("customer_id").asc_nulls_last(), F.col("order_purchase_timestamp").asc_nulls_last(),
             F.col("order_approved_at").asc_nulls_last()],
        ).select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
        per_order = (
            inputs["shop_order_items"].join(header, "order_id")
            .groupBy("order_id", "day")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue"))
        )
        prior = store.latest_load("current_orders", at_or_before=k - 1)
        state = per_order
        if prior is not None:
            kept = store.read("current_orders", at_or_before=k - 1).join(
                orders.select("order_id").distinct(), "order_id", "left_anti")
            state = kept.unionByName(per_order)
        store.write(state, "current_orders", k, replace_schema=True)
        current = store.read("current_orders", at_or_before=k)
        daily = current.where(F.col("day").isNotNull()).groupBy("day").agg(
            F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
        )
        store.write(daily, "daily_revenue", k, replace_schema=True)
        return "applied"

    return RunApplier(spark, store, ["shop_orders", "shop_order_items"], apply, list(runs))
