"""Silver and gold jobs: dimensions, the customer history, the order fact and marts.

Single-run jobs (snapshot, payment totals, fact build) take a run number and
default to the latest scheduled run. Jobs over the stored tables replay every
scheduled run into a table store under the session's checkpoint folder; the
replay is computed once per application and data folder and then reused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.extract_sql import (
    CURRENT_LINES,
    CUSTOMER_SNAPSHOTS,
    PARSED_EXTRACTS,
    PRODUCTS_DIMENSION,
    with_ctes,
)
from orderlake.operators import audit as U
from orderlake.operators import marts as M
from orderlake.operators import quality as Q
from orderlake.operators.cleanse import SNAPSHOT_COLUMNS, customer_snapshots
from orderlake.operators.cleanse import customer_snapshot as snapshot_of
from orderlake.operators.cleanse import products_dimension as build_products
from orderlake.operators.analytics import with_category
from orderlake.operators.facts import FACT_COLUMNS, order_lines_latest, payment_shares, with_address_at_purchase
from orderlake.operators.facts import order_fact_build as build_fact
from orderlake.operators.facts import payments_per_order as sum_payments
from orderlake.operators.merge import AmbiguousMergeError
from orderlake.plans.monthly import MonthlyFact
from orderlake.plans.replay import merge_fact_run, replayed
from orderlake.session import new_work_dir, stored
from orderlake.sources import extracts as X
from orderlake.sources.tables import TableStore


def latest_run(spark: SparkSession, data_dir: str) -> int:
    """The highest scheduled run number."""
    return max(X.run_numbers(spark, data_dir))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_snapshots(X.customers(spark, data_dir), X.extract_runs(spark, data_dir))


def customer_snapshot(spark: SparkSession, data_dir: str, run_no: int | None = None) -> DataFrame:
    """One run's cleansed customers, stamped valid from the run date."""
    k = run_no if run_no is not None else latest_run(spark, data_dir)
    return snapshot_of(_snapshots(spark, data_dir).where(F.col("run_no") == k), k)


CUSTOMER_SNAPSHOT_SQL = with_ctes(PARSED_EXTRACTS, CUSTOMER_SNAPSHOTS) + """
SELECT customer_id, customer_city, customer_state, start_date, CAST(NULL AS DATE) AS end_date,
       true AS is_current
FROM snapshots WHERE run_no = (SELECT max(run_no) FROM extract_runs)"""


def products_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id and normalised category, one row per product.

    Replaces ``silver_products`` (rows and schema) and returns it as stored.
    """
    store = TableStore(spark, new_work_dir(spark, "products"))
    store.write(build_products(X.catalog(spark, data_dir)), "silver_products",
                latest_run(spark, data_dir), replace_schema=True)
    return store.read("silver_products")


PRODUCTS_DIMENSION_SQL = with_ctes(PARSED_EXTRACTS, PRODUCTS_DIMENSION) + """
SELECT product_id, product_category_name FROM products_dim"""


def payments_per_order(spark: SparkSession, data_dir: str, run_no: int | None = None) -> DataFrame:
    """One run's payment total per order, the fact's payment column."""
    k = run_no if run_no is not None else latest_run(spark, data_dir)
    return sum_payments(X.payments(spark, data_dir).where(F.col("run_no") == k))


PAYMENTS_PER_ORDER_SQL = with_ctes(PARSED_EXTRACTS) + """
SELECT order_id, sum(payment_value) AS total_payment_value FROM payments_p
WHERE run_no = (SELECT max(run_no) FROM extract_runs) GROUP BY order_id"""


def _fact_of_run(spark: SparkSession, data_dir: str, run_no: int | None, keys_from: str) -> DataFrame:
    k = run_no if run_no is not None else latest_run(spark, data_dir)
    in_run = F.col("run_no") == k
    dimensions = _snapshots(spark, data_dir).where(in_run).select("customer_id"), build_products(X.catalog(spark, data_dir))
    return build_fact(
        X.orders(spark, data_dir).where(in_run),
        X.order_items(spark, data_dir).where(in_run),
        sum_payments(X.payments(spark, data_dir).where(in_run)),
        # Stored, so that Spark can split the joins of a hot customer or product.
        *(stored(d, "dimension") if keys_from == "dimension" else d for d in dimensions),
        keys_from=keys_from,
    )


def order_fact_build(spark: SparkSession, data_dir: str, run_no: int | None = None) -> DataFrame:
    """One run's item-level fact with customer and product ids from the dimensions."""
    return _fact_of_run(spark, data_dir, run_no, "dimension")


def order_fact_build_source_keys(spark: SparkSession, data_dir: str, run_no: int | None = None) -> DataFrame:
    """One run's item-level fact keeping the rows' own customer and product ids."""
    return _fact_of_run(spark, data_dir, run_no, "fact")


_FACT_OF_LAST_RUN = """
k AS (SELECT max(run_no) AS run_no FROM extract_runs),
pay AS (SELECT order_id, sum(payment_value) AS total_payment_value FROM payments_p
        WHERE run_no = (SELECT run_no FROM k) GROUP BY order_id),
base AS (
  SELECT o.order_id, o.customer_id AS o_customer, i.product_id AS i_product, i.price AS item_revenue,
         i.shipping_charges, pay.total_payment_value, o.purchase_ts AS order_ts
  FROM orders_p o JOIN items_p i ON i.order_id = o.order_id
  LEFT JOIN pay ON pay.order_id = o.order_id
  WHERE o.run_no = (SELECT run_no FROM k) AND i.run_no = (SELECT run_no FROM k))"""

ORDER_FACT_BUILD_SQL = with_ctes(PARSED_EXTRACTS, CUSTOMER_SNAPSHOTS, PRODUCTS_DIMENSION, _FACT_OF_LAST_RUN) + """
SELECT b.order_id, c.customer_id, p.product_id, b.item_revenue, b.shipping_charges,
       b.total_payment_value, b.order_ts
FROM base b
LEFT JOIN (SELECT customer_id FROM snapshots WHERE run_no = (SELECT run_no FROM k)) c
  ON c.customer_id = b.o_customer
LEFT JOIN products_dim p ON p.product_id = b.i_product"""

ORDER_FACT_BUILD_SOURCE_KEYS_SQL = with_ctes(PARSED_EXTRACTS, _FACT_OF_LAST_RUN) + """
SELECT order_id, o_customer AS customer_id, i_product AS product_id, item_revenue, shipping_charges,
       total_payment_value, order_ts
FROM base"""


def customers_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer history after every run, under the deferred-successor merge.

    A changed customer's current row is closed without a successor; the
    successor opens in a later run that holds the customer. The change test is
    three-valued, so a move to or from NULL alone goes unnoticed.
    """
    return replayed(spark, data_dir).customers(standard=False).select(*SNAPSHOT_COLUMNS)


def customers_scd2_history_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard type-2 history: a change closes the row and opens its successor in the same run."""
    return replayed(spark, data_dir).customers(standard=True).select(*SNAPSHOT_COLUMNS)


def customer_dimension_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-05-15") -> DataFrame:
    """Each customer's version valid on a date in the standard history."""
    d = F.lit(as_of).cast("date")
    h = replayed(spark, data_dir).customers(standard=True)
    return h.where((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d))).select(
        "customer_id", "customer_city", "customer_state", "start_date", "end_date"
    )


def order_fact_upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order fact after every run: full load when empty, keyed upsert otherwise."""
    return replayed(spark, data_dir).fact().select(*FACT_COLUMNS)


def order_fact_as_of_load(spark: SparkSession, data_dir: str, load: int = 4) -> DataFrame:
    """The stored fact exactly as load ``load`` committed it; raises if it never completed."""
    return replayed(spark, data_dir).fact_load(load).select(*FACT_COLUMNS)


def order_fact_count_as_of_load(spark: SparkSession, data_dir: str, load: int = 4) -> DataFrame:
    """Row count of the fact as of a load (the fourth by default)."""
    return order_fact_as_of_load(spark, data_dir, load).agg(
        F.lit(load).cast("int").alias("load_no"), F.count(F.lit(1)).alias("row_count")
    )


def upsert_source_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, merge keys that occur more than once in the run's fact source."""
    facts = replayed(spark, data_dir).inputs.store.read("fact_sources")
    return (
        facts.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.col("run_no").cast("bigint").alias("run_no"), "order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _gold_inputs(spark: SparkSession, data_dir: str):
    r = replayed(spark, data_dir)
    return r.fact(), r.products(), r


def _stored_gold(spark: SparkSession, data_dir: str, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Overwrite a gold table (rows and schema) sorted by its key, NULL first; return it as stored."""
    store = replayed(spark, data_dir).inputs.store
    store.write(M.sort_by_key(rows, key), table, latest_run(spark, data_dir), replace_schema=True)
    return store.read(table)


def gold_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals over the stored fact after every run; NULL categories labelled UNKOWN.

    Written to ``gold_category`` in category order and returned as stored.
    """
    fact, products, _ = _gold_inputs(spark, data_dir)
    return _stored_gold(spark, data_dir, "gold_category", M.gold_category(fact, products), "category")


def gold_category_revenue_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals with each order's payment spread over its fact rows."""
    fact, products, _ = _gold_inputs(spark, data_dir)
    return M.gold_category(fact, products, payment="allocated")


def gold_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """City totals over the stored fact, a fact row counting once per stored customer version.

    Written to ``gold_customer_city`` in city order and returned as stored.
    """
    fact, _, r = _gold_inputs(spark, data_dir)
    rows = M.gold_customer_city(fact, r.customers(standard=False))
    return _stored_gold(spark, data_dir, "gold_customer_city", rows, "city")


def gold_city_revenue_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """City totals attributing each fact row once, to the customer's current standard-history row."""
    fact, _, r = _gold_inputs(spark, data_dir)
    return M.gold_customer_city(fact, r.customers(standard=True).where(F.col("is_current")))


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per UTC purchase date over the stored fact.

    Written to ``gold_orders`` in date order and returned as stored.
    """
    fact, _, _ = _gold_inputs(spark, data_dir)
    return _stored_gold(spark, data_dir, "gold_orders", M.gold_orders(fact), "order_date")


def gold_daily_revenue_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals with each order's payment spread over its fact rows."""
    fact, _, _ = _gold_inputs(spark, data_dir)
    return M.gold_orders(fact, payment="allocated")


def low_revenue_cities(spark: SparkSession, data_dir: str, below: float = 1000.0) -> DataFrame:
    """Cities whose unrounded revenue is below ``below``, revenue rounded to cents."""
    return M.low_revenue_cities(gold_city_revenue(spark, data_dir), below)


def fact_not_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored fact has rows."""
    return Q.dq_not_empty(replayed(spark, data_dir).fact(), "silver_orders")


def fact_key_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no stored fact row lacks an order id."""
    return Q.dq_key_not_null(replayed(spark, data_dir).fact(), "silver_orders")


def fact_duplicate_key_check(spark: SparkSession, data_dir: str, keys=("order_id",)) -> DataFrame:
    """Count order ids (or ``keys``) that repeat in the stored fact."""
    return Q.dq_key_unique(replayed(spark, data_dir).fact(), "silver_orders", keys)


def silver_quality_gate(spark: SparkSession, data_dir: str, gate_unique: bool = False) -> DataFrame:
    """The three fact checks; raises on an empty fact or a NULL order id."""
    report = Q.fact_checks(replayed(spark, data_dir).fact())
    gated = ["not_empty", "key_not_null"] + (["key_unique"] if gate_unique else [])
    return Q.dq_gate(report, gated)


def gold_not_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three gold tables for rows; raises when one is empty."""
    report = Q.dq_all_not_empty(
        {
            "gold_category": gold_category_revenue(spark, data_dir),
            "gold_customer_city": gold_city_revenue(spark, data_dir),
            "gold_orders": gold_daily_revenue(spark, data_dir),
        }
    )
    return Q.dq_gate(report)


def scd2_history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored customer history: several current rows, none current, reversed validity."""
    return Q.history_checks(replayed(spark, data_dir).customers(standard=False))


def gold_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the three gold tables from the stored silver tables of the latest run, then gate."""
    from orderlake.plans.stages import gold_stage_run as run_gold

    r = replayed(spark, data_dir)
    return run_gold(spark, r.store, latest_run(spark, data_dir))


def gold_state_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per current customer state and city over the stored fact after every run.

    Like the current-address city table, but keyed by state too, so cities of the same
    name in different states are not merged.
    """
    fact, _, r = _gold_inputs(spark, data_dir)
    return M.gold_state_city(fact, r.customers(standard=True).where(F.col("is_current")))


SALES_MART_COLUMNS = (
    "order_id", "run_no", "purchase_ts", "customer_id", "customer_city", "customer_state",
    "product_id", "category", "seller_id", "price", "shipping_charges", "payment_share",
)


def sales_mart_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order line with the customer's address at purchase, its category and payment share.

    An order's payment is divided among its lines, so the shares add up to its total.
    """
    r = replayed(spark, data_dir)
    items = X.order_items(spark, data_dir)
    lines = with_address_at_purchase(order_lines_latest(X.orders(spark, data_dir), items), r.customers(standard=True))
    shares = payment_shares(items, X.payments(spark, data_dir))
    return with_category(lines, r.products()).join(shares, ["run_no", "order_id"], "left").select(*SALES_MART_COLUMNS)


SALES_MART_POINT_IN_TIME_SQL = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, CUSTOMER_SNAPSHOTS, PRODUCTS_DIMENSION) + """,
seen AS (
  SELECT customer_id, customer_city, customer_state, start_date,
         lag(customer_city) OVER w AS old_city, lag(customer_state) OVER w AS old_state, row_number() OVER w AS n
  FROM snapshots WINDOW w AS (PARTITION BY customer_id ORDER BY run_no)),
versions AS (
  SELECT customer_id, customer_city, customer_state, n = 1 AS is_first, start_date,
         lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date
  FROM seen WHERE n = 1 OR customer_city IS DISTINCT FROM old_city OR customer_state IS DISTINCT FROM old_state),
totals AS (SELECT run_no, order_id, sum(payment_value) AS total FROM payments_p GROUP BY ALL)
SELECT l.order_id, l.run_no, l.purchase_ts, l.customer_id, v.customer_city, v.customer_state, l.product_id,
       p.product_category_name AS category, l.seller_id, l.price, l.shipping_charges,
       t.total / count(*) OVER (PARTITION BY l.order_id) AS payment_share
FROM lines l
LEFT JOIN versions v ON v.customer_id = l.customer_id AND (v.end_date IS NULL OR v.end_date > l.purchase_ts::DATE)
  AND (v.start_date <= l.purchase_ts::DATE OR v.is_first AND l.purchase_ts IS NOT NULL) AND l.purchase_ts IS NOT NULL
LEFT JOIN products_dim p ON p.product_id = l.product_id
LEFT JOIN totals t ON t.run_no = l.run_no AND t.order_id = l.order_id"""


def order_fact_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, updated and stored per purchase month that each run changed.

    The fact is kept in one folder per month. A run whose merge is ambiguous changes none.
    """
    return _monthly_replay(spark, data_dir)[1]


def _monthly_replay(spark: SparkSession, data_dir: str) -> tuple[MonthlyFact, DataFrame]:
    r = replayed(spark, data_dir)
    fact = MonthlyFact(TableStore(spark, new_work_dir(spark, "monthly-fact")), r.fact().schema)
    reports = []
    for k in r.inputs.runs:
        try:
            reports.append(fact.merge_run(r.inputs.fact_source(k), k))
        except AmbiguousMergeError:
            continue
    return fact, reduce(DataFrame.unionAll, reports)


def category_revenue_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals as each run published them, with that run's own catalog as the product dimension.

    A product that left the catalog drops out of later totals, and one that moved takes
    its older rows to its new category. A run whose merge is ambiguous publishes nothing.
    """
    r = replayed(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "category-runs"))
    store.write(build_products(X.catalog_exports(spark, data_dir), by_run=True), "run_products", 0, partition_by=("run_no",))
    run_products = store.read("run_products").withColumn("run_no", F.col("run_no").cast("bigint"))
    facts = build_fact(
        X.orders(spark, data_dir),
        X.order_items(spark, data_dir),
        sum_payments(X.payments(spark, data_dir), by_run=True),
        r.inputs.store.read("customer_snapshots").select(F.col("run_no").cast("bigint").alias("run_no"), "customer_id"),
        run_products,
        by_run=True,
    )
    store.write(facts, "run_facts", 0, partition_by=("run_no",))
    for k in r.inputs.runs:
        of_run = F.col("run_no") == k
        store.write(run_products.where(of_run).drop("run_no"), "silver_products", k)
        try:
            merge_fact_run(store, store.read("run_facts").where(of_run).select(*FACT_COLUMNS), k)
        except AmbiguousMergeError:
            continue
        totals = M.gold_category(store.read("silver_orders"), store.read("silver_products"))
        store.write(M.sort_by_key(totals, "category"), "gold_category", k)
    published = [store.read_load("gold_category", k).withColumn("run_no", F.lit(k).cast("bigint")) for k in sorted(store.committed("gold_category"))]
    return reduce(DataFrame.unionAll, published).select("run_no", "category", "total_revenue", "total_shipping_charges", "total_payment_v")


def fact_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, orders whose payment in the fact stored after it disagrees with the payments it delivered."""
    r = replayed(spark, data_dir)
    orders, payments = X.orders(spark, data_dir), X.payments(spark, data_dir)
    found = [
        U.payment_drift(r.fact(as_of=k), orders.where(F.col("run_no") == k), payments.where(F.col("run_no") == k))
        .select(F.lit(k).cast("bigint").alias("run_no"), "*")
        for k in r.inputs.runs
    ]
    return reduce(DataFrame.unionAll, found)


def order_fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that each run added or took away, for a copy that follows without reading the whole fact.

    A row with new values gives its old values with a negative and its new values with a
    positive change. Adding up the changes to run k gives the fact stored after it.
    """
    r = replayed(spark, data_dir)
    states = {k: r.fact_load(k).select(*FACT_COLUMNS) for k in r.fact_loads()}
    return U.changed_copies(states, ("item_revenue", "shipping_charges", "total_payment_value"))
