"""Audit jobs over the raw deliveries of every run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.extract_sql import (
    CUSTOMER_SNAPSHOTS,
    PARSED_EXTRACTS,
    PRODUCTS_DIMENSION,
    d,
    i,
    norm,
    s,
    t,
    with_ctes,
)
from orderlake.operators import audit as U
from orderlake.operators.cleanse import customer_snapshots, products_dimension
from orderlake.operators.facts import payments_per_order
from orderlake.functions.text import normalize_text
from orderlake.session import new_work_dir
from orderlake.sources import extracts as X
from orderlake.sources.tables import TableStore


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def parse_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, typed column and run: non-empty texts and how many the field rules reject."""
    return _union([U.parse_rejects(X.read_raw(spark, data_dir, tb), tb) for tb in X.RAW_TABLES])


_REJECT_COLUMNS = {
    "crm_customers": [("customer_zip_code_prefix", i)],
    "shop_orders": [("order_purchase_timestamp", t), ("order_approved_at", t)],
    "shop_order_items": [("price", d), ("shipping_charges", d)],
    "shop_payments": [("payment_sequential", i), ("payment_installments", i), ("payment_value", d)],
    "catalog_products": [
        ("product_weight_g", d), ("product_length_cm", d), ("product_height_cm", d), ("product_width_cm", d)
    ],
}


def _reject_sql() -> str:
    parts = []
    for tb, cols in _REJECT_COLUMNS.items():
        run = "CAST(NULL AS BIGINT)" if tb == "catalog_products" else "run_no"
        for c, rule in cols:
            parts.append(
                f"SELECT '{tb}' AS table_name, '{c}' AS column_name, {run} AS run_no, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '')::BIGINT AS non_empty, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND ({rule(c)}) IS NULL)::BIGINT AS rejected "
                f"FROM {tb} GROUP BY ALL"
            )
    return "\nUNION ALL\n".join(parts)


PARSE_REJECT_REPORT_SQL = _reject_sql()


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and run: rows delivered, distinct non-NULL keys, NULL keys and the file."""
    return _union([U.load_audit(X.read_raw(spark, data_dir, tb), tb) for tb in X.RAW_TABLES])


def _audit_sql() -> str:
    keys = {"crm_customers": "customer_id", "shop_orders": "order_id", "shop_order_items": "order_id",
            "shop_payments": "order_id", "catalog_products": "product_id"}
    parts = []
    for tb, k in keys.items():
        if tb == "catalog_products":
            run, src = "CAST(NULL AS BIGINT)", "CAST(NULL AS VARCHAR)"
        else:
            run, src = "run_no", "CASE WHEN count(DISTINCT source_file) = 1 THEN min(source_file) END"
        parts.append(
            f"SELECT '{tb}' AS table_name, {run} AS run_no, {src} AS source_file, count(*)::BIGINT AS row_count, "
            f"count(DISTINCT {k})::BIGINT AS distinct_keys, count(*) FILTER (WHERE {k} IS NULL)::BIGINT AS null_keys "
            f"FROM {tb} GROUP BY ALL"
        )
    return "\nUNION ALL\n".join(parts)


BRONZE_LOAD_AUDIT_SQL = _audit_sql()


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and run: rows, distinct rows and exact repeats."""
    return _union([U.repeated_rows(X.read_raw(spark, data_dir, tb), tb) for tb in X.RAW_TABLES])


REPEATED_ROWS_REPORT_SQL = """
SELECT table_name, run_no, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM (
  SELECT 'crm_customers' AS table_name, run_no, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM crm_customers GROUP BY ALL) GROUP BY run_no
  UNION ALL
  SELECT 'shop_orders', run_no, sum(n)::BIGINT, count(*)::BIGINT
  FROM (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL) GROUP BY run_no
  UNION ALL
  SELECT 'shop_order_items', run_no, sum(n)::BIGINT, count(*)::BIGINT
  FROM (SELECT *, count(*) AS n FROM shop_order_items GROUP BY ALL) GROUP BY run_no
  UNION ALL
  SELECT 'shop_payments', run_no, sum(n)::BIGINT, count(*)::BIGINT
  FROM (SELECT *, count(*) AS n FROM shop_payments GROUP BY ALL) GROUP BY run_no
  UNION ALL
  SELECT 'catalog_products', CAST(NULL AS BIGINT), sum(n)::BIGINT, count(*)::BIGINT
  FROM (SELECT *, count(*) AS n FROM catalog_products GROUP BY ALL))"""


def order_items_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with a missing key or unparsable money; load the rest.

    The reason depends on the line alone, so each line lands in exactly one of
    the two outputs. Returns the stored quarantine.
    """
    raw = X.read_raw(spark, data_dir, "shop_order_items")
    tagged = raw.select(
        "order_id", "product_id", "seller_id", "price", "shipping_charges", "run_no",
        U.quarantine_reason(raw).alias("reason"),
    )
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    store.write(tagged.where(F.col("reason").isNotNull()), "order_items_quarantine", 0, replace_schema=True)
    clean = X.parse_fields(tagged.where(F.col("reason").isNull()).drop("reason"), "shop_order_items")
    store.write(clean, "order_items_loaded", 0, replace_schema=True)
    return store.read("order_items_quarantine")


ORDER_ITEMS_QUARANTINE_SQL = f"""
SELECT order_id, product_id, seller_id, price, shipping_charges, run_no,
  CASE WHEN order_id IS NULL OR order_id = '' THEN 'null_order_id'
       WHEN product_id IS NULL OR product_id = '' THEN 'null_product_id'
       WHEN price IS NOT NULL AND price <> '' AND ({d('price')}) IS NULL THEN 'bad_price'
       WHEN shipping_charges IS NOT NULL AND shipping_charges <> '' AND ({d('shipping_charges')}) IS NULL
         THEN 'bad_shipping_charges' END AS reason
FROM shop_order_items
WHERE reason IS NOT NULL"""


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, order lines whose order is NULL or missing from that run's order file."""
    return U.orphan_order_items(X.orders(spark, data_dir), X.order_items(spark, data_dir))


ORPHAN_ORDER_ITEMS_SQL = with_ctes(PARSED_EXTRACTS) + """
SELECT i.run_no, i.order_id, count(*)::BIGINT AS lines,
       coalesce(i.order_id IN (SELECT order_id FROM orders_p WHERE order_id IS NOT NULL), false) AS in_other_run
FROM items_p i
WHERE i.order_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM orders_p o WHERE o.run_no = i.run_no AND o.order_id = i.order_id)
GROUP BY ALL"""


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, orders that arrived without any order line in the same run."""
    return U.orders_without_items(X.orders(spark, data_dir), X.order_items(spark, data_dir))


ORDERS_WITHOUT_ITEMS_SQL = with_ctes(PARSED_EXTRACTS) + """
SELECT o.run_no, o.order_id, count(*)::BIGINT AS order_rows FROM orders_p o
WHERE o.order_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM items_p i WHERE i.run_no = o.run_no AND i.order_id = o.order_id)
GROUP BY ALL"""


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_snapshots(X.customers(spark, data_dir), X.extract_runs(spark, data_dir))


def unknown_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, orders whose customer is NULL or missing from that run's customer snapshot."""
    return U.unknown_customer_orders(X.orders(spark, data_dir), _snapshots(spark, data_dir))


UNKNOWN_CUSTOMER_ORDERS_SQL = with_ctes(PARSED_EXTRACTS, CUSTOMER_SNAPSHOTS) + """
SELECT DISTINCT o.run_no, o.order_id, o.customer_id,
       coalesce(EXISTS (SELECT 1 FROM snapshots s WHERE s.customer_id = o.customer_id
                        AND s.run_no < o.run_no), false) AS seen_before
FROM orders_p o
WHERE o.order_id IS NOT NULL AND (o.customer_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM snapshots s WHERE s.run_no = o.run_no AND s.customer_id = o.customer_id))"""


def unknown_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of every run whose product is NULL or missing from the product dimension."""
    return U.unknown_product_lines(X.order_items(spark, data_dir), products_dimension(X.catalog(spark, data_dir)))


UNKNOWN_PRODUCT_LINES_SQL = with_ctes(PARSED_EXTRACTS, PRODUCTS_DIMENSION) + """
SELECT product_id, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT run_no)::BIGINT AS runs
FROM items_p i
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products_dim)
GROUP BY product_id"""


def payment_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, orders whose payments miss their lines' price plus shipping by more than a cent."""
    return U.payment_mismatch_orders(
        X.orders(spark, data_dir),
        X.order_items(spark, data_dir),
        payments_per_order(X.payments(spark, data_dir), by_run=True),
    )


PAYMENT_MISMATCH_ORDERS_SQL = with_ctes(PARSED_EXTRACTS) + """
SELECT * FROM (
  SELECT i.run_no, i.order_id, sum(coalesce(i.price, 0) + coalesce(i.shipping_charges, 0)) AS items_total,
         (SELECT sum(payment_value) FROM payments_p p WHERE p.run_no = i.run_no AND p.order_id = i.order_id
          HAVING count(*) > 0) AS payments_total
  FROM items_p i
  WHERE i.order_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM orders_p o WHERE o.run_no = i.run_no AND o.order_id = i.order_id)
  GROUP BY i.run_no, i.order_id)
WHERE payments_total IS NULL OR round(abs(items_total - payments_total), 9) > 0.01"""


def late_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders first delivered later than the run that follows their purchase, with runs late."""
    dates = sorted(X.run_dates(spark, data_dir).items())
    return U.late_order_deliveries(X.orders(spark, data_dir), dates)


LATE_ORDER_DELIVERIES_SQL = with_ctes(PARSED_EXTRACTS) + """,
first_run AS (SELECT order_id, min(run_no) AS delivered_run FROM orders_p
              WHERE order_id IS NOT NULL GROUP BY order_id),
f AS (SELECT f.order_id, f.delivered_run, min(o.purchase_ts) AS purchase_ts
      FROM first_run f JOIN orders_p o ON o.order_id = f.order_id AND o.run_no = f.delivered_run
      GROUP BY ALL HAVING min(o.purchase_ts) IS NOT NULL),
e AS (SELECT f.*, (SELECT min(run_no) FROM extract_runs r
                   WHERE CAST(r.run_date AS TIMESTAMP) > f.purchase_ts) AS expected_run FROM f)
SELECT order_id, purchase_ts, expected_run, delivered_run, delivered_run - expected_run AS runs_late
FROM e WHERE delivered_run > expected_run"""


def customer_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose rows in one run disagree on zip, city or state."""
    c = X.customers(spark, data_dir).select(
        "customer_id",
        "run_no",
        "customer_zip_code_prefix",
        normalize_text("customer_city").alias("customer_city"),
        normalize_text("customer_state").alias("customer_state"),
    )
    return U.customer_duplicate_conflicts(c)


CUSTOMER_DUPLICATE_CONFLICTS_SQL = with_ctes(PARSED_EXTRACTS) + f"""
SELECT customer_id, run_no,
       count(DISTINCT (customer_zip_code_prefix, {norm('customer_city')}, {norm('customer_state')}))::BIGINT AS variants,
       count(*)::BIGINT AS rows
FROM customers_p WHERE customer_id IS NOT NULL GROUP BY customer_id, run_no
HAVING variants >= 2"""


def customer_moves_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose normalised city or state changed since the previous run's snapshot."""
    return U.customer_moves(_snapshots(spark, data_dir))


_MOVES = """
moves AS (
  SELECT n.customer_id, n.run_no, o.customer_city AS old_city, o.customer_state AS old_state,
         n.customer_city AS new_city, n.customer_state AS new_state
  FROM snapshots n JOIN snapshots o ON o.customer_id = n.customer_id AND o.run_no = n.run_no - 1
  WHERE o.customer_city IS DISTINCT FROM n.customer_city OR o.customer_state IS DISTINCT FROM n.customer_state)"""

CUSTOMER_MOVES_BETWEEN_RUNS_SQL = with_ctes(PARSED_EXTRACTS, CUSTOMER_SNAPSHOTS, _MOVES) + """
SELECT * FROM moves"""


def customer_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of customer moves between each pair of (city, state) across consecutive runs."""
    return U.customer_move_flows(customer_moves_between_runs(spark, data_dir))


CUSTOMER_MOVE_FLOWS_SQL = with_ctes(PARSED_EXTRACTS, CUSTOMER_SNAPSHOTS, _MOVES) + """
SELECT old_city, old_state, new_city, new_state, count(*)::BIGINT AS moves,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM moves GROUP BY ALL"""


def run_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled run: what it delivered, how much was new, re-sent or late."""
    dates = sorted(X.run_dates(spark, data_dir).items())
    return U.run_delivery_summary(
        X.orders(spark, data_dir), X.order_items(spark, data_dir), X.payments(spark, data_dir), dates
    )


RUN_DELIVERY_SUMMARY_SQL = LATE_ORDER_DELIVERIES_SQL.replace(
    "SELECT order_id, purchase_ts, expected_run, delivered_run, delivered_run - expected_run AS runs_late\nFROM e WHERE delivered_run > expected_run",
    """, late AS (SELECT order_id, delivered_run FROM e WHERE delivered_run > expected_run),
fr AS (SELECT order_id, min(run_no) AS first_run FROM orders_p WHERE order_id IS NOT NULL GROUP BY order_id),
ro AS (SELECT DISTINCT run_no, order_id FROM orders_p WHERE order_id IS NOT NULL),
d AS (SELECT ro.run_no, count(*) AS orders,
             count(*) FILTER (WHERE fr.first_run = ro.run_no) AS first_deliveries,
             count(*) FILTER (WHERE fr.first_run < ro.run_no) AS redeliveries,
             count(late.order_id) AS late_orders
      FROM ro JOIN fr USING (order_id)
      LEFT JOIN late ON late.order_id = ro.order_id AND late.delivered_run = ro.run_no
      GROUP BY ro.run_no),
o AS (SELECT run_no, count(*) AS order_rows FROM orders_p GROUP BY run_no),
l AS (SELECT run_no, count(*) AS lines FROM items_p GROUP BY run_no),
p AS (SELECT run_no, count(*) AS payments FROM payments_p GROUP BY run_no)
SELECT coalesce(o.run_no, d.run_no, l.run_no, p.run_no) AS run_no,
       coalesce(o.order_rows, 0)::BIGINT AS order_rows, coalesce(d.orders, 0)::BIGINT AS orders,
       coalesce(d.first_deliveries, 0)::BIGINT AS first_deliveries,
       coalesce(d.redeliveries, 0)::BIGINT AS redeliveries, coalesce(d.late_orders, 0)::BIGINT AS late_orders,
       coalesce(l.lines, 0)::BIGINT AS lines, coalesce(p.payments, 0)::BIGINT AS payments
FROM o FULL JOIN d USING (run_no) FULL JOIN l USING (run_no) FULL JOIN p USING (run_no)""",
)


def product_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, removed or moved to another category since the previous run's catalog."""
    return U.product_changes(products_dimension(X.catalog_exports(spark, data_dir), by_run=True))


PRODUCT_CATALOG_CHANGES_SQL = f"""
WITH d AS (
  SELECT run_no, {s('product_id')} AS product_id, min({norm(s('product_category_name'))}) AS category
  FROM catalog_exports WHERE {s('product_id')} IS NOT NULL GROUP BY ALL),
old AS (SELECT run_no + 1 AS run_no, product_id, category FROM d WHERE run_no < (SELECT max(run_no) FROM d)),
new AS (SELECT * FROM d WHERE run_no > (SELECT min(run_no) FROM d))
SELECT run_no, product_id,
       CASE WHEN old.product_id IS NULL THEN 'added' WHEN new.product_id IS NULL THEN 'removed' ELSE 'recategorised' END AS change,
       old.category AS old_category, new.category AS new_category
FROM old FULL JOIN new USING (run_no, product_id)
WHERE old.product_id IS NULL OR new.product_id IS NULL OR old.category IS DISTINCT FROM new.category"""
