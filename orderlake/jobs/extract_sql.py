"""DuckDB statements of the parsed extracts, shared by the SQL statements of the jobs.

``PARSED_EXTRACTS`` parses the raw text columns by the load field rules;
``CURRENT_LINES`` states current order lines; ``CUSTOMER_SNAPSHOTS`` and
``CURRENT_CUSTOMERS`` the cleansed customer snapshots and each customer's
latest row; ``PRODUCTS_DIMENSION`` the product dimension. Each is a list of
common table expressions to put after ``WITH``.
"""

_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INT = r"[+-]?[0-9]+"
_DBL = r"-?[0-9]+(\.[0-9]+)?"


def s(c: str) -> str:
    return f"NULLIF({c}, '')"


def i(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_INT}') THEN TRY_CAST({c} AS INTEGER) END"


def d(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DBL}') THEN TRY_CAST({c} AS DOUBLE) END"


def t(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TS}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def norm(c: str) -> str:
    return f"upper(trim({c}, ' '))"


PARSED_EXTRACTS = f"""
orders_p AS (
  SELECT {s('order_id')} AS order_id, {s('customer_id')} AS customer_id,
         {t('order_purchase_timestamp')} AS purchase_ts, {t('order_approved_at')} AS approved_ts,
         run_no
  FROM shop_orders),
items_p AS (
  SELECT {s('order_id')} AS order_id, {s('product_id')} AS product_id, {s('seller_id')} AS seller_id,
         {d('price')} AS price, {d('shipping_charges')} AS shipping_charges, run_no
  FROM shop_order_items),
payments_p AS (
  SELECT {s('order_id')} AS order_id, {i('payment_sequential')} AS payment_sequential,
         {s('payment_type')} AS payment_type, {i('payment_installments')} AS payment_installments,
         {d('payment_value')} AS payment_value, run_no
  FROM shop_payments),
customers_p AS (
  SELECT {s('customer_id')} AS customer_id, {i('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         {s('customer_city')} AS customer_city, {s('customer_state')} AS customer_state, run_no
  FROM crm_customers),
catalog_p AS (
  SELECT {s('product_id')} AS product_id, {s('product_category_name')} AS product_category_name,
         {d('product_weight_g')} AS product_weight_g, {d('product_length_cm')} AS product_length_cm,
         {d('product_height_cm')} AS product_height_cm, {d('product_width_cm')} AS product_width_cm
  FROM catalog_products)"""

CURRENT_LINES = """
headers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_no DESC,
           customer_id ASC NULLS LAST, purchase_ts ASC NULLS LAST, approved_ts ASC NULLS LAST) AS rn
    FROM orders_p WHERE order_id IS NOT NULL) WHERE rn = 1),
lines AS (
  SELECT h.order_id, i.run_no, h.customer_id, h.purchase_ts, h.approved_ts,
         i.product_id, i.seller_id, i.price, i.shipping_charges
  FROM headers h JOIN items_p i ON i.order_id = h.order_id AND i.run_no = h.run_no)"""

LATEST_PAYMENTS = """
latest_payments AS (
  SELECT h.order_id, p.run_no, h.purchase_ts, p.payment_sequential, p.payment_type,
         p.payment_installments, p.payment_value
  FROM headers h JOIN payments_p p ON p.order_id = h.order_id AND p.run_no = h.run_no)"""

CUSTOMER_SNAPSHOTS = f"""
snapshots AS (
  SELECT x.run_no, customer_id, customer_zip_code_prefix, customer_city, customer_state,
         r.run_date AS start_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_no, customer_id ORDER BY
           customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST,
           customer_state ASC NULLS LAST) AS rn
    FROM (SELECT run_no, customer_id, customer_zip_code_prefix,
                 {norm('customer_city')} AS customer_city, {norm('customer_state')} AS customer_state
          FROM customers_p WHERE customer_id IS NOT NULL)) x
  JOIN extract_runs r ON r.run_no = x.run_no
  WHERE rn = 1)"""

CURRENT_CUSTOMERS = """
current_customers AS (
  SELECT customer_id, customer_city, customer_state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY run_no DESC) AS rn2
    FROM snapshots) WHERE rn2 = 1)"""

PRODUCTS_DIMENSION = f"""
products_dim AS (
  SELECT product_id, min({norm('product_category_name')}) AS product_category_name
  FROM catalog_p WHERE product_id IS NOT NULL GROUP BY product_id)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
