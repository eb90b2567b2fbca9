"""Reports over current order lines: each order as last delivered.

Every job reads the raw extracts of ``data_dir``, parses them by the load
field rules and builds current order lines, then one report. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.extract_sql import (
    CURRENT_CUSTOMERS,
    CURRENT_LINES,
    CUSTOMER_SNAPSHOTS,
    LATEST_PAYMENTS,
    PARSED_EXTRACTS,
    PRODUCTS_DIMENSION,
    with_ctes,
)
from orderlake.operators import analytics as A
from orderlake.operators.cleanse import latest_customer_rows, products_dimension
from orderlake.operators.facts import LINE_COLUMNS, delivered_lines, latest_payments
from orderlake.operators.facts import order_lines_latest as build_lines
from orderlake.sources import extracts as X


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines of ``data_dir``: each order's latest delivery."""
    return build_lines(X.orders(spark, data_dir), X.order_items(spark, data_dir))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension built from the catalog."""
    return products_dimension(X.catalog(spark, data_dir))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the standard customer history, taken from the latest snapshots."""
    return latest_customer_rows(X.customers(spark, data_dir))


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_payments(X.orders(spark, data_dir), X.payments(spark, data_dir))


_LINES = with_ctes(PARSED_EXTRACTS, CURRENT_LINES)
_LINES_PRODUCTS = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, PRODUCTS_DIMENSION)
_LINES_CUSTOMERS = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, CUSTOMER_SNAPSHOTS, CURRENT_CUSTOMERS)
_LINES_BOTH = with_ctes(
    PARSED_EXTRACTS, CURRENT_LINES, PRODUCTS_DIMENSION, CUSTOMER_SNAPSHOTS, CURRENT_CUSTOMERS
)
_PAYMENTS = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, LATEST_PAYMENTS)


def order_lines_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines, the base of the analytic reports."""
    return current_lines(spark, data_dir).select(*LINE_COLUMNS)


ORDER_LINES_LATEST_SQL = _LINES + "\nSELECT * FROM lines"


def seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller id (NULL its own group): lines, distinct orders, revenue and shipping."""
    return A.seller_revenue(current_lines(spark, data_dir))


SELLER_REVENUE_SQL = _LINES + """
SELECT seller_id, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       sum(price) AS revenue, sum(shipping_charges) AS shipping
FROM lines GROUP BY seller_id"""


def category_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per product category and the customer's current city and state."""
    return A.category_city_revenue(
        current_lines(spark, data_dir),
        products(spark, data_dir),
        current_customers(spark, data_dir),
    )


CATEGORY_CITY_REVENUE_SQL = _LINES_BOTH + """
SELECT p.product_category_name AS category, c.customer_city, c.customer_state,
       count(*)::BIGINT AS lines, sum(l.price) AS revenue
FROM lines l LEFT JOIN products_dim p ON p.product_id = l.product_id
LEFT JOIN current_customers c ON c.customer_id = l.customer_id
GROUP BY ALL"""


def state_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, revenue and shipping per current customer state and UTC purchase month."""
    return A.state_monthly_revenue(current_lines(spark, data_dir), current_customers(spark, data_dir))


STATE_MONTHLY_REVENUE_SQL = _LINES_CUSTOMERS + """
SELECT c.customer_state, CAST(date_trunc('month', l.purchase_ts) AS DATE) AS month,
       count(DISTINCT l.order_id)::BIGINT AS orders, sum(l.price) AS revenue,
       sum(l.shipping_charges) AS shipping
FROM lines l LEFT JOIN current_customers c ON c.customer_id = l.customer_id
GROUP BY ALL"""


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and shipping per UTC purchase month and product category."""
    return A.monthly_category_revenue(current_lines(spark, data_dir), products(spark, data_dir))


MONTHLY_CATEGORY_REVENUE_SQL = _LINES_PRODUCTS + """
SELECT CAST(date_trunc('month', l.purchase_ts) AS DATE) AS month,
       p.product_category_name AS category, count(*)::BIGINT AS lines,
       sum(l.price) AS revenue, sum(l.shipping_charges) AS shipping
FROM lines l LEFT JOIN products_dim p ON p.product_id = l.product_id
GROUP BY ALL"""


def payment_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, distinct orders and value per purchase month and payment type, over each order's latest delivery."""
    return A.payment_type_monthly(_payments(spark, data_dir))


PAYMENT_TYPE_MONTHLY_SQL = _PAYMENTS + """
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, payment_type,
       count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
       sum(payment_value) AS total_value
FROM latest_payments GROUP BY ALL"""


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payments of each order's latest delivery per instalment count, with each count's share."""
    return A.installment_distribution(_payments(spark, data_dir))


INSTALLMENT_DISTRIBUTION_SQL = _PAYMENTS + """
SELECT payment_installments, count(*)::BIGINT AS payments, sum(payment_value) AS total_value,
       count(*) / (SELECT count(*) FROM latest_payments WHERE payment_type = 'card') AS share
FROM latest_payments WHERE payment_type = 'card' GROUP BY payment_installments"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id: orders, lines, revenue, shipping, first and last purchase time."""
    return A.customer_lifetime_value(current_lines(spark, data_dir))


CUSTOMER_LIFETIME_VALUE_SQL = _LINES + """
SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
       sum(price) AS revenue, sum(shipping_charges) AS shipping,
       min(purchase_ts) AS first_purchase, max(purchase_ts) AS last_purchase
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 on recency, frequency and value, the base for segments."""
    last_run = X.extract_runs(spark, data_dir).agg(F.max("run_date")).first()[0]
    return A.customer_rfm_scores(current_lines(spark, data_dir), F.lit(last_run).cast("date"))


CUSTOMER_RFM_SCORES_SQL = _LINES + """, bought AS (
  SELECT customer_id, CAST(max(purchase_ts) AS DATE) AS last_day, count(DISTINCT order_id)::BIGINT AS orders,
         round(sum(coalesce(price, 0)), 2) AS revenue
  FROM lines WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY customer_id),
measured AS (
  SELECT customer_id, CAST(date_diff('day', last_day, (SELECT max(CAST(run_date AS DATE)) FROM extract_runs)) AS INTEGER)
         AS recency_days, orders, revenue FROM bought)
SELECT *,
       CAST(5 - 5 * (rank() OVER (ORDER BY recency_days) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(5 - 5 * (rank() OVER (ORDER BY orders DESC) - 1) // count(*) OVER () AS INTEGER) AS orders_score,
       CAST(5 - 5 * (rank() OVER (ORDER BY revenue DESC) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM measured"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 products with the highest revenue (NULL price as 0), ranked by revenue then id."""
    return A.top_products_by_revenue(current_lines(spark, data_dir), k=100)


TOP_PRODUCTS_BY_REVENUE_SQL = _LINES + """
SELECT product_id, revenue, lines,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
FROM (SELECT product_id, sum(coalesce(price, 0)) AS revenue, count(*)::BIGINT AS lines
      FROM lines WHERE product_id IS NOT NULL GROUP BY product_id)
QUALIFY rank <= 100"""


def top_sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with the three highest revenues in each known category; ties share a rank."""
    return A.top_sellers_per_category(current_lines(spark, data_dir), products(spark, data_dir))


TOP_SELLERS_PER_CATEGORY_SQL = _LINES_PRODUCTS + """
SELECT category, seller_id, revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT p.product_category_name AS category, l.seller_id, sum(coalesce(l.price, 0)) AS revenue
      FROM lines l LEFT JOIN products_dim p ON p.product_id = l.product_id
      WHERE l.seller_id IS NOT NULL AND p.product_category_name IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 3"""


def city_rank_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by revenue within their state, customers attributed to their current address."""
    return A.city_rank_within_state(current_lines(spark, data_dir), current_customers(spark, data_dir))


CITY_RANK_WITHIN_STATE_SQL = _LINES_CUSTOMERS + """
SELECT customer_state, customer_city, revenue,
       CAST(rank() OVER (PARTITION BY customer_state ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT c.customer_state, c.customer_city, sum(coalesce(l.price, 0)) AS revenue
      FROM lines l JOIN current_customers c ON c.customer_id = l.customer_id GROUP BY ALL)"""


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per UTC purchase day and its running total."""
    return A.cumulative_daily_revenue(current_lines(spark, data_dir))


_DAILY = """
daily AS (SELECT CAST(purchase_ts AS DATE) AS day, sum(coalesce(price, 0)) AS revenue
          FROM lines WHERE purchase_ts IS NOT NULL GROUP BY ALL)"""

CUMULATIVE_DAILY_REVENUE_SQL = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, _DAILY) + """
SELECT day, revenue, sum(revenue) OVER (ORDER BY day) AS cumulative_revenue FROM daily"""


def revenue_7day_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per UTC purchase day and its trailing seven-day average, missing days as zero."""
    return A.revenue_7day_moving_average(current_lines(spark, data_dir))


REVENUE_7DAY_MOVING_AVERAGE_SQL = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, _DAILY) + """
SELECT a.day, a.revenue, sum(b.revenue) / 7.0 AS avg_7d
FROM daily a JOIN daily b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.revenue"""


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: customers and revenue of first-time buyers and of returning buyers."""
    return A.new_vs_returning_monthly(current_lines(spark, data_dir))


_CUSTOMER_MONTHS = """
cm AS (SELECT customer_id, CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
              sum(coalesce(price, 0)) AS revenue
       FROM lines WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY ALL),
cmf AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month FROM cm)"""

NEW_VS_RETURNING_MONTHLY_SQL = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, _CUSTOMER_MONTHS) + """
SELECT month, count(*) FILTER (WHERE month = first_month)::BIGINT AS new_customers,
       count(*) FILTER (WHERE month > first_month)::BIGINT AS returning_customers,
       coalesce(sum(revenue) FILTER (WHERE month = first_month), 0) AS new_revenue,
       coalesce(sum(revenue) FILTER (WHERE month > first_month), 0) AS returning_revenue
FROM cmf GROUP BY month"""


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase month and later month: active cohort customers and cohort size."""
    return A.monthly_cohort_retention(current_lines(spark, data_dir))


MONTHLY_COHORT_RETENTION_SQL = with_ctes(PARSED_EXTRACTS, CURRENT_LINES, _CUSTOMER_MONTHS) + """
SELECT first_month AS cohort_month,
       CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since,
       count(*)::BIGINT AS active_customers,
       (SELECT count(*) FROM cmf c2 WHERE c2.first_month = cmf.first_month
          AND c2.month = c2.first_month)::BIGINT AS cohort_size
FROM cmf GROUP BY first_month, month"""


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their revenue by number of lines per order."""
    return A.order_size_distribution(current_lines(spark, data_dir))


ORDER_SIZE_DISTRIBUTION_SQL = _LINES + """
SELECT lines_per_order, count(*)::BIGINT AS orders, sum(revenue) AS revenue
FROM (SELECT order_id, count(*)::BIGINT AS lines_per_order, sum(coalesce(price, 0)) AS revenue
      FROM lines GROUP BY order_id) GROUP BY lines_per_order"""


def approval_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC purchase day: orders, mean, lower median and maximum approval delay in hours."""
    return A.approval_delay_by_day(current_lines(spark, data_dir))


APPROVAL_DELAY_BY_DAY_SQL = _LINES + """
SELECT CAST(purchase_ts AS DATE) AS day, count(*)::BIGINT AS orders,
       avg(delay) AS mean_delay_hours, quantile_disc(delay, 0.5) AS median_delay_hours,
       max(delay) AS max_delay_hours
FROM (SELECT DISTINCT order_id, purchase_ts, approved_ts,
             (epoch_us(approved_ts) - epoch_us(purchase_ts)) / 3600000000.0 AS delay
      FROM lines WHERE purchase_ts IS NOT NULL AND approved_ts IS NOT NULL)
GROUP BY ALL"""


def shipping_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: revenue, shipping, and shipping's share of what customers pay."""
    return A.shipping_share_by_category(current_lines(spark, data_dir), products(spark, data_dir))


SHIPPING_SHARE_BY_CATEGORY_SQL = _LINES_PRODUCTS + """
SELECT category, revenue, shipping,
       CASE WHEN revenue + shipping <> 0 THEN shipping / (revenue + shipping) END AS shipping_share
FROM (SELECT p.product_category_name AS category, sum(coalesce(l.price, 0)) AS revenue,
             sum(coalesce(l.shipping_charges, 0)) AS shipping
      FROM lines l LEFT JOIN products_dim p ON p.product_id = l.product_id GROUP BY ALL)"""


def revenue_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue by ISO weekday (1 = Monday) and hour of purchase, in UTC."""
    return A.revenue_by_weekday_hour(current_lines(spark, data_dir))


REVENUE_BY_WEEKDAY_HOUR_SQL = _LINES + """
SELECT CAST(isodow(purchase_ts) AS INTEGER) AS weekday, CAST(hour(purchase_ts) AS INTEGER) AS hour,
       count(*)::BIGINT AS lines, sum(coalesce(price, 0)) AS revenue
FROM lines WHERE purchase_ts IS NOT NULL GROUP BY ALL"""


def seller_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and purchase month over current order lines, to follow sellers over time."""
    return A.seller_monthly_revenue(current_lines(spark, data_dir))


SELLER_MONTHLY_REVENUE_SQL = _LINES + """
SELECT seller_id, CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*)::BIGINT AS lines,
       count(DISTINCT order_id)::BIGINT AS orders, sum(price) AS revenue, sum(shipping_charges) AS shipping
FROM lines GROUP BY ALL"""


def seller_settlement_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and seller: revenue of new orders, corrections of orders sent again, and the balance.

    A later run never changes the rows of an earlier one, so each can be paid out as it is.
    """
    orders = X.orders(spark, data_dir)
    last_run = orders.select(F.max("run_no")).scalar()
    return A.seller_settlement(delivered_lines(orders, X.order_items(spark, data_dir)), last_run)


SELLER_SETTLEMENT_BY_RUN_SQL = with_ctes(PARSED_EXTRACTS) + """,
settled AS (SELECT DISTINCT run_no AS k, order_id FROM orders_p WHERE order_id IS NOT NULL),
firsts AS (SELECT order_id, min(k) AS first_k FROM settled GROUP BY order_id),
latest AS (
  SELECT r.k, s.order_id, max(s.k) AS run_no
  FROM (SELECT DISTINCT k FROM settled) r JOIN settled s ON s.k <= r.k GROUP BY ALL),
held AS (
  SELECT l.k, l.order_id, i.seller_id, coalesce(i.price, 0) AS price
  FROM latest l JOIN items_p i ON i.order_id = l.order_id AND i.run_no = l.run_no),
changes AS (
  SELECT h.k, h.seller_id, if(f.first_k = h.k, price, 0) AS added, if(f.first_k < h.k, price, 0) AS corrected
  FROM held h JOIN settled s ON s.k = h.k AND s.order_id = h.order_id JOIN firsts f ON f.order_id = h.order_id
  UNION ALL
  SELECT s.k, h.seller_id, 0, -price FROM held h JOIN settled s ON s.k = h.k + 1 AND s.order_id = h.order_id),
balances AS (SELECT k, seller_id, sum(price) AS balance FROM held GROUP BY ALL)
SELECT c.k AS run_no, c.seller_id, round(sum(added), 2) AS new_revenue, round(sum(corrected), 2) AS correction,
       round(coalesce(any_value(b.balance), 0), 2) AS balance
FROM changes c LEFT JOIN balances b ON b.k = c.k AND b.seller_id IS NOT DISTINCT FROM c.seller_id
GROUP BY c.k, c.seller_id"""
