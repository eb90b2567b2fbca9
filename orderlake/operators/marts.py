"""Gold marts: revenue, shipping and payment totals by category, city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleanse import UNKNOWN_LABEL, label_missing_category


def _payment(fact: DataFrame, payment: str) -> DataFrame:
    """The payment measure of each fact row.

    ``per_item`` keeps the order's whole payment total on each of its rows, as
    the stored category, city and daily tables do, which counts a multi-item
    order's payment once per item. ``allocated`` divides it by the number of
    fact rows of the order, so each order's payment is counted once.
    """
    if payment == "per_item":
        return fact.withColumn("_payment", F.col("total_payment_value"))
    if payment == "allocated":
        # Rows per order as a grouped count joined back: a partial aggregate,
        # so one very large order never has to sit in a single window partition.
        rows = fact.groupBy(F.col("order_id").alias("_oid")).agg(F.count(F.lit(1)).alias("_rows"))
        joined = fact.join(rows, fact.order_id.eqNullSafe(rows._oid), "left")
        return joined.withColumn("_payment", F.col("total_payment_value") / F.col("_rows")).drop("_oid", "_rows")
    raise ValueError(f"payment must be 'per_item' or 'allocated', not {payment!r}")


MEASURES = ("item_revenue", "shipping_charges", "total_payment_value")


def cast_measures(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Makes the fact's money columns double; a no-op Catalyst removes when they already are."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def money_sum(c: str, exact: bool = False):
    """Sum of a money column; with ``exact`` it adds cents as DECIMAL(18,2), so the
    total does not depend on the order of addition, and returns it as double."""
    if exact:
        return F.sum(F.col(c).cast("decimal(18,2)")).cast("double")
    return F.sum(c)


def _sums(payment_name: str, exact: bool = False):
    return [
        money_sum("item_revenue", exact).alias("total_revenue"),
        money_sum("shipping_charges", exact).alias("total_shipping_charges"),
        money_sum("_payment", exact).alias(payment_name),
    ]


def _totals_per(fact: DataFrame, key: str, exact: bool) -> DataFrame:
    """The measures summed per ``key``, so that a join on it moves totals, not fact rows."""
    sums = [F.sum(F.col(c).cast("decimal(18,2)") if exact else c).alias(c) for c in ("item_revenue", "shipping_charges", "_payment")]
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(*sums)


def gold_category(
    fact: DataFrame,
    products: DataFrame,
    label: str = UNKNOWN_LABEL,
    payment: str = "per_item",
    exact: bool = False,
) -> DataFrame:
    """Totals per product category; fact rows without a known product drop out.

    NULL categories take ``label`` first, so a real category spelled like the
    label merges with it. The payment column keeps its stored name.
    """
    f = _totals_per(_payment(cast_measures(fact), payment), "product_id", exact)
    p = label_missing_category(products, label).select(
        F.col("product_id").alias("_pid"), F.col("product_category_name").alias("category")
    )
    joined = f.join(p, f.product_id == p._pid, "inner")
    return joined.groupBy("category").agg(*_sums("total_payment_v", exact))


def gold_customer_city(
    fact: DataFrame, customers: DataFrame, payment: str = "per_item", exact: bool = False
) -> DataFrame:
    """Totals per customer city over every customer row given.

    Given the whole history, a fact row counts once per stored version of its
    customer; given only current rows, once. Same-named cities of different
    states merge and a NULL city is its own group.
    """
    f = _totals_per(_payment(cast_measures(fact), payment), "customer_id", exact)
    c = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_city").alias("city"))
    joined = f.join(c, f.customer_id == c._cid, "inner")
    return joined.groupBy("city").agg(*_sums("total_payment", exact))


def gold_orders(fact: DataFrame, payment: str = "per_item", exact: bool = False) -> DataFrame:
    """Totals per purchase date (UTC); no join, so every fact row counts."""
    f = _payment(cast_measures(fact), payment).withColumn("order_date", F.to_date("order_ts"))
    return f.groupBy("order_date").agg(*_sums("total_payment", exact))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending, NULLs first: the order the gold tables are written in."""
    return df.orderBy(F.col(key).asc_nulls_first())


def low_revenue_cities(gold_city: DataFrame, below: float = 1000.0) -> DataFrame:
    """Cities whose stored revenue is strictly below ``below``, shown rounded to cents."""
    return gold_city.where(F.col("total_revenue") < below).select(
        "city", F.round("total_revenue", 2).alias("total_revenue")
    )


def gold_state_city(fact: DataFrame, current: DataFrame, payment: str = "per_item", exact: bool = False) -> DataFrame:
    """Totals per (state, city) of each fact row's customer, so same-named cities stay apart.

    ``current`` holds one row per customer (its current address); fact rows
    without one drop out.
    """
    f = _totals_per(_payment(cast_measures(fact), payment), "customer_id", exact)
    c = current.select(
        F.col("customer_id").alias("_cid"),
        F.col("customer_state").alias("state"),
        F.col("customer_city").alias("city"),
    )
    joined = f.join(c, f.customer_id == c._cid, "inner")
    return joined.groupBy("state", "city").agg(*_sums("total_payment", exact))
