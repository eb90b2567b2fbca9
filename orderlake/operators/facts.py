"""Order facts: current order lines, payment totals and the item-level fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleanse import dedup_first
from orderlake.session import stored

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "item_revenue",
    "shipping_charges",
    "total_payment_value",
    "order_ts",
)

LINE_COLUMNS = (
    "order_id",
    "run_no",
    "customer_id",
    "purchase_ts",
    "approved_ts",
    "product_id",
    "seller_id",
    "price",
    "shipping_charges",
)


def latest_headers(orders: DataFrame) -> DataFrame:
    """One header per order id: its latest delivery.

    Among the rows of the order's largest ``run_no``, the first by customer id,
    purchase time and approval time, ascending with NULLs last.
    """
    return dedup_first(
        orders.where(F.col("order_id").isNotNull()),
        ["order_id"],
        [
            F.col("run_no").desc(),
            F.col("customer_id").asc_nulls_last(),
            F.col("purchase_ts").asc_nulls_last(),
            F.col("approved_ts").asc_nulls_last(),
        ],
    )


def _same_order_same_run(headers: DataFrame, rows: DataFrame):
    """Join on the order id, checking the run as a residual condition.

    Written as a difference, the run check is not taken as a second join key,
    so the join keeps the order-id partitioning of the header dedup instead of
    shuffling the headers again by (order id, run).
    """
    return (headers.order_id == rows.order_id) & ((rows.run_no - headers._run) == 0)


def order_lines_latest(orders: DataFrame, items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each order as last delivered: its latest header joined to that run's lines.

    Lines of earlier deliveries, late lines, lines of unknown orders and
    orders without lines in their latest run give no row, so a re-sent order
    replaces its earlier delivery. Repeated lines are kept. ``keep`` names
    extra item columns to carry through.
    """
    headers = latest_headers(orders).select(
        "order_id", F.col("run_no").alias("_run"), "customer_id", "purchase_ts", "approved_ts"
    )
    lines = items.select(
        "order_id", "run_no", "product_id", "seller_id", "price", "shipping_charges", *keep
    )
    joined = headers.join(lines, _same_order_same_run(headers, lines), "inner")
    return joined.select(
        headers.order_id,
        lines.run_no,
        headers.customer_id,
        "purchase_ts",
        "approved_ts",
        "product_id",
        "seller_id",
        "price",
        "shipping_charges",
        *keep,
    )


def delivered_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The lines of every delivery of an order, not only of its latest.

    ``is_first`` marks an order's first delivery; ``replaced_in`` is the run that sent the
    order again, NULL for its latest delivery.
    """
    by_run = Window.partitionBy("order_id").orderBy("_run")
    deliveries = (
        orders.where(F.col("order_id").isNotNull()).select("order_id", F.col("run_no").alias("_run")).distinct()
        .withColumns({"is_first": F.lag("_run").over(by_run).isNull(), "replaced_in": F.lead("_run").over(by_run)})
    )
    lines = items.select("order_id", "run_no", "seller_id", "price")
    joined = deliveries.join(lines, _same_order_same_run(deliveries, lines), "inner")
    return joined.select(deliveries.order_id, "run_no", "is_first", "replaced_in", "seller_id", "price")


def latest_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments of each order's latest delivery, with the header's purchase time.

    Payments of other runs or of orders absent from the order file are left
    out; repeated payment rows stay.
    """
    headers = latest_headers(orders).select(
        "order_id", F.col("run_no").alias("_run"), "purchase_ts"
    )
    return headers.join(payments, _same_order_same_run(headers, payments), "inner").select(
        headers.order_id,
        payments.run_no,
        "purchase_ts",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )


def payments_per_order(payments: DataFrame, by_run: bool = False) -> DataFrame:
    """Sum of payment values per order (per run and order with ``by_run``).

    NULL order ids form their own group; NULL values are ignored and the
    total is NULL when no value is present.
    """
    keys = ["run_no", "order_id"] if by_run else ["order_id"]
    return payments.groupBy(*keys).agg(F.sum("payment_value").alias("total_payment_value"))


def order_fact_build(
    orders: DataFrame,
    items: DataFrame,
    payment_totals: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keys_from: str = "dimension",
    by_run: bool = False,
) -> DataFrame:
    """The item-level order fact of one run (or of every run with ``by_run``).

    Every order row pairs with every item row of the same non-NULL order id;
    the payment total of the order is put on each item, NULL when unpaid.
    With ``keys_from='dimension'`` the customer and product ids come from the
    customer snapshot and the product dimension, so unknown ids become NULL;
    with ``keys_from='fact'`` the rows keep their own ids and the dimensions
    are not joined at all. Payment totals hold one row per key, so they never
    multiply rows. With ``by_run``, products that have a ``run_no`` are those of that run.
    """
    if keys_from not in ("dimension", "fact"):
        raise ValueError(f"keys_from must be 'dimension' or 'fact', not {keys_from!r}")
    run = ["run_no"] if by_run else []
    o = orders.select(
        *run,
        "order_id",
        F.col("customer_id").alias("_order_customer"),
        F.col("purchase_ts").alias("order_ts"),
    )
    i = items.select(
        *run,
        "order_id",
        F.col("product_id").alias("_item_product"),
        F.col("price").alias("item_revenue"),
        "shipping_charges",
    )
    # Payments come before the dimensions: they share the lines' key, so the lines move by order once.
    paid = payment_totals.select(*run, "order_id", "total_payment_value")
    fact = o.join(i, [*run, "order_id"], "inner").join(paid, [*run, "order_id"], "left")
    if keys_from == "dimension":
        c = customers.select(*run, F.col("customer_id").alias("customer_id"))
        fact = fact.join(
            c,
            [fact[k] == c[k] for k in run] + [fact._order_customer == c.customer_id],
            "left",
        ).drop(*[c[k] for k in run])
        of_run = [c for c in run if c in products.columns]
        p = products.select(*of_run, F.col("product_id").alias("product_id"))
        fact = fact.join(
            p, [fact[k] == p[k] for k in of_run] + [fact._item_product == p.product_id], "left"
        ).drop(*[p[k] for k in of_run])
    else:
        fact = fact.withColumn("customer_id", F.col("_order_customer")).withColumn(
            "product_id", F.col("_item_product")
        )
    return fact.select(*run, *FACT_COLUMNS)


def with_address_at_purchase(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``lines`` with the city and state that the customer had on the UTC day of purchase.

    ``history`` is a type-2 history. A purchase before the customer's first version takes
    the first. Both are NULL without a purchase time or a known customer. The versions of a
    customer, at most one per run, are gathered into one row, so no line is lost or doubled.
    """
    version = F.struct("start_date", "end_date", "customer_city", "customer_state")
    versions = history.groupBy(F.col("customer_id").alias("_cid")).agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    # Stored, so that Spark can split the join of a hot customer.
    versions = stored(versions, "versions")
    day = F.to_date("purchase_ts")
    valid = F.filter("_versions", lambda v: (v["start_date"] <= day) & (v["end_date"].isNull() | (v["end_date"] > day)))
    first = F.get("_versions", F.lit(0))
    at = F.when(day < first["start_date"], first).otherwise(F.get(valid, F.lit(0)))
    return (
        lines.join(versions, lines.customer_id == versions._cid, "left")
        .withColumn("_at", F.when(day.isNotNull(), at))
        .withColumns({c: F.col("_at")[c] for c in ("customer_city", "customer_state")})
        .drop("_cid", "_versions", "_at")
    )


def payment_shares(items: DataFrame, payments: DataFrame) -> DataFrame:
    """(run_no, order_id, payment_share): a delivery's payment total over its number of lines."""
    lines = items.groupBy("run_no", "order_id").agg(F.count(F.lit(1)).alias("_lines"))
    return lines.join(payments_per_order(payments, by_run=True), ["run_no", "order_id"]).select(
        "run_no", "order_id", (F.col("total_payment_value") / F.col("_lines")).alias("payment_share")
    )
