"""Analytic reports over current order lines.

Every function takes DataFrames and returns a DataFrame. Hot keys (one seller
on an eighth of all lines, one account on 3% of orders) are handled by
aggregating before any shuffle on them: grouped sums and counts combine
map-side, and per-customer logic runs on (customer, month) aggregates, which
are bounded by the number of months, not by a customer's number of lines.
Dimensions are joined to such aggregates too: a hot product then meets its
category in a few rows, not in one task with all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import stored


def _month(ts: str = "purchase_ts"):
    return F.trunc(F.to_date(F.col(ts)), "month")


def _price0():
    return F.coalesce(F.col("price"), F.lit(0.0))


def exact_revenue() -> Column:
    """Sum of prices without the last digits of a double, so equal revenues tie whatever the order of addition."""
    return F.round(F.sum(_price0()), 4)


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``category``: the line's product category in the dimension, NULL when unknown."""
    p = products.select(
        F.col("product_id").alias("_pid"), F.col("product_category_name").alias("category")
    )
    return lines.join(p, lines.product_id == p._pid, "left").drop("_pid")


def with_current_address(lines: DataFrame, current: DataFrame, how: str = "left") -> DataFrame:
    """Adds the city and state of the customer's current row (NULL when none)."""
    c = current.select(
        F.col("customer_id").alias("_cid"), "customer_city", "customer_state"
    )
    return lines.join(c, lines.customer_id == c._cid, how).drop("_cid")


def seller_revenue(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, revenue and shipping per seller (NULL its own group)."""
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("shipping_charges").alias("shipping"),
    )


def _add_up(rows: DataFrame, keys: list[str], *sums: str) -> DataFrame:
    """Sums of earlier sums and counts per key."""
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))


def category_city_revenue(lines: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Lines and revenue per (category, current city, current state), NULLs as values."""
    bought = lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    address = ["customer_city", "customer_state"]
    by_city = _add_up(with_current_address(bought, current), ["product_id", *address], "lines", "revenue")
    return _add_up(with_category(by_city, products), ["category", *address], "lines", "revenue")


def state_monthly_revenue(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct orders, revenue and shipping per (current state, purchase month).

    An order has one customer and one purchase time, so its customer's counts add up.
    """
    of_customer = lines.groupBy("customer_id", _month().alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("shipping_charges").alias("shipping"),
    )
    return _add_up(with_current_address(of_customer, current), ["customer_state", "month"], "orders", "revenue", "shipping")


def monthly_category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, revenue and shipping per (purchase month, category)."""
    of_product = lines.groupBy(_month().alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("revenue"),
        F.sum("shipping_charges").alias("shipping"),
    )
    return _add_up(with_category(of_product, products), ["month", "category"], "lines", "revenue", "shipping")


def payment_type_monthly(latest_payments: DataFrame) -> DataFrame:
    """Payments, distinct orders and value per (purchase month, payment type)."""
    return (
        latest_payments.withColumn("month", _month())
        .groupBy("month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_value").alias("total_value"),
        )
    )


def installment_distribution(latest_payments: DataFrame) -> DataFrame:
    """Card payments by instalment count, with each count's share of all card payments.

    The total is a scalar subquery, evaluated once, not a join.
    """
    card = latest_payments.where(F.col("payment_type") == "card")
    total = card.select(F.count(F.lit(1))).scalar()
    return card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("total_value"),
    ).withColumn("share", F.col("payments") / total)


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    """Per non-NULL customer id: orders, lines, revenue, shipping, first and last purchase."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("revenue"),
            F.sum("shipping_charges").alias("shipping"),
            F.min("purchase_ts").alias("first_purchase"),
            F.max("purchase_ts").alias("last_purchase"),
        )
    )


def _lowest_of_each_score(rows: DataFrame, measures: dict[str, Column]) -> dict[str, dict[int, float]]:
    """Per measure, the lowest value that still earns each score from 5 to 1.

    A score is 5 less the whole fifths of all rows that hold a higher value. Rows are counted
    by value, sorted into ranges and added up within each range and over the ranges, so no
    task needs more than one range. At most five values per measure come back.
    """
    names = list(measures)
    each = F.array(*(F.struct(F.lit(i).alias("measure"), measures[n].cast("double").alias("value")) for i, n in enumerate(names)))
    counts = rows.select(F.inline(each)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("copies"))
    ranges = counts.repartitionByRange("measure", F.desc("value")).withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "value-ranges")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda held, window: F.coalesce(F.sum(held).over(window), F.lit(0))
    held = ranges.groupBy("range").agg(F.sum("copies").alias("held"))
    starts = held.select("range", before("held", earlier.orderBy("range")).alias("start"))
    total = F.lit(rows.count())
    within = before("copies", earlier.partitionBy("range").orderBy("measure", F.desc("value")))
    higher = F.col("start") + F.col("within") - F.col("measure") * total
    lowest = (
        ranges.withColumn("within", within)
        .join(starts, "range")
        .groupBy("measure", (5 - F.floor(5 * higher / total)).alias("score"))
        .agg(F.min("value").alias("value"))
    )
    found: dict[str, dict[int, float]] = {n: {} for n in names}
    for r in lowest.collect():
        found[names[r.measure]][r.score] = r.value
    return found


def customer_rfm_scores(lines: DataFrame, as_of: Column) -> DataFrame:
    """Per customer: recency, orders and revenue, each scored from 1 to 5 among all customers.

    Recency is the number of days from the last purchase to ``as_of``; fewer are better. Equal
    values have equal scores, and the best value has 5. Lines without a customer id or a
    purchase time are left out.
    """
    customers = stored(
        lines.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.date_diff(as_of, F.to_date(F.max("purchase_ts"))).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            F.round(F.sum(_price0()), 2).alias("revenue"),
        ),
        "customer-purchases",
    )
    measures = {"recency_score": -F.col("recency_days"), "orders_score": F.col("orders"), "revenue_score": F.col("revenue")}
    lowest = _lowest_of_each_score(customers, measures)

    def score(name: str) -> Column:
        earned = [F.when(measures[name] >= value, points) for points, value in lowest[name].items()]
        return F.array_max(F.array(F.lit(1), *earned)).cast("int")

    return customers.withColumns({name: score(name) for name in measures})


def top_products_by_revenue(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once; the
    numbering window then runs over at most ``k`` rows.
    """
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(exact_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_sellers_per_category(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Sellers ranked by revenue within each category; ties share a rank.

    ``rank() <= k`` plans as a window group limit, so each task keeps only
    its own top sellers per category before the shuffle.
    """
    sold = lines.where(F.col("seller_id").isNotNull()).groupBy("product_id", "seller_id").agg(F.sum(_price0()).alias("price"))
    per_seller = (
        with_category(sold, products)
        .where(F.col("category").isNotNull())
        .groupBy("category", "seller_id")
        .agg(exact_revenue().alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return per_seller.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def city_rank_within_state(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Revenue per (state, city) of customers with a current row, ranked within the state."""
    spent = lines.groupBy("customer_id").agg(F.sum(_price0()).alias("price"))
    per_city = (
        with_current_address(spent, current, how="inner")
        .groupBy("customer_state", "customer_city")
        .agg(exact_revenue().alias("revenue"))
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("revenue").desc())
    return per_city.withColumn("rank", F.rank().over(w))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per UTC purchase day (price NULL as 0); days without lines have no row."""
    return (
        lines.where(F.col("purchase_ts").isNotNull())
        .withColumn("day", F.to_date("purchase_ts"))
        .groupBy("day")
        .agg(F.sum(_price0()).alias("revenue"))
    )


def cumulative_daily_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue and its running total.

    The window runs over the daily aggregate, one row per calendar day, so
    its single partition is bounded by the date span, not by the data.
    """
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_revenue(lines).withColumn("cumulative_revenue", F.sum("revenue").over(w))


def revenue_7day_moving_average(lines: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day average; missing days count as zero revenue."""
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily_revenue(lines).withColumn("avg_7d", F.sum("revenue").over(w) / F.lit(7.0))


def _customer_months(lines: DataFrame) -> DataFrame:
    """Revenue per (customer, purchase month), with each customer's first month.

    Aggregating to customer-months first bounds the per-customer window by the
    number of months, however many lines one account has.
    """
    cm = (
        lines.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
        .withColumn("month", _month())
        .groupBy("customer_id", "month")
        .agg(F.sum(_price0()).alias("revenue"))
    )
    return cm.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("customer_id"))
    )


def new_vs_returning_monthly(lines: DataFrame) -> DataFrame:
    """Per month: distinct first-time and returning customers and their revenue."""
    cm = _customer_months(lines)
    is_new = F.col("month") == F.col("first_month")
    return cm.groupBy("month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0.0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0.0)).alias(
            "returning_revenue"
        ),
    )


def monthly_cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers per (cohort month, months since), with each cohort's size."""
    cm = _customer_months(lines)
    per_cell = cm.groupBy(F.col("first_month").alias("cohort_month"), "month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    per_cell = per_cell.withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    # Every cohort customer is active in the cohort month itself.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return per_cell.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines_per_order"), F.sum(_price0()).alias("revenue")
    )
    return per_order.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )


def approval_delay_by_day(lines: DataFrame) -> DataFrame:
    """Approval delay in hours per purchase day: mean, lower median and maximum.

    The median counts orders per distinct delay. Times are in whole seconds, so a day
    has as many counts as its longest delay has seconds, however many orders it has.
    """
    headers = (
        lines.select("order_id", "purchase_ts", "approved_ts")
        .dropDuplicates(["order_id"])
        .where(F.col("purchase_ts").isNotNull() & F.col("approved_ts").isNotNull())
    )
    delay = (
        F.unix_micros("approved_ts") - F.unix_micros("purchase_ts")
    ) / F.lit(3_600_000_000.0)
    delays = headers.select(F.to_date("purchase_ts").alias("day"), delay.alias("delay"))
    return delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay").alias("mean_delay_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
    )


def shipping_share_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and shipping per category (NULL as 0) and shipping's share of their sum."""
    of_product = lines.groupBy("product_id").agg(
        F.sum(_price0()).alias("revenue"),
        F.sum(F.coalesce(F.col("shipping_charges"), F.lit(0.0))).alias("shipping"),
    )
    per_cat = _add_up(with_category(of_product, products), ["category"], "revenue", "shipping")
    paid = F.col("revenue") + F.col("shipping")
    return per_cat.withColumn(
        "shipping_share", F.when(paid != 0, F.col("shipping") / paid)
    )


def revenue_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (ISO weekday, hour) of purchase."""
    return (
        lines.where(F.col("purchase_ts").isNotNull())
        .withColumn("weekday", (F.weekday(F.to_date("purchase_ts")) + 1).cast("int"))
        .withColumn("hour", F.hour("purchase_ts").cast("int"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(_price0()).alias("revenue"))
    )


def seller_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Lines, orders, revenue and shipping per seller and purchase month (NULLs as groups)."""
    return (
        lines.withColumn("month", _month())
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("price").alias("revenue"),
            F.sum("shipping_charges").alias("shipping"),
        )
    )


def seller_settlement(lines: DataFrame, last_run: Column) -> DataFrame:
    """What each run settles with each seller: new orders, and corrections of orders sent again.

    ``lines`` are those of every delivery. A delivery counts from its run until the run that
    replaces it. The balance adds up the lines that count after a run. It isn't a running
    total, so a mistyped huge price leaves no rounding error behind once it is corrected.
    """
    spans = lines.groupBy("seller_id", "run_no", "is_first", "replaced_in").agg(F.sum(_price0()).alias("amount"))
    runs = F.explode(F.sequence("run_no", F.coalesce("replaced_in", last_run)))
    arrives = F.col("settled_run") == F.col("run_no")
    leaves = F.col("settled_run").eqNullSafe(F.col("replaced_in"))
    total = lambda when: F.sum(F.when(when, F.col("amount")).otherwise(0.0))
    return (
        spans.withColumn("settled_run", runs)
        .groupBy(F.col("settled_run").alias("run_no"), "seller_id")
        .agg(
            F.round(total(arrives & F.col("is_first")), 2).alias("new_revenue"),
            F.round(total(arrives & ~F.col("is_first")) - total(leaves), 2).alias("correction"),
            F.round(total(~leaves), 2).alias("balance"),
            F.bool_or(arrives | leaves).alias("_settled"),
        )
        .where("_settled")
        .drop("_settled")
    )
