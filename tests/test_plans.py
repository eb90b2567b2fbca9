"""Plan checks: reports stay JVM-side, never pair all rows, and prune their scans."""

import pytest

from orderlake.jobs import audits, history, reports
from orderlake.operators.facts import order_fact_build, payments_per_order
from orderlake.operators.quality import fact_checks


def test_reports_scan_each_table_once(spark, sf001):
    scans = lambda df: _plan(df).count("FileScan parquet")
    assert scans(audits.parse_reject_report(spark, sf001)) == 5
    assert scans(reports.approval_delay_by_day(spark, sf001)) == 2
    assert scans(fact_checks(spark.read.parquet(f"{sf001}/shop_orders.parquet"))) == 1
    assert "Expand" not in _plan(audits.bronze_load_audit(spark, sf001))


def test_fact_build_shuffles_lines_by_order_once(spark):
    orders = spark.createDataFrame([("o1", "c1", None)], "order_id string, customer_id string, purchase_ts timestamp")
    items = spark.createDataFrame(
        [("o1", "p1", 1.0, 1.0)], "order_id string, product_id string, price double, shipping_charges double"
    )
    payments = spark.createDataFrame([("o1", 2.0)], "order_id string, payment_value double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(order_fact_build(
            orders, items, payments_per_order(payments), orders.select("customer_id"), items.select("product_id")
        ))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Orders, items and payments by order; then both sides of each of the two dimension joins.
    assert plan.count("Exchange hashpartitioning(order_id") == 3
    assert plan.count("Exchange hashpartitioning") == 7


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    assert "source_file" not in _plan(reports.seller_revenue(spark, sf001))
    plan = _plan(history.products_dimension(spark, sf001))
    assert "product_category_name" in plan
    for unused in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"):
        assert unused not in plan


def test_single_run_filter_reaches_the_scan(spark, sf001):
    plan = _plan(history.payments_per_order(spark, sf001))
    assert "PushedFilters: [IsNotNull(run_no), EqualTo(run_no," in plan


def test_current_lines_shuffle_each_side_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reports.order_lines_latest(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2


def test_merges_shuffle_each_side_once(spark):
    import datetime as dt

    from orderlake.operators.merge import scd2_merge, upsert

    fact = spark.createDataFrame([("o1", "p1", 1.0)], "order_id string, product_id string, v double")
    dim = spark.createDataFrame(
        [("c1", "A", "X", dt.date(2024, 1, 1), None, True)],
        "customer_id string, customer_city string, customer_state string, start_date date, "
        "end_date date, is_current boolean",
    )
    snap = dim.select("customer_id", "customer_city", "customer_state")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        upsert_plan = _plan(upsert(fact, fact, ["order_id", "product_id"]))
        scd2_plan = _plan(scd2_merge(dim, snap, dt.date(2024, 1, 2)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert upsert_plan.count("Exchange hashpartitioning") == 2
    assert scd2_plan.count("Exchange hashpartitioning") == 2
