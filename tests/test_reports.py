from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.jobs import history, reports
from orderlake.operators.analytics import customer_rfm_scores
from tests.compare import assert_matches_sql

REPORTS = [
    "order_lines_latest",
    "seller_revenue",
    "seller_settlement_by_run",
    "category_city_revenue",
    "state_monthly_revenue",
    "monthly_category_revenue",
    "payment_type_monthly",
    "installment_distribution",
    "customer_lifetime_value",
    "customer_rfm_scores",
    "top_products_by_revenue",
    "top_sellers_per_category",
    "city_rank_within_state",
    "cumulative_daily_revenue",
    "revenue_7day_moving_average",
    "new_vs_returning_monthly",
    "monthly_cohort_retention",
    "order_size_distribution",
    "approval_delay_by_day",
    "shipping_share_by_category",
    "revenue_by_weekday_hour",
    "seller_monthly_revenue",
]

SILVER = [
    "customer_snapshot",
    "products_dimension",
    "payments_per_order",
    "order_fact_build",
    "order_fact_build_source_keys",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_report_matches_sql(spark, name, which, sf001, odd):
    d = {"sf0.001": sf001, "odd": odd}[which]
    assert_matches_sql(getattr(reports, name)(spark, d), d, getattr(reports, name.upper() + "_SQL"))


def test_equal_customers_share_a_score(spark):
    kind = "customer_id string, order_id string, purchase_ts timestamp, price double"
    day = datetime(2026, 1, 1)
    # Eight customers with one order each, two with three; everyone bought on the same day.
    orders = [(f"c{c}", f"o{c}-{i}", day, 1.0 + c // 5) for c in range(10) for i in range(3 if c > 7 else 1)]
    as_of = F.lit("2026-01-03").cast("date")
    got = customer_rfm_scores(spark.createDataFrame(orders, kind), as_of).collect()
    expected = {f"c{c}": (2, 5, 5 if c > 7 else 4, 5 if c > 7 else 4 if c > 4 else 3) for c in range(10)}
    assert {r.customer_id: (r.recency_days, r.recency_score, r.orders_score, r.revenue_score) for r in got} == expected
    assert customer_rfm_scores(spark.createDataFrame([], kind), as_of).collect() == []


@pytest.mark.parametrize("name", SILVER)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_silver_matches_sql(spark, name, which, sf001, odd):
    d = {"sf0.001": sf001, "odd": odd}[which]
    assert_matches_sql(getattr(history, name)(spark, d), d, getattr(history, name.upper() + "_SQL"))


AUDITS = [
    "parse_reject_report",
    "bronze_load_audit",
    "repeated_rows_report",
    "order_items_quarantine",
    "orphan_order_items",
    "orders_without_items",
    "unknown_customer_orders",
    "unknown_product_lines",
    "payment_mismatch_orders",
    "late_order_deliveries",
    "customer_duplicate_conflicts",
    "customer_moves_between_runs",
    "customer_move_flows",
    "run_delivery_summary",
]


@pytest.mark.parametrize("name", AUDITS)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_audit_matches_sql(spark, name, which, sf001, odd):
    from orderlake.jobs import audits

    d = {"sf0.001": sf001, "odd": odd}[which]
    assert_matches_sql(getattr(audits, name)(spark, d), d, getattr(audits, name.upper() + "_SQL"))
