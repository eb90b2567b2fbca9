import datetime as dt
import time

import pytest
from pyspark.errors import AnalysisException

from orderlake.functions.fields import parse_double, parse_int, parse_timestamp
from orderlake.operators import analytics as A
from orderlake.operators.marts import low_revenue_cities
from orderlake.session import files_state
from orderlake.sources.tables import TableStore
from orderlake.streaming.runs import customer_history_applier, start_run_stream
from orderlake.submit import run_stage
from tests.compare import spark_rows
from tests.test_golden_pipeline import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS


def test_a_final_line_break_is_not_part_of_a_number_or_time(spark):
    df = spark.createDataFrame([("12\n", "1.5\n", "2026-01-01 00:00:00\n")], "i string, d string, t string")
    assert df.select(parse_int("i"), parse_double("d"), parse_timestamp("t")).first() == (None, None, None)


def test_equal_revenues_share_a_rank_whatever_the_order_of_lines(spark):
    # 0.1 + 0.2 + 0.3 and 0.3 + 0.2 + 0.1 differ as doubles.
    prices = [("s1", p) for p in (0.1, 0.2, 0.3)] + [("s2", p) for p in (0.3, 0.2, 0.1)] + [("s3", 0.5)]
    lines = spark.createDataFrame([(s, s, "p", p) for s, p in prices], "seller_id string, customer_id string, product_id string, price double").coalesce(1)
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    ranks = {r.seller_id: r["rank"] for r in A.top_sellers_per_category(lines, products).collect()}
    assert ranks == {"s1": 1, "s2": 1, "s3": 3}


def test_low_revenue_is_judged_before_rounding(spark):
    rows = [("at", 1000.0), ("just under", 999.9999999), ("none", None), (None, 0.0)]
    cities = spark.createDataFrame(rows, "city string, total_revenue double")
    assert {tuple(r) for r in low_revenue_cities(cities).collect()} == {("just under", 1000.0), (None, 0.0)}


def test_revenue_of_very_long_prices_is_ranked(spark):
    lines = spark.createDataFrame([("o", "p1", 1e30), ("o", "p2", 2.0)], "order_id string, product_id string, price double")
    assert [(r.product_id, r["rank"]) for r in A.top_products_by_revenue(lines).collect()] == [("p1", 1), ("p2", 2)]


def test_state_of_files_follows_a_rewrite(spark, tmp_path):
    file = tmp_path / "a.csv"
    file.write_text("x")
    before = files_state(spark, str(tmp_path))
    assert files_state(spark, str(tmp_path)) == before
    time.sleep(0.02)
    file.write_text("xy")
    assert files_state(spark, str(tmp_path)) != before


def test_stored_tables_by_name_and_stages_from_the_command_line(spark, tmp_path):
    landing, tables = tmp_path / "run=1", str(tmp_path / "tables")
    landing.mkdir()
    for name, text in (("df_Customers", CUSTOMERS), ("df_OrderItems", ITEMS), ("df_Orders", ORDERS), ("df_Payments", PAYMENTS), ("df_Products", PRODUCTS)):
        (landing / f"{name}.csv").write_text(text)
    for stage in ("bronze", "silver", "gold"):
        run_stage(spark, [stage, "--run-no", "1", "--run-date", "2026-03-01", "--tables", tables, "--landing", str(landing)]).collect()
    store = TableStore(spark, tables)
    assert {"bronze_orders", "silver_orders", "gold_customer_city"} <= set(store.register_views())
    assert spark.sql("SELECT count(*) FROM silver_orders").first()[0] == store.row_count("silver_orders")
    low = spark.sql("SELECT city, round(total_revenue, 2) FROM gold_customer_city WHERE total_revenue < 1000")
    assert sorted(map(str, spark_rows(low))) == sorted(map(str, spark_rows(low_revenue_cities(store.read("gold_customer_city")))))
    assert spark.sql("SELECT count(*) FROM silver_orders_load_1").first()[0] == store.row_count("silver_orders")
    with pytest.raises(AnalysisException):
        spark.sql("SELECT * FROM silver_orders_load_2").collect()


def test_views_of_another_store_do_not_stand_for_missing_loads(spark, tmp_path):
    first, second = TableStore(spark, str(tmp_path / "first")), TableStore(spark, str(tmp_path / "second"))
    for store, load in ((first, 1), (first, 2), (second, 1)):
        store.write(spark.range(load), "shared_name", load)
        store.register_views()
    assert spark.sql("SELECT * FROM shared_name_load_1").count() == 1
    with pytest.raises(AnalysisException):
        spark.sql("SELECT * FROM shared_name_load_2").collect()


def test_a_landed_file_without_rows_does_not_hold_up_later_runs(spark, tmp_path):
    header = CUSTOMERS.splitlines()[0] + "\n"
    for run, text in ((1, CUSTOMERS), (2, header), (3, CUSTOMERS.replace("brook", "creek"))):
        (tmp_path / "landing" / f"run={run}").mkdir(parents=True)
        (tmp_path / "landing" / f"run={run}" / "df_Customers.csv").write_text(text)
    store = TableStore(spark, str(tmp_path / "tables"))
    dates = {k: dt.date(2026, k, 1) for k in (1, 2, 3)}
    applier = customer_history_applier(spark, store, dates)
    start_run_stream(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"), applier).awaitTermination()
    assert applier.applied() == {1, 2, 3}
    versions = {r.customer_city for r in store.read("silver_customers_standard").where("customer_id = 'c2'").collect()}
    assert versions == {"BROOK", "CREEK"}
