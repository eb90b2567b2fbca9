"""Stored tables that are withdrawn, erased from, kept by month or published per run."""

import datetime as dt
import threading
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from orderlake.jobs import audits, history
from orderlake.operators.merge import AmbiguousMergeError
from orderlake.plans.backfill import backfill_purchase_dates
from orderlake.plans.erasure import FilesLeftError, erase_customers
from orderlake.plans.monthly import MonthlyFact
from orderlake.plans.retention import keep_latest_loads
from orderlake.plans.rules import Rule, check_rules
from orderlake.plans.stages import GOLD_TABLES, SILVER_TABLES, Run, scheduled_refresh_run, withdraw_run
from orderlake.sources.csv_by_header import MissingColumnError, append_by_header, appended_rows
from orderlake.sources.tables import MissingLoadError, TableStore
from tests import brute
from tests.compare import assert_matches_sql, duck, rows_of, same_rows, spark_rows
from tests.test_golden_pipeline import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, _load2, _write_run


@pytest.fixture(params=["sf0.001", "odd"])
def data(request, sf001, odd):
    return {"sf0.001": sf001, "odd": odd}[request.param]


def test_sales_mart_matches_sql_and_shares_add_up(spark, data):
    mart = history.sales_mart_point_in_time(spark, data)
    assert_matches_sql(mart, data, history.SALES_MART_POINT_IN_TIME_SQL)
    paid = mart.where("payment_share is not null").groupBy("order_id", "run_no").sum("payment_share")
    totals = duck(data).execute(history.PAYMENTS_PER_ORDER_SQL.replace("WHERE run_no = (SELECT max(run_no) FROM extract_runs) GROUP BY", "GROUP BY run_no,").replace("SELECT order_id, sum", "SELECT order_id, run_no, sum")).fetchall()
    totals = {(o, r): t for o, r, t in totals}
    assert all(abs(totals[o, r] - share) < 1e-6 for o, r, share in map(tuple, paid.collect()))


def test_catalog_changes_match_sql(spark, data):
    assert_matches_sql(audits.product_catalog_changes(spark, data), data, audits.PRODUCT_CATALOG_CHANGES_SQL)


def test_fact_by_month_equals_the_whole_fact(spark, data):
    fact, report = history._monthly_replay(spark, data)
    final, states, _ = brute.fact_replay(data)
    same_rows(spark_rows(fact.read().drop("month")), rows_of(final))
    rows = report.collect()
    assert {r.run_no for r in rows} == set(states)
    month = lambda r: r[6] and dt.date(r[6].year, r[6].month, 1)
    for k, state in states.items():
        counts = Counter(map(month, state))
        assert all(r.row_count == counts[r.month] for r in rows if r.run_no == k)
    assert sum(r.rows_inserted for r in rows) == len(final)


FACT = "order_id string, customer_id string, product_id string, item_revenue double, shipping_charges double, total_payment_value double, order_ts timestamp"


def test_a_run_leaves_the_files_of_other_months_alone(spark, tmp_path):
    row = lambda order, product, price, *day: (order, "c", product, price, 1.0, None, dt.datetime(*day) if day else None)
    first = spark.createDataFrame([row("o1", "p", 1.0, 2026, 1, 5), row("o2", "p", 2.0, 2026, 2, 5), row("o3", "p", 3.0, 2026, 3, 5), row("o4", None, 4.0)], FACT)
    second = spark.createDataFrame([row("o2", "p", 9.0, 2026, 3, 1), row("o4", None, 4.0)], FACT)
    fact = MonthlyFact(TableStore(spark, str(tmp_path)), first.schema)
    report = lambda df: {tuple(r)[1:] for r in df.collect()}
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    assert report(fact.merge_run(first, 1)) == {(m, 1, 0, 1) for m in (jan, feb, mar, None)}
    january = lambda: {(f, f.stat().st_mtime_ns) for f in Path(fact.path).glob("month=2026-01-01/*")}
    before = january()
    expected = {(feb, 0, 0, 0), (mar, 0, 1, 2), (None, 1, 0, 2)}
    assert report(fact.merge_run(second, 2)) == expected
    stored = Counter(map(tuple, fact.read().collect()))
    assert january() == before and stored.total() == 5
    # Running the same run again, as after a stop, changes nothing.
    assert report(fact.merge_run(second, 2)) == expected
    assert Counter(map(tuple, fact.read().collect())) == stored and january() == before


def test_categories_by_run_match_a_plain_replay(spark, data):
    _, states, _ = brute.fact_replay(data, brute.OWN_CATALOGS)
    dims = defaultdict(dict)
    exports = brute.OWN_CATALOGS.split("SELECT o.run_no")[0].rstrip().rsplit("pay AS", 1)[0].rstrip().rstrip(",")
    for run, product, category in duck(data).execute(exports + " SELECT run_no, product_id, product_category_name FROM products_dim").fetchall():
        dims[run][product] = category
    expected = []
    for run, rows in states.items():
        sums = defaultdict(lambda: [None] * 3)
        for r in rows:
            if r[2] in dims[run]:
                total = sums[dims[run][r[2]] or "UNKOWN"]
                for i, value in enumerate(r[3:6]):
                    total[i] = total[i] if value is None else (total[i] or 0.0) + value
        expected += [(run, category, *total) for category, total in sums.items()]
    same_rows(spark_rows(history.category_revenue_by_run(spark, data)), expected)


def test_payment_reconciliation_matches_a_plain_comparison(spark, data):
    _, states, _ = brute.fact_replay(data)
    con, expected, fact = duck(data), [], []
    for (run,) in con.execute("SELECT run_no FROM extract_runs ORDER BY 1").fetchall():
        fact = states.get(run, fact)
        of_order = defaultdict(list)
        for r in fact:
            of_order[r[0]].append(r[5])
        parsed = history.PAYMENTS_PER_ORDER_SQL.split("SELECT order_id, sum(payment_value)")[0]
        paid = dict(con.execute(f"{parsed} SELECT order_id, sum(payment_value) FROM payments_p WHERE run_no = {run} GROUP BY 1").fetchall())
        orders = {o for (o,) in con.execute(f"{parsed} SELECT order_id FROM orders_p WHERE run_no = {run}").fetchall()}
        for order in (orders | paid.keys()) - {None}:
            total = paid.get(order)
            stored = of_order.get(order, [])
            differing = sum((v is None) != (total is None) or v is not None and abs(v - total) > 0.005 for v in stored)
            if differing or order in paid and not stored:
                expected.append((run, order, "drifted" if differing else "not_in_fact", total, len(stored), differing))
    same_rows(spark_rows(history.fact_payment_reconciliation(spark, data)), expected)


def test_changes_of_each_run_add_up_to_the_stored_fact(spark, data):
    states = brute.fact_replay(data)[1]
    cents = lambda r: tuple(f"{v:.2f}" if isinstance(v, float) else v for v in r)
    feed, copies = defaultdict(Counter), Counter()
    for run, *row, change in spark_rows(history.order_fact_change_feed(spark, data)):
        assert change != 0 and cents(row) not in feed[run]
        feed[run][cents(row)] = change
    assert set(feed) <= set(states)
    for run, state in states.items():
        copies.update(feed[run])
        assert {row: n for row, n in copies.items() if n} == Counter(map(cents, rows_of(state)))


@pytest.fixture(scope="module")
def three_runs(tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    (root / "df_Products.csv").write_text(PRODUCTS)
    runs = []
    for k, texts in enumerate([(CUSTOMERS, ITEMS, ORDERS, PAYMENTS), _load2(), _load2()], start=1):
        files = _write_run(root, k, *texts) | {"catalog_products": str(root / "df_Products.csv")}
        runs.append(Run(k, dt.date(2024, 1, k), dt.datetime(2024, 1, k, 2), files))
    return runs


def _refreshed(spark, path, runs) -> TableStore:
    store = TableStore(spark, str(path))
    for run in runs:
        scheduled_refresh_run(spark, store, run)
    return store


def test_a_withdrawn_run_never_happened(spark, tmp_path, three_runs):
    first, second, third = three_runs
    store, without = _refreshed(spark, tmp_path / "all", three_runs), _refreshed(spark, tmp_path / "two", [first, third])
    before = {t: store.committed(t)[1] for t in SILVER_TABLES}
    store.register_views()
    withdraw_run(spark, store, 2, three_runs)
    for table in (*SILVER_TABLES, *GOLD_TABLES):
        same_rows(spark_rows(store.read(table)), spark_rows(without.read(table)))
        with pytest.raises(MissingLoadError):
            store.read_load(table, 2)
    assert {t: store.committed(t)[1] for t in SILVER_TABLES} == before
    store.register_views()
    with pytest.raises(AnalysisException):
        spark.sql("SELECT * FROM silver_orders_load_2")
    state = {t: store.committed(t) for t in store.names()}
    withdraw_run(spark, store, 2, three_runs)
    assert {t: store.committed(t) for t in store.names()} == state


def test_erased_customers_are_in_no_file(spark, tmp_path, three_runs):
    store = _refreshed(spark, tmp_path, three_runs)
    request = spark.createDataFrame([("c1",), (None,), ("c1",), ("C2",)], "customer_id string")
    sales = {t: spark_rows(store.read(t)) for t in ("gold_category", "gold_orders")}
    got = {tuple(r) for r in erase_customers(store, request).collect()}
    expected = {("bronze_customers", k, n, 0) for k, n in ((1, 2), (2, 2), (3, 2))} | {("silver_customers", k, n, 0) for k, n in ((1, 1), (2, 1), (3, 2))}
    assert got == expected | {(t, k, 0, 2) for t in ("bronze_orders", "silver_orders") for k in (1, 2, 3)}
    for table in ("bronze_customers", "silver_customers", "bronze_orders", "silver_orders"):
        for attempt in (tmp_path / table).glob("load=*/attempt=*"):
            assert spark.read.parquet(str(attempt)).where("customer_id = 'c1'").isEmpty()
    assert {t: spark_rows(store.read(t)) for t in sales} == sales
    assert {r.city for r in store.read("gold_customer_city").collect()} == {None, "BROOK", "ELM"}
    assert erase_customers(store, request).count() == 0
    # A store that did not write the files rewrites every load, deletes nothing and says what is left.
    later = TableStore(spark, str(tmp_path))
    with pytest.raises(FilesLeftError, match="silver_customers"):
        erase_customers(later, spark.createDataFrame([("c2",)], "customer_id string"))
    assert later.read("silver_customers").where("customer_id = 'c2'").isEmpty()


def test_old_loads_go_and_later_refreshes_are_the_same(spark, tmp_path, three_runs):
    first, second, third = three_runs
    store, whole = _refreshed(spark, tmp_path / "kept", [first, second]), _refreshed(spark, tmp_path / "all", three_runs)
    report = keep_latest_loads(store, keep=1).collect()
    assert len(report) == 22 and all(r.removed == (r.load_no == 1) for r in report)
    assert all(r.row_count == whole.read_load(r.table_name, r.load_no).count() for r in report)
    assert not list((tmp_path / "kept").glob("*/load=000001/attempt=*/part-*"))
    with pytest.raises(MissingLoadError):
        store.read_load("silver_orders", 1)
    assert not any(r.removed for r in keep_latest_loads(store, keep=1).collect())
    scheduled_refresh_run(spark, store, third)
    for table in (*SILVER_TABLES, *GOLD_TABLES):
        same_rows(spark_rows(store.read(table)), spark_rows(whole.read(table)))
    with pytest.raises(ValueError):
        keep_latest_loads(store, keep=0)


def test_a_backfill_brings_in_what_a_failed_merge_kept_out(spark, tmp_path, three_runs):
    customers, items, orders, payments = _load2()
    files = _write_run(tmp_path / "landing", 2, customers, items + "o2,p2,s2,990.00,20.00\n", orders, payments)
    second = Run(2, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 2), files | {"catalog_products": three_runs[0].files["catalog_products"]})
    store = _refreshed(spark, tmp_path / "tables", three_runs[:1])
    with pytest.raises(AmbiguousMergeError):
        scheduled_refresh_run(spark, store, second)
    dates = dt.date(2023, 12, 30), dt.date(2024, 1, 1)
    report = {tuple(r) for r in backfill_purchase_dates(spark, store, *dates).collect()}
    assert report == {(dates[0], 2, 3, 4, 1130.0, 2120.0), (dt.date(2023, 12, 31), 2, 2, 2, 70.0, 75.0), (dates[1], 1, 0, 1, 0.0, 60.0)}
    fact = spark_rows(store.read("silver_orders"))
    assert Counter(r[0] for r in fact) == {"o1": 2, "o2": 2, "o3": 1, "o4": 1, "o5": 1, "o7": 1}
    assert {r.order_date: r.total_revenue for r in store.read("gold_orders").collect()}[dates[1]] == 60.0
    again = backfill_purchase_dates(spark, store, *dates).collect()
    assert len(again) == 3 and all(r.rows_before == r.rows_after and r.revenue_before == r.revenue_after for r in again)
    same_rows(spark_rows(store.read("silver_orders")), fact)


def test_fields_bind_by_header_name(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))

    def load(run, text):
        (tmp_path / f"{run}.csv").write_text(text)
        append_by_header(store, str(tmp_path / f"{run}.csv"), "shop_orders", "orders", run, required=["order_id"])

    load(1, "order_id,customer_id,order_purchase_timestamp,order_approved_at\no1,c1,2024-01-01 10:00:00,bad\n")
    load(2, "CHANNEL,Order_Purchase_Timestamp,ORDER_ID\n web,2024-01-02 10:00:00,o2\n web,2024-01-02 10:00:00,o2\n")
    with pytest.raises(MissingColumnError):
        load(3, "id,customer_id\no3,c3\n")
    rows = appended_rows(store, "orders").select("run_no", "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at", "channel")
    moved = (2, "o2", None, dt.datetime(2024, 1, 2, 10), None, " web")
    assert sorted(map(tuple, rows.collect())) == [(1, "o1", "c1", dt.datetime(2024, 1, 1, 10), None, None), moved, moved]


def test_rules_keep_every_failing_row(spark, tmp_path):
    store, failed = TableStore(spark, str(tmp_path / "tables")), TableStore(spark, str(tmp_path / "failed"))
    store.write(spark.createDataFrame([("a", 1.0), ("a", -1.0), ("a", -1.0), ("A", 0.0), (None, None), (None, 2.0)], "k string, v double"), "t", 1)
    store.write(spark.createDataFrame([("a",), (None,)], "id string"), "known", 1)
    rules = [Rule("t", "k", "unique"), Rule("t", "k", "not_null"), Rule("t", "k", "one_of", ["A", "b"]), Rule("t", "v", "at_least", 0),
             Rule("t", "k", "exists_in", ("known", "id")), Rule("known", "id", "unique")]
    report = {(r.table_name, r.column_name, r.rule): (r.failed_rows, r.passed) for r in check_rules(store, failed, rules).collect()}
    expected = [(3, False), (2, False), (3, False), (2, False), (1, False), (0, True)]
    assert report == {(r.table, r.column, r.kind): e for r, e in zip(rules, expected)}
    kept = failed.read("t_v_at_least").collect()
    assert [(r.k, r.v, r.failed_rule) for r in kept] == [("a", -1.0, "v at_least")] * 2
    with pytest.raises(ValueError):
        check_rules(store, failed, [Rule("t", "k", "odd")])
    with pytest.raises(ValueError):
        check_rules(store, failed, rules[:1] * 2)
