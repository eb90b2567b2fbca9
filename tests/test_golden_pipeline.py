"""Three small loads run from landing CSV to gold through the scheduled run.

The rows are made up for the test: padding, a duplicate, a leading-zero zip, NULL keys,
an unknown customer and product, an item without an order, an order without items,
a bad timestamp, a split payment and an unpaid order.
"""

import datetime as dt

import pytest

from orderlake.plans.stages import Run, scheduled_refresh_run
from orderlake.sources.tables import TableStore
from tests.compare import rows_of, same_rows, spark_rows

CUSTOMERS = """customer_id,customer_zip_code_prefix,customer_city,customer_state
c1,01001, alton ,aa
c1,01001,ALTON,AA
c2,2002,brook,bb
c3,3003,,cc
,9999,nowhere,zz
"""
ITEMS = """order_id,product_id,seller_id,price,shipping_charges
o1,p1,s1,100.00,10.00
o1,p2,s1,50.00,5.00
o2,p2,s2,980.00,20.00
o3,p3,s2,30.00,3.00
o4,p9,s1,40.00,4.00
o5,p1,s1,20.00,2.00
o9,p1,s1,999.00,9.00
"""
ORDERS = """order_id,customer_id,order_purchase_timestamp,order_approved_at
o1,c1,2023-12-30 10:00:00,2023-12-30 11:00:00
o2,c2,2023-12-30 23:59:59,
o3,c3,2023-12-31 00:00:00,
o4,c9,2023-12-31 12:00:00,
o5,c2,not-a-time,
o6,c1,2023-12-31 13:00:00,
"""
PAYMENTS = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,card,3,150.00
o1,2,voucher,1,15.00
o2,1,card,1,1000.00
o4,1,wallet,1,44.00
o5,1,card,1,22.00
"""
PRODUCTS = """product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1, toys ,100,10,10,10
p1,TOYS,100,10,10,10
p2,books,heavy,20,2,15
p3,,50,5,5,5
,ghost,1,1,1,1
"""


def _load2():
    customers = CUSTOMERS.replace(" alton ", "cedar").replace("ALTON", "cedar").replace("c3,3003,,cc", "c3,3003,dell,cc")
    customers += "c4,4004,elm,ee\n"
    items = ITEMS.replace("o3,p3,s2,30.00", "o3,p3,s2,35.00") + "o7,p1,s1,60.00,6.00\n"
    orders = ORDERS + "o7,c4,2024-01-01 09:00:00,\n"
    payments = PAYMENTS + "o7,1,card,1,66.00\n"
    return customers, items, orders, payments


def _write_run(root, k, customers, items, orders, payments):
    folder = root / f"run={k:04d}"
    folder.mkdir(parents=True)
    files = {}
    for table, name, text in (
        ("crm_customers", "df_Customers.csv", customers),
        ("shop_order_items", "df_OrderItems.csv", items),
        ("shop_orders", "df_Orders.csv", orders),
        ("shop_payments", "df_Payments.csv", payments),
    ):
        (folder / name).write_text(text)
        files[table] = str(folder / name)
    return files


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    (root / "df_Products.csv").write_text(PRODUCTS)
    loads = [(CUSTOMERS, ITEMS, ORDERS, PAYMENTS), _load2(), _load2()]
    store = TableStore(spark, str(tmp_path_factory.mktemp("lake")))
    states = {}
    for k, texts in enumerate(loads, start=1):
        files = _write_run(root, k, *texts)
        files["catalog_products"] = str(root / "df_Products.csv")
        run = Run(k, dt.date(2024, 1, k), dt.datetime(2024, 1, k, 2), files)
        scheduled_refresh_run(spark, store, run)
        states[k] = {t: spark_rows(store.read(t, at_or_before=k)) for t in
                     ("silver_orders", "silver_customers", "gold_category", "gold_customer_city", "gold_orders")}
    return states


T = dt.datetime


def test_fact_after_each_load(golden):
    same_rows(golden[1]["silver_orders"], rows_of([
        ("o1", "c1", "p1", 100.0, 10.0, 165.0, T(2023, 12, 30, 10)),
        ("o1", "c1", "p2", 50.0, 5.0, 165.0, T(2023, 12, 30, 10)),
        ("o2", "c2", "p2", 980.0, 20.0, 1000.0, T(2023, 12, 30, 23, 59, 59)),
        ("o3", "c3", "p3", 30.0, 3.0, None, T(2023, 12, 31)),
        ("o4", None, None, 40.0, 4.0, 44.0, T(2023, 12, 31, 12)),
        ("o5", "c2", "p1", 20.0, 2.0, 22.0, None),
    ]))
    assert len(golden[2]["silver_orders"]) == 8
    assert len(golden[3]["silver_orders"]) == 9
    assert [r[3] for r in golden[2]["silver_orders"] if r[0] == "o3"] == [35.0]
    assert sum(1 for r in golden[3]["silver_orders"] if r[0] == "o4") == 3


def test_customer_history_after_three_loads(golden):
    d = dt.date
    same_rows(golden[3]["silver_customers"], rows_of([
        ("c1", "ALTON", "AA", d(2024, 1, 1), d(2024, 1, 2), False),
        ("c1", "CEDAR", "AA", d(2024, 1, 3), None, True),
        ("c2", "BROOK", "BB", d(2024, 1, 1), None, True),
        ("c3", None, "CC", d(2024, 1, 1), None, True),
        ("c4", "ELM", "EE", d(2024, 1, 2), None, True),
    ]))


def test_gold_tables_per_load(golden):
    books = ("BOOKS", 1030.0, 25.0, 1165.0)
    same_rows(golden[1]["gold_category"], [books, ("TOYS", 120.0, 12.0, 187.0), ("UNKOWN", 30.0, 3.0, None)])
    for k in (2, 3):
        same_rows(golden[k]["gold_category"], [books, ("TOYS", 180.0, 18.0, 253.0), ("UNKOWN", 35.0, 3.0, None)])
    alton, brook = ("ALTON", 150.0, 15.0, 330.0), ("BROOK", 1000.0, 22.0, 1022.0)
    same_rows(golden[1]["gold_customer_city"], [(None, 30.0, 3.0, None), alton, brook])
    same_rows(golden[2]["gold_customer_city"], [(None, 35.0, 3.0, None), alton, brook, ("ELM", 60.0, 6.0, 66.0)])
    same_rows(golden[3]["gold_customer_city"], [(None, 35.0, 3.0, None), alton, brook,
                                                ("CEDAR", 150.0, 15.0, 330.0), ("ELM", 60.0, 6.0, 66.0)])
    d = dt.date
    base = [(None, 20.0, 2.0, 22.0), (d(2023, 12, 30), 1130.0, 35.0, 1330.0)]
    same_rows(golden[1]["gold_orders"], rows_of(base + [(d(2023, 12, 31), 70.0, 7.0, 44.0)]))
    same_rows(golden[2]["gold_orders"], rows_of(base + [(d(2023, 12, 31), 115.0, 11.0, 88.0),
                                                        (d(2024, 1, 1), 60.0, 6.0, 66.0)]))
    same_rows(golden[3]["gold_orders"], rows_of(base + [(d(2023, 12, 31), 155.0, 15.0, 132.0),
                                                        (d(2024, 1, 1), 60.0, 6.0, 66.0)]))


def test_header_only_items_on_first_load_stops_at_the_gate(spark, tmp_path):
    from orderlake.operators.quality import QualityGateError

    root = tmp_path / "landing"
    (tmp_path / "df_Products.csv").write_text(PRODUCTS)
    files = _write_run(root, 1, CUSTOMERS, ITEMS.splitlines()[0] + "\n", ORDERS, PAYMENTS)
    files["catalog_products"] = str(tmp_path / "df_Products.csv")
    store = TableStore(spark, str(tmp_path / "lake"))
    with pytest.raises(QualityGateError):
        scheduled_refresh_run(spark, store, Run(1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 2), files))
    # The checks follow the writes: the empty fact is stored, gold is never written.
    assert store.read("silver_orders").count() == 0
    assert not store.exists("gold_category")
