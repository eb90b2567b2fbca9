"""The table store's commit and schema rules, and the CSV reader's binding rules."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.session import stored
from orderlake.sources.csv_load import bronze_load
from orderlake.sources.tables import MissingLoadError, SchemaMismatchError, TableStore


def test_store_commits_guards_and_keeps_loads(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    store.write(a, "t", 1)
    store.write(spark.createDataFrame([(2, "y"), (3, "z")], "id int, v string"), "t", 2)
    with pytest.raises(SchemaMismatchError):
        store.write(spark.createDataFrame([("4", "w")], "id string, v string"), "t", 3)
    assert store.latest_load("t") == 2 and store.read("t").count() == 2
    assert store.read_load("t", 1).count() == 1
    with pytest.raises(MissingLoadError):
        store.read_load("t", 3)
    # Replacing rows and schema together is allowed.
    store.write(spark.createDataFrame([("4", "w")], "id string, v string"), "t", 3, replace_schema=True)
    assert store.read("t").schema["id"].dataType.simpleString() == "string"
    # A rerun of a load replaces it; earlier loads are untouched.
    store.write(spark.createDataFrame([("5", "q")], "id string, v string"), "t", 3, replace_schema=True)
    assert [r.id for r in store.read("t").collect()] == ["5"]
    assert store.read("t", at_or_before=2).count() == 2


def test_stored_ids_take_little_more_than_their_digits_hold(spark, tmp_path):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id")).coalesce(1)
    paths = [TableStore(spark, str(tmp_path / "tables")).write(ids, "ids", 1), *stored(ids, "ids").inputFiles()]
    for path in (Path(p.removeprefix("file://")) for p in paths):
        files = path.glob("part-*") if path.is_dir() else [path]
        assert sum(f.stat().st_size for f in files) < 20_000 * 22  # 16 bytes of information each, in 32 digits


def test_uncommitted_attempts_are_never_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(1,)], "id int"), "t", 1)
    partial = f"{store.table_path('t')}/load=000002/attempt=9999999999999-stopped"
    (spark.createDataFrame([(9,)], "id int").write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial))
    assert store.latest_load("t") == 1
    assert [r.id for r in store.read("t").collect()] == [1]


def test_csv_binds_by_position_and_applies_field_rules(spark, tmp_path):
    # Made-up order lines: a quoted comma, padding, a short line, a long line and junk money.
    text = (
        "a,b,c,d,e\n"
        'o1,"p,1",s1,12.50,1\n'
        "o2, p2 ,s2,12,50\n"
        "o3,p3\n"
        "o4,p4,s4,1e5,NaN,extra,fields\n"
        ",,,-3.25,\n"
    )
    path = tmp_path / "df_OrderItems.csv"
    path.write_text(text)
    at = dt.datetime(2026, 1, 1, 2)
    df = bronze_load(spark, str(path), "shop_order_items", at)
    rows = [tuple(r) for r in df.select("order_id", "product_id", "seller_id", "price", "shipping_charges").collect()]
    assert rows == [
        ("o1", "p,1", "s1", 12.5, 1.0),
        ("o2", " p2 ", "s2", 12.0, 50.0),
        ("o3", "p3", None, None, None),
        ("o4", "p4", "s4", None, None),
        (None, None, None, -3.25, None),
    ]
    assert df.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1
    assert df.first().source_file.endswith("df_OrderItems.csv")
