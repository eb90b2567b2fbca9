"""Gold marts, the keyed upsert and the quality gates on a small hand-built load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import marts as M
from orderlake.operators import quality as Q
from orderlake.operators.merge import AmbiguousMergeError, ambiguous_keys, merge_or_fail, split_by_match, upsert
from tests.compare import rows_of, same_rows, spark_rows

FACT = "order_id string, customer_id string, product_id string, item_revenue double, " \
       "shipping_charges double, total_payment_value double, order_ts timestamp"
T = dt.datetime
LOAD1 = [
    ("o1", "c1", "p1", 100.0, 10.0, 165.0, T(2023, 12, 30, 10)),
    ("o1", "c1", "p2", 50.0, 5.0, 165.0, T(2023, 12, 30, 10)),
    ("o2", "c2", "p2", 980.0, 20.0, 1000.0, T(2023, 12, 30, 23, 59, 59)),
    ("o3", "c3", "p3", 30.0, 3.0, None, T(2023, 12, 31, 0)),
    ("o4", None, None, 40.0, 4.0, 44.0, T(2023, 12, 31, 12)),
    ("o5", "c2", "p1", 20.0, 2.0, 22.0, None),
]


@pytest.fixture
def fact(spark):
    return spark.createDataFrame(LOAD1, FACT)


@pytest.fixture
def products(spark):
    return spark.createDataFrame([("p1", "TOYS"), ("p2", "BOOKS"), ("p3", None)],
                                 "product_id string, product_category_name string")


@pytest.fixture
def customers(spark):
    return spark.createDataFrame([("c1", "ALTON"), ("c2", "BROOK"), ("c3", None)],
                                 "customer_id string, customer_city string")


@pytest.mark.parametrize("exact", [False, True])
def test_gold_category(fact, products, exact):
    got = spark_rows(M.gold_category(fact, products, exact=exact))
    same_rows(got, [("BOOKS", 1030.0, 25.0, 1165.0), ("TOYS", 120.0, 12.0, 187.0), ("UNKOWN", 30.0, 3.0, None)])


def test_gold_city_and_low_revenue(fact, customers):
    city = M.gold_customer_city(fact, customers)
    same_rows(spark_rows(city), [(None, 30.0, 3.0, None), ("ALTON", 150.0, 15.0, 330.0),
                                 ("BROOK", 1000.0, 22.0, 1022.0)])
    same_rows(spark_rows(M.low_revenue_cities(city)), [("ALTON", 150.0), (None, 30.0)])


def test_gold_orders_and_allocation(fact):
    same_rows(spark_rows(M.gold_orders(fact)), rows_of([
        (None, 20.0, 2.0, 22.0), (dt.date(2023, 12, 30), 1130.0, 35.0, 1330.0),
        (dt.date(2023, 12, 31), 70.0, 7.0, 44.0)]))
    allocated = spark_rows(M.gold_orders(fact, payment="allocated"))
    assert sum(r[3] for r in allocated if r[3] is not None) == pytest.approx(165 + 1000 + 44 + 22)


def test_upsert_updates_inserts_and_reinserts_null_keys(spark, fact):
    load2 = [r if r[0] != "o3" else ("o3", "c3", "p3", 35.0, 3.0, None, r[6]) for r in LOAD1]
    load2.append(("o7", "c4", "p1", 60.0, 6.0, 66.0, T(2024, 1, 1, 9)))
    merged = merge_or_fail(fact, spark.createDataFrame(load2, FACT), ["order_id", "product_id"])
    rows = spark_rows(merged)
    assert len(rows) == 8
    assert sorted(r[3] for r in rows if r[0] == "o3") == [35.0]
    assert sum(1 for r in rows if r[0] == "o4") == 2


def test_upsert_updates_every_matched_duplicate(spark):
    target = spark.createDataFrame([LOAD1[0], LOAD1[0]], FACT)
    source = spark.createDataFrame([("o1", "c1", "p1", 1.0, 1.0, 1.0, None)], FACT)
    assert sorted(spark_rows(upsert(target, source, ["order_id", "product_id"]))) == \
        [("o1", "c1", "p1", 1.0, 1.0, 1.0, None)] * 2


def test_ambiguous_merge_raises(spark, fact):
    source = spark.createDataFrame([LOAD1[2], LOAD1[2]], FACT)
    with pytest.raises(AmbiguousMergeError):
        merge_or_fail(fact, source, ["order_id", "product_id"])
    # Repeated source keys that match no stored row are simply inserted.
    new = spark.createDataFrame([("o8", "c1", "p1", 1.0, 1.0, 1.0, None)] * 2, FACT)
    assert merge_or_fail(fact, new, ["order_id", "product_id"]).count() == 8


def test_quality_checks_and_gates(spark, fact):
    report = {r.check_name: (r.observed, r.passed) for r in Q.fact_checks(fact).collect()}
    assert report == {"not_empty": (6, True), "key_not_null": (0, True), "key_unique": (1, False)}
    Q.dq_gate(Q.fact_checks(fact), ["not_empty", "key_not_null"])
    with pytest.raises(Q.QualityGateError):
        Q.dq_gate(Q.fact_checks(fact))
    empty = fact.limit(0)
    with pytest.raises(Q.QualityGateError):
        Q.dq_gate(Q.dq_all_not_empty({"gold_category": empty, "gold_orders": fact}))
    null_key = spark.createDataFrame([(None, "c1", "p1", 1.0, 1.0, 1.0, None)], FACT)
    assert Q.dq_key_not_null(null_key, "silver_orders").first().passed is False
    of_nulls = {r.check_name: (r.observed, r.passed) for r in Q.fact_checks(null_key.union(null_key)).collect()}
    assert of_nulls == {"not_empty": (2, True), "key_not_null": (2, False), "key_unique": (1, False)}
    of_none = {r.check_name: (r.observed, r.passed) for r in Q.fact_checks(empty).collect()}
    assert of_none == {"not_empty": (0, False), "key_not_null": (0, True), "key_unique": (0, True)}


@pytest.mark.parametrize("seed", range(4))
def test_approval_delay_median_matches_brute_force(spark, seed):
    import datetime as dt
    import math
    import random

    from orderlake.operators.analytics import approval_delay_by_day

    rng = random.Random(seed)
    delays = {day: [rng.choice([0, 30, rng.randint(-600, 90_000)]) for _ in range(rng.randint(1, 40))]
              for day in range(1, 6)}
    noon = {day: dt.datetime(2024, 1, day, 12) for day in delays}
    rows = [(f"{day}-{i}", noon[day], noon[day] + dt.timedelta(seconds=s))
            for day, seconds in delays.items() for i, s in enumerate(seconds)]
    lines = spark.createDataFrame(rows, "order_id string, purchase_ts timestamp, approved_ts timestamp")
    got = {r.day.day: (r.orders, r.median_delay_hours) for r in approval_delay_by_day(lines).collect()}
    assert got == {day: (len(s), sorted(s)[math.ceil(len(s) / 2) - 1] / 3600) for day, s in delays.items()}


def test_a_merge_check_leaves_the_target_in_place(spark):
    source = spark.range(2_000_000).withColumn("id", F.when(F.col("id") < 2, 0).otherwise(F.col("id")))
    plan = ambiguous_keys(spark.range(5_000_000), source, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _moved(df) -> list[str]:
    """The outputs of the plan's shuffles once it has run."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_a_merge_moves_only_the_stored_rows_that_match(spark, tmp_path):
    ids = F.format_string("order-%d", "id").alias("order_id")
    spark.range(50_000).select(ids, F.lit("p1").alias("product_id"), F.col("id").alias("price")).write.parquet(f"{tmp_path}/target")
    target = spark.read.parquet(f"{tmp_path}/target")
    sent = spark.range(49_990, 60_000).select(ids, F.lit("p1").alias("product_id"), F.lit(-1).cast("bigint").alias("price"))
    keys = ["order_id", "product_id"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the target, more than the matches
    try:
        again = sent.unionAll(sent.limit(5))
        assert ambiguous_keys(target, again, keys).count() == 5
        assert "SortMergeJoin" not in ambiguous_keys(target, again, keys)._jdf.queryExecution().executedPlan().toString()
        merged = merge_or_fail(target, sent, keys)
        assert merged.where("price = -1").count() == 10_010 and merged.count() == 60_000
        matched, others = split_by_match(target, sent, keys)
        assert (matched.count(), others.count()) == (10, 49_990)
        assert not _moved(matched) and not _moved(others)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _moved_for_join(df) -> str:
    """The plan below the join of a gold table."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan[plan.index("Join"):]


def test_gold_joins_move_totals_instead_of_fact_rows(spark):
    fact = spark.createDataFrame(
        [("o1", "c1", "p1", 1.0, 2.0, 5.0, None), ("o1", "c1", "p1", 3.0, None, 5.0, None), ("o2", "c1", None, 7.0, None, None, None)],
        "order_id string, customer_id string, product_id string, item_revenue double, shipping_charges double, total_payment_value double, order_ts timestamp")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    versions = spark.createDataFrame([("c1", "BROOK"), ("c1", "CREEK")], "customer_id string, customer_city string")
    for exact in (False, True):
        by_category, by_city = M.gold_category(fact, products, exact=exact), M.gold_customer_city(fact, versions, exact=exact)
        assert [tuple(r) for r in by_category.collect()] == [("toys", 4.0, 2.0, 10.0)]
        assert sorted(map(tuple, by_city.collect())) == [("BROOK", 11.0, 2.0, 10.0), ("CREEK", 11.0, 2.0, 10.0)]
        assert "Aggregate [product_id" in _moved_for_join(by_category) and "Aggregate [customer_id" in _moved_for_join(by_city)
