"""Property tests of the merges and reports on random small inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orderlake.jobs import history as H
from orderlake.jobs import reports as Rp
from orderlake.operators.merge import scd2_merge, upsert
from tests.compare import same_rows, spark_rows

FACT = "order_id string, product_id string, item_revenue double"
SNAP = "customer_id string, customer_city string, customer_state string"


def _fact_rows(rng, n, null_keys=True):
    rows = []
    for _ in range(n):
        o = rng.choice(["o1", "o2", "o3", "o4", None] if null_keys else ["o1", "o2", "o3", "o4"])
        p = rng.choice(["p1", "p2", "p3", None] if null_keys else ["p1", "p2", "p3"])
        rows.append((o, p, float(rng.randint(1, 9))))
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_upsert_is_idempotent_for_unique_keys(spark, seed):
    rng = random.Random(seed)
    target = spark.createDataFrame(_fact_rows(rng, 12), FACT)
    keys = {}
    for o, p, v in _fact_rows(rng, 10, null_keys=False):
        keys[(o, p)] = v
    source = spark.createDataFrame([(o, p, v) for (o, p), v in keys.items()], FACT)
    once = upsert(target, source, ["order_id", "product_id"])
    twice = upsert(once, source, ["order_id", "product_id"])
    same_rows(spark_rows(once), spark_rows(twice))
    # Every stored row survives: the merge never deletes.
    assert once.count() >= target.count()


def _snapshot(spark, rng, d):
    rows = [(f"c{i}", rng.choice(["A", "B", None]), rng.choice(["X", None]))
            for i in range(8) if rng.random() < 0.8]
    return spark.createDataFrame(rows, SNAP).select(
        "*", F.lit(d).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"))


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("standard", [False, True])
def test_history_invariants(spark, seed, standard):
    rng = random.Random(seed)
    days = [dt.date(2026, m, 1) for m in range(1, 6)]
    dim = _snapshot(spark, rng, days[0])
    opts = dict(reopen="same_run", null_safe=True) if standard else {}
    for d in days[1:]:
        before = spark_rows(dim.where("NOT is_current"))
        dim = spark.createDataFrame(scd2_merge(dim, _snapshot(spark, rng, d), d, **opts).collect(), dim.schema)
        after = spark_rows(dim.where("NOT is_current"))
        assert all(r in after for r in before), "a closed row changed"
        assert dim.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n > 1").isEmpty()
        assert dim.where("end_date < start_date").isEmpty()
    if standard:
        rows = sorted(spark_rows(dim), key=lambda r: (r[0], r[3]))
        for a, b in zip(rows, rows[1:]):
            if a[0] == b[0]:
                assert a[4] == b[3], "versions must chain end to start"


def test_daily_revenue_sums_to_fact_revenue(spark, sf01):
    total = H.gold_daily_revenue(spark, sf01).agg(F.sum("total_revenue")).first()[0]
    fact = H.order_fact_upsert_history(spark, sf01).agg(F.sum("item_revenue")).first()[0]
    assert total == pytest.approx(fact, rel=1e-9)


@pytest.mark.parametrize("name", ["category_city_revenue", "monthly_cohort_retention", "top_sellers_per_category"])
def test_results_do_not_depend_on_partitioning(spark, sf01, name):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(spark_rows(getattr(Rp, name)(spark, sf01)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    same_rows(results[0], results[1])
