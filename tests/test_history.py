import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.jobs import history as H
from orderlake.operators.merge import scd2_merge
from tests import brute
from tests.compare import rows_of, same_rows, spark_rows

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
SCHEMA = "customer_id string, customer_city string, customer_state string"


def _snap(spark, rows, d):
    return spark.createDataFrame(rows, SCHEMA).select(
        "*",
        F.lit(d).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )


LOAD1 = [("c1", "ALTON", "AA"), ("c2", "BROOK", "BB"), ("c3", None, "CC")]
LOAD2 = [("c1", "CEDAR", "AA"), ("c2", "BROOK", "BB"), ("c3", "DELL", "CC"), ("c4", "ELM", "EE")]


def _three_loads(spark, **opts):
    dim = _snap(spark, LOAD1, D1)
    dim = scd2_merge(dim, _snap(spark, LOAD2, D2), D2, **opts)
    return scd2_merge(dim, _snap(spark, LOAD2, D3), D3, **opts)


def test_deferred_successor_merge_golden(spark):
    got = spark_rows(_three_loads(spark))
    expected = [
        ("c1", "ALTON", "AA", D1, D2, False),
        ("c1", "CEDAR", "AA", D3, None, True),
        ("c2", "BROOK", "BB", D1, None, True),
        ("c3", None, "CC", D1, None, True),
        ("c4", "ELM", "EE", D2, None, True),
    ]
    same_rows(got, rows_of(expected))


def test_standard_merge_golden(spark):
    got = spark_rows(_three_loads(spark, reopen="same_run", null_safe=True))
    expected = [
        ("c1", "ALTON", "AA", D1, D2, False),
        ("c1", "CEDAR", "AA", D2, None, True),
        ("c2", "BROOK", "BB", D1, None, True),
        ("c3", None, "CC", D1, D2, False),
        ("c3", "DELL", "CC", D2, None, True),
        ("c4", "ELM", "EE", D2, None, True),
    ]
    same_rows(got, rows_of(expected))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_deferred_history_matches_brute_force(spark, which, sf01, odd):
    d = {"sf0.01": sf01, "odd": odd}[which]
    got = spark_rows(H.customers_scd2_history(spark, d))
    same_rows(got, rows_of(brute.history(d, standard=False)))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_standard_history_matches_brute_force(spark, which, sf01, odd):
    d = {"sf0.01": sf01, "odd": odd}[which]
    h = H.customers_scd2_history_standard(spark, d)
    same_rows(spark_rows(h), rows_of(brute.history(d, standard=True)))
    # Laws: at most one current row per customer; versions chain end to start.
    assert h.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n > 1").isEmpty()


def test_current_rows_equal_latest_snapshot(spark, sf01):
    from orderlake.jobs.reports import current_customers

    hist = H.customers_scd2_history_standard(spark, sf01).where("is_current").select(
        "customer_id", "customer_city", "customer_state"
    )
    latest = current_customers(spark, sf01).select("customer_id", "customer_city", "customer_state")
    same_rows(spark_rows(hist), spark_rows(latest))


def test_state_city_totals_roll_up_to_city_totals(spark, sf01):
    by_state = H.gold_state_city_revenue(spark, sf01)
    rolled = by_state.groupBy("city").agg(
        F.sum("total_revenue").alias("r"), F.sum("total_shipping_charges").alias("s"),
        F.sum("total_payment").alias("p"))
    same_rows(spark_rows(rolled), spark_rows(H.gold_city_revenue_current(spark, sf01)))
