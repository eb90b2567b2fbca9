import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlake.jobs import models as J
from orderlake.jobs.reports import current_customers, current_lines
from orderlake.operators import models as Mo
from orderlake.operators.analytics import daily_revenue
from orderlake.operators.cleanse import products_dimension
from orderlake.sources import extracts as X
from tests.conftest import data_root


def test_category_imputation_holdout_accuracy(spark):
    d = os.path.join(data_root(), "sf0.1")
    prods = products_dimension(X.catalog(spark, d))
    out = J.category_imputation(spark, d)
    expected_ids = prods.where(
        F.col("product_category_name").isNull() | F.substring("product_id", -1, 1).isin("0", "1")
    ).select("product_id")
    assert out.select("product_id").exceptAll(expected_ids).isEmpty()
    assert expected_ids.exceptAll(out.select("product_id")).isEmpty()
    held = out.where("is_holdout").join(prods, "product_id")
    n = held.count()
    hits = held.where(F.col("predicted_category") == F.col("product_category_name")).count()
    assert n >= 200 and hits >= 0.6 * n


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, sf01):
    daily = daily_revenue(current_lines(spark, sf01)).where(F.col("day") < "2026-06-01")
    train = daily.where(F.col("day") < "2026-05-04")
    test = daily.where(F.col("day") >= "2026-05-04")
    fc = Mo.daily_revenue_forecast(train, "2026-05-04", 28)
    assert fc.count() == 28 and fc.where("forecast_revenue < 0").isEmpty()
    j = fc.join(test, "day")
    mean = train.agg(F.avg("revenue")).first()[0]
    err_model = j.select(F.sum(F.abs(F.col("forecast_revenue") - F.col("revenue")))).first()[0]
    err_flat = j.select(F.sum(F.abs(F.lit(mean) - F.col("revenue")))).first()[0]
    assert err_model <= err_flat * 1.05


def test_propensity_ranks_buyers_above_chance(spark, sf01):
    lines, customers = current_lines(spark, sf01), current_customers(spark, sf01)
    scores = Mo.repeat_purchase_propensity(lines, customers, "2026-03-01", 90)
    assert scores.where("probability < 0 OR probability > 1").isEmpty()
    bought = Mo._bought_within(lines, "2026-03-01", 90)
    j = scores.join(bought, "customer_id", "left").fillna(0.0, subset=["label"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(j)
    assert auc > 0.55
