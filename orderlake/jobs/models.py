"""Model jobs: category imputation, a daily revenue forecast and repeat-purchase scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.reports import current_customers, current_lines
from orderlake.operators import models as Mo
from orderlake.operators.analytics import daily_revenue
from orderlake.operators.cleanse import products_dimension
from orderlake.sources import extracts as X


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories predicted for products that have none, and for held-out products."""
    catalog = X.catalog(spark, data_dir)
    return Mo.category_imputation(products_dimension(catalog), catalog)


def _last_run_date(spark: SparkSession, data_dir: str):
    return X.extract_runs(spark, data_dir).agg(F.max("run_date")).first()[0]


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily revenue forecast for the weeks after the last run."""
    daily = daily_revenue(current_lines(spark, data_dir))
    return Mo.daily_revenue_forecast(daily, _last_run_date(spark, data_dir), horizon_days)


def repeat_purchase_propensity(spark: SparkSession, data_dir: str, horizon_days: int = 90) -> DataFrame:
    """Likelihood of each known customer buying within 90 days after the last run date."""
    return Mo.repeat_purchase_propensity(
        current_lines(spark, data_dir), current_customers(spark, data_dir),
        _last_run_date(spark, data_dir), horizon_days,
    )
