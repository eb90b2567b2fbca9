"""Models trained with Spark MLlib on the order data.

Training and scoring run as distributed Spark jobs; features are built with
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def product_measures(catalog: DataFrame) -> DataFrame:
    """Per product id: the smallest parsed value of each measure over its catalog rows."""
    return (
        catalog.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*[F.min(m).alias(m) for m in MEASURES])
    )


def _features(df: DataFrame) -> DataFrame:
    """Log weight, the three sizes and a flag per missing measure."""
    out = df.withColumn("f_weight", F.log1p(F.col("product_weight_g")))
    for m in MEASURES[1:]:
        out = out.withColumn(f"f_{m}", F.col(m))
    for m in MEASURES:
        out = out.withColumn(f"missing_{m}", F.col(m).isNull().cast("double"))
    return out


def category_imputation(
    products: DataFrame,
    catalog: DataFrame,
    holdout_suffixes: tuple[str, ...] = ("0", "1"),
    num_trees: int = 120,
    max_depth: int = 12,
    seed: int = 7,
) -> DataFrame:
    """Predict categories of products that have none, from weight and dimensions.

    Labelled products whose id ends in one of ``holdout_suffixes`` are held
    out: they are scored but not trained on, so their predictions measure the
    model. Output: product_id, is_holdout, predicted_category (one of the
    categories seen in training) for every unlabelled or held-out product.
    """
    data = _features(products.join(product_measures(catalog), "product_id", "left"))
    suffix = F.substring(F.col("product_id"), -1, 1)
    held = suffix.isin(list(holdout_suffixes))
    labelled = F.col("product_category_name").isNotNull()
    data = data.withColumn("is_holdout", labelled & held)
    train = data.where(labelled & ~held)
    score = data.where(~labelled | held)

    feat_in = ["f_weight", *[f"f_{m}" for m in MEASURES[1:]]]
    imputed = [f"{c}_imp" for c in feat_in]
    indexer = StringIndexer(inputCol="product_category_name", outputCol="label", handleInvalid="keep")
    pipe = Pipeline(
        stages=[
            Imputer(inputCols=feat_in, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=[*imputed, *[f"missing_{m}" for m in MEASURES]], outputCol="features"),
            indexer,
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=seed
            ),
        ]
    )
    model = pipe.fit(train)
    labels = model.stages[2].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = to_name.transform(model.transform(score.withColumn("product_category_name", F.lit(None).cast("string"))))
    return scored.select("product_id", "is_holdout", "predicted_category")


def _weekday_features(df: DataFrame, day_col: str, origin) -> DataFrame:
    out = df.withColumn("t", F.datediff(F.col(day_col), F.lit(origin).cast("date")).cast("double"))
    wd = F.weekday(F.col(day_col))
    for k in range(1, 7):
        out = out.withColumn(f"wd{k}", (wd == k).cast("double"))
    return out


def daily_revenue_forecast(daily: DataFrame, start, horizon_days: int = 28) -> DataFrame:
    """Forecast daily revenue for ``horizon_days`` days from ``start``.

    A linear trend plus a weekday effect, fitted by least squares on the
    daily history (one row per day with sales; days without sales count as
    zero). The forecast is floored at zero. Output: day, weekday (1 = Monday),
    forecast_revenue.
    """
    from pyspark.ml.regression import LinearRegression

    spark = daily.sparkSession
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    history = calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )
    origin = "1970-01-01"
    cols = ["t", *[f"wd{k}" for k in range(1, 7)]]
    assemble = VectorAssembler(inputCols=cols, outputCol="features")
    train = assemble.transform(_weekday_features(history, "day", origin))
    model = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0).fit(train)
    future = spark.range(horizon_days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("day")
    )
    scored = model.transform(assemble.transform(_weekday_features(future, "day", origin)))
    return scored.select(
        "day",
        (F.weekday("day") + 1).cast("int").alias("weekday"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
    )


def _rfm(lines: DataFrame, customers: DataFrame, cutoff) -> DataFrame:
    """Recency, frequency, spend and tenure of each customer as of ``cutoff``."""
    c = F.lit(cutoff).cast("date")
    before = lines.where(F.col("customer_id").isNotNull() & (F.to_date("purchase_ts") < c))
    per_customer = before.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue"),
        F.datediff(c, F.to_date(F.max("purchase_ts"))).alias("recency_days"),
        F.datediff(c, F.to_date(F.min("purchase_ts"))).alias("tenure_days"),
    )
    base = customers.select("customer_id").distinct().join(per_customer, "customer_id", "full")
    return base.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("recency_days", F.lit(9999)).cast("double").alias("recency_days"),
        F.coalesce("tenure_days", F.lit(0)).cast("double").alias("tenure_days"),
    )


def _bought_within(lines: DataFrame, start, days: int) -> DataFrame:
    s = F.lit(start).cast("date")
    d = F.to_date("purchase_ts")
    return (
        lines.where(F.col("customer_id").isNotNull() & (d >= s) & (d < F.date_add(s, days)))
        .select("customer_id").distinct().withColumn("label", F.lit(1.0))
    )


def repeat_purchase_propensity(lines: DataFrame, customers: DataFrame, cutoff, horizon_days: int = 90) -> DataFrame:
    """Probability that each customer buys within ``horizon_days`` after ``cutoff``.

    A logistic regression on recency, frequency, spend and tenure is trained
    one horizon earlier: features as of ``cutoff - horizon``, label whether
    the customer bought before ``cutoff``. It then scores features as of
    ``cutoff``. Output: customer_id, orders, revenue, recency_days, probability.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    train_cut = F.date_sub(F.lit(cutoff).cast("date"), horizon_days)
    train_cut_value = lines.sparkSession.range(1).select(train_cut.alias("d")).first().d
    feats = ["orders", "revenue", "recency_days", "tenure_days"]

    def prepared(cut):
        x = _rfm(lines, customers, cut)
        for f_ in ("revenue", "recency_days", "tenure_days", "orders"):
            x = x.withColumn(f"log_{f_}", F.log1p(F.col(f_)))
        return x

    assemble = VectorAssembler(inputCols=[f"log_{f_}" for f_ in feats], outputCol="features")
    train = assemble.transform(
        prepared(train_cut_value)
        .join(_bought_within(lines, train_cut_value, horizon_days), "customer_id", "left")
        .fillna(0.0, subset=["label"])
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50).fit(train)
    scored = model.transform(assemble.transform(prepared(cutoff)))
    return scored.select(
        "customer_id",
        F.col("orders").cast("bigint").alias("orders"),
        "revenue",
        F.col("recency_days").cast("int").alias("recency_days"),
        vector_to_array("probability")[1].alias("probability"),
    )
