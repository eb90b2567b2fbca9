"""Cleansing: deduplication, the customer snapshot and the product dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import normalize_text

UNKNOWN_LABEL = "UNKOWN"  # the fill label of the category table, spelled as stored


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by``.

    A ``row_number() = 1`` filter plans as a window group limit, so each task
    keeps only its best row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with an id, city and state normalised."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        "run_no",
        "customer_id",
        "customer_zip_code_prefix",
        normalize_text("customer_city").alias("customer_city"),
        normalize_text("customer_state").alias("customer_state"),
    )


def snapshot_order() -> list[Column]:
    """The snapshot's tie-break: zip prefix, city, state, ascending with NULLs last."""
    return [
        F.col("customer_zip_code_prefix").asc_nulls_last(),
        F.col("customer_city").asc_nulls_last(),
        F.col("customer_state").asc_nulls_last(),
    ]


def customer_snapshots(customers: DataFrame, runs: DataFrame) -> DataFrame:
    """The cleansed customer snapshot of every run at once.

    ``customers`` holds parsed customer rows with ``run_no``; ``runs`` holds
    ``run_no`` and ``run_date``. Per run: NULL ids are dropped, city and state
    normalised, and one row per id kept, the first by zip prefix, city and
    state ascending with NULLs last. Validity opens on the run date.
    Output: run_no, customer_id, customer_zip_code_prefix, customer_city,
    customer_state, start_date, end_date, is_current.
    """
    first = dedup_first(clean_customers(customers), ["run_no", "customer_id"], snapshot_order())
    # One row per scheduled run: a small, bounded table.
    dates = F.broadcast(runs.select("run_no", F.col("run_date").alias("start_date")))
    return first.join(dates, "run_no", "inner").select(
        "run_no",
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "start_date",
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )


SNAPSHOT_COLUMNS = (
    "customer_id",
    "customer_city",
    "customer_state",
    "start_date",
    "end_date",
    "is_current",
)


def customer_snapshot(snapshots: DataFrame, run_no: int) -> DataFrame:
    """One run's snapshot in the dimension's six columns."""
    return snapshots.where(F.col("run_no") == run_no).select(*SNAPSHOT_COLUMNS)


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """Each customer's snapshot values in the latest run that holds them.

    In the standard type-2 history a changed customer gets its successor in
    the same run, and an unchanged one already equals the snapshot, so these
    are exactly the current rows of that history after the last run. One
    window per customer, ordered by run descending and then by the snapshot's
    own tie-break, gives them in a single shuffle instead of a replay of every
    merge. ``customers`` holds parsed rows with ``run_no``.
    Output: customer_id, customer_city, customer_state, run_no.
    """
    return dedup_first(
        clean_customers(customers), ["customer_id"], [F.col("run_no").desc(), *snapshot_order()]
    ).select("customer_id", "customer_city", "customer_state", "run_no")


def products_dimension(catalog: DataFrame, by_run: bool = False) -> DataFrame:
    """Product id and normalised category, one row per product.

    Several rows of one id keep the smallest normalised category by code
    point; ``min`` skips NULLs, so the category is NULL only when no row has
    one. A plain aggregate, so it combines map-side before the shuffle. With ``by_run``
    each run's export gives its own dimension.
    """
    return (
        catalog.where(F.col("product_id").isNotNull())
        .groupBy(*["run_no"] * by_run, "product_id")
        .agg(F.min(normalize_text("product_category_name")).alias("product_category_name"))
    )


def fill_null_strings(df: DataFrame, label: str = UNKNOWN_LABEL) -> DataFrame:
    """Fill every NULL string column with ``label``; empty strings and other types stay."""
    return df.fillna(label)


def label_missing_category(products: DataFrame, label: str = UNKNOWN_LABEL) -> DataFrame:
    """The product dimension with NULL categories labelled, as the category table reads it.

    Product ids are never NULL in the dimension, so only categories change.
    """
    return fill_null_strings(products.select("product_id", "product_category_name"), label)
