"""Raw extracts as delivered, and their parse under the declared load schemas.

Each raw table keeps the delivered text of every field plus ``run_no`` and
``source_file`` (the catalog has neither). ``parsed`` applies the same field
rules as the CSV loads, so analytic jobs can read the extracts directly while
giving the rows exactly the values a bronze load would store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.fields import PARSERS
from orderlake.session import pin_utc
from orderlake.sources.schemas import ENTITIES, type_name

RAW_TABLES = (
    "crm_customers",
    "shop_orders",
    "shop_order_items",
    "shop_payments",
    "catalog_products",
)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw extract table stored as ``<data_dir>/<table>.parquet``."""
    pin_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def parse_fields(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared schema's field rules to the text columns of ``table``.

    Columns outside the declared schema (``run_no``, ``source_file``) pass
    through unchanged, after the declared ones.
    """
    schema = ENTITIES[table][0]
    declared = [f.name for f in schema.fields]
    parsed = [PARSERS[type_name(f)](F.col(f.name)).alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in declared]
    return df.select(*parsed, *extra)


def parsed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw extract table parsed by its declared schema's field rules."""
    return parse_fields(read_raw(spark, data_dir, table), table)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers of every run: order_id, customer_id, purchase and approval time, run_no."""
    return parsed(spark, data_dir, "shop_orders").select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_approved_at").alias("approved_ts"),
        "run_no",
    )


def order_items(spark: SparkSession, data_dir: str, with_line_uid: bool = False) -> DataFrame:
    """Order lines of every run; ``line_uid`` identifies each delivered row.

    The identity is a hash of the file and the row's position in it, so
    identical repeated lines still get their own identity, stable across
    reruns over the same files.
    """
    raw = read_raw(spark, data_dir, "shop_order_items")
    extra = []
    if with_line_uid:
        raw = raw.withColumn(
            "line_uid", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        )
        extra = ["line_uid"]
    return parse_fields(raw, "shop_order_items").select(
        "order_id", "product_id", "seller_id", "price", "shipping_charges", "run_no", *extra
    )


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows of every run, parsed."""
    return parsed(spark, data_dir, "shop_payments").select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "run_no",
    )


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows of every run, parsed."""
    return parsed(spark, data_dir, "crm_customers").select(
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "run_no",
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog, parsed."""
    return parsed(spark, data_dir, "catalog_products")


def catalog_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog as exported for each run, parsed like the catalog itself."""
    return parse_fields(read_raw(spark, data_dir, "catalog_exports"), "catalog_products")


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled runs: run_no, run_date, started_at."""
    return read_raw(spark, data_dir, "extract_runs").select("run_no", "run_date", "started_at")


def run_numbers(spark: SparkSession, data_dir: str) -> list[int]:
    """The scheduled runs in order. The table holds one small row per run."""
    rows = extract_runs(spark, data_dir).select("run_no").orderBy("run_no").collect()
    return [int(r.run_no) for r in rows]


def run_dates(spark: SparkSession, data_dir: str) -> dict[int, object]:
    """Run number -> run date, from the small table of scheduled runs."""
    rows = extract_runs(spark, data_dir).collect()
    return {int(r.run_no): r.run_date for r in rows}


def run_started(spark: SparkSession, data_dir: str) -> dict[int, object]:
    """Run number -> start time, from the small table of scheduled runs."""
    rows = extract_runs(spark, data_dir).collect()
    return {int(r.run_no): r.started_at for r in rows}
