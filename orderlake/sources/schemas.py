"""Declared load schemas of the five landing files.

Fields bind by position; every field is nullable. The schemas are declared,
never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_zip_code_prefix", IntegerType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

ORDER_ITEMS = _schema(
    ("order_id", StringType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("price", DoubleType()),
    ("shipping_charges", DoubleType()),
)

ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_purchase_timestamp", TimestampType()),
    ("order_approved_at", TimestampType()),
)

PAYMENTS = _schema(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", DoubleType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("product_weight_g", DoubleType()),
    ("product_length_cm", DoubleType()),
    ("product_height_cm", DoubleType()),
    ("product_width_cm", DoubleType()),
)

# Raw extract table -> (declared load schema, landing file name, bronze table).
ENTITIES = {
    "crm_customers": (CUSTOMERS, "df_Customers.csv", "bronze_customers"),
    "shop_orders": (ORDERS, "df_Orders.csv", "bronze_orders"),
    "shop_order_items": (ORDER_ITEMS, "df_OrderItems.csv", "bronze_order_items"),
    "shop_payments": (PAYMENTS, "df_Payments.csv", "bronze_payments"),
    "catalog_products": (PRODUCTS, "df_Products.csv", "bronze_products"),
}


def as_text(schema: StructType) -> StructType:
    """The same fields, positions and names, every one read as text."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def type_name(field: StructField) -> str:
    return field.dataType.simpleString()
