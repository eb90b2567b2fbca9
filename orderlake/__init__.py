"""orderlake: a Spark-native retail order lakehouse.

The package loads raw marketplace extracts (customers, orders, order lines,
payments and the product catalog) under declared schemas, cleanses them into
dimensions and an item-level order fact, keeps customer history as a type-2
slowly changing dimension, maintains the fact by keyed upsert with readable
per-load snapshots, and reports revenue, shipping and payments with
data-quality gates between the stages.

Everything is expressed with the DataFrame API so Catalyst plans the joins,
aggregations and scans; Python only orchestrates.
"""

__all__ = ["session"]
