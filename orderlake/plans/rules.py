"""A declared list of data rules over the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.quality import duplicate_keys
from orderlake.session import stored
from orderlake.sources.tables import TableStore


@dataclass(frozen=True)
class Rule:
    """One rule for a column of a stored table.

    ``kind`` is ``not_null``, ``unique``, ``one_of`` (``value``: the allowed values),
    ``at_least`` (``value``: the least allowed) or ``exists_in`` (``value``: the table and
    column that must hold the value). All but ``not_null`` skip NULLs.
    """

    table: str
    column: str
    kind: str
    value: Any = None

    @property
    def failed_table(self) -> str:
        """The table that keeps the rows breaking this rule."""
        return f"{self.table}_{self.column}_{self.kind}"


DEFAULT_RULES = (
    Rule("bronze_customers", "customer_id", "unique"),
    Rule("bronze_order_items", "order_id", "exists_in", ("bronze_orders", "order_id")),
    Rule("bronze_payments", "payment_type", "one_of", ("card", "bank_transfer", "voucher", "wallet", "other")),
    Rule("silver_products", "product_category_name", "not_null"),
    Rule("silver_orders", "item_revenue", "at_least", 0),
)


def failing_rows(store: TableStore, rule: Rule) -> DataFrame:
    """The rows of the rule's table that break it, in full and with their repeats."""
    rows, value = store.read(rule.table), F.col(rule.column)
    match rule.kind:
        case "not_null":
            return rows.where(value.isNull())
        case "one_of":
            return rows.where(~value.isin(*rule.value))
        case "at_least":
            return rows.where(value < rule.value)
        case "unique":
            # Stored, so that Spark can split the join of a value with very many rows.
            repeated = stored(duplicate_keys(rows.where(value.isNotNull()), [rule.column]).select(rule.column), "repeated")
            return rows.join(repeated, rule.column, "left_semi")
        case "exists_in":
            table, column = rule.value
            known = stored(store.read(table).select(F.col(column).alias(rule.column)).distinct(), "known")
            return rows.where(value.isNotNull()).join(known, rule.column, "left_anti")
    raise ValueError(f"unknown kind of rule: {rule.kind!r}")


def check_rules(store: TableStore, failed: TableStore, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Evaluate every rule, whichever fail, and keep the failing rows with their rule in ``failed``.

    Returns (table_name, column_name, rule, failed_rows, passed), one row per rule.
    """
    if len({r.failed_table for r in rules}) < len(rules):
        raise ValueError("two rules of one kind name the same column")
    report = []
    for rule in rules:
        rows = failing_rows(store, rule).withColumn("failed_rule", F.lit(f"{rule.column} {rule.kind}"))
        load = store.latest_load(rule.table)
        failed.write(rows, rule.failed_table, load, replace_schema=True)
        names = {"table_name": rule.table, "column_name": rule.column, "rule": rule.kind}
        count = failed.read_load(rule.failed_table, load).agg(F.count(F.lit(1)).alias("failed_rows"))
        report.append(count.select(*(F.lit(v).alias(c) for c, v in names.items()), "failed_rows", (F.col("failed_rows") == 0).alias("passed")))
    return reduce(DataFrame.unionAll, report)
