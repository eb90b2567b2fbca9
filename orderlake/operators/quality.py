"""Data-quality checks: one report row per check, and gates that stop a run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("check_name", "table_name", "observed", "passed")


class QualityGateError(RuntimeError):
    """A gated check failed; the data it checked is already stored."""


def _report(df: DataFrame, check: str, table: str, observed, passed) -> DataFrame:
    return df.agg(observed.cast("bigint").alias("observed")).select(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        "observed",
        passed(F.col("observed")).alias("passed"),
    )


def dq_not_empty(df: DataFrame, table: str) -> DataFrame:
    """One report row: the table's row count, passing when positive."""
    return _report(df, "not_empty", table, F.count(F.lit(1)), lambda o: o > 0)


def dq_key_not_null(df: DataFrame, table: str, key: str = "order_id") -> DataFrame:
    """One report row: rows whose key is NULL, passing when none."""
    return _report(df, "key_not_null", table, F.count_if(F.col(key).isNull()), lambda o: o == 0)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULL counting as a value) that occur in two or more rows."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def dq_key_unique(df: DataFrame, table: str, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Counts repeated key values, not surplus rows."""
    return _report(duplicate_keys(df, keys), "key_unique", table, F.count(F.lit(1)), lambda o: o == 0)


def dq_all_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One not-empty row per named table."""
    return reduce(DataFrame.unionByName, [dq_not_empty(df, name) for name, df in tables.items()])


def fact_checks(fact: DataFrame, table: str = "silver_orders", keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """The three fact checks: not empty, first key not NULL, keys unique. One count per key serves all."""
    copies = F.col("count")
    observed = fact.groupBy(*keys).count().agg(
        F.coalesce(F.sum(copies), F.lit(0)).alias("not_empty"),
        F.coalesce(F.sum(F.when(F.col(keys[0]).isNull(), copies)), F.lit(0)).alias("key_not_null"),
        F.count_if(copies > 1).alias("key_unique"),
    )
    passed = {
        "not_empty": F.col("not_empty") > 0,
        "key_not_null": F.col("key_not_null") == 0,
        "key_unique": F.col("key_unique") == 0,
    }
    rows = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.col(check).cast("bigint").alias("observed"),
            ok.alias("passed"),
        )
        for check, ok in passed.items()
    ]
    return observed.select(F.inline(F.array(*rows)))


def history_checks(history: DataFrame, table: str = "silver_customers") -> DataFrame:
    """Several current rows per customer, customers with none, and reversed validity."""
    per_customer = history.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("current_rows")
    )
    return reduce(
        DataFrame.unionByName,
        [
            _report(per_customer, "multiple_current", table,
                    F.count_if(F.col("current_rows") >= 2), lambda o: o == 0),
            _report(per_customer, "without_current", table,
                    F.count_if(F.col("current_rows") == 0), lambda o: o == 0),
            _report(history, "end_before_start", table,
                    F.count_if(F.col("end_date") < F.col("start_date")), lambda o: o == 0),
        ],
    )


def dq_gate(report: DataFrame, gated: Sequence[str] | None = None) -> DataFrame:
    """Raise when a gated check failed; return the collected report otherwise.

    The report has one row per check, so collecting it is bounded.
    """
    rows = report.collect()
    failed = [r for r in rows if not r.passed and (gated is None or r.check_name in gated)]
    if failed:
        detail = ", ".join(f"{r.check_name} on {r.table_name} (observed {r.observed})" for r in failed)
        raise QualityGateError(f"data quality failed: {detail}")
    return report.sparkSession.createDataFrame(rows, report.schema)
