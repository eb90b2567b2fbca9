"""The order fact stored by purchase month, of which a run rewrites only what it changes.

The table is one folder with a sub-folder per month. A run's merge is written beside it
first, as a committed load of changed months, and then put in place by Spark's dynamic
partition overwrite. Putting it in place again changes nothing, so a run that stopped in
between is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators.facts import FACT_COLUMNS
from orderlake.operators.merge import check_unambiguous, split_by_match, upsert_with_change
from orderlake.plans.replay import FACT_KEYS
from orderlake.session import PARQUET_OPTIONS
from orderlake.sources.tables import TableStore

MONTH_COLUMNS = ("run_no", "month", "rows_inserted", "rows_updated", "row_count")


def purchase_month(ts: str = "order_ts") -> Column:
    """The first day of the UTC month; NULL without a purchase time."""
    return F.trunc(F.to_date(ts), "month")


class MonthlyFact:
    """An order fact partitioned by month, kept up to date from the runs' fact sources."""

    def __init__(self, store: TableStore, schema: StructType, table: str = "silver_orders_by_month"):
        self.store, self.table = store, table
        self.path = f"{store.table_path(table)}/rows"
        self.schema = StructType([schema[c] for c in FACT_COLUMNS]).add("month", "date")
        self._changes = f"{table}_changes"

    def read(self) -> DataFrame:
        """The stored rows with their month; a filter on the month reads only its folder."""
        spark = self.store.spark
        if self.store.latest_load(self._changes) is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)

    def merge_run(self, source: DataFrame, run_no: int) -> DataFrame:
        """Merge a run's fact source; one row per touched month, in ``MONTH_COLUMNS``.

        A month is touched when a row is inserted into it, or a stored row that the
        source matches was in it or comes into it. ``source`` is read several times, so
        it should be stored. An ambiguous match raises before anything is written.
        """
        # A run whose changes are stored is only put in place again.
        if run_no not in self.store.committed(self._changes):
            rows = source.select(*FACT_COLUMNS, purchase_month().alias("month"))
            fact = self.read()
            check_unambiguous(fact, rows, FACT_KEYS)
            matched, others = split_by_match(fact, rows, FACT_KEYS)
            left = matched.select(*FACT_KEYS, "month").join(rows.select(*FACT_KEYS), list(FACT_KEYS), "left_semi")
            # At most one row per calendar month.
            touched = [r.month for r in left.select("month").union(rows.select("month")).distinct().collect()]
            in_touched = F.col("month").isin([m for m in touched if m]) | (F.col("month").isNull() if None in touched else F.lit(False))
            merged = upsert_with_change(matched.where(in_touched), rows, FACT_KEYS).unionByName(
                others.where(in_touched).withColumn("change", F.lit("kept"))
            )
            # Months that lose their last row are kept in the changes without one.
            months = self.store.spark.createDataFrame([(m,) for m in touched], "month date").withColumn("change", F.lit("touched"))
            self.store.write(merged.unionByName(months, allowMissingColumns=True), self._changes, run_no, replace_schema=True)
        changes = self.store.read_load(self._changes, run_no)
        of_month = changes.groupBy("month").agg(
            F.count_if(F.col("change") == "inserted").alias("rows_inserted"),
            F.count_if(F.col("change") == "updated").alias("rows_updated"),
            F.count_if(F.col("change") != "touched").alias("row_count"),
        )
        report = of_month.select(F.lit(run_no).cast("bigint").alias("run_no"), *MONTH_COLUMNS[1:])
        self._put_in_place(changes, [r.month for r in of_month.where("row_count = 0").collect()])
        return report

    def _put_in_place(self, changes: DataFrame, emptied: list) -> None:
        rows = changes.where(F.col("change") != "touched").drop("change")
        # Brings each month's rows into files of even size, however large the month.
        rows.hint("rebalance", F.col("month")).write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **PARQUET_OPTIONS
        ).partitionBy("month").parquet(self.path)
        for month in emptied:
            folder = "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()
            rows.drop("month").limit(0).write.mode("overwrite").parquet(f"{self.path}/month={folder}")
