"""Streams of order files: a bronze history table and row dedup.

The bronze append uses Spark's file sink, whose commit log makes the appended
files exactly once across restarts from the checkpoint. The dedup keeps its
per-row state in the stream's checkpoint and commits each batch to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.schemas import ENTITIES
from orderlake.sources.tables import TableStore
from orderlake.streaming.landing import entity_rows, landing_stream

ORDER_FILE = ENTITIES["shop_orders"][1]


def start_orders_bronze_append(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse each landed order file as the bronze load does and append it with its run."""
    rows = entity_rows(landing_stream(spark, landing_dir, file_glob=ORDER_FILE), "shop_orders")
    out = rows.select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at", "run_no", "source_file"
    )
    w = out.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


DEDUP_KEYS = ("order_id", "customer_id", "order_purchase_timestamp", "order_approved_at")
FIRST_RUN_TABLE = "order_rows_first_run"


def merge_first_runs(store: TableStore, updates: DataFrame, batch_id: int) -> None:
    """Replace the stored first run of every distinct row the batch touched.

    Rows compare null-safely, NULL equal to NULL. The batch is committed as
    load ``batch_id`` from the state of the batch before, so a replayed batch
    writes the same state again. The updates are stored first, so the stream's
    state is computed once although the merge reads them twice.
    """
    store.write(updates, "order_row_updates", batch_id, replace_schema=True)
    updates = store.read_load("order_row_updates", batch_id)
    prior = store.latest_load(FIRST_RUN_TABLE, at_or_before=batch_id - 1)
    state = updates
    if prior is not None:
        old = store.read(FIRST_RUN_TABLE, at_or_before=batch_id - 1)
        same_row = [old[k].eqNullSafe(updates[k]) for k in DEDUP_KEYS]
        state = old.join(updates, same_row, "left_anti").unionByName(updates)
    store.write(state, FIRST_RUN_TABLE, batch_id, replace_schema=True)


def start_dedup_order_rows(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each distinct raw order row once, with the earliest run it arrived in.

    A streaming aggregate holds one state entry per distinct row, its minimum
    run so far; in update mode each batch emits the rows it touched, which are
    merged into the stored table. Files may arrive in any order or together.
    """
    rows = entity_rows(landing_stream(spark, landing_dir, file_glob=ORDER_FILE), "shop_orders", parse=False)
    firsts = rows.groupBy(*DEDUP_KEYS).agg(F.min("run_no").alias("first_run"))
    w = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: merge_first_runs(store, batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
