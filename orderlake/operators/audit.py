"""Audits of the raw deliveries: what the loads drop, repeat or silently reject.

Each audit is one or two aggregations grouped by run, so it reads every run
in a single pass instead of looping over runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.fields import PARSERS, is_bad_double
from orderlake.sources.schemas import ENTITIES, type_name

TYPED = ("int", "double", "timestamp")


def _run_col(df: DataFrame) -> Column:
    return F.col("run_no") if "run_no" in df.columns else F.lit(None).cast("bigint")


def parse_rejects(raw: DataFrame, table: str) -> DataFrame:
    """Per run and typed column: non-empty texts, and those the field rules turn into NULL."""
    schema = ENTITIES[table][0]
    typed = [f for f in schema.fields if type_name(f) in TYPED]
    aggs = []
    for f in typed:
        text = F.col(f.name)
        non_empty = text.isNotNull() & (text != "")
        parsed = PARSERS[type_name(f)](text)
        aggs += [
            F.count_if(non_empty).alias(f"{f.name}__non_empty"),
            F.count_if(non_empty & parsed.isNull()).alias(f"{f.name}__rejected"),
        ]
    wide = raw.groupBy(_run_col(raw).alias("run_no")).agg(*aggs)
    per_column = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"{f.name}__non_empty").alias("non_empty"),
            F.col(f"{f.name}__rejected").alias("rejected"),
        )
        for f in typed
    ]
    return wide.select("run_no", F.inline(F.array(*per_column))).select(
        F.lit(table).alias("table_name"), "column_name", "run_no", "non_empty", "rejected"
    )


def load_audit(raw: DataFrame, table: str) -> DataFrame:
    """Per run: rows, distinct non-NULL keys (exact text), NULL keys and the run's file."""
    key = F.col(raw.columns[0])
    source = (
        F.when(F.min("source_file") == F.max("source_file"), F.min("source_file"))
        if "source_file" in raw.columns
        else F.lit(None).cast("string")
    )
    return raw.groupBy(_run_col(raw).alias("run_no")).agg(
        source.alias("source_file"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(key.isNull()).alias("null_keys"),
    ).select(F.lit(table).alias("table_name"), "run_no", "source_file", "row_count", "distinct_keys", "null_keys")


def repeated_rows(raw: DataFrame, table: str) -> DataFrame:
    """Per run: rows, distinct rows over all columns (NULL equal to NULL) and the surplus.

    Distinct rows are counted by hashing whole rows in a partial aggregate, so
    even a group of copies holding a large share of the data collapses map-side.
    """
    run = _run_col(raw).alias("run_no")
    per_row = raw.groupBy(run, F.struct(*raw.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("run_no").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table).alias("table_name"),
        "run_no",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def quarantine_reason(items_raw: DataFrame) -> Column:
    """The first failed rule of an order line, NULL when the line loads clean."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    return (
        F.when(blank("order_id"), "null_order_id")
        .when(blank("product_id"), "null_product_id")
        .when(is_bad_double("price"), "bad_price")
        .when(is_bad_double("shipping_charges"), "bad_shipping_charges")
    )


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per run, lines whose order is NULL or missing from that run's order file."""
    in_run = orders.where(F.col("order_id").isNotNull()).select("run_no", "order_id").distinct()
    orphans = items.join(in_run, ["run_no", "order_id"], "left_anti")
    known = orders.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("_oid")
    ).distinct()
    grouped = orphans.groupBy("run_no", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    return grouped.join(known, grouped.order_id == known._oid, "left").select(
        "run_no", "order_id", "lines", F.col("_oid").isNotNull().alias("in_other_run")
    )


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per run, order rows with an id that no order line of the same run references."""
    with_lines = items.where(F.col("order_id").isNotNull()).select("run_no", "order_id").distinct()
    return (
        orders.where(F.col("order_id").isNotNull())
        .join(with_lines, ["run_no", "order_id"], "left_anti")
        .groupBy("run_no", "order_id")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )


def unknown_customer_orders(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per run, orders whose customer is NULL or missing from that run's snapshot."""
    snap = snapshots.select("run_no", "customer_id")
    unknown = (
        orders.where(F.col("order_id").isNotNull())
        .select("run_no", "order_id", "customer_id")
        .join(snap, ["run_no", "customer_id"], "left_anti")
        .distinct()
    )
    first = snap.groupBy(F.col("customer_id").alias("_cid")).agg(F.min("run_no").alias("_first"))
    return unknown.join(first, unknown.customer_id == first._cid, "left").select(
        "run_no",
        "order_id",
        "customer_id",
        F.coalesce(F.col("_first") < F.col("run_no"), F.lit(False)).alias("seen_before"),
    )


def unknown_product_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is NULL or unknown, grouped by product id: lines, orders, runs."""
    known = products.select("product_id")
    return (
        items.join(known, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("run_no").alias("runs"),
        )
    )


def payment_mismatch_orders(orders: DataFrame, items: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Per run, orders whose payments miss their lines' price plus shipping by more than a cent.

    The difference is rounded to nine decimals before the comparison, so a
    gap of exactly one cent is not flagged because of binary rounding.
    """
    money = F.coalesce(F.col("price"), F.lit(0.0)) + F.coalesce(F.col("shipping_charges"), F.lit(0.0))
    due = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("run_no", "order_id")
        .agg(F.sum(money).alias("items_total"))
    )
    ordered = orders.where(F.col("order_id").isNotNull()).select("run_no", "order_id").distinct()
    due = due.join(ordered, ["run_no", "order_id"], "left_semi")
    paid = payment_totals.select("run_no", "order_id", F.col("total_payment_value").alias("payments_total"))
    j = due.join(paid, ["run_no", "order_id"], "left")
    gap = F.round(F.abs(F.col("items_total") - F.col("payments_total")), 9)
    return j.where(F.col("payments_total").isNull() | (gap > 0.01)).select(
        "run_no", "order_id", "items_total", "payments_total"
    )


def expected_run(purchase_ts: Column, run_dates: Sequence[tuple[int, object]]) -> Column:
    """The first run whose date (00:00 UTC) is later than the purchase; NULL when none.

    The runs form a short, fixed calendar, so this is a CASE expression rather
    than a join.
    """
    expr = None
    for run_no, run_date in sorted(run_dates):
        cond = purchase_ts < F.to_timestamp(F.lit(str(run_date)))
        expr = F.when(cond, F.lit(run_no)) if expr is None else expr.when(cond, F.lit(run_no))
    return expr.cast("bigint")


def late_order_deliveries(orders: DataFrame, run_dates: Sequence[tuple[int, object]]) -> DataFrame:
    """Orders whose first delivery comes after the first run dated later than their purchase."""
    per_run = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "run_no")
        .agg(F.min("purchase_ts").alias("purchase_ts"))
    )
    first = per_run.groupBy("order_id").agg(F.min(F.struct("run_no", "purchase_ts")).alias("f")).select(
        "order_id", F.col("f.run_no").alias("delivered_run"), F.col("f.purchase_ts").alias("purchase_ts")
    )
    out = first.where(F.col("purchase_ts").isNotNull()).withColumn(
        "expected_run", expected_run(F.col("purchase_ts"), run_dates)
    )
    return out.where(F.col("delivered_run") > F.col("expected_run")).select(
        "order_id",
        "purchase_ts",
        "expected_run",
        "delivered_run",
        (F.col("delivered_run") - F.col("expected_run")).alias("runs_late"),
    )


def customer_duplicate_conflicts(customers_clean: DataFrame) -> DataFrame:
    """Ids whose rows in one run hold two or more distinct (zip, city, state) triples."""
    return (
        customers_clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "run_no")
        .agg(
            F.count_distinct(
                F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
            ).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("variants") >= 2)
    )


def customer_moves(snapshots: DataFrame) -> DataFrame:
    """Customers whose city or state differs, null-safely, from the previous run's snapshot.

    The window is per customer over at most one row per run.
    """
    w = Window.partitionBy("customer_id").orderBy("run_no")
    s = snapshots.select(
        "customer_id",
        "run_no",
        F.lag("run_no").over(w).alias("_prev_run"),
        F.lag("customer_city").over(w).alias("old_city"),
        F.lag("customer_state").over(w).alias("old_state"),
        F.col("customer_city").alias("new_city"),
        F.col("customer_state").alias("new_state"),
    )
    moved = ~F.col("old_city").eqNullSafe(F.col("new_city")) | ~F.col("old_state").eqNullSafe(
        F.col("new_state")
    )
    return s.where((F.col("_prev_run") == F.col("run_no") - 1) & moved).select(
        "customer_id", "run_no", "old_city", "old_state", "new_city", "new_state"
    )


def customer_move_flows(moves: DataFrame) -> DataFrame:
    """Moves and distinct customers per (old city, old state, new city, new state)."""
    return moves.groupBy("old_city", "old_state", "new_city", "new_state").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers")
    )


def run_delivery_summary(
    orders: DataFrame, items: DataFrame, payments: DataFrame, run_dates: Sequence[tuple[int, object]]
) -> DataFrame:
    """Per run: order rows and orders delivered, first and repeated deliveries, late first
    deliveries, and the run's line and payment rows.

    Per-order facts (first run, whether late) are aggregated once per order and
    then per run, so every count is a grouped aggregate.
    """
    keyed = orders.where(F.col("order_id").isNotNull())
    late = late_order_deliveries(orders, run_dates).select(
        F.col("order_id").alias("_late_id"), F.col("delivered_run").alias("_late_run")
    )
    first = keyed.groupBy("order_id").agg(F.min("run_no").alias("_first"))
    per_run_order = keyed.select("run_no", "order_id").distinct().join(first, "order_id")
    per_run_order = per_run_order.join(
        late,
        (per_run_order.order_id == late._late_id) & (per_run_order.run_no == late._late_run),
        "left",
    )
    delivered = per_run_order.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_first") == F.col("run_no")).alias("first_deliveries"),
        F.count_if(F.col("_first") < F.col("run_no")).alias("redeliveries"),
        F.count_if(F.col("_late_id").isNotNull()).alias("late_orders"),
    )
    order_rows = orders.groupBy("run_no").agg(F.count(F.lit(1)).alias("order_rows"))
    line_rows = items.groupBy("run_no").agg(F.count(F.lit(1)).alias("lines"))
    payment_rows = payments.groupBy("run_no").agg(F.count(F.lit(1)).alias("payments"))
    out = (
        order_rows.join(delivered, "run_no", "full")
        .join(line_rows, "run_no", "full")
        .join(payment_rows, "run_no", "full")
    )
    counts = ["order_rows", "orders", "first_deliveries", "redeliveries", "late_orders", "lines", "payments"]
    return out.select("run_no", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def product_changes(products: DataFrame) -> DataFrame:
    """Products that differ between the dimensions of consecutive runs: added, removed or recategorised.

    ``products`` holds the dimension of every run with its ``run_no``. A change to or from
    a NULL category counts. The first run has nothing to be compared with.
    """
    p = products.select("run_no", "product_id", F.col("product_category_name").alias("category"))
    old = p.select((F.col("run_no") + 1).alias("run_no"), "product_id", F.col("category").alias("old_category"), F.lit(True).alias("was"))
    new = p.select("run_no", "product_id", F.col("category").alias("new_category"), F.lit(True).alias("is"))
    # Runs that have a predecessor: one small row each.
    runs = p.select("run_no").distinct()
    pairs = runs.join(runs.select((F.col("run_no") + 1).alias("run_no")), "run_no")
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("is").isNull(), "removed")
        .when(~F.col("old_category").eqNullSafe(F.col("new_category")), "recategorised")
    )
    both = old.join(new, ["run_no", "product_id"], "full_outer").join(pairs, "run_no", "left_semi")
    return both.withColumn("change", change).where("change is not null").select(
        "run_no", "product_id", "change", "old_category", "new_category"
    )


def payment_drift(fact: DataFrame, orders: DataFrame, payments: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders of one run whose payment in the stored fact disagrees with the run's payment rows.

    Checked are the orders that the run's order or payment rows name. ``drifted`` orders
    have stored rows whose total differs by more than ``tolerance``, or is missing on one
    side; ``not_in_fact`` ones were paid but have no stored row.
    """
    delivered = orders.select("order_id", F.lit(None).cast("double").alias("payment_value"), F.lit(False).alias("paid"))
    delivered = delivered.unionByName(payments.select("order_id", "payment_value", F.lit(True).alias("paid")))
    checked = delivered.where("order_id is not null").groupBy("order_id").agg(
        F.sum("payment_value").alias("file_payment"), F.max("paid").alias("paid")
    )
    stored = fact.groupBy("order_id", "total_payment_value").agg(F.count(F.lit(1)).alias("n"))
    apart = F.abs(F.col("file_payment") - F.col("total_payment_value")) > tolerance
    differs = F.coalesce(apart, F.col("file_payment").isNull() != F.col("total_payment_value").isNull())
    found = checked.join(stored, "order_id", "left").groupBy("order_id", "file_payment", "paid").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(F.when(differs & F.col("n").isNotNull(), F.col("n"))), F.lit(0)).alias("differing_rows"),
    )
    status = F.when(F.col("differing_rows") > 0, "drifted").when((F.col("fact_rows") == 0) & F.col("paid"), "not_in_fact")
    return found.withColumn("status", status).where("status is not null").select(
        "order_id", "status", "file_payment", "fact_rows", "differing_rows"
    )


def changed_copies(states: dict[int, DataFrame], amounts: Sequence[str]) -> DataFrame:
    """How the number of copies of each distinct row changed from one stored state to the next.

    ``states`` maps a run to the table stored after it; the first is compared with an empty
    table. ``amounts`` are compared in cents. Every state is read and shuffled once, by row.
    """
    runs = sorted(states)
    columns = states[runs[0]].columns
    rows = reduce(DataFrame.unionAll, [states[k].withColumn("_run", F.lit(k)) for k in runs])
    copies = [F.count_if(F.col("_run") == k) for k in runs]
    changes = [
        F.struct(F.lit(k).cast("bigint").alias("run_no"), (now - before).alias("copies_change"))
        for k, now, before in zip(runs, copies, [F.lit(0), *copies])
    ]
    keys = [F.round(c, 2).alias(c) if c in amounts else F.col(c) for c in columns]
    return (
        rows.groupBy(*keys).agg(F.array(*changes).alias("_changes"))
        .select(*columns, F.inline("_changes"))
        .where("copies_change <> 0")
        .select("run_no", *columns, "copies_change")
    )
