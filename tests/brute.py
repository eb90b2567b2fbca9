"""Plain-Python restatements of the replays, used as brute-force checks in tests.

Inputs come from DuckDB over the raw tables; the merges are loops over dicts.
"""

from __future__ import annotations

from orderlake.jobs.extract_sql import (
    CUSTOMER_SNAPSHOTS,
    PARSED_EXTRACTS,
    PRODUCTS_DIMENSION,
    norm,
    s,
    with_ctes,
)
from tests.compare import duck

SNAPSHOTS_SQL = with_ctes(PARSED_EXTRACTS, CUSTOMER_SNAPSHOTS) + """
SELECT run_no, customer_id, customer_city, customer_state, start_date FROM snapshots"""

FACT_SOURCES_SQL = with_ctes(PARSED_EXTRACTS, CUSTOMER_SNAPSHOTS, PRODUCTS_DIMENSION) + """,
pay AS (SELECT run_no, order_id, sum(payment_value) AS total_payment_value FROM payments_p
        GROUP BY run_no, order_id)
SELECT o.run_no, o.order_id, c.customer_id, p.product_id, i.price AS item_revenue,
       i.shipping_charges, pay.total_payment_value, o.purchase_ts AS order_ts
FROM orders_p o JOIN items_p i ON i.order_id = o.order_id AND i.run_no = o.run_no
LEFT JOIN snapshots c ON c.customer_id = o.customer_id AND c.run_no = o.run_no
LEFT JOIN products_dim p ON p.product_id = i.product_id
LEFT JOIN pay ON pay.order_id = o.order_id AND pay.run_no = o.run_no"""

#: The same with each run's own catalog export as the product dimension.
OWN_CATALOGS = FACT_SOURCES_SQL.replace(PRODUCTS_DIMENSION, f"""
products_dim AS (
  SELECT run_no, {s('product_id')} AS product_id, min({norm(s('product_category_name'))}) AS product_category_name
  FROM catalog_exports WHERE {s('product_id')} IS NOT NULL GROUP BY ALL)""").replace(
    "p.product_id = i.product_id", "p.product_id = i.product_id AND p.run_no = i.run_no")


def _ne(a, b):
    return None if a is None or b is None else a != b


def _or(*xs):
    if any(x is True for x in xs):
        return True
    if any(x is None for x in xs):
        return None
    return False


def history(data_dir: str, standard: bool) -> list[tuple]:
    con = duck(data_dir)
    rows = con.execute(SNAPSHOTS_SQL).fetchall()
    runs = sorted({r[0] for r in rows})
    by_run: dict[int, dict[str, tuple]] = {k: {} for k in runs}
    dates = {}
    for run, cid, city, state, start in rows:
        by_run[run][cid] = (city, state)
        dates[run] = start
    dim: list[list] = []
    for n, k in enumerate(runs):
        snap, d = by_run[k], dates[k]
        if n == 0:
            dim = [[cid, c, s, d, None, True] for cid, (c, s) in snap.items()]
            continue
        current = {r[0]: r for r in dim if r[5]}
        for cid, r in current.items():
            if cid not in snap:
                continue
            c, s = snap[cid]
            if standard:
                changed = (r[1] != c) or (r[2] != s)
            else:
                changed = _or(_ne(r[1], c), _ne(r[2], s)) is True
            if changed:
                r[4], r[5] = d, False
                if standard:
                    dim.append([cid, c, s, d, None, True])
        for cid, (c, s) in snap.items():
            if cid not in current:
                dim.append([cid, c, s, d, None, True])
    return [tuple(r) for r in dim]


def fact_replay(data_dir: str, sources: str = FACT_SOURCES_SQL, without: int | None = None) -> tuple[list[tuple], dict[int, list[tuple]], set[int]]:
    """Final stored fact, the state after each completed load, and the failed loads.

    ``without`` names a run to leave out.
    """
    con = duck(data_dir)
    rows = con.execute(sources).fetchall()
    runs = sorted({r[0] for r in con.execute("SELECT run_no FROM extract_runs").fetchall()} - {without})
    src = {k: [tuple(r[1:]) for r in rows if r[0] == k] for k in runs}
    stored: list[tuple] | None = None
    states, failed = {}, set()
    for k in runs:
        new_rows = src[k]
        if not stored:
            stored = list(new_rows)
            states[k] = list(stored)
            continue
        by_key: dict[tuple, list[tuple]] = {}
        for r in new_rows:
            if r[0] is not None and r[2] is not None:
                by_key.setdefault((r[0], r[2]), []).append(r)
        t_keys = {(r[0], r[2]) for r in stored if r[0] is not None and r[2] is not None}
        if any(len(by_key.get(key, ())) >= 2 for key in t_keys):
            failed.add(k)
            continue
        new = [by_key[(r[0], r[2])][0] if (r[0], r[2]) in by_key else r for r in stored]
        new += [r for r in new_rows if r[0] is None or r[2] is None or (r[0], r[2]) not in t_keys]
        stored = new
        states[k] = list(stored)
    return stored or [], states, failed
