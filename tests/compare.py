"""Helpers that compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "crm_customers",
    "shop_orders",
    "shop_order_items",
    "shop_payments",
    "catalog_products",
    "catalog_exports",
    "extract_runs",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute(
        "CREATE OR REPLACE VIEW extract_runs AS SELECT run_no, run_date, "
        "CAST(timezone('UTC', started_at) AS TIMESTAMP) AS started_at "
        f"FROM read_parquet('{os.path.join(data_dir, 'extract_runs.parquet')}')"
    )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_: float = 1e-6):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=_key)
    rs = sorted(right, key=_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_matches_sql(df, data_dir: str, sql: str, **tol):
    con = duck(data_dir)
    expected = duck_rows(con, sql)
    names = [d[0] for d in con.execute(sql).description]
    assert names == df.columns, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    same_rows(got, expected, **tol)
