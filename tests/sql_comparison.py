"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "categories", "products", "stores", "customers", "retail_orders", "order_lines", "audit_log",
    "agent_responses", "store_managers", "user_regions", "marketing_spend",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return str(v).replace("T", " ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= 1e-6 * max(1.0, abs(fa), abs(fb))
    return a == b


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, con, sql, drop=("created_date",), ordered=False):
    """The Spark result equals the SQL result as a multiset (or in order), floats within 1e-6.

    Columns the SQL does not state (free wording such as advice texts) are not compared.
    """
    stated = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    missing = [c for c in stated if c not in spark_df.columns]
    assert not missing, f"columns missing from the query: {missing}"
    cols, got = rows_of_spark(spark_df, tuple(drop) + tuple(c for c in spark_df.columns if c not in stated))
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n got {g}\nwant {w}\ncols {cols}"
