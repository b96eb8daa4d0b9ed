"""Compare a Spark DataFrame with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW = (
    "intake_requests", "policy_events", "claim_events", "claim_outcomes", "order_extract", "order_lines",
    "product_extract", "customer_extract", "inventory_updates", "web_events", "survey_responses", "subscriptions",
    "acquisition_spend", "markets", "department_targets", "claimant_surveys",
)


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, Decimal)) and v is not None:
        f = float(v)
        return ("n", f)
    return ("o", v)


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x[1]) if x[0] != "n" else f"{x[1]:.6e}") for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalize(rows):
    out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same(df, sql: str, root: str, ordered: bool = False):
    con = duck(root)
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    ref = res.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == ref_cols, (df.columns, ref_cols)
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    a = [tuple(None if v is None else _norm(v) for v in r) for r in got] if ordered else normalize(got)
    b = [tuple(None if v is None else _norm(v) for v in r) for r in ref] if ordered else normalize(ref)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark {x}\n ref   {y}")
