"""Helpers for comparing DataFrames with reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ["pos_transactions", "product_catalog", "stock_levels", "crm_accounts", "crm_opportunities"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return decimal.Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, isinstance(v, (float, decimal.Decimal)), "" if v is None else
                  round(float(v), 6) if isinstance(v, (float, decimal.Decimal)) else v) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):  # decimals and whole numbers must agree exactly
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, names, rows, rel=1e-9, columns=None):
    """``df`` holds the same multiset of rows as the reference ``rows``."""
    columns = columns or df.columns
    idx = [names.index(c) for c in columns]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_sort_key)
    actual = sorted((tuple(_norm(v) for v in r) for r in df.select(*columns).collect()), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), f"row {a} != expected {e}"
