"""Compares a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return (1, float(f"{v:.5g}"))
    return (0, "" if v is None else str(v)) if not isinstance(v, (int,)) else (0, f"{v:020d}")


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: [_coarse(v) for v in r])
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: [_coarse(v) for v in r])
    assert len(got) == len(exp), f"rows {len(got)} vs {len(exp)}; first missing {list((Counter(exp) - Counter(got)).elements())[:3]}; first extra {list((Counter(got) - Counter(exp)).elements())[:3]}"
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
