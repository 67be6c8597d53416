"""Compare a DataFrame with a SQL statement run in DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("listings", "listing_pages", "captures", "statement_rows", "attempts", "failure_lines", "proxy_probes")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between the DataFrame and the SQL result; empty when they hold the same rows."""
    names, expected = duck_rows(folder, sql)
    problems = []
    if list(df.columns) != names:
        problems.append(f"columns differ: spark {df.columns} vs sql {names}")
        return problems
    got = normalized(df.collect())
    want = normalized(expected)
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:3]
        only_w = [r for r in want if r not in gs][:3]
        problems.append(f"rows differ: spark {len(got)} vs sql {len(want)}; only spark {only_g}; only sql {only_w}")
    return problems
