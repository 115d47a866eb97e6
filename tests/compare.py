"""Comparison of Spark results with DuckDB reference SQL, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _coarse(v):
    """Sort key: floats rounded coarsely so that rows pair up despite last-digit noise."""
    if isinstance(v, float):
        return (1, round(v, 3))
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    if v is None:
        return (0, "")
    return (3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(mine, ref) -> bool:
    """Equal as multisets, floats compared with a relative tolerance of 1e-9."""
    a = sorted((tuple(_norm(x) for x in r) for r in mine), key=_coarse)
    b = sorted((tuple(_norm(x) for x in r) for r in ref), key=_coarse)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def diff(spark_df, tables_dir: str, sql: str, tables: list[str]) -> str | None:
    """None when the Spark result equals the reference SQL's, else a short description."""
    cols, ref = duckdb_rows(tables_dir, sql, tables)
    mine = spark_df.collect()
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    if same_rows(mine, ref):
        return None
    a, b = Counter(tuple(_norm(x) for x in r) for r in mine), Counter(tuple(_norm(x) for x in r) for r in ref)
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"rows {sum(a.values())} vs {sum(b.values())}; only spark {only_a}; only reference {only_b}"
