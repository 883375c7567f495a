"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "catalog_listing", "catalog_columns", "ledger_rows", "job_steps",
    "run_requests", "step_log", "connections", "loaded_rows", "column_types",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows, cols=None) -> Counter:
    out = Counter()
    for r in rows:
        if hasattr(r, "asDict"):
            vals = [r[c] for c in cols] if cols else list(r)
        else:
            vals = list(r)
        out[tuple(norm(x) for x in vals)] += 1
    return out


def diff(spark_rows, spark_cols, ref_cols, ref_rows, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        return f"columns differ: {spark_cols} vs {ref_cols}"
    a, b = rows_of(spark_rows), rows_of(ref_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
        f"  only in spark: {only_a}\n  only in reference: {only_b}"
    )
