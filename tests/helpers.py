"""Shared test helpers: comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("postings", "ledger_csv_lines", "journal_files", "rule_files", "report_runs", "customer", "orders")


def data_dir(scale: str) -> str:
    """The folder of one scale under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run SQL over views named after the tables in ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> Counter:
    """Rows as a multiset of tuples with comparable values."""
    out = Counter()
    for r in rows:
        vals = r.asDict(recursive=True).values() if hasattr(r, "asDict") else r
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def diff(spark_rows, reference_rows, limit: int = 5) -> str:
    """A short description of the difference of two multisets of rows."""
    a, b = normalized(spark_rows), normalized(reference_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\nonly spark: {only_a}\nonly ref: {only_b}"
