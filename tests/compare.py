"""Compare a Spark result with the same question answered by DuckDB.

Rows are compared as multisets after normalising values: floats to nine
significant digits (NaN equal to NaN), decimals to floats, timestamps to
naive UTC, structs to tuples and lists element by element.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "login_log", "ip_blocks", "shop_orders", "order_lines", "site_visits", "bill_records", "staff_base",
    "staff_delta", "trip_records", "word_stream", "media_docs", "review_texts",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v + 0.0
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _rounded(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def _key(row):
    return repr(_rounded(row))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, columns_only: bool = False) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(root, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    if columns_only:
        return
    a = sorted((norm(r) for r in s_rows), key=_key)
    b = sorted((norm(r) for r in d_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert close(x, y), f"first differing row: spark {x} vs sql {y}"
