"""Running reference SQL in DuckDB over the raw tables and comparing results with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tests.conftest import RAW_TABLES


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _coarse(x):
    return round(x, 4) if isinstance(x, float) else x


def sort_key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> bool:
    g, w = sorted(got, key=sort_key), sorted(want, key=sort_key)
    return len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w))


def assert_same(df, root: str, sql: str, ordered_by: int = 0):
    """The Spark result equals the DuckDB result as a multiset of rows (floats to 1e-9).

    ``ordered_by`` > 0 also checks that the first that many columns come in the same order.
    """
    cols, rows = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    want = [tuple(norm(x) for x in r) for r in rows]
    assert same_rows(got, want), _diff(got, want)
    if ordered_by:
        assert _close(tuple(r[:ordered_by] for r in got), tuple(r[:ordered_by] for r in want))


def _diff(got, want):
    g, w = set(got), set(want)
    return f"only spark: {sorted(g - w, key=sort_key)[:5]} only duckdb: {sorted(w - g, key=sort_key)[:5]} " \
           f"counts {len(got)} vs {len(want)}"
