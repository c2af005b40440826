"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tests.conftest import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Rows of ``df`` equal the rows of ``sql`` as multisets, names in order."""
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    rel_ = duck(tables_dir).sql(sql)
    exp_rows = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert list(df.columns) == list(rel_.columns), (df.columns, rel_.columns)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_rows.sort(key=_sort_key)
    exp_rows.sort(key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
    return len(got_rows)
