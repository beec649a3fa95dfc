"""Compare a Spark DataFrame with the answer of a SQL statement in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def duck_rows(tables_dir: str, sql: str, tables: list[str] | None = None):
    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(tables_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
