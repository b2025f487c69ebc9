"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def duck_rows(sql: str, tables_dir: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("observations", "report_log", "stations", "events"):
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    got = rel.columns
    assert sorted(got) == sorted(columns), (got, columns)
    idx = [got.index(c) for c in columns]
    return sorted((tuple(canon(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def spark_rows(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=_key)


def assert_same(df, sql: str, tables_dir: str):
    cols = df.columns
    a = spark_rows(df)
    b = duck_rows(sql, tables_dir, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark {x}\n sql   {y}\n columns {cols}"
