"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from provena.sources.tables import SCHEMAS


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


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
        return v + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _coarse(x):
    if isinstance(x, float):
        return round(x, 4) + 0.0
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def sort_key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=sort_key)


def assert_same(df, sql, folder):
    con = duck(folder)
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    if len(got) != len(expected) or not all(same_value(g, e) for g, e in zip(got, expected)):
        missing = [r for r in expected if not any(same_value(r, g) for g in got)][:5]
        extra = [r for r in got if not any(same_value(r, e) for e in expected)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
