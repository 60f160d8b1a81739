"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(root, sql, columns):
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, t)) for t in cur.fetchall()]
    return rows(recs, columns)


def assert_same(df, root, sql, approx=1e-6):
    cols, got = spark_rows(df)
    want = duck_rows(root, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, approx)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"


def _close(a, b, approx):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, approx) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= approx * max(1.0, abs(a), abs(b))
    return a == b
