"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import datetime

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v[0], dict):
            return tuple(_norm(x, digits) for x in v)
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def rows_of_spark(df, digits=9):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], digits) for c in df.columns))
    return out


def rows_of_duck(con, sql, digits=9):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = []
    for r in res.fetchall():
        rows.append(tuple(_norm(_map_fix(x), digits) for x in r))
    return cols, rows


def _map_fix(x):
    # DuckDB returns MAP values as dicts already; keep as is.
    return x


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same(spark_df, con, sql, digits=9):
    cols, expected = rows_of_duck(con, sql, digits)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        assert g == e, (g, e)
