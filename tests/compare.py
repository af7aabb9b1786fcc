"""Comparing a Spark result with DuckDB SQL over the same tables, as
multisets of rows, with times compared as instants and doubles to 1e-9."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["posts", "post_messages", "lexicon_lines", "weight_log", "subscriber_feed"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str):
    names, rows = duck(data_dir, sql)
    return names, [tuple(norm(x) for x in r) for r in rows]


def key(r):
    return tuple((x is None, repr(x)) for x in r)


def assert_same(df, data_dir: str, sql: str):
    names, expected = duck_rows(data_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=key)
    expected.sort(key=key)
    for g, e in zip(got, expected):
        assert g == e, f"row {g} != expected {e}"
