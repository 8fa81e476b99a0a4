"""Helpers comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("reward_events", "reward_offers", "reward_customers", "member_changes", "offer_revisions")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()])
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, diff[:5]
