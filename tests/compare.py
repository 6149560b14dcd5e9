"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import duckdb

TABLES = ["person", "master_class", "visit", "like_to_master_class", "rating_evaluation", "comments",
          "person_comment", "master_class_comment", "messages", "visit_changes", "comment_changes",
          "change_requests"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got, want):
    g, w = sorted(got, key=key), sorted(want, key=key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
