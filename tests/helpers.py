"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = ["step_log", "entity_log", "policy_log", "point_bands", "topic_records"]


def norm(v):
    """Rows, structs, dicts and lists as nested tuples, for order-free comparison."""
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sorted_rows(rows) -> list:
    return sorted((norm(r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(got, expected):
    g, e = sorted_rows(got), sorted_rows(expected)
    if g != e:
        gs, es = set(g), set(e)
        missing = list(es - gs)[:3]
        extra = list(gs - es)[:3]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
