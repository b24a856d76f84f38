"""Shared helpers: comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "playlists",
    "playlist_owners",
    "play_log",
    "mismatch_log",
    "track_catalog",
    "lineitem",
    "part",
    "orders",
    "customer",
    "events",
    "documents",
)


def data_root(scale: str) -> str:
    """The folder of one scale of the input tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of a DataFrame and a SQL result, column by position."""
    got = bag(df.collect())
    res = con.execute(sql)
    want = bag(res.fetchall())
    if list(df.columns) != [d[0] for d in res.description]:
        return False, f"columns {df.columns} != {[d[0] for d in res.description]}"
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"rows {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}"
