"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["xdr_feed", "alert_feed", "topic_offsets", "write_log", "scan_alert_state",
          "traffic_state", "day_count_state"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"


def compare(df, sql: str, folder: str) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(folder)
    cols = df.columns
    duck_rows = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q").fetchall()
    ok, msg = rows_equal(spark_rows, duck_rows)
    assert ok, msg
