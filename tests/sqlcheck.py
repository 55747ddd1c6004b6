"""Run reference SQL in DuckDB over the Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "rate_requests", "api_replies", "raw_objects", "query_runs", "query_results", "validation_calls",
    "stage_runs", "metric_points", "audit_events", "alarm_rules", "mirror_objects",
]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _cell(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        return ("1nan",) if math.isnan(v) else ("2num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("2num", round(float(v), 9))
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("4ts", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, (list, tuple)):
        return ("5list", tuple(_cell(x) for x in v))
    return ("6str", str(v))


def normalise(rows) -> list:
    return sorted(tuple(_cell(v) for v in r) for r in rows)
