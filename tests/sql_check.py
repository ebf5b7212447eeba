"""Comparing a query's rows with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "feed_pages", "risk_responses", "risk_requests", "space_objects", "estimated_size", "relative_velocity",
    "miss_distance", "sentry_object", "events",
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(df, folder: str, sql: str) -> tuple[bool, str]:
    got, exp = Counter(spark_rows(df)), Counter(duck_rows(folder, sql))
    if got == exp:
        return True, ""
    return False, f"missing={list((exp - got).elements())[:3]} extra={list((got - exp).elements())[:3]}"
