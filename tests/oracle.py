"""Compare a Spark result with the same query run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("radio_readings", "rf_readings", "feed_files", "agg_slot_hourly", "agg_slot_daily")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty when both give the same multiset of rows; otherwise a short report."""
    got, want = normalise(spark_rows(spark_df)), normalise(duck_rows(con, sql))
    if got == want:
        return ""
    extra, missing = got - want, want - got
    return (
        f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
        f"only in spark {sum(extra.values())}: {list(extra)[:limit]}; "
        f"only in duckdb {sum(missing.values())}: {list(missing)[:limit]}"
    )
