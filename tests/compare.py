"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["click_messages", "click_posts", "binlog_entries", "change_messages",
          "order_rows", "visit_history", "replica_cells"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, bool):
        return int(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(sdf, columns: list[str] | None = None) -> list[tuple]:
    pdf = sdf.toPandas()
    if columns:
        pdf = pdf[columns]
    return rows(pdf)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    return rows(con.execute(sql).df()[columns])


def assert_same(sdf, con, sql: str) -> int:
    columns = sdf.columns
    got = spark_rows(sdf, columns)
    want = duck_rows(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"unexpected {sorted(gs - ws, key=repr)[:5]}; missing {sorted(ws - gs, key=repr)[:5]}")
    return len(got)
