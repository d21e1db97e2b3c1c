"""Helpers for comparing Spark query results with reference DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["trending_rows", "category_docs", "upload_notices", "raw_objects"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be set in the environment."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of a Spark result with a DuckDB statement."""
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    if cols != spark_df.columns:
        return False, f"columns differ: spark {spark_df.columns} vs reference {cols}"
    got = normalise(spark_rows(spark_df))
    want = normalise(expected)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} rows, reference {sum(want.values())}; extra {extra}; missing {missing}"
