"""Helpers that compare a Spark DataFrame with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("hotel_bookings", "weather_messages", "stay_baselines", "later_baselines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    if isinstance(v, list):
        return tuple(map(_norm, v))
    return v


def rows_of_spark(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def _coarse(row: tuple) -> tuple:
    """Sort key: the exact non-float fields first, then floats rounded coarsely."""
    exact = tuple(None if isinstance(v, float) else v for v in row)
    return exact, tuple(round(v, 2) for v in row if isinstance(v, float))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(spark_rows: Counter, sql_rows: Counter) -> bool:
    """Multiset equality, with floats equal up to summation-order rounding."""
    if spark_rows == sql_rows:
        return True
    a = sorted(spark_rows.elements(), key=repr)
    b = sorted(sql_rows.elements(), key=repr)
    if len(a) != len(b):
        return False
    a = sorted(a, key=lambda r: repr(_coarse(r)))
    b = sorted(b, key=lambda r: repr(_coarse(r)))
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - sql_rows).elements())[:limit]
    only_sql = list((sql_rows - spark_rows).elements())[:limit]
    return (f"spark rows {sum(spark_rows.values())}, sql rows {sum(sql_rows.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
