"""Comparison helpers: collect DataFrames and DuckDB results in one normal form."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["order_lines_raw", "line_arrivals", "fx_rates", "order_pages", "rate_payloads", "refresh_runs", "count_history"]


def _norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 8)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch microseconds and dates as epoch days.

    Order times from 13-digit epochs fall tens of thousands of years ahead,
    beyond Python's datetime, so they are compared as numbers.
    """
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t.startswith("timestamp"):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif t == "date":
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    sel = []
    for c, t in zip(rel.columns, rel.types):
        if t.id.startswith("timestamp"):
            sel.append(f'epoch_us("{c}") AS "{c}"')
        elif t.id == "date":
            sel.append(f"date_diff('day', DATE '1970-01-01', \"{c}\") AS \"{c}\"")
        else:
            sel.append(f'"{c}"')
    return [tuple(_norm(x) for x in r) for r in con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()]


def as_bag(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
