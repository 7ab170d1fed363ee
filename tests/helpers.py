"""Comparison helpers: Spark results against DuckDB statements, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from cohortlens.sources.schemas import TABLE_NAMES


def duckdb_over(base_dir: str, names=TABLE_NAMES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def bag(rows) -> list[tuple]:
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=_sort_key)


def spark_bag(df) -> tuple[list[str], list[tuple]]:
    return df.columns, bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, bag(rel.fetchall())


def assert_same_bag(df, con, sql: str) -> None:
    s_cols, s_rows = spark_bag(df)
    d_cols, d_rows = duck_bag(con, sql)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n sql   {d_cols}"
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in d_rows][:5]
        only_d = [r for r in d_rows if r not in s_rows][:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} sql {len(d_rows)}\n"
            f" only in spark: {only_s}\n only in sql: {only_d}")
