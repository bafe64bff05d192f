"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("d", str(decimal.Decimal(value)))
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("t", value.isoformat())
    return ("s", str(value))


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        rows = cur.fetchall()
    finally:
        con.close()
    return names, sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Same column names and the same bag of rows."""
    names, expected = sql_rows(tables_dir, sql)
    assert df.columns == names, (df.columns, names)
    actual = rows_of(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
