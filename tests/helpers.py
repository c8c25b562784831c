"""Comparison helpers: normalise Spark and SQL results into comparable row bags."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pandas as pd


def cell(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(cell(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(cell(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(cell(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time()).isoformat()
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(cell(v) for v in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str, columns: list[str]):
    df = duck(folder).execute(sql).df()
    return [tuple(r) for r in df[columns].itertuples(index=False, name=None)]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str):
    columns = spark_df.columns
    got, want = bag(spark_rows(spark_df)), bag(sql_rows(folder, sql, columns))
    only_got, only_want = got - want, want - got
    assert not only_got and not only_want, (
        f"{sum(only_got.values())} rows only in Spark, e.g. {list(only_got)[:2]}; "
        f"{sum(only_want.values())} only in SQL, e.g. {list(only_want)[:2]}")
