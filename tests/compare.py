"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

LANDED_TABLES = (
    "symbol_listing", "company_entries", "price_bars", "price_fetches", "corporate_actions", "index_pages", "filing_docs"
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the landed tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        stamp = pd.Timestamp(value)
        if stamp == stamp.normalize():
            return stamp.strftime("%Y-%m-%d")
        return stamp.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for row in frame[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in row)] += 1
    return out


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns, dtype=object)


def differences(spark_df, duck_sql: str, con: duckdb.DuckDBPyConnection, show: int = 5) -> str | None:
    """None when both give the same multiset of rows, else a short description of the difference."""
    expected = con.sql(duck_sql).df()
    got = spark_rows(spark_df)
    if set(expected.columns) != set(got.columns):
        return f"columns differ: spark {list(got.columns)} vs sql {list(expected.columns)}"
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:show]
    only_sql = list((b - a).elements())[:show]
    return (
        f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
