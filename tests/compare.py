"""Comparison of a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("order_lines", "line_exports", "carts")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same(df: DataFrame, expected: pd.DataFrame, key: list[str] | None = None) -> None:
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    rows_got = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    rows_exp = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    assert len(rows_got) == len(rows_exp), (len(rows_got), len(rows_exp))
    idx = [list(got.columns).index(k) for k in key] if key else list(range(len(got.columns)))

    def sort(r):
        return tuple((r[i] is None, str(r[i])) for i in idx)

    for a, b in zip(sorted(rows_got, key=sort), sorted(rows_exp, key=sort)):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
