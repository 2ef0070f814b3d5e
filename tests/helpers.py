"""Comparison helpers: normalise rows and compare Spark results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return str(sorted(v.items()))
    return v


def _key_part(x):
    if isinstance(x, float):
        return "%020d" % int(x) if x.is_integer() and abs(x) < 1e18 else "%.6g" % x
    return str(x)


def _sort_key(row):
    return tuple((x is None, _key_part(x)) for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def duck_query(sql: str, folder: str | None = None, frames: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    """Run SQL in DuckDB over Parquet tables of ``folder`` and/or pandas frames, as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    if folder:
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    for name, frame in (frames or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    assert same_rows(a, b), [(x, y) for x, y in zip(a, b) if x != y][:3] or (len(a), len(b))
