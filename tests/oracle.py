"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "price_daily", "hourly_prices", "external_forecasts", "price_nodes",
    "markets", "holiday_dates", "model_catalog",
)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return v
    return v


def _as_date(v):
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rtol, atol) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, (dt.date, dt.datetime)) and isinstance(b, (dt.date, dt.datetime)):
        if type(a) is not type(b):
            return _as_date(a) == _as_date(b)
        return a == b
    return a == b


def rows(pdf: pd.DataFrame, columns, key):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    idx = [list(columns).index(k) for k in key]

    def sort_key(r):
        return tuple((r[i] is None, str(_as_date(r[i])) if r[i] is not None else "") for i in idx)

    return sorted(out, key=sort_key)


def assert_same(spark_df, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a = rows(got, columns, key)
    b = rows(expected, columns, key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert _close(x, y, rtol, atol), f"column {c}: {x!r} != {y!r} in {ra} vs {rb}"
