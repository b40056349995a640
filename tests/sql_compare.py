"""Compare a Spark result with a DuckDB expected-result statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from basketwise.sources.schemas import RAW_TABLES


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Plain Python value: integral numbers as int, other floats rounded to 6 places."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, str)):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float):
            if math.isnan(v):
                return None
            if v.is_integer():
                return int(v)
            return round(v, 6) + 0.0
        return v
    try:
        f = float(v)
    except (TypeError, ValueError):
        return str(v)
    return int(f) if f.is_integer() else round(f, 6)


def _key(x):
    if x is None:
        return (0, 0, "")
    if isinstance(x, bool):
        return (1, int(x), "")
    if isinstance(x, (int, float)):
        return (2, x, "")
    if isinstance(x, tuple):
        return (3, 0, repr(x))
    return (4, 0, str(x))


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[cols].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=2e-6)
    return a == b


def compare(spark_df, data_dir: str, sql: str) -> str | None:
    """None when the results agree (order-insensitive, floats to ~1e-6); else a message."""
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    if sorted(got.columns) != sorted(want.columns):
        return f"columns differ: spark {list(got.columns)} vs sql {list(want.columns)}"
    cols = list(got.columns)
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} vs sql {len(want)}"
    a, b = _rows(got, cols), _rows(want, cols)
    for x, y in zip(a, b):
        if not _close(x, y):
            return f"first difference: spark {x} vs sql {y} (columns {cols})"
    return None
