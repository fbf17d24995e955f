"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Row

TABLES = [
    "customer_accounts", "account_transactions", "support_tickets", "stage_runs",
    "data_versions", "landed_files", "scoring_requests",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, Row):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel=1e-9):
    """Same columns, same row count, and row-by-row equal values once both
    sides are sorted by ``key`` (or all columns). Floats compare with a
    relative tolerance; everything else exactly."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        got = got.sort_values(key, kind="stable", na_position="last")
        expected = expected.sort_values(key, kind="stable", na_position="last")
        left, right = _rows(got), _rows(expected)
    else:
        left, right = sorted(_rows(got), key=_key), sorted(_rows(expected), key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for col, x, y in zip(got.columns, a, b):
            assert _close(x, y, rel=rel), f"row {i} column {col}: spark={x!r} sql={y!r}\n{a}\n{b}"
