"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("txn_docs", "txn_feed", "demand_days", "sites")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is datetime.date:
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df: DataFrame, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Assert equal multisets of rows (columns by position); returns the row count."""
    got_pdf = df.toPandas()
    want_pdf = duck(data_dir).execute(sql).df()
    assert list(got_pdf.columns) == list(want_pdf.columns), (got_pdf.columns, want_pdf.columns)
    got, want = rows_of(got_pdf), rows_of(want_pdf)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"
    return len(got)
