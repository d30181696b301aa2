"""Comparing Spark results with DuckDB results as multisets of rows, numbers within a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from .conftest import PARKING_TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PARKING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, rel_tol=1e-9, abs_tol=1e-6):
    assert list(spark_cols) == list(duck_cols), f"columns differ: {spark_cols} vs {duck_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(spark_cols, ra, rb):
            if isinstance(va, (int, float)) and isinstance(vb, (int, float)) and not isinstance(va, bool):
                assert math.isclose(va, vb, rel_tol=rel_tol, abs_tol=abs_tol), f"{c}: {va} != {vb} in {ra} vs {rb}"
            else:
                assert va == vb, f"{c}: {va!r} != {vb!r} in {ra} vs {rb}"
