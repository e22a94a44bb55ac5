"""Comparing Spark results with DuckDB results row for row."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

from storefold.sources.schemas import RAW_SCHEMAS


def sf_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every raw table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    for table in [*RAW_SCHEMAS, "erp_product_suppliers"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, "n", float(v)))
        else:
            out.append((0, type(v).__name__, v))
    return tuple(out)


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Row-multiset equality, doubles compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float) or (
                    isinstance(va, int) and isinstance(ve, int) and not isinstance(va, bool)):
                if va is None or ve is None:
                    assert va == ve, (col, ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)


def compare_with_sql(df, folder: str, sql: str) -> None:
    """Compare a Spark model with the result of ``sql`` on DuckDB over ``folder``."""
    expected = duck_for(folder).execute(sql).df()
    actual = df.toPandas()
    assert_frames_equal(actual, expected)
