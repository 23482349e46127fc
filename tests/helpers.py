"""Helpers shared by the tests: the test-data folders and a row comparer.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and ``odd``, a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from lastmile.schemas import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duck_connection(folder)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_rows_equal(actual, expected, ordered: bool = False, tol: float = 1e-6):
    a = normalise(actual, ordered)
    e = normalise(expected, ordered)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (va, ve) in enumerate(zip(ra, re_)):
            if isinstance(va, float) and isinstance(ve, float):
                assert abs(va - ve) <= tol * max(1.0, abs(ve)), f"row {i} col {j}: {ra} != {re_}"
            else:
                assert va == ve, f"row {i} col {j}: {ra} != {re_}"
