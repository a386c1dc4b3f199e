"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def canon(v):
    """A hashable, type-tolerant form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        return ("f", float(v))
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return ("n", Decimal(int(v)))
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else None)
    if isinstance(v, (bool, np.bool_)):
        return ("b", bool(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    if isinstance(v, dict):
        return ("s", tuple(sorted((k, canon(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("s", tuple(sorted((k, canon(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("l", tuple(canon(x) for x in v))
    return ("x", str(v))


def rows_of(records) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def _sort_form(x):
    if isinstance(x, tuple) and x and x[0] == "f":
        return ("f", float(f"{x[1]:.6g}"))
    if isinstance(x, tuple) and x and x[0] in ("l", "s"):
        return (x[0], tuple(_sort_form(y) for y in x[1]))
    return x


def _key(row):
    return tuple(repr(_sort_form(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("f",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and a[:1] == b[:1] and a[:1] in (("l",), ("s",)):
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same(df, con, sql: str, check_names: bool = True):
    cols, expected = duck_rows(con, sql)
    if check_names:
        assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), f"rows: spark {len(got)} duckdb {len(expected)}"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for a, b in zip(got_sorted, exp_sorted):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"\nspark : {a}\nduckdb: {b}"
