"""Row-multiset comparison of Spark and DuckDB results, with a float tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _sort_key(row):
    return tuple(_key(v) for v in row)


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, tuple):
        return (1, tuple(_key(x) for x in v))
    return (1, v)


def rows_equal(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row multisets match (floats within tolerance), else a description."""
    if len(got) != len(want):
        return f"row counts differ: got {len(got)}, want {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return f"column counts differ: {a} vs {b}"
        if not _values_close(a, b, rel, abs_tol):
            return f"rows differ: {a} vs {b}"
    return None


def _values_close(x, y, rel: float, abs_tol: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_values_close(p, q, rel, abs_tol) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return x == y


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
