"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.UTC).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if v != 0 else "0"))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, int):
            out.append((1, f"{float(v):.6e}" if v != 0 else "0"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float | int) and isinstance(b, float | int) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=ABS)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b, strict=True))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, limit_report: int = 5) -> None:
    """Assert the Spark DataFrame and the SQL result hold the same rows, columns in order."""
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, expected, strict=True) if not all(_close(a, b) for a, b in zip(g, e, strict=True))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
