"""Helpers to compare query results as multisets of rows, with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, bool):
        return v
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(got: list[tuple], exp: list[tuple], rel: float = 1e-9):
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    g = sorted(got, key=lambda r: repr(_key(r)))
    e = sorted(exp, key=lambda r: repr(_key(r)))
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert abs(x - y) <= rel * max(1.0, abs(y)), (a, b)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y) and all(
                    (abs(p - q) <= rel * max(1.0, abs(q))) if isinstance(p, float) else p == q for p, q in zip(x, y)
                ), (a, b)
            else:
                assert x == y, (a, b)
