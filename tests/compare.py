"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((1, round(float(v), 6), ""))
        else:
            key.append((2, 0.0, str(v)))
    return key


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=ABS)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), (
        f"{name}: columns {list(actual.columns)} != {list(expected.columns)}"
    )
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"{name}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        for c, va, ve in zip(actual.columns, ra, re):
            assert same_value(va, ve), f"{name}: row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re}"
