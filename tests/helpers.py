"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(v):
    """A comparable form of one value: floats stay floats, everything else becomes text."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, (list, tuple)):
        return str(list(v))
    if isinstance(v, pd.Timestamp):
        return str(v.date()) if v == v.normalize() else str(v)
    return str(v)


def _rows(df: pd.DataFrame):
    return [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row, digits):
    return tuple(("0", "") if v is None else ("1", f"{round(v, digits):.{digits}f}") if isinstance(v, float)
                 else ("2", v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns in the same order and the same multiset of rows (doubles within ``tol``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, b = _rows(actual), _rows(expected)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for digits in (3, 1):
        sa, sb = sorted(a, key=lambda r: _key(r, digits)), sorted(b, key=lambda r: _key(r, digits))
        bad = [(x, y) for x, y in zip(sa, sb) if not all(_close(p, q, tol) for p, q in zip(x, y))]
        if not bad:
            return
    raise AssertionError(f"{len(bad)} rows differ, e.g. {bad[:3]}")


def assert_same_ordered(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same rows in the same order."""
    a, b = _rows(actual), _rows(expected)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), (x, y)
