"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        if isinstance(v, list):
            return (2, repr([k(x) for x in v]))
        return (1, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    return a == b


def rows_of(result) -> list[list]:
    """Rows of a pandas frame or of a list of tuples."""
    if isinstance(result, pd.DataFrame):
        result = result.itertuples(index=False, name=None)
    return [[_norm(v) for v in r] for r in result]


def assert_same_rows(actual: list[list], expected: list[list], rel: float = 1e-6, abs_: float = 1e-9,
                     label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        assert len(a) == len(e), f"{label}: width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, rel, abs_), f"{label}: row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def spark_rows(df) -> list[list]:
    return [[_norm(v) for v in r] for r in df.collect()]
