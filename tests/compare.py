"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df: pd.DataFrame, ref_df: pd.DataFrame, digits: int = 6) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref_df.columns), (cols, list(ref_df.columns))
    a, b = rows(spark_df, cols, digits), rows(ref_df[cols], cols, digits)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} reference rows"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
