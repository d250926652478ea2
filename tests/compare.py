"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, 0 if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(spark_df, duck_sql: str, con, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as a multiset, floats to ``rel``)."""
    left = spark_df.toPandas()
    right = con.execute(duck_sql).fetchdf()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = rows_of(left), rows_of(right)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    if not ordered:
        lrows, rrows = sorted(lrows, key=_key), sorted(rrows, key=_key)
    for a, b in zip(lrows, rrows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
    return len(lrows)
