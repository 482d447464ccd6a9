"""Result comparison between Spark DataFrames and independent DuckDB results."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float)
                 else (1, f"{v:.6f}") for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "year") and type(a) is not type(b):
        a = a.date() if hasattr(a, "hour") and not hasattr(b, "hour") else a
        b = b.date() if hasattr(b, "hour") and not hasattr(a, "hour") else b
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered=False, rel=1e-9):
    """Same multiset (or sequence) of rows, floats compared with a relative tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"


def assert_matches_sql(df, con, sql, ordered=False, rel=1e-9):
    assert_same_rows(df.collect(), con.execute(sql).fetchall(), ordered=ordered, rel=rel)
