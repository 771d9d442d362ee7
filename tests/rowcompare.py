"""Order-free comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalize_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _is_float(v) -> bool:
    return isinstance(v, float)


def _close(a, b, rel: float, abs_: float) -> bool:
    if _is_float(a) or _is_float(b):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(left, right, digits: int = 9, label: str = "", rel: float = 1e-9, abs_: float = 1e-6):
    """Multiset equality; doubles compare with a small tolerance."""
    a = [tuple(_norm(v, digits) for v in r) for r in left]
    b = [tuple(_norm(v, digits) for v in r) for r in right]

    def exact_part(row):
        return tuple("<f>" if _is_float(v) else v for v in row)

    def float_part(row):
        return tuple(v for v in row if _is_float(v))

    groups_a, groups_b = {}, {}
    for r in a:
        groups_a.setdefault(exact_part(r), []).append(r)
    for r in b:
        groups_b.setdefault(exact_part(r), []).append(r)
    problems = []
    for key in set(groups_a) | set(groups_b):
        ra = sorted(groups_a.get(key, []), key=float_part)
        rb = sorted(groups_b.get(key, []), key=float_part)
        if len(ra) != len(rb) or not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append((key, ra[:3], rb[:3]))
    if problems:
        raise AssertionError(
            f"{label}: {len(a)} vs {len(b)} rows; {len(problems)} groups differ, e.g.\n"
            + "\n".join(f"first={p[1]}\nsecond={p[2]}" for p in problems[:3])
        )
