"""Helpers to compare Spark rows with DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def multiset_diff(left, right, limit: int = 5) -> str:
    a, b = Counter(norm_rows(left)), Counter(norm_rows(right))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"only in first: {only_a}\nonly in second: {only_b}"
