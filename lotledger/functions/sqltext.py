"""Helpers for writing the DuckDB SQL that states what a query returns.

The SQL constants beside each operator are independent statements of the
same result, run by DuckDB over the raw tables in the tests. These helpers
keep the few fiddly expressions identical across them.
"""

from __future__ import annotations


def pct_hundredths_sql(n: str, d: str) -> str:
    """100*n/d in hundredths, rounded half away from zero, exact; NULL when d is 0."""
    return (
        f"(CASE WHEN ({d}) <> 0 THEN "
        f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
        f"((abs(CAST({n} AS HUGEINT)) * 20000 + abs(CAST({d} AS HUGEINT))) // (2 * abs(CAST({d} AS HUGEINT))))"
        f" END)"
    )


def pct_sql(n: str, d: str) -> str:
    """100*n/d rounded half away from zero to 2 places, as a DOUBLE; NULL when d is 0."""
    return f"(CAST({pct_hundredths_sql(n, d)} AS DOUBLE) / 100)"
