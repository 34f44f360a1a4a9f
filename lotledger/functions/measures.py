"""Column expressions shared by the analyses.

All are built from Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def pct_decimal(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, rounded half away from zero to 2 places.

    The rounding is exact: it is done in integer arithmetic, so no binary
    fraction or intermediate decimal rounding can move a result across a
    half-cent boundary (23 / 160 gives 14.38, where doubles give 14.37).
    NULL when the denominator is 0 or either side is NULL. Returns a
    decimal(38,2).
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    num = F.abs(n) * F.lit(20000) + F.abs(d)
    den = F.abs(d) * F.lit(2)
    quotient = ((num - num % den) / den).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, (signed / F.lit(100)).cast("decimal(38,2)"))


def pct(numerator: Column, denominator: Column) -> Column:
    """``pct_decimal`` as a double, the type the reports carry."""
    return pct_decimal(numerator, denominator).cast("double")


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end`` as an integer; NULL if either is NULL."""
    return F.datediff(end, start).cast("int")


def sum_or_zero(col: Column) -> Column:
    """Sum skipping NULLs, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0).cast("long"))


def row_count(rows: DataFrame) -> Column:
    """How many rows a group has; rows that stand for several say so in ``line_rows``."""
    return F.sum("line_rows") if "line_rows" in rows.columns else F.count(F.lit(1))


def as_long(col: Column) -> Column:
    return col.cast("long")
