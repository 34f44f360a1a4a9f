"""Corrected copies of the inventory tables, and what had to be set aside.

The checks in ``quality`` report errors; this module acts on them. Ids, facilities, flags and statuses are spelt
one way, so that lots match across tables. Rows that are then equal in every column become one. Rows that cannot be
used are quarantined with a reason: it is unknown which of two different rows with one key is right, and a row whose
lot is missing from the master meets nothing. Cleaning the kept rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.schemas import BOH, COUNTS, LINES, LOTS, SKUS

_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What identifies a row of each table.
KEYS = {
    SKUS: ["sku_id"],
    LOTS: ["lot_id"],
    BOH: ["lot_id", "facility"],
    COUNTS: ["lot_id", "facility"],
    LINES: ["order_line_id", "status_updated_at"],
}

REASON = "quarantine_reason"
MISSING_LOT = "lot id missing"
CONFLICT = "key shared with a different row"
UNKNOWN_LOT = "lot not in the cleaned lot master"


def clean_id(value: str | Column) -> Column:
    """Without outer spaces, a to z in capitals."""
    return F.translate(F.trim(value), _SMALL, _CAPITAL)


def clean_text(df: DataFrame) -> DataFrame:
    """``df`` with ids, facilities, excursion flags and lifecycle statuses spelt one way."""
    rules = {
        "excursion_flag": lambda c: F.translate(F.trim(c), _CAPITAL, _SMALL),
        "lifecycle_status": lambda c: F.initcap(F.regexp_replace(F.trim(c), " +", " ")),
    }
    rules |= {c: clean_id for c in df.columns if c == "facility" or c.endswith("_id")}
    return df.select(*[rules[c](c).alias(c) if c in rules else F.col(c) for c in df.columns])


def clean_rows(df: DataFrame, table: str) -> DataFrame:
    """Cleaned rows of ``table``, equal ones once.

    Rows are dealt out by their key, which equal rows share. ``marked`` finds the rows of a key together without
    moving them again.
    """
    return clean_text(df).repartition(*KEYS[table]).distinct()


def marked(rows: DataFrame, table: str, kept_lots: DataFrame | None = None) -> DataFrame:
    """``clean_rows`` of ``table`` with ``quarantine_reason``, NULL for rows to keep.

    ``kept_lots`` is the cleaned lot master, which snapshots, counts and order lines are held against.
    """
    with_key = F.count(F.lit(1)).over(Window.partitionBy(*KEYS[table]))
    reason = F.when(F.col("rows_with_key") > 1, F.lit(CONFLICT))
    checked = rows.withColumn("rows_with_key", with_key)
    if "lot_id" in rows.columns:
        reason = F.when(F.col("lot_id").isNull(), F.lit(MISSING_LOT)).otherwise(reason)
    if kept_lots is not None:
        known = kept_lots.select(F.col("lot_id").alias("known_lot")).distinct()
        checked = checked.join(known, F.col("lot_id") == F.col("known_lot"), "left")
        reason = F.coalesce(reason, F.when(F.col("known_lot").isNull(), F.lit(UNKNOWN_LOT)))
    return checked.select(*rows.columns, reason.alias(REASON))
