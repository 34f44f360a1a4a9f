"""End-of-week stock reconciliation.

Expected closing stock is opening stock minus the units picked during the
week; the variance is expected minus the physical count. Lines are summed to
lot grain *before* any join, so the large pick feed is shuffled once, as
partial sums, and a lot holding a large share of all lines costs no more than
any other lot (map-side partial aggregation collapses it).

Quantities are part of the grouping key on purpose: identical repeated
snapshot or count rows merge into one row and multiply the dispatched sum,
while conflicting repeats give separate rows. Nothing is deduplicated
silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.measures import pct, pct_decimal
from lotledger.functions.sqltext import pct_hundredths_sql, pct_sql

NEEDS_INVESTIGATION = "NEEDS INVESTIGATION"
OK = "OK"

RECONCILIATION_COLUMNS = [
    "lot_id",
    "sku_id",
    "facility",
    "boh_qty",
    "total_dispatched",
    "expected_eow",
    "physical_qty",
    "variance_units",
    "variance_pct",
    "variance_flag",
]


def picked_units_by_lot_facility(lines: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Units picked per (lot_id, facility), and per ``period`` if given, over every record of the feed.

    ``units`` is NULL when every quantity of the group is NULL.
    """
    return lines.groupBy(*period, "lot_id", "facility").agg(F.sum("qty_fulfilled").alias("units"))


def picked_units_by_lot(lines: DataFrame) -> DataFrame:
    """Units picked per lot_id, whatever facility booked the line."""
    return lines.groupBy("lot_id").agg(F.sum("qty_fulfilled").alias("units"))


def _flagged(df: DataFrame, unit_tolerance: int, pct_tolerance: float) -> DataFrame:
    variance = F.col("variance_units")
    pct_dec = pct_decimal(variance, F.col("boh_qty"))
    breach = (F.abs(variance) > F.lit(unit_tolerance)) | (F.abs(pct_dec) > F.lit(pct_tolerance))
    return df.withColumn("variance_pct", pct(variance, F.col("boh_qty"))).withColumn(
        "variance_flag", F.when(breach, F.lit(NEEDS_INVESTIGATION)).otherwise(F.lit(OK))
    )


def reconcile(
    lots: DataFrame,
    boh: DataFrame,
    counts: DataFrame,
    lines: DataFrame,
    unit_tolerance: int = 5,
    pct_tolerance: float = 3,
    period: Sequence[str] = (),
) -> DataFrame:
    """Reconciliation rows, unsorted (see ``eow_reconciliation``).

    ``period`` names columns of ``boh``, ``counts`` and ``lines`` that tell several weeks apart; each week is then
    reconciled on its own and the columns come first in the result.
    """
    place = [*period, "lot_id", "facility"]
    stocked = (
        lots.select("lot_id", "sku_id", "facility")
        .join(boh.where(F.col("boh_qty") > 0).select(*place, "boh_qty"), ["lot_id", "facility"])
        .join(counts.select(*place, "physical_qty"), place)
        .groupBy(*place, "sku_id", "boh_qty", "physical_qty")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    dispatched = stocked.join(picked_units_by_lot_facility(lines, period), place, "left")
    total = F.coalesce(F.col("copies") * F.col("units"), F.lit(0)).cast("long")
    rows = dispatched.select(
        *period,
        "lot_id",
        "sku_id",
        "facility",
        "boh_qty",
        total.alias("total_dispatched"),
        (F.col("boh_qty") - total).alias("expected_eow"),
        "physical_qty",
        (F.col("boh_qty") - total - F.col("physical_qty")).alias("variance_units"),
    )
    return _flagged(rows, unit_tolerance, pct_tolerance).select(*period, *RECONCILIATION_COLUMNS)


def by_abs_variance(df: DataFrame) -> DataFrame:
    """Largest absolute variance first, NULL first, ties by the key columns."""
    return df.orderBy(
        F.abs(F.col("variance_units")).desc_nulls_first(),
        F.col("lot_id").asc_nulls_last(),
        F.col("sku_id").asc_nulls_last(),
        F.col("facility").asc_nulls_last(),
        F.col("boh_qty").asc_nulls_last(),
        F.col("physical_qty").asc_nulls_last(),
    )


def eow_reconciliation(
    lots: DataFrame,
    boh: DataFrame,
    counts: DataFrame,
    lines: DataFrame,
    unit_tolerance: int = 5,
    pct_tolerance: float = 3,
) -> DataFrame:
    """Expected against counted stock per lot, flagging variances beyond tolerance.

    Lot, snapshot and count rows are matched on lot_id and facility, keeping
    opening stock above zero; lines attach on lot_id and facility, every status
    and record counted. ``variance_pct`` divides by opening stock. A row is
    flagged when the absolute variance exceeds ``unit_tolerance`` units or its
    rounded absolute percentage exceeds ``pct_tolerance``; a NULL variance
    (no physical quantity) is ``OK``. Lots without a count or without opening
    stock do not appear (see ``uncounted_stocked_lots``).
    """
    return by_abs_variance(reconcile(lots, boh, counts, lines, unit_tolerance, pct_tolerance))


def reconciliation_exceptions(
    lots: DataFrame,
    boh: DataFrame,
    counts: DataFrame,
    lines: DataFrame,
    unit_tolerance: int = 5,
    pct_tolerance: float = 3,
) -> DataFrame:
    """Only the reconciliation rows that need investigation, largest variance first."""
    rows = reconcile(lots, boh, counts, lines, unit_tolerance, pct_tolerance)
    return by_abs_variance(rows.where(F.col("variance_flag") == NEEDS_INVESTIGATION))


def cycle_variance(boh: DataFrame, lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Variance per counted snapshot row, with lines matched on lot alone.

    This is the variance the excursion analysis reports. Unlike the
    reconciliation it does not read the lot master, keeps any opening stock
    (zero, negative or NULL) and attaches lines booked at any facility.
    """
    counted = (
        boh.select("lot_id", "facility", "boh_qty")
        .join(counts.select("lot_id", "facility", "physical_qty"), ["lot_id", "facility"])
        .groupBy("lot_id", "facility", "boh_qty", "physical_qty")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = counted.join(picked_units_by_lot(lines), "lot_id", "left")
    total = F.coalesce(F.col("copies") * F.col("units"), F.lit(0)).cast("long")
    return joined.select(
        "lot_id",
        "facility",
        "boh_qty",
        total.alias("total_dispatched"),
        (F.col("boh_qty") - total).alias("expected_eow"),
        "physical_qty",
        (F.col("boh_qty") - total - F.col("physical_qty")).alias("variance_units"),
    )


def uncounted_stocked_lots(lots: DataFrame, boh: DataFrame, counts: DataFrame) -> DataFrame:
    """Stocked lots the reconciliation skips because no count exists at their facility.

    A count row with a NULL quantity still counts as a count.
    """
    stocked = lots.select("lot_id", "sku_id", "facility").join(
        boh.where(F.col("boh_qty") > 0).select("lot_id", "facility", "boh_qty"), ["lot_id", "facility"]
    )
    return stocked.join(counts.select("lot_id", "facility"), ["lot_id", "facility"], "left_anti").select(
        "lot_id", "sku_id", "facility", "boh_qty"
    )


def facility_variance_summary(reconciled: DataFrame) -> DataFrame:
    """Roll reconciliation rows up to one line per facility."""
    return reconciled.groupBy("facility").agg(
        F.count(F.lit(1)).alias("lots_reconciled"),
        F.count_if(F.col("variance_flag") == NEEDS_INVESTIGATION).cast("long").alias("lots_flagged"),
        F.sum("boh_qty").alias("boh_units"),
        F.sum("total_dispatched").alias("dispatched_units"),
        F.sum("expected_eow").alias("expected_units"),
        F.sum("physical_qty").alias("physical_units"),
        F.sum("variance_units").alias("net_variance_units"),
        F.sum(F.abs(F.col("variance_units"))).alias("abs_variance_units"),
    )


# DuckDB statements of the same results, joining raw rows before grouping.
_RECON_TOTALS_SQL = """
SELECT l.lot_id, l.sku_id, l.facility, b.boh_qty, c.physical_qty,
       CAST(coalesce(sum(o.qty_fulfilled), 0) AS BIGINT) AS total_dispatched
FROM inv_lots l
JOIN inv_boh_snapshot b ON b.lot_id = l.lot_id AND b.facility = l.facility
JOIN inv_cycle_counts c ON c.lot_id = l.lot_id AND c.facility = l.facility
LEFT JOIN inv_order_lines o ON o.lot_id = l.lot_id AND o.facility = l.facility
WHERE b.boh_qty > 0
GROUP BY l.lot_id, l.sku_id, l.facility, b.boh_qty, c.physical_qty
"""

_RECON_ROWS_SQL = f"""
SELECT lot_id, sku_id, facility, boh_qty, total_dispatched,
       boh_qty - total_dispatched AS expected_eow, physical_qty,
       boh_qty - total_dispatched - physical_qty AS variance_units,
       {pct_sql('boh_qty - total_dispatched - physical_qty', 'boh_qty')} AS variance_pct,
       CASE WHEN abs(boh_qty - total_dispatched - physical_qty) > 5
              OR abs({pct_hundredths_sql('boh_qty - total_dispatched - physical_qty', 'boh_qty')}) > 300
            THEN 'NEEDS INVESTIGATION' ELSE 'OK' END AS variance_flag
FROM ({_RECON_TOTALS_SQL}) t
"""

EOW_RECONCILIATION_SQL = f"""
SELECT * FROM ({_RECON_ROWS_SQL}) r
ORDER BY abs(variance_units) DESC NULLS FIRST, lot_id, sku_id, facility, boh_qty, physical_qty
"""

RECONCILIATION_EXCEPTIONS_SQL = f"""
SELECT * FROM ({_RECON_ROWS_SQL}) r WHERE variance_flag = 'NEEDS INVESTIGATION'
ORDER BY abs(variance_units) DESC NULLS FIRST, lot_id, sku_id, facility, boh_qty, physical_qty
"""

CYCLE_VARIANCE_SQL = """
SELECT b.lot_id, b.facility, b.boh_qty,
       CAST(coalesce(sum(o.qty_fulfilled), 0) AS BIGINT) AS total_dispatched,
       b.boh_qty - CAST(coalesce(sum(o.qty_fulfilled), 0) AS BIGINT) AS expected_eow,
       c.physical_qty,
       b.boh_qty - CAST(coalesce(sum(o.qty_fulfilled), 0) AS BIGINT) - c.physical_qty AS variance_units
FROM inv_boh_snapshot b
JOIN inv_cycle_counts c ON c.lot_id = b.lot_id AND c.facility = b.facility
LEFT JOIN inv_order_lines o ON o.lot_id = b.lot_id
GROUP BY b.lot_id, b.facility, b.boh_qty, c.physical_qty
"""

UNCOUNTED_STOCKED_LOTS_SQL = """
SELECT l.lot_id, l.sku_id, l.facility, b.boh_qty
FROM inv_lots l JOIN inv_boh_snapshot b ON b.lot_id = l.lot_id AND b.facility = l.facility
WHERE b.boh_qty > 0
  AND NOT EXISTS (SELECT 1 FROM inv_cycle_counts c WHERE c.lot_id = l.lot_id AND c.facility = l.facility)
"""

RECONCILIATION_ROWS_SQL = _RECON_ROWS_SQL


def with_lines_sql(sql: str, lines_sql: str) -> str:
    """``sql`` with the pick feed replaced by the rows of ``lines_sql``."""
    return sql.replace("JOIN inv_order_lines ", f"JOIN ({lines_sql}) ").replace(
        "FROM inv_order_lines ", f"FROM ({lines_sql}) "
    )


def _latest_lines_sql() -> str:
    from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL

    return with_lines_sql(EOW_RECONCILIATION_SQL, ORDER_LINE_STATUS_UPSERT_SQL)


EOW_RECONCILIATION_LATEST_LINES_SQL = _latest_lines_sql()

FACILITY_VARIANCE_SUMMARY_SQL = f"""
SELECT facility, count(*) AS lots_reconciled,
       CAST(count(*) FILTER (WHERE variance_flag = 'NEEDS INVESTIGATION') AS BIGINT) AS lots_flagged,
       CAST(sum(boh_qty) AS BIGINT) AS boh_units, CAST(sum(total_dispatched) AS BIGINT) AS dispatched_units,
       CAST(sum(expected_eow) AS BIGINT) AS expected_units, CAST(sum(physical_qty) AS BIGINT) AS physical_units,
       CAST(sum(variance_units) AS BIGINT) AS net_variance_units,
       CAST(sum(abs(variance_units)) AS BIGINT) AS abs_variance_units
FROM ({_RECON_ROWS_SQL}) r GROUP BY facility
"""
