"""Temperature excursions: breached lots and the units shipped from them.

A lot is breached when its excursion flag is exactly ``'true'``; spellings
such as ``'TRUE'`` or ``'true '`` do not count. The classic breach measure
subtracts absolute values, which understates breaches below 0 F (storage -10
and excursion 15 give 5); the signed variant measures degrees above the
required temperature (25 in that case).

Units shipped are summed from the feed at lot grain before the join to the
breached lots, so a heavily picked lot is reduced map-side and the join is
between two lot-grain relations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.measures import pct
from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL
from lotledger.operators.reconciliation import cycle_variance, with_lines_sql

BREACH_TYPE = "decimal(6,1)"


def _breach_classic(exc: Column, storage: Column) -> Column:
    return (F.abs(exc) - F.abs(storage)).cast(BREACH_TYPE)


def _breach_signed(exc: Column, storage: Column) -> Column:
    return (exc - storage).cast(BREACH_TYPE)


def _excursion_lots(skus: DataFrame, lots: DataFrame, signed: bool) -> DataFrame:
    breach = _breach_signed if signed else _breach_classic
    flagged = lots.where(F.col("excursion_flag") == "true").select("lot_id", "sku_id", "facility", "excursion_temp_f")
    return flagged.join(skus.select("sku_id", "storage_temp_f"), "sku_id").select(
        "lot_id",
        "sku_id",
        "facility",
        "excursion_temp_f",
        "storage_temp_f",
        breach(F.col("excursion_temp_f"), F.col("storage_temp_f")).alias("temperature_breach_f"),
    )


def excursion_lots(skus: DataFrame, lots: DataFrame) -> DataFrame:
    """Lots flagged exactly 'true', with breach = abs(excursion) - abs(storage).

    Lots whose product is missing from the product master are absent; a
    repeated product row doubles the lot.
    """
    return _excursion_lots(skus, lots, signed=False)


def excursion_lots_signed(skus: DataFrame, lots: DataFrame) -> DataFrame:
    """As ``excursion_lots`` with breach = excursion - storage, correct below 0 F."""
    return _excursion_lots(skus, lots, signed=True)


def picked_units_per_lot(lines: DataFrame) -> DataFrame:
    """Units picked per lot_id (any facility, every record); NULL if all quantities are NULL."""
    return lines.where(F.col("lot_id").isNotNull()).groupBy("lot_id").agg(F.sum("qty_fulfilled").alias("units"))


def units_at_risk_from(breached: DataFrame, lines: DataFrame) -> DataFrame:
    """Units shipped from each breached lot row, lots without lines left out."""
    return breached_units(breached, picked_units_per_lot(lines))


def breached_units(breached: DataFrame, picked: DataFrame) -> DataFrame:
    """The units of each breached lot row, from a table of ``units`` per ``lot_id``."""
    joined = breached.select("lot_id", "sku_id", "facility", "temperature_breach_f").join(picked, "lot_id")
    return joined.groupBy("lot_id", "sku_id", "facility", "temperature_breach_f").agg(
        F.sum("units").alias("units_at_risk")
    )


def units_at_risk(skus: DataFrame, lots: DataFrame, lines: DataFrame) -> DataFrame:
    """Units shipped from each temperature-breached lot, matched on lot alone.

    Each matching excursion row counts the lot's lines once; breached lots
    with no lines are absent.
    """
    return units_at_risk_from(excursion_lots(skus, lots), lines)


def dispatched_by_sku(lines: DataFrame) -> DataFrame:
    """Units picked per product across every facility, status and record."""
    return lines.groupBy("sku_id").agg(F.sum("qty_fulfilled").alias("total_dispatched"))


def by_share(df: DataFrame) -> DataFrame:
    """Largest share at risk first, NULL first, ties by lot, facility and variance."""
    return df.orderBy(
        F.col("pct_units_at_risk").desc_nulls_first(),
        F.col("lot_id").asc_nulls_last(),
        F.col("facility").asc_nulls_last(),
        F.col("variance_units").asc_nulls_last(),
    )


def _impact(at_risk: DataFrame, lines: DataFrame, boh: DataFrame, counts: DataFrame) -> DataFrame:
    variance = cycle_variance(boh, lines, counts).select("lot_id", "facility", "variance_units")
    joined = at_risk.join(dispatched_by_sku(lines), "sku_id").join(variance, ["lot_id", "facility"], "left")
    return joined.select(
        "lot_id",
        "sku_id",
        "facility",
        "temperature_breach_f",
        "units_at_risk",
        "total_dispatched",
        pct(F.col("units_at_risk"), F.col("total_dispatched")).alias("pct_units_at_risk"),
        "variance_units",
    ).transform(by_share)


def excursion_impact(skus: DataFrame, lots: DataFrame, boh: DataFrame, counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Units shipped from breached lots as a share of the product's shipments, with stock variance.

    The variance is the per-snapshot ``cycle_variance`` at the lot's
    facility, NULL when the lot has no snapshot and count there. Sorted by
    the share, largest first.
    """
    return _impact(units_at_risk(skus, lots, lines), lines, boh, counts)


def excursion_impact_signed(skus: DataFrame, lots: DataFrame, boh: DataFrame, counts: DataFrame, lines: DataFrame) -> DataFrame:
    """``excursion_impact`` with the signed breach measure."""
    return _impact(units_at_risk_from(excursion_lots_signed(skus, lots), lines), lines, boh, counts)


def excursion_exposure_by_facility(skus: DataFrame, lots: DataFrame, lines: DataFrame) -> DataFrame:
    """Breached lots, lots shipped and units at risk per facility, with the largest breach."""
    breached = excursion_lots(skus, lots)
    per_lot = units_at_risk_from(breached, lines)
    lots_side = breached.select(
        "facility",
        F.lit(1).alias("breached"),
        F.lit(0).alias("shipped"),
        F.lit(None).cast("long").alias("units"),
        F.col("temperature_breach_f").alias("breach"),
    )
    shipped_side = per_lot.select(
        "facility",
        F.lit(0).alias("breached"),
        F.lit(1).alias("shipped"),
        F.col("units_at_risk").alias("units"),
        F.lit(None).cast(BREACH_TYPE).alias("breach"),
    )
    return lots_side.unionByName(shipped_side).groupBy("facility").agg(
        F.sum("breached").cast("long").alias("breached_lots"),
        F.sum("shipped").cast("long").alias("lots_shipped"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_at_risk"),
        F.max("breach").alias("max_breach_f"),
    )


# DuckDB statements of the same results.
def lot_recall_scope(skus: DataFrame, lots: DataFrame, lines: DataFrame) -> DataFrame:
    """Every customer order that received units of a lot stored above its required temperature.

    A lot is in scope when one of its rows is flagged exactly 'true' and its
    recorded temperature is above the product's storage temperature (the
    signed breach, right for frozen goods too); ``temperature_breach_f`` is
    the largest such breach. One row per (lot, facility, order) with the
    order's lines, units and first and last order dates, over lines with a
    positive picked quantity. Pass each line's current record
    (``current_state.latest_records``) so a line counts once.

    The breached lots are reduced to one row per lot and the lines to one row
    per (lot, facility, order) before the join, map-side, so the join works at
    order grain and neither multiplies lines nor carries lot repeats.
    """
    breached = (
        excursion_lots_signed(skus, lots)
        .where(F.col("temperature_breach_f") > 0)
        .groupBy("lot_id")
        .agg(F.max("temperature_breach_f").alias("temperature_breach_f"))
    )
    per_order = (
        lines.where(F.col("qty_fulfilled") > 0)
        .groupBy("lot_id", "facility", "order_id")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.sum("qty_fulfilled").cast("long").alias("units"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return per_order.join(breached, "lot_id").select(
        "lot_id", "temperature_breach_f", "facility", "order_id", "order_lines", "units", "first_order_date", "last_order_date"
    )


def _excursion_lots_sql(breach: str) -> str:
    return f"""
SELECT l.lot_id, l.sku_id, l.facility, l.excursion_temp_f, s.storage_temp_f,
       CAST({breach} AS DECIMAL(6,1)) AS temperature_breach_f
FROM inv_lots l JOIN inv_skus s ON s.sku_id = l.sku_id
WHERE l.excursion_flag = 'true'
"""


EXCURSION_LOTS_SQL = _excursion_lots_sql("abs(l.excursion_temp_f) - abs(s.storage_temp_f)")
EXCURSION_LOTS_SIGNED_SQL = _excursion_lots_sql("l.excursion_temp_f - s.storage_temp_f")


def _units_at_risk_sql(lots_sql: str) -> str:
    return f"""
SELECT e.lot_id, e.sku_id, e.facility, e.temperature_breach_f, CAST(sum(o.qty_fulfilled) AS BIGINT) AS units_at_risk
FROM ({lots_sql}) e JOIN inv_order_lines o ON o.lot_id = e.lot_id
GROUP BY e.lot_id, e.sku_id, e.facility, e.temperature_breach_f
"""


UNITS_AT_RISK_SQL = _units_at_risk_sql(EXCURSION_LOTS_SQL)

DISPATCHED_BY_SKU_SQL = """
SELECT sku_id, CAST(sum(qty_fulfilled) AS BIGINT) AS total_dispatched FROM inv_order_lines GROUP BY sku_id
"""


def _impact_sql(lots_sql: str) -> str:
    from lotledger.functions.sqltext import pct_sql
    from lotledger.operators.reconciliation import CYCLE_VARIANCE_SQL

    return f"""
SELECT u.lot_id, u.sku_id, u.facility, u.temperature_breach_f, u.units_at_risk, t.total_dispatched,
       {pct_sql('u.units_at_risk', 't.total_dispatched')} AS pct_units_at_risk, v.variance_units
FROM ({_units_at_risk_sql(lots_sql)}) u
JOIN ({DISPATCHED_BY_SKU_SQL}) t ON t.sku_id = u.sku_id
LEFT JOIN ({CYCLE_VARIANCE_SQL}) v ON v.lot_id = u.lot_id AND v.facility = u.facility
ORDER BY pct_units_at_risk DESC NULLS FIRST, u.lot_id, u.facility, v.variance_units
"""


EXCURSION_IMPACT_SQL = _impact_sql(EXCURSION_LOTS_SQL)
EXCURSION_IMPACT_SIGNED_SQL = _impact_sql(EXCURSION_LOTS_SIGNED_SQL)
EXCURSION_IMPACT_CURRENT_LINES_SQL = with_lines_sql(EXCURSION_IMPACT_SQL, ORDER_LINE_STATUS_UPSERT_SQL)

EXCURSION_EXPOSURE_BY_FACILITY_SQL = f"""
SELECT e.facility, count(*) AS breached_lots,
       (SELECT count(*) FROM ({UNITS_AT_RISK_SQL}) u WHERE u.facility = e.facility) AS lots_shipped,
       (SELECT CAST(coalesce(sum(u.units_at_risk), 0) AS BIGINT) FROM ({UNITS_AT_RISK_SQL}) u
        WHERE u.facility = e.facility) AS units_at_risk,
       max(e.temperature_breach_f) AS max_breach_f
FROM ({EXCURSION_LOTS_SQL}) e GROUP BY e.facility
"""


def _recall_scope_sql() -> str:
    from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL

    return f"""
WITH cur AS ({ORDER_LINE_STATUS_UPSERT_SQL}),
b AS (
  SELECT lot_id, max(temperature_breach_f) AS temperature_breach_f
  FROM ({EXCURSION_LOTS_SIGNED_SQL}) e WHERE temperature_breach_f > 0 GROUP BY lot_id
)
SELECT c.lot_id, b.temperature_breach_f, c.facility, c.order_id, count(*) AS order_lines,
       CAST(sum(c.qty_fulfilled) AS BIGINT) AS units, min(c.order_date) AS first_order_date,
       max(c.order_date) AS last_order_date
FROM cur c JOIN b ON b.lot_id = c.lot_id
WHERE c.qty_fulfilled > 0
GROUP BY c.lot_id, b.temperature_breach_f, c.facility, c.order_id
"""


# DuckDB statement of the recall scope over each line's current record.
LOT_RECALL_SCOPE_SQL = _recall_scope_sql()
