"""Stock movement per lot: picks, positions, fill rates and near-expiry stock.

Every measure here is an aggregate of the pick feed at lot or product grain,
reduced map-side before any shuffle (distinct ids aside), then combined with
the lot-grain tables.
``lot_stock_position`` combines four tables with a union and one grouping
instead of a chain of full outer joins: one shuffle, and a lot missing from
any table is kept without special cases.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.measures import days_between, pct
from lotledger.functions.sqltext import pct_sql
from lotledger.operators.fefo import AVAILABLE_LOTS_SQL, available_lots


#: Ids that one task tells apart, about.
TASK_IDS = 500_000


def lot_dispatch_summary(lines: DataFrame) -> DataFrame:
    """Lines, distinct lines and orders, units ordered and picked per (lot_id, facility).

    Nearly every row has ids of its own, so holding them before they are moved saves nothing. They are dealt out as
    they come, to as many tasks as there are ids to tell apart: a task's memory does not grow with the feed.
    """
    lot = ["lot_id", "facility"]
    tasks = max(1, ceil(2 * lines.count() / TASK_IDS))
    is_line = F.col("kind") == "order_line_id"
    ids = (
        lines.unpivot(lot, ["order_line_id", "order_id"], "kind", "id")
        .where(F.col("id").isNotNull())
        .select(*lot, is_line.alias("is_line"), "id")
        .repartition(tasks, *lot, "is_line", "id")
        .distinct()
    )
    rows = lines.select(*lot, F.lit(None).cast("boolean").alias("is_line"), F.lit(1).alias("row"), "qty_ordered", "qty_fulfilled")
    return rows.unionByName(ids.drop("id"), allowMissingColumns=True).groupBy(*lot).agg(
        F.count("row").alias("line_rows"),
        F.count_if(F.col("is_line")).alias("distinct_lines"),
        F.count_if(~F.col("is_line")).alias("distinct_orders"),
        F.sum("qty_ordered").alias("units_ordered"),
        F.sum("qty_fulfilled").alias("units_fulfilled"),
    )


def lot_stock_position(lots: DataFrame, boh: DataFrame, counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Received, opening, picked, expected and counted units per (lot_id, facility).

    A pair present in any of the four tables appears; a measure is NULL when
    its table has no row for the pair (or only NULLs). ``in_master`` says
    whether the lot master holds the pair.
    """
    null_long = F.lit(None).cast("long")
    measures = ["qty_received", "boh_qty", "physical_qty", "dispatched"]

    def side(df: DataFrame, column: str, target: str, master: bool) -> DataFrame:
        keyed = df.where(F.col("lot_id").isNotNull() & F.col("facility").isNotNull())
        return keyed.groupBy("lot_id", "facility").agg(F.sum(column).alias(target)).select(
            "lot_id",
            "facility",
            *[(F.col(target) if m == target else null_long).alias(m) for m in measures],
            F.lit(1 if master else 0).alias("master_rows"),
        )

    combined = (
        side(lots, "qty_received", "qty_received", True)
        .unionByName(side(boh, "boh_qty", "boh_qty", False))
        .unionByName(side(counts, "physical_qty", "physical_qty", False))
        .unionByName(side(lines, "qty_fulfilled", "dispatched", False))
    )
    position = combined.groupBy("lot_id", "facility").agg(
        (F.max("master_rows") > 0).alias("in_master"), *[F.sum(m).alias(m) for m in measures]
    )
    expected = F.col("boh_qty") - F.coalesce(F.col("dispatched"), F.lit(0))
    return position.select(
        "lot_id",
        "facility",
        "in_master",
        "qty_received",
        "boh_qty",
        "dispatched",
        expected.alias("expected_eow"),
        "physical_qty",
        (expected - F.col("physical_qty")).alias("variance_units"),
    )


def near_expiry_stock(lots: DataFrame, boh: DataFrame, lines: DataFrame, as_of: str = "2026-03-17", risk_days: int = 60) -> DataFrame:
    """Stocked lots expiring within ``risk_days`` of ``as_of`` (or already expired).

    ``expected_remaining`` is opening stock minus the units picked from the
    lot at its facility over the feed.
    """
    as_of_date = F.lit(as_of).cast("date")
    near = available_lots(lots, boh).where(F.col("expiration_date") <= F.date_add(as_of_date, risk_days))
    picked = lines.groupBy("lot_id", "facility").agg(F.sum("qty_fulfilled").alias("picked"))
    joined = near.join(picked, ["lot_id", "facility"], "left")
    dispatched = F.coalesce(F.col("picked"), F.lit(0)).cast("long")
    return joined.select(
        "lot_id",
        "sku_id",
        "facility",
        "expiration_date",
        days_between(F.col("expiration_date"), as_of_date).alias("days_to_expiry"),
        "boh_qty",
        dispatched.alias("dispatched"),
        (F.col("boh_qty") - dispatched).alias("expected_remaining"),
    )


def order_fill_rate(lines: DataFrame) -> DataFrame:
    """Share of ordered units picked per facility and product, over rows with both quantities."""
    both = lines.where(F.col("qty_ordered").isNotNull() & F.col("qty_fulfilled").isNotNull())
    agg = both.groupBy("facility", "sku_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("qty_ordered").alias("units_ordered"),
        F.sum("qty_fulfilled").alias("units_fulfilled"),
        F.count_if(F.col("qty_fulfilled") < F.col("qty_ordered")).cast("long").alias("short_rows"),
    )
    return agg.withColumn("fill_rate_pct", pct(F.col("units_fulfilled"), F.col("units_ordered")))


def short_shelf_life_dispatches(lines: DataFrame, lots: DataFrame, skus: DataFrame, min_life_pct: float = 25) -> DataFrame:
    """Picks that left with less than ``min_life_pct`` percent of the product's shelf life.

    Cold-chain customers commonly refuse stock near its end of life. For every
    feed row with a positive picked quantity, a known lot with an expiry and
    an order date, the days left are expiry minus order date and the share is
    taken of the lot's product shelf life. Product rows equal in sku_id are
    copies, so one shelf life per product is used (the largest, should they
    differ). Rows of products without a positive shelf life are left out.
    """
    life = skus.where(F.col("shelf_life_days") > 0).groupBy("sku_id").agg(F.max("shelf_life_days").alias("shelf_life_days"))
    lot_life = lots.select("lot_id", F.col("sku_id").alias("lot_sku_id"), "expiration_date").join(
        life.withColumnRenamed("sku_id", "lot_sku_id"), "lot_sku_id"
    )
    picked = lines.where(F.col("qty_fulfilled") > 0).select("order_line_id", "lot_id", "facility", "order_date", "qty_fulfilled")
    joined = picked.join(lot_life, "lot_id")
    days_left = days_between(F.col("expiration_date"), F.col("order_date"))
    share = pct(days_left, F.col("shelf_life_days"))
    return (
        joined.select(
            "order_line_id",
            "lot_id",
            "facility",
            F.col("lot_sku_id").alias("sku_id"),
            "order_date",
            "expiration_date",
            "shelf_life_days",
            days_left.alias("days_left"),
            share.alias("life_left_pct"),
            "qty_fulfilled",
        )
        .where(F.col("life_left_pct") < F.lit(min_life_pct))
    )


def expired_stock_write_off(
    lots: DataFrame, boh: DataFrame, lines: DataFrame, as_of: str = "2026-03-17", unit_value: int = 10
) -> DataFrame:
    """Units still expected on hand in lots already past expiry, per facility and product.

    A stocked lot (opening stock above zero at its own facility) counts once
    per (facility, sku_id, lot_id), with its largest opening quantity and
    earliest expiry, as in the FEFO replay. A lot whose expiry is before
    ``as_of`` is expected to hold its opening stock minus the positive picked
    quantities booked to it at its facility; what remains must be written
    off. Lots with nothing left are not listed. Pass each line's current
    record (``current_state.latest_records``) so earlier status records of a
    line are not counted again. ``write_off_value`` prices the units at
    ``unit_value``.

    Picks are summed to lot grain before the join, so a lot holding a large
    share of the feed is collapsed map-side; the join and the final grouping
    work at lot grain only.
    """
    as_of_date = F.lit(as_of).cast("date")
    bins = (
        available_lots(lots, boh)
        .groupBy("facility", "sku_id", "lot_id")
        .agg(F.max("boh_qty").alias("stock"), F.min("expiration_date").alias("expiry"))
        .where(F.col("expiry") < as_of_date)
    )
    picked = (
        lines.where(F.col("qty_fulfilled") > 0)
        .groupBy("lot_id", "facility")
        .agg(F.sum("qty_fulfilled").alias("units"))
    )
    joined = bins.join(picked, ["lot_id", "facility"], "left").withColumn(
        "picked", F.coalesce(F.col("units"), F.lit(0)).cast("long")
    )
    remaining = joined.withColumn("remaining", F.col("stock") - F.col("picked")).where(F.col("remaining") > 0)
    return remaining.groupBy("facility", "sku_id").agg(
        F.count(F.lit(1)).alias("expired_lots"),
        F.min("expiry").alias("oldest_expiry"),
        F.sum("stock").cast("long").alias("boh_units"),
        F.sum("picked").cast("long").alias("picked_units"),
        F.sum("remaining").cast("long").alias("write_off_units"),
        (F.sum("remaining") * F.lit(unit_value)).cast("long").alias("write_off_value"),
    )


def expiry_sell_through_risk(
    lots: DataFrame, boh: DataFrame, lines: DataFrame, as_of: str = "2026-03-17", window_days: int = 7
) -> DataFrame:
    """Stocked lots not yet expired that, at the recent pick rate, will still hold stock at expiry.

    Lots are taken as in ``expired_stock_write_off`` (once per facility,
    product and lot, largest opening stock, earliest expiry), keeping those
    with an expiry on or after ``as_of``. ``remaining_units`` is opening
    stock minus every positive pick booked to the lot at its facility;
    ``recent_units`` are the picks ordered in the ``window_days`` days ending
    at ``as_of``. At that pace the lot sells ``recent_units * days_to_expiry
    / window_days`` units (rounded down) before it expires, and
    ``units_left_at_expiry`` is what would remain. Only lots with units left
    are listed. Pass each line's current record, as for the write-off.

    Picks are reduced to lot grain before the join, so a hot lot costs one
    partial sum per task.
    """
    as_of_date = F.lit(as_of).cast("date")
    start = F.date_sub(as_of_date, window_days - 1)
    bins = (
        available_lots(lots, boh)
        .groupBy("facility", "sku_id", "lot_id")
        .agg(F.max("boh_qty").alias("stock"), F.min("expiration_date").alias("expiry"))
        .where(F.col("expiry") >= as_of_date)
    )
    recent = F.col("order_date").between(start, as_of_date)
    picked = (
        lines.where(F.col("qty_fulfilled") > 0)
        .groupBy("lot_id", "facility")
        .agg(
            F.sum("qty_fulfilled").alias("all_units"),
            F.sum(F.when(recent, F.col("qty_fulfilled"))).alias("window_units"),
        )
    )
    joined = bins.join(picked, ["lot_id", "facility"], "left").select(
        "facility",
        "sku_id",
        "lot_id",
        F.col("expiry").alias("expiration_date"),
        days_between(F.col("expiry"), as_of_date).alias("days_to_expiry"),
        (F.col("stock") - F.coalesce(F.col("all_units"), F.lit(0))).cast("long").alias("remaining_units"),
        F.coalesce(F.col("window_units"), F.lit(0)).cast("long").alias("recent_units"),
    )
    sold_by_expiry = F.expr(f"(recent_units * days_to_expiry) div {int(window_days)}")
    left = F.greatest(F.col("remaining_units") - sold_by_expiry, F.lit(0)).cast("long")
    return joined.withColumn("units_left_at_expiry", left).where(F.col("units_left_at_expiry") > 0)


# DuckDB statements of the same results.
LOT_DISPATCH_SUMMARY_SQL = """
SELECT lot_id, facility, count(*) AS line_rows, count(DISTINCT order_line_id) AS distinct_lines,
       count(DISTINCT order_id) AS distinct_orders, CAST(sum(qty_ordered) AS BIGINT) AS units_ordered,
       CAST(sum(qty_fulfilled) AS BIGINT) AS units_fulfilled
FROM inv_order_lines GROUP BY lot_id, facility
"""

LOT_STOCK_POSITION_SQL = """
WITH keys AS (
  SELECT lot_id, facility FROM inv_lots UNION SELECT lot_id, facility FROM inv_boh_snapshot
  UNION SELECT lot_id, facility FROM inv_cycle_counts UNION SELECT lot_id, facility FROM inv_order_lines
), k AS (SELECT * FROM keys WHERE lot_id IS NOT NULL AND facility IS NOT NULL),
r AS (SELECT lot_id, facility, CAST(sum(qty_received) AS BIGINT) AS q FROM inv_lots GROUP BY ALL),
b AS (SELECT lot_id, facility, CAST(sum(boh_qty) AS BIGINT) AS q FROM inv_boh_snapshot GROUP BY ALL),
c AS (SELECT lot_id, facility, CAST(sum(physical_qty) AS BIGINT) AS q FROM inv_cycle_counts GROUP BY ALL),
o AS (SELECT lot_id, facility, CAST(sum(qty_fulfilled) AS BIGINT) AS q FROM inv_order_lines GROUP BY ALL)
SELECT k.lot_id, k.facility,
       EXISTS (SELECT 1 FROM inv_lots l WHERE l.lot_id = k.lot_id AND l.facility = k.facility) AS in_master,
       r.q AS qty_received, b.q AS boh_qty, o.q AS dispatched, b.q - coalesce(o.q, 0) AS expected_eow,
       c.q AS physical_qty, b.q - coalesce(o.q, 0) - c.q AS variance_units
FROM k
LEFT JOIN r ON r.lot_id = k.lot_id AND r.facility = k.facility
LEFT JOIN b ON b.lot_id = k.lot_id AND b.facility = k.facility
LEFT JOIN c ON c.lot_id = k.lot_id AND c.facility = k.facility
LEFT JOIN o ON o.lot_id = k.lot_id AND o.facility = k.facility
"""

NEAR_EXPIRY_STOCK_SQL = f"""
SELECT a.lot_id, a.sku_id, a.facility, a.expiration_date,
       CAST(a.expiration_date - DATE '2026-03-17' AS INTEGER) AS days_to_expiry, a.boh_qty,
       CAST(coalesce((SELECT sum(o.qty_fulfilled) FROM inv_order_lines o
                      WHERE o.lot_id = a.lot_id AND o.facility = a.facility), 0) AS BIGINT) AS dispatched,
       a.boh_qty - CAST(coalesce((SELECT sum(o.qty_fulfilled) FROM inv_order_lines o
                      WHERE o.lot_id = a.lot_id AND o.facility = a.facility), 0) AS BIGINT) AS expected_remaining
FROM ({AVAILABLE_LOTS_SQL}) a
WHERE a.expiration_date <= DATE '2026-03-17' + INTERVAL 60 DAY
"""

ORDER_FILL_RATE_SQL = f"""
SELECT facility, sku_id, count(*) AS line_rows, CAST(sum(qty_ordered) AS BIGINT) AS units_ordered,
       CAST(sum(qty_fulfilled) AS BIGINT) AS units_fulfilled,
       count(*) FILTER (WHERE qty_fulfilled < qty_ordered) AS short_rows,
       {pct_sql('sum(qty_fulfilled)', 'sum(qty_ordered)')} AS fill_rate_pct
FROM inv_order_lines WHERE qty_ordered IS NOT NULL AND qty_fulfilled IS NOT NULL
GROUP BY facility, sku_id
"""

SHORT_SHELF_LIFE_DISPATCHES_SQL = f"""
WITH life AS (SELECT sku_id, max(shelf_life_days) AS shelf_life_days FROM inv_skus WHERE shelf_life_days > 0 GROUP BY sku_id),
r AS (
  SELECT o.order_line_id, o.lot_id, o.facility, l.sku_id, o.order_date, l.expiration_date, f.shelf_life_days,
         CAST(l.expiration_date - o.order_date AS INTEGER) AS days_left,
         {pct_sql('l.expiration_date - o.order_date', 'f.shelf_life_days')} AS life_left_pct, o.qty_fulfilled
  FROM inv_order_lines o JOIN inv_lots l ON l.lot_id = o.lot_id JOIN life f ON f.sku_id = l.sku_id
  WHERE o.qty_fulfilled > 0
)
SELECT * FROM r WHERE life_left_pct < 25
"""


def _write_off_sql() -> str:
    from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL

    return f"""
WITH cur AS ({ORDER_LINE_STATUS_UPSERT_SQL}),
bins AS (
  SELECT facility, sku_id, lot_id, max(boh_qty) AS stock, min(expiration_date) AS expiry
  FROM ({AVAILABLE_LOTS_SQL}) a GROUP BY facility, sku_id, lot_id
),
picked AS (
  SELECT lot_id, facility, sum(qty_fulfilled) AS units FROM cur WHERE qty_fulfilled > 0 GROUP BY lot_id, facility
),
rem AS (
  SELECT b.facility, b.sku_id, b.expiry, b.stock, CAST(coalesce(p.units, 0) AS BIGINT) AS picked,
         b.stock - CAST(coalesce(p.units, 0) AS BIGINT) AS remaining
  FROM bins b LEFT JOIN picked p ON p.lot_id = b.lot_id AND p.facility = b.facility
  WHERE b.expiry < DATE '2026-03-17'
)
SELECT facility, sku_id, count(*) AS expired_lots, min(expiry) AS oldest_expiry,
       CAST(sum(stock) AS BIGINT) AS boh_units, CAST(sum(picked) AS BIGINT) AS picked_units,
       CAST(sum(remaining) AS BIGINT) AS write_off_units, CAST(sum(remaining) * 10 AS BIGINT) AS write_off_value
FROM rem WHERE remaining > 0 GROUP BY facility, sku_id
"""


# DuckDB statement of the expired-stock write-off over each line's current record.
EXPIRED_STOCK_WRITE_OFF_SQL = _write_off_sql()


def _sell_through_sql() -> str:
    from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL

    return f"""
WITH cur AS ({ORDER_LINE_STATUS_UPSERT_SQL}),
bins AS (
  SELECT facility, sku_id, lot_id, max(boh_qty) AS stock, min(expiration_date) AS expiry
  FROM ({AVAILABLE_LOTS_SQL}) a GROUP BY facility, sku_id, lot_id
),
picked AS (
  SELECT lot_id, facility, sum(qty_fulfilled) AS all_units,
         sum(qty_fulfilled) FILTER (WHERE order_date BETWEEN DATE '2026-03-11' AND DATE '2026-03-17') AS window_units
  FROM cur WHERE qty_fulfilled > 0 GROUP BY lot_id, facility
),
r AS (
  SELECT b.facility, b.sku_id, b.lot_id, b.expiry AS expiration_date,
         CAST(b.expiry - DATE '2026-03-17' AS INTEGER) AS days_to_expiry,
         CAST(b.stock - coalesce(p.all_units, 0) AS BIGINT) AS remaining_units,
         CAST(coalesce(p.window_units, 0) AS BIGINT) AS recent_units
  FROM bins b LEFT JOIN picked p ON p.lot_id = b.lot_id AND p.facility = b.facility
  WHERE b.expiry >= DATE '2026-03-17'
)
SELECT *, CAST(greatest(remaining_units - (recent_units * days_to_expiry) // 7, 0) AS BIGINT) AS units_left_at_expiry
FROM r WHERE remaining_units - (recent_units * days_to_expiry) // 7 > 0
"""


# DuckDB statement of the sell-through risk over each line's current record.
EXPIRY_SELL_THROUGH_RISK_SQL = _sell_through_sql()
