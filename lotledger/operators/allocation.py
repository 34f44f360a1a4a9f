"""FEFO allocation replay: which lots first-expired-first-out would have used.

Within each (facility, sku_id), the week's current order lines are replayed
in (order_date, order_line_id) order, each drawing its picked quantity from
the stocked lots in (expiration_date, lot_id) order, NULL expiry last, until
their opening stock runs out. Units left when all stock is gone give one row
with a NULL ``fefo_lot_id``.

``open_order_allocation`` serves open order lines the same way, from the stock
counted at the end of the week.

The greedy order equals an interval overlap: a line covers the units
``[d0, d1)`` of its group's cumulative demand, a lot holds ``[s0, s1)`` of its
group's cumulative stock, and the line draws ``min(d1, s1) - max(d0, s0)`` from
each lot it overlaps. Units beyond the group's stock stay unserved.

No step needs a product in one task. Running totals are added up in parts
(``running_totals``), and the unit axis of each product is cut into stretches
that hold about one lot or some thousand lines; lines and lots are joined on
the stretches they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.measures import pct, sum_or_zero
from lotledger.operators.aging import AS_OF
from lotledger.operators.current_state import latest_records
from lotledger.operators.fefo import AVAILABLE_LOTS_SQL, available_lots
from lotledger.operators.running_totals import in_parts, running_total

GROUP = ["facility", "sku_id"]
#: A product with many lines and few lots is cut so that a stretch holds about so many lines.
LINES_PER_STRETCH = 10_000


def stretches(begin: Column, end: Column) -> Column:
    """The numbers of the stretches that the units from ``begin`` up to, not including, ``end`` touch."""
    return F.sequence(F.floor(begin / F.col("width")), F.floor((end - 1) / F.col("width")))


def allocate(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Serve lines from lots in order, within each facility and product.

    ``demand`` has ``facility``, ``sku_id``, ``order_date``, ``order_line_id`` and ``qty`` above 0; lines go by date,
    NULL last, then by id. ``stock`` has ``facility``, ``sku_id``, ``lot_id``, ``expiry`` and ``units``; lots go by
    expiry, NULL last, then by id. Returns the lines with ``from_lot`` and ``allocated_qty``, a row for each lot drawn
    on, and one with a NULL lot for units left unserved. A NULL facility or product has no stock.
    """
    line_order = [F.col("order_date").asc_nulls_last(), F.col("order_line_id").asc_nulls_first()]
    lot_order = [F.col("expiry").asc_nulls_last(), F.col("lot_id").asc_nulls_first()]
    has_group = F.col("facility").isNotNull() & F.col("sku_id").isNotNull()
    lines = in_parts(demand, GROUP, line_order)
    lots = in_parts(stock.where(has_group & (F.col("units") > 0)), GROUP, lot_order)

    sizes = lots.groupBy(*GROUP).agg(F.sum("units").alias("total"), F.count("*").alias("lots"))
    sizes = sizes.join(lines.where(has_group).groupBy(*GROUP).agg(F.count("*").alias("lines")), GROUP)
    cuts = F.col("lots") + F.floor(F.col("lines") / LINES_PER_STRETCH)
    width = F.ceil(F.col("total") / cuts).alias("width")

    s1 = F.col("s0") + F.col("units")
    ranges = running_total(lots, GROUP, lot_order, "units", "s0", sizes.select(*GROUP, width)).where("width IS NOT NULL")
    ranges = ranges.select(*[F.col(c).alias(f"of_{c}") for c in GROUP], F.col("lot_id").alias("from_lot"), "s0", s1.alias("s1"), F.explode(stretches(F.col("s0"), s1)).alias("of_stretch"))

    placed = running_total(lines.where(has_group), GROUP, line_order, "qty", "d0", sizes.select(*GROUP, "total", width))
    d1 = F.col("d0") + F.col("qty")
    total = F.coalesce("total", F.lit(0))
    served_to = F.least(d1, total)
    # A line's unserved units are a piece without a stretch, which meets no lot.
    touched = F.when(F.col("d0") < total, stretches(F.col("d0"), served_to)).otherwise(F.array().cast("array<bigint>"))
    rest = F.when(d1 > total, F.array(F.lit(None).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    pieces = placed.select(*demand.columns, "d0", d1.alias("d1"), (d1 - F.greatest("d0", total)).alias("unserved"), "width", F.explode(F.concat(touched, rest)).alias("stretch"))

    first_shared = F.floor(F.greatest("d0", "s0") / F.col("width"))
    meets = [F.col(c) == F.col(f"of_{c}") for c in GROUP]
    meets += [F.col("stretch") == F.col("of_stretch"), F.least("d1", "s1") > F.greatest("d0", "s0"), F.col("stretch") == first_shared]
    drawn = pieces.join(ranges, meets, "left").where("stretch IS NULL OR from_lot IS NOT NULL")
    quantity = F.when(F.col("stretch").isNull(), F.col("unserved")).otherwise(F.least("d1", "s1") - F.greatest("d0", "s0"))
    no_group = lines.where(~has_group).select(*demand.columns, F.lit(None).cast("string").alias("from_lot"), F.col("qty").alias("allocated_qty"))
    return drawn.select(*demand.columns, "from_lot", quantity.cast("long").alias("allocated_qty")).unionByName(no_group)


def replay_demand(lines: DataFrame) -> DataFrame:
    """Current line records with a date and a positive picked quantity."""
    current = latest_records(lines, ["facility", "sku_id", "order_date", "lot_id", "qty_fulfilled"])
    return current.where(F.col("order_date").isNotNull() & (F.col("qty_fulfilled") > 0)).select(
        "order_line_id",
        "facility",
        "sku_id",
        "order_date",
        F.col("lot_id").alias("picked_lot_id"),
        F.col("qty_fulfilled").alias("qty"),
    )


def fefo_allocation_replay(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """One row per (line, lot drawn from), plus one NULL-lot row for units left unserved."""
    stock = available_lots(lots, boh).groupBy(*GROUP, "lot_id").agg(F.max("boh_qty").alias("units"), F.min("expiration_date").alias("expiry"))
    return allocate(replay_demand(lines), stock).select(
        "order_line_id", *GROUP, "order_date", "picked_lot_id", F.col("from_lot").alias("fefo_lot_id"), "allocated_qty"
    )


def safe_stock(lots: DataFrame, counts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Counted units of lots that may ship: no row of the lot lacks the flag 'false' or an expiry from ``as_of`` on.

    A lot counted more than once at its facility holds the largest count.
    """
    is_safe = F.coalesce((F.col("excursion_flag") == "false") & (F.col("expiration_date") >= F.lit(as_of).cast("date")), F.lit(False))
    safe = lots.groupBy("lot_id").agg(F.min(is_safe).alias("safe")).where("safe").select("lot_id")
    homes = lots.groupBy("lot_id", *GROUP).agg(F.min("expiration_date").alias("expiry")).join(safe, "lot_id")
    counted = counts.groupBy("lot_id", "facility").agg(F.max("physical_qty").alias("units"))
    return homes.join(counted, ["lot_id", "facility"])


def open_order_allocation(lines: DataFrame, lots: DataFrame, counts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Which counted stock can serve the order lines that are still short of units.

    Each line counts by its current record. Open are lines with a status other than 'Completed' and 'Cancelled' and
    fewer units picked than ordered. The oldest order is served first, from the safe lot that expires first. A row
    for each lot that a line draws on, and one with a NULL lot for the units that no lot is left for.
    """
    current = latest_records(lines, ["order_id", *GROUP, "order_date", "qty_ordered", "qty_fulfilled", "lifecycle_status"])
    short = F.col("qty_ordered") - F.coalesce("qty_fulfilled", F.lit(0))
    still_open = ~F.col("lifecycle_status").isin("Completed", "Cancelled") & (short > 0)
    demand = current.where(still_open).select("order_line_id", "order_id", *GROUP, "order_date", short.alias("qty"))
    return allocate(demand, safe_stock(lots, counts, as_of)).select(
        "order_line_id", "order_id", *GROUP, "order_date", F.col("from_lot").alias("lot_id"), "allocated_qty"
    )


def fefo_allocation_gap(replay: DataFrame) -> DataFrame:
    """Per facility and product, how far the week's picks were from the FEFO replay.

    ``replay`` is the output of ``fefo_allocation_replay``. Of the units the
    replay allocates, ``matched_units`` came from the lot actually picked,
    ``off_fefo_units`` from another stocked lot (FEFO would have drawn them
    elsewhere) and ``unserved_units`` from no lot at all, because the
    product's opening stock had run out. ``off_fefo_pct`` is the off-FEFO
    share of all replayed units. The grouping is reduced map-side, so a
    product holding most of the picks costs one partial sum per task.
    """
    served = F.col("fefo_lot_id").isNotNull()
    same = served & (F.col("fefo_lot_id") == F.col("picked_lot_id"))
    other = served & ~F.coalesce(F.col("fefo_lot_id") == F.col("picked_lot_id"), F.lit(False))
    agg = replay.groupBy(*GROUP).agg(
        F.countDistinct("order_line_id").alias("replayed_lines"),
        sum_or_zero("allocated_qty").alias("replayed_units"),
        sum_or_zero(F.when(same, F.col("allocated_qty"))).alias("matched_units"),
        sum_or_zero(F.when(other, F.col("allocated_qty"))).alias("off_fefo_units"),
        sum_or_zero(F.when(~served, F.col("allocated_qty"))).alias("unserved_units"),
    )
    return agg.withColumn("off_fefo_pct", pct(F.col("off_fefo_units"), F.col("replayed_units")))


def _allocation_sql() -> str:
    from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL

    return f"""
WITH cur AS ({ORDER_LINE_STATUS_UPSERT_SQL}),
d AS (
  SELECT order_line_id, facility, sku_id, order_date, lot_id AS picked_lot_id, qty_fulfilled AS q,
         sum(qty_fulfilled) OVER (PARTITION BY facility, sku_id ORDER BY order_date, order_line_id
                                  ROWS UNBOUNDED PRECEDING) AS d1
  FROM cur WHERE order_date IS NOT NULL AND qty_fulfilled > 0
),
b0 AS (
  SELECT facility, sku_id, lot_id, max(boh_qty) AS stock, min(expiration_date) AS expiry
  FROM ({AVAILABLE_LOTS_SQL}) a GROUP BY facility, sku_id, lot_id
),
b AS (
  SELECT *, sum(stock) OVER (PARTITION BY facility, sku_id ORDER BY expiry NULLS LAST, lot_id
                             ROWS UNBOUNDED PRECEDING) AS s1
  FROM b0
),
t AS (SELECT facility, sku_id, sum(stock) AS total FROM b0 GROUP BY facility, sku_id)
SELECT d.order_line_id, d.facility, d.sku_id, d.order_date, d.picked_lot_id, b.lot_id AS fefo_lot_id,
       CAST(least(d.d1, b.s1) - greatest(d.d1 - d.q, b.s1 - b.stock) AS BIGINT) AS allocated_qty
FROM d JOIN b ON b.facility = d.facility AND b.sku_id = d.sku_id
WHERE least(d.d1, b.s1) > greatest(d.d1 - d.q, b.s1 - b.stock)
UNION ALL
SELECT d.order_line_id, d.facility, d.sku_id, d.order_date, d.picked_lot_id, CAST(NULL AS VARCHAR),
       CAST(d.d1 - greatest(d.d1 - d.q, coalesce(t.total, 0)) AS BIGINT)
FROM d LEFT JOIN t ON t.facility = d.facility AND t.sku_id = d.sku_id
WHERE d.d1 > coalesce(t.total, 0)
"""


# DuckDB statement of the same allocation as interval overlaps of cumulative demand and stock.
FEFO_ALLOCATION_REPLAY_SQL = _allocation_sql()


def _gap_sql() -> str:
    from lotledger.functions.sqltext import pct_sql

    return f"""
SELECT facility, sku_id, count(DISTINCT order_line_id) AS replayed_lines,
       CAST(coalesce(sum(allocated_qty), 0) AS BIGINT) AS replayed_units,
       CAST(coalesce(sum(allocated_qty) FILTER (WHERE fefo_lot_id = picked_lot_id), 0) AS BIGINT) AS matched_units,
       CAST(coalesce(sum(allocated_qty) FILTER (WHERE fefo_lot_id IS NOT NULL
                                                  AND fefo_lot_id IS DISTINCT FROM picked_lot_id), 0) AS BIGINT) AS off_fefo_units,
       CAST(coalesce(sum(allocated_qty) FILTER (WHERE fefo_lot_id IS NULL), 0) AS BIGINT) AS unserved_units,
       {pct_sql("coalesce(sum(allocated_qty) FILTER (WHERE fefo_lot_id IS NOT NULL AND fefo_lot_id IS DISTINCT FROM picked_lot_id), 0)",
                "coalesce(sum(allocated_qty), 0)")} AS off_fefo_pct
FROM ({FEFO_ALLOCATION_REPLAY_SQL}) r
GROUP BY facility, sku_id
"""


# DuckDB statement of the per-product gap between the picks and the FEFO replay.
FEFO_ALLOCATION_GAP_SQL = _gap_sql()
