"""Open-order ageing and stalled orders.

An order line is open when its status is not NULL and differs from the
closed status as exact text, so ``'Shipped'`` and ``'completed'`` are open
while a NULL status is not. It is stalled when it has been open for more than
``stall_days`` at the as-of date, and high risk when its lot expires within
``risk_days`` of that date (expired lots included). "Orders" in the
breakdown are lines, and exposure values fulfilled units at ``unit_value``.

Every status record of the feed is judged on its own; use the current-state
feed (``lotledger.operators.current_state``) to judge each line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.measures import days_between, row_count

AS_OF = "2026-03-17"
STALLED = "STALLED"
HIGH_RISK = "HIGH RISK"
MONITOR = "MONITOR"

#: What is kept of the feed. Its ``feed_totals`` have no ids, and only they have ``line_rows``.
AGING_COLUMNS = ["order_line_id", "order_id", "facility", "lot_id", "lifecycle_status", "order_date", "qty_fulfilled", "line_rows"]

DETAIL_COLUMNS = [
    "order_line_id",
    "order_id",
    "facility",
    "lot_id",
    "lifecycle_status",
    "order_date",
    "days_open",
    "stalled_flag",
    "expiration_date",
    "days_to_expiry",
    "risk_flag",
]


def open_order_aging(lines: DataFrame, as_of: str = AS_OF, closed_status: str = "Completed") -> DataFrame:
    """Age in days at ``as_of`` of every feed row whose status is not closed."""
    return lines.where(F.col("lifecycle_status") != F.lit(closed_status)).select(
        *[c for c in AGING_COLUMNS if c in lines.columns],
        days_between(F.lit(as_of).cast("date"), F.col("order_date")).alias("days_open"),
    )


def feed_totals(lines: DataFrame, as_of: str = AS_OF, stall_days: int = 2, closed_status: str = "Completed") -> DataFrame:
    """The feed added up per product, facility and lot, for analyses that only count rows and sum picked units.

    They take it in place of the feed: ``qty_fulfilled`` holds the units of ``line_rows`` rows. Rows stalled at
    ``as_of`` are added up for each status, under their latest order date, and so are still found to be stalled. All
    others lose their status.
    """
    days_open = days_between(F.lit(as_of).cast("date"), F.col("order_date"))
    stalled = (F.col("lifecycle_status") != F.lit(closed_status)) & (days_open > F.lit(stall_days))
    status = F.when(stalled, F.col("lifecycle_status")).alias("lifecycle_status")
    return lines.groupBy("sku_id", "facility", "lot_id", status).agg(
        F.max("order_date").alias("order_date"), F.sum("qty_fulfilled").alias("qty_fulfilled"), F.count(F.lit(1)).alias("line_rows")
    )


def stalled_order_flags(lines: DataFrame, as_of: str = AS_OF, stall_days: int = 2, closed_status: str = "Completed") -> DataFrame:
    """Open rows marked ``STALLED`` when open longer than ``stall_days``, else ``OK``."""
    aged = open_order_aging(lines, as_of, closed_status)
    return aged.withColumn(
        "stalled_flag", F.when(F.col("days_open") > F.lit(stall_days), F.lit(STALLED)).otherwise(F.lit("OK"))
    )


def stalled_lines_with_expiry(
    lines: DataFrame, lots: DataFrame, as_of: str = AS_OF, stall_days: int = 2, risk_days: int = 60
) -> DataFrame:
    """Stalled rows of known lots with expiry, risk flag and the line's quantity, unsorted."""
    stalled = stalled_order_flags(lines, as_of, stall_days).where(F.col("stalled_flag") == STALLED)
    joined = stalled.join(lots.select("lot_id", "expiration_date"), "lot_id")
    to_expiry = days_between(F.col("expiration_date"), F.lit(as_of).cast("date"))
    return joined.withColumn("days_to_expiry", to_expiry).withColumn(
        "risk_flag", F.when(F.col("days_to_expiry") <= F.lit(risk_days), F.lit(HIGH_RISK)).otherwise(F.lit(MONITOR))
    )


def by_days_to_expiry(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("days_to_expiry").asc_nulls_last(),
        F.col("order_line_id").asc_nulls_last(),
        F.col("lot_id").asc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
    )


def stalled_order_detail(
    lines: DataFrame, lots: DataFrame, as_of: str = AS_OF, stall_days: int = 2, risk_days: int = 60
) -> DataFrame:
    """Stalled lines with their lot's expiry, soonest expiry first.

    Lines of unknown or NULL lots are absent; a lot repeated in the master
    doubles its lines. ``HIGH RISK`` when the lot expires within
    ``risk_days`` (or already has), ``MONITOR`` otherwise, also for a NULL
    expiry.
    """
    return by_days_to_expiry(stalled_lines_with_expiry(lines, lots, as_of, stall_days, risk_days).select(*DETAIL_COLUMNS))


def normalised_status(status: Column) -> Column:
    """The status spelt the usual way: white space trimmed and collapsed, each word capitalised.

    ``'completed '``, ``'SHIPPED'`` and ``'Awaiting  Shipment'`` become
    ``'Completed'``, ``'Shipped'`` and ``'Awaiting Shipment'``; NULL stays NULL.
    """
    single_spaced = F.regexp_replace(F.regexp_replace(status, r"\s+", " "), r"^ | $", "")
    return F.initcap(single_spaced)


def stalled_order_detail_normalised(
    lines: DataFrame, lots: DataFrame, as_of: str = AS_OF, stall_days: int = 2, risk_days: int = 60
) -> DataFrame:
    """``stalled_order_detail`` over records whose status spelling is normalised first.

    The exact-text rule treats ``'completed '`` or ``'COMPLETED'`` as open, so
    such records are reported as stalled; here they count as closed, and the
    open ones are reported under one spelling per status. The normalisation
    is a projection of each record, so it adds no shuffle.
    """
    normalised = lines.withColumn("lifecycle_status", normalised_status(F.col("lifecycle_status")))
    return stalled_order_detail(normalised, lots, as_of, stall_days, risk_days)


def by_facility_status(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("facility").asc_nulls_last(), F.col("lifecycle_status").asc_nulls_last())


def stalled_order_breakdown(
    lines: DataFrame,
    lots: DataFrame,
    as_of: str = AS_OF,
    stall_days: int = 2,
    risk_days: int = 60,
    unit_value: int = 10,
) -> DataFrame:
    """Stalled lines per facility and status: count, units, dollar exposure, high-risk count."""
    stalled = stalled_order_flags(lines, as_of, stall_days).where(F.col("stalled_flag") == STALLED)
    # Summed per lot first, so a hot lot meets the lot master as a few rows.
    per_lot = stalled.groupBy("lot_id", "facility", "lifecycle_status").agg(
        row_count(stalled).alias("orders"), F.sum("qty_fulfilled").alias("units")
    )
    to_expiry = days_between(F.col("expiration_date"), F.lit(as_of).cast("date"))
    high_risk = F.when(to_expiry <= F.lit(risk_days), F.col("orders")).otherwise(0)
    return (
        per_lot.join(lots.select("lot_id", "expiration_date"), "lot_id")
        .groupBy("facility", "lifecycle_status")
        .agg(F.sum("orders").alias("total_orders"), F.sum("units").alias("total_units"), F.sum(high_risk).alias("high_risk_orders"))
        .select(
            "facility",
            "lifecycle_status",
            "total_orders",
            "total_units",
            (F.col("total_units") * F.lit(unit_value)).cast("long").alias("dollar_exposure"),
            "high_risk_orders",
        )
        .transform(by_facility_status)
    )


def expired_lot_dispatches(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Feed rows that picked units from a lot already past its expiry on the order date."""
    joined = lines.select("order_line_id", "lot_id", "facility", "order_date", "qty_fulfilled").join(
        lots.select("lot_id", "expiration_date"), "lot_id"
    )
    return joined.where(
        (F.col("expiration_date") < F.col("order_date")) & (F.col("qty_fulfilled") > 0)
    ).select(
        "order_line_id",
        "lot_id",
        "facility",
        "order_date",
        "expiration_date",
        days_between(F.col("order_date"), F.col("expiration_date")).alias("days_past_expiry"),
        "qty_fulfilled",
    )


# DuckDB statements of the same results.
OPEN_ORDER_AGING_SQL = """
SELECT order_line_id, order_id, facility, lot_id, lifecycle_status, order_date, qty_fulfilled,
       CAST(DATE '2026-03-17' - order_date AS INTEGER) AS days_open
FROM inv_order_lines WHERE lifecycle_status <> 'Completed'
"""

STALLED_ORDER_FLAGS_SQL = f"""
SELECT *, CASE WHEN days_open > 2 THEN 'STALLED' ELSE 'OK' END AS stalled_flag FROM ({OPEN_ORDER_AGING_SQL}) a
"""

_STALLED_DETAIL_ROWS_SQL = f"""
SELECT f.order_line_id, f.order_id, f.facility, f.lot_id, f.lifecycle_status, f.order_date, f.days_open,
       f.stalled_flag, l.expiration_date, CAST(l.expiration_date - DATE '2026-03-17' AS INTEGER) AS days_to_expiry,
       CASE WHEN l.expiration_date - DATE '2026-03-17' <= 60 THEN 'HIGH RISK' ELSE 'MONITOR' END AS risk_flag,
       f.qty_fulfilled
FROM ({STALLED_ORDER_FLAGS_SQL}) f JOIN inv_lots l ON l.lot_id = f.lot_id
WHERE f.stalled_flag = 'STALLED'
"""


def _detail_sql(rows_sql: str) -> str:
    return f"""
SELECT order_line_id, order_id, facility, lot_id, lifecycle_status, order_date, days_open, stalled_flag,
       expiration_date, days_to_expiry, risk_flag
FROM ({rows_sql}) d ORDER BY days_to_expiry NULLS LAST, order_line_id, lot_id, order_date
"""


STALLED_ORDER_DETAIL_SQL = _detail_sql(_STALLED_DETAIL_ROWS_SQL)

STALLED_ORDER_BREAKDOWN_SQL = f"""
SELECT facility, lifecycle_status, count(*) AS total_orders, CAST(sum(qty_fulfilled) AS BIGINT) AS total_units,
       CAST(sum(qty_fulfilled) * 10 AS BIGINT) AS dollar_exposure,
       count(*) FILTER (WHERE days_to_expiry <= 60) AS high_risk_orders
FROM ({_STALLED_DETAIL_ROWS_SQL}) d GROUP BY facility, lifecycle_status ORDER BY facility, lifecycle_status
"""

EXPIRED_LOT_DISPATCHES_SQL = """
SELECT o.order_line_id, o.lot_id, o.facility, o.order_date, l.expiration_date,
       CAST(o.order_date - l.expiration_date AS INTEGER) AS days_past_expiry, o.qty_fulfilled
FROM inv_order_lines o JOIN inv_lots l ON l.lot_id = o.lot_id
WHERE l.expiration_date < o.order_date AND o.qty_fulfilled > 0
"""


def _current_stalled_sql() -> str:
    from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL

    aging_sql = OPEN_ORDER_AGING_SQL.replace("FROM inv_order_lines ", f"FROM ({ORDER_LINE_STATUS_UPSERT_SQL}) cur ")
    flags = STALLED_ORDER_FLAGS_SQL.replace(OPEN_ORDER_AGING_SQL, aging_sql)
    return _detail_sql(_STALLED_DETAIL_ROWS_SQL.replace(STALLED_ORDER_FLAGS_SQL, flags))


CURRENT_STALLED_LINES_SQL = _current_stalled_sql()
STALLED_DETAIL_ROWS_SQL = _STALLED_DETAIL_ROWS_SQL


# DuckDB spelling of ``normalised_status`` for a column named lifecycle_status.
NORMALISED_STATUS_SQL = (
    "list_aggr(list_transform(string_split(lower(regexp_replace(regexp_replace(lifecycle_status, '\\s+', ' ', 'g'), "
    "'^ | $', '', 'g')), ' '), lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ')"
)

STALLED_ORDER_DETAIL_NORMALISED_SQL = STALLED_ORDER_DETAIL_SQL.replace(
    "FROM inv_order_lines ",
    f"FROM (SELECT * REPLACE ({NORMALISED_STATUS_SQL} AS lifecycle_status) FROM inv_order_lines) n ",
)
