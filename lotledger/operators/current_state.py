"""Current state of each order line, and its status history.

The pick feed is a log: a line may appear several times with earlier
statuses and earlier timestamps, and exact re-sends occur. The current
record of a line is the one with the greatest ``status_updated_at``; records
equal in (order_line_id, status_updated_at) are identical copies.

``latest_records`` uses ``max_by``, an aggregate with a map-side partial
step, so a line with very many records (or very many copies) is reduced
before the shuffle instead of being gathered into one task. Merging is the
same reduction over the union of the stored state and a new batch, so it is
idempotent (a replayed batch changes nothing) and order-free (an older record
never replaces a newer one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.schemas import LINES_SCHEMA

LINE_COLUMNS = [f.name for f in LINES_SCHEMA.fields]


def latest_records(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order_line_id: its record with the greatest status_updated_at.

    ``columns`` limits the record to the named columns (order_line_id is
    always kept). The optimizer cannot prune fields out of the aggregated
    record, so naming the columns a caller needs is what keeps the scan of
    the feed from reading the rest, such as the long picker notes.
    """
    others = [c for c in (columns or LINE_COLUMNS) if c != "order_line_id"]
    latest = lines.groupBy("order_line_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("status_updated_at")).alias("rec")
    )
    return latest.select("order_line_id", *[F.col("rec").getField(c).alias(c) for c in others])


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current-state table after merging ``batch`` into ``current``."""
    return latest_records(current.select(*LINE_COLUMNS).unionByName(batch.select(*LINE_COLUMNS)))


def line_status_transitions(lines: DataFrame) -> DataFrame:
    """Each line's status records in time order with the hours spent in each status.

    Copies of a record are collapsed first, map-side, so a group is one line's
    few distinct records.
    """
    records = lines.select("order_line_id", "lifecycle_status", "status_updated_at").dropDuplicates(
        ["order_line_id", "status_updated_at"]
    )
    history = Window.partitionBy("order_line_id").orderBy("status_updated_at")
    next_ts = F.lead("status_updated_at").over(history)
    return records.select(
        "order_line_id",
        F.row_number().over(history).alias("seq"),
        "lifecycle_status",
        "status_updated_at",
        F.lead("lifecycle_status").over(history).alias("next_status"),
        next_ts.alias("next_updated_at"),
        ((F.unix_micros(next_ts) - F.unix_micros("status_updated_at")) / F.lit(3.6e9)).alias("hours_in_status"),
    )


# DuckDB statements of the same results.
ORDER_LINE_STATUS_UPSERT_SQL = """
SELECT order_line_id, order_id, facility, sku_id, lot_id, order_date, qty_ordered, qty_fulfilled,
       lifecycle_status, notes, status_updated_at
FROM inv_order_lines
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY status_updated_at DESC) = 1
"""

LINE_STATUS_TRANSITIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (order_line_id, status_updated_at) order_line_id, lifecycle_status, status_updated_at
  FROM inv_order_lines
)
SELECT order_line_id,
       CAST(row_number() OVER w AS INTEGER) AS seq, lifecycle_status, status_updated_at,
       lead(lifecycle_status) OVER w AS next_status, lead(status_updated_at) OVER w AS next_updated_at,
       (epoch_us(lead(status_updated_at) OVER w) - epoch_us(status_updated_at)) / 3.6e9 AS hours_in_status
FROM r WINDOW w AS (PARTITION BY order_line_id ORDER BY status_updated_at)
"""
