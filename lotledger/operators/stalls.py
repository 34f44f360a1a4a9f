"""Stalled status records: open order lines that went without a new record for too long.

A record stalls when its line stays silent, so nothing arrives that could report it. What tells is the newest record
of any line: once it lies beyond a silent record's limit, that record has stalled. A record that turns up late, but is
stamped within the limit, takes the stall back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
ALERT_COLUMNS = ["order_line_id", "order_id", "facility", "lot_id", "lifecycle_status", "status_updated_at", "alert_at", "resumed_at"]


def line_histories(lines: DataFrame) -> DataFrame:
    """Each order line with its distinct status records, few for a line however often they were sent."""
    record = F.struct("status_updated_at", "order_id", "facility", "lot_id", "lifecycle_status")
    return lines.groupBy("order_line_id").agg(F.collect_set(record).alias("records"))


def silent_records(histories: DataFrame, stall_days: int = 2) -> DataFrame:
    """Per line: its open records that none follows within ``stall_days`` of 24 hours, and how much is known of it.

    A record is open unless its status is NULL or 'Completed'. ``known`` counts the line's records and ``newest`` is
    the last one's time. Lines without such a record stay in, as they may have had one before.
    """
    ordered = histories.select("order_line_id", F.array_sort("records").alias("records"))
    alert_at = lambda r: F.timestamp_micros(F.unix_micros(r["status_updated_at"]) + F.lit(stall_days * _DAY_MICROS))
    followed = F.transform(
        "records",
        lambda r, i: F.struct(
            *[r[c].alias(c) for c in ALERT_COLUMNS[1:6]], alert_at(r).alias("alert_at"), F.get("records", i + 1)["status_updated_at"].alias("resumed_at")
        ),
    )
    silent = F.filter(followed, lambda r: (r["lifecycle_status"] != "Completed") & (r["resumed_at"].isNull() | (r["resumed_at"] > r["alert_at"])))
    newest = F.element_at("records", -1)["status_updated_at"]
    return ordered.select("order_line_id", F.size("records").alias("known"), newest.alias("newest"), silent.alias("silent"))


def stall_alerts(judged: DataFrame) -> DataFrame:
    """One row per stalled record, from rows of ``silent_records`` in which a line may occur several times.

    A line's records only grow in number, so of its rows the one that knows most is the latest.
    """
    latest = judged.groupBy("order_line_id").agg(F.max_by("silent", "known").alias("silent"))
    now = judged.agg(F.max("newest")).scalar()
    return latest.select("order_line_id", F.inline("silent")).where(F.col("alert_at") < now).select(*ALERT_COLUMNS)
