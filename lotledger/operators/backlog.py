"""The backlog of open order lines as it stood on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.aging import AS_OF


def standing_records(lines: DataFrame) -> DataFrame:
    """For each order line and day with a record, the day's last one, and the day on which the next replaces it.

    ``until`` is NULL for the current record. Copies and the day's earlier records go before the shuffle.
    """
    day = F.to_date("status_updated_at")
    record = F.struct("facility", "lifecycle_status", "order_date", "qty_fulfilled")
    daily = lines.groupBy("order_line_id", day.alias("day")).agg(F.max_by(record, "status_updated_at").alias("record"))
    until = F.lead("day").over(Window.partitionBy("order_line_id").orderBy("day"))
    return daily.withColumn("until", until).select("order_line_id", "record.*", "day", "until")


def open_lines_by_day(lines: DataFrame, as_of: str = AS_OF, stall_days: int = 2) -> DataFrame:
    """Open and stalled lines per facility at the end of each day up to ``as_of``.

    A line stands as its latest record of that day or before, and is open unless that record's status is NULL or
    'Completed'. It is stalled from the day on that its order date lies more than ``stall_days`` days back. Days
    are UTC days of the session.

    A record changes the totals on the day it comes and on the day it is replaced. Only these changes are summed,
    so the cost does not grow with the number of days that a line stays open.
    """
    last = F.lit(as_of).cast("date")
    stands = standing_records(lines).where((F.col("lifecycle_status") != "Completed") & (F.col("day") <= last))
    units = F.coalesce("qty_fulfilled", F.lit(0))
    none = F.lit(0).cast("long")
    change = lambda day, sign, open_, stalled: F.struct(
        day.alias("day"), (none + sign * open_).alias("open_lines"), (sign * open_ * units).cast("long").alias("open_units"), (none + sign * stalled).alias("stalled_lines")
    )
    stalls = F.greatest(F.col("day"), F.date_add("order_date", stall_days + 1))
    stalls = F.when(F.col("order_date").isNotNull() & (F.col("until").isNull() | (stalls < F.col("until"))), stalls)
    changes = F.array(
        change(F.col("day"), 1, 1, 0),
        change(F.col("until"), -1, 1, 0),
        change(stalls, 1, 0, 1),
        change(F.when(stalls.isNotNull(), F.col("until")), -1, 0, 1),
    )
    counted = ["open_lines", "open_units", "stalled_lines"]
    daily = stands.select("facility", F.inline(changes)).where(F.col("day") <= last).groupBy("facility", "day").agg(*[F.sum(c).alias(c) for c in counted])

    by_day = Window.partitionBy("facility").orderBy("day")
    totals = daily.select("facility", "day", *[F.sum(c).over(by_day).alias(c) for c in counted], F.lead("day").over(by_day).alias("next"))
    # The totals hold until the next change.
    held = F.sequence("day", F.coalesce(F.date_sub("next", 1), last))
    return totals.where("open_lines > 0").select(F.explode(held).alias("day"), "facility", *counted)
