"""Running totals within groups of any size.

A window over a group puts the group into one task. Here the rows are range-partitioned by group and order first,
so that a large group spans many partitions. Each partition's part of a group is summed, the sums of the earlier
parts give where a part starts, and only the parts themselves are scanned with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.storage import settled

PART = "part_of_group"


def in_parts(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Store ``rows`` by group and order, with the number of the partition that each row fell into (``part_of_group``).

    ``order`` must tell the rows of a group apart, or rows that tie stay in one part. The rows are stored once
    before, since finding the ranges reads them twice.
    """
    dealt = settled(rows).repartitionByRange(*[F.col(g) for g in group], *order)
    return settled(dealt.withColumn(PART, F.spark_partition_id()))


def running_total(parts: DataFrame, group: list[str], order: list[Column], value: str, name: str, facts: DataFrame | None = None) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the group before this one, to a table made by ``in_parts``.

    ``value`` must not be NULL, nor a group column. ``facts`` holds further columns for each group, NULL where a
    group is absent; they travel with the parts' sums, so no join ever gathers a group.
    """
    keys = [PART, *group]
    sums = parts.groupBy(*keys).agg(F.sum(value).alias("units_of_part"))
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start_of_part", F.coalesce(F.sum("units_of_part").over(earlier), F.lit(0))).drop("units_of_part")
    if facts is not None:
        starts = starts.join(facts, group, "left")
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(before), F.lit(0))
    return parts.withColumn(name, within).join(starts, keys).withColumn(name, F.col(name) + F.col("start_of_part")).drop("start_of_part", PART)
