"""Approximate measures of the pick feed: distinct orders, quantiles, heavy lots.

Sketches keep per-group state bounded whatever the group size: HyperLogLog++
for distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles. Both merge partial sketches across
partitions, so a facility or product holding a third of all rows is still
summarised map-side.

Orders reached are counted from stored daily sketches, which combine over any
range of days and any set of lots without a look at the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_orders_by_facility(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL order ids per facility (relative std. error ``rsd``)."""
    return lines.groupBy("facility").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")
    )


def approx_fulfilled_quantiles_by_sku(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units picked per line, per product.

    Rank error is at most ``1/accuracy`` of the product's line count.
    """
    rows = lines.where(F.col("sku_id").isNotNull() & F.col("qty_fulfilled").isNotNull())
    agg = rows.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("qty_fulfilled", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "sku_id",
        "lines",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_dispatched_lots(lines: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Lots carrying at least ``min_share_pct`` percent of all units picked.

    Per-lot sums are exact here: a grouped sum is as cheap as a sketch (it is
    reduced map-side) and removes the estimate's error. The grand total
    arrives as a scalar subquery, so nothing is collected to the driver. When
    nothing was picked at all, the share is NULL.
    """
    total = lines.agg(F.sum("qty_fulfilled")).scalar()
    per_lot = lines.where(F.col("lot_id").isNotNull()).groupBy("lot_id").agg(F.sum("qty_fulfilled").alias("units"))
    return per_lot.where(F.col("units") >= total * F.lit(min_share_pct / 100.0)).select(
        "lot_id",
        F.col("units").cast("double").alias("est_units"),
        F.try_divide(F.col("units").cast("double") * 100.0, total.cast("double")).alias("share_pct"),
    )


def daily_order_sketches(lines: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """A sketch of the orders that received units, per day, facility, product and lot.

    A sketch holds a few bytes per order and at most ``2**log2_buckets`` bytes; its standard error is about
    ``1 / sqrt(2**log2_buckets)``, 0.8% by default, and far less for small counts. Rows without an order date belong
    to no day and are left out.
    """
    reached = lines.where((F.col("qty_fulfilled") > 0) & F.col("order_date").isNotNull() & F.col("order_id").isNotNull())
    orders = F.hll_sketch_agg(F.xxhash64("order_id"), log2_buckets)
    return reached.groupBy("order_date", "facility", "sku_id", "lot_id").agg(orders.alias("orders"))


def orders_reached(sketches: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Estimated distinct orders per lot, product and facility and over all, from ``from_day`` to ``to_day`` inclusive.

    ``sketches`` come from ``daily_order_sketches``. Rows without a lot or product count at the other levels. The row
    of level 'all' is there even when no order was reached.
    """
    days = sketches.where(F.col("order_date").between(F.lit(from_day).cast("date"), F.lit(to_day).cast("date")))
    levels = {"lot": "lot_id", "product": "sku_id", "facility": "facility"}
    groups = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("group_id")) for level, c in levels.items()])
    estimate = F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("double")
    each = days.select("orders", F.inline(groups)).where(F.col("group_id").isNotNull()).groupBy("level", "group_id").agg(estimate.alias("approx_orders"))
    every = days.agg(F.coalesce(estimate, F.lit(0.0)).alias("approx_orders"))
    return each.unionByName(every.select(F.lit("all").alias("level"), F.lit("").alias("group_id"), "approx_orders"))
