"""The audit week beside the weeks before it.

Closed weeks lie in three history tables: opening stock, closing counts and picks, each with the ``week_start`` of
its week. The finished audit week is added to them, so every analysis here sees one table for all weeks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.measures import pct, sum_or_zero
from lotledger.operators.aging import AS_OF
from lotledger.operators.current_state import latest_records
from lotledger.operators.reconciliation import NEEDS_INVESTIGATION, reconcile
from lotledger.sources.schemas import BOH_HISTORY, COUNT_HISTORY, HISTORY_SCHEMAS, PICK_HISTORY
from lotledger.sources.storage import settled
from lotledger.sources.tables import InventoryTables, read_table, table_path

AUDIT_WEEK = "2026-03-11"
#: First day with stored picks.
HISTORY_START = "2026-01-21"


@dataclass(frozen=True)
class WeeklyTables:
    """Opening stock, closing counts and picks of several weeks, told apart by ``week_start``."""

    boh: DataFrame
    counts: DataFrame
    picks: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "WeeklyTables":
        """Read the three history tables."""
        names = (BOH_HISTORY, COUNT_HISTORY, PICK_HISTORY)
        return cls(*[read_table(spark, table_path(source_dir, name), HISTORY_SCHEMAS[name]) for name in names])

    def without(self, week_start: str) -> "WeeklyTables":
        """The other weeks."""
        other = F.col("week_start") != F.lit(week_start).cast("date")
        return WeeklyTables(self.boh.where(other), self.counts.where(other), self.picks.where(other))

    def plus(self, week: "WeeklyTables") -> "WeeklyTables":
        return WeeklyTables(self.boh.unionByName(week.boh), self.counts.unionByName(week.counts), self.picks.unionByName(week.picks))


def audit_week(tables: InventoryTables, week_start: str = AUDIT_WEEK) -> WeeklyTables:
    """The audit week in the form of the history tables: each order line by its current record, picks summed per day, facility and lot."""
    week = F.lit(week_start).cast("date").alias("week_start")
    current = latest_records(tables.lines, ["order_date", "facility", "lot_id", "qty_fulfilled"])
    picks = current.groupBy("order_date", "facility", "lot_id").agg(F.sum("qty_fulfilled").alias("qty_fulfilled"))
    return WeeklyTables(
        tables.boh.select(week, "lot_id", "facility", "boh_qty"),
        tables.counts.select(week, "lot_id", "facility", "physical_qty"),
        picks.select(week, "order_date", "facility", "lot_id", "qty_fulfilled"),
    )


def count_variance_trend(weeks: WeeklyTables, lots: DataFrame, unit_tolerance: int = 5, pct_tolerance: float = 3) -> DataFrame:
    """Reconciliation variance per week, facility and product, and its change since the product's last reconciled week.

    Every week is reconciled as ``eow_reconciliation`` does it. A loss that lasts shows as a small change on a large
    variance, a miscount as a large change that the next week takes back. ``variance_change`` compares with the
    latest earlier week in which the product has a row at the facility, however long ago.
    """
    rows = reconcile(lots, weeks.boh, weeks.counts, weeks.picks, unit_tolerance, pct_tolerance, period=["week_start"])
    product = ["facility", "sku_id"]
    weekly = rows.groupBy("week_start", *product).agg(
        F.count(F.lit(1)).alias("lots_reconciled"),
        F.count_if(F.col("variance_flag") == NEEDS_INVESTIGATION).cast("long").alias("lots_flagged"),
        F.sum("boh_qty").alias("boh_units"),
        F.sum("variance_units").alias("variance_units"),
    )
    before = F.lag("variance_units").over(Window.partitionBy(*product).orderBy("week_start"))
    return weekly.withColumn("variance_pct", pct(F.col("variance_units"), F.col("boh_units"))).withColumn("variance_change", F.col("variance_units") - before)


def stock_roll_forward(boh: DataFrame, counts: DataFrame) -> DataFrame:
    """Whether each week opens with the units that the week before it closed with, per lot and facility.

    ``gap_units`` is the opening stock minus the last count. A lot that is new has no last count, one that vanished
    no opening stock. Of repeated rows the largest quantity counts. The first week has nothing to be compared with.
    """
    key = ["week_start", "lot_id", "facility"]
    missing = F.lit(None).cast("long")
    next_week = F.date_add("week_start", 7)
    opened = boh.select(*key, missing.alias("last_count"), F.col("boh_qty").alias("opening_qty"))
    closed = counts.select(next_week.alias("week_start"), "lot_id", "facility", F.col("physical_qty").alias("last_count"), missing.alias("opening_qty"))
    known = boh.select("week_start").distinct()
    later = known.where(F.col("week_start") > boh.agg(F.min("week_start")).scalar())
    rows = opened.unionByName(closed).groupBy(*key).agg(F.max("last_count").alias("last_count"), F.max("opening_qty").alias("opening_qty"))
    return rows.join(later, "week_start", "left_semi").withColumn("gap_units", F.col("opening_qty") - F.col("last_count"))


def lot_lifetime_balance(lots: DataFrame, picks: DataFrame, counts: DataFrame, history_start: str = HISTORY_START) -> DataFrame:
    """Units received, picked, counted last and missing, for each lot received since ``history_start``.

    Older lots are left out: some of their picks are not on record. ``picks`` cover all weeks and ``counts`` are the
    last ones. Small losses that stay within every week's tolerance add up here. Of repeated rows in the master and
    the counts, the largest quantity holds. A lot without a count has no balance.
    """
    master = lots.where(F.col("lot_id").isNotNull()).groupBy("lot_id").agg(
        F.min("sku_id").alias("sku_id"), F.max("qty_received").alias("qty_received"), F.min("receipt_date").alias("received")
    )
    picked = picks.groupBy("lot_id").agg(F.sum("qty_fulfilled").alias("picked"))
    counted = counts.groupBy("lot_id", "facility").agg(F.max("physical_qty").alias("units")).groupBy("lot_id").agg(F.sum("units").alias("counted_units"))
    recent = master.where(F.col("received") >= F.lit(history_start).cast("date"))
    balance = recent.join(picked, "lot_id", "left").join(counted, "lot_id", "left").withColumn("picked_units", F.coalesce("picked", F.lit(0).cast("long")))
    missing = F.col("qty_received") - F.col("picked_units") - F.col("counted_units")
    return balance.select(
        "lot_id", "sku_id", "qty_received", "picked_units", "counted_units", missing.alias("missing_units"), pct(missing, F.col("qty_received")).alias("missing_pct")
    )


def usable_stock_cover(lots: DataFrame, counts: DataFrame, picks: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Counted stock per facility and product, split into usable and held units, and the weeks that the usable part lasts.

    A lot is held unless every row of it in the master reports no excursion and an expiry date on or after ``as_of``.
    ``picks`` carry their ``week_start``; the weekly rate is the average over all weeks with picks. Picks count at
    the facility that made them, for each product that the master gives their lot.
    """
    known = lots.where(F.col("lot_id").isNotNull())
    harmless = (F.col("excursion_flag") == "false") & (F.col("expiration_date") >= F.lit(as_of).cast("date"))
    safe = known.groupBy("lot_id").agg(F.bool_and(F.coalesce(harmless, F.lit(False))).alias("safe"))
    counted = counts.groupBy("lot_id", "facility").agg(F.coalesce(F.max("physical_qty"), F.lit(0)).alias("units"))
    bins = known.select("facility", "sku_id", "lot_id").distinct().join(counted, ["lot_id", "facility"]).join(safe, "lot_id")

    weekly = settled(picks.groupBy("week_start", "facility", "lot_id").agg(F.sum("qty_fulfilled").alias("picked")))
    weeks = weekly.agg(F.count_distinct("week_start")).scalar()
    picked = weekly.groupBy("facility", "lot_id").agg(F.sum("picked").alias("picked")).join(known.select("lot_id", "sku_id").distinct(), "lot_id")

    none = F.lit(0).cast("long")
    stock = bins.select("facility", "sku_id", F.when(F.col("safe"), F.col("units")).alias("usable"), F.when(~F.col("safe"), F.col("units")).alias("held"), none.alias("picked"))
    moved = picked.select("facility", "sku_id", none.alias("usable"), none.alias("held"), "picked")
    totals = stock.unionByName(moved).groupBy("facility", "sku_id").agg(
        sum_or_zero("usable").alias("usable_units"), sum_or_zero("held").alias("held_units"), sum_or_zero("picked").alias("picked")
    )
    rate = F.coalesce(F.try_divide(F.col("picked").cast("double"), weeks.cast("double")), F.lit(0.0))
    cover = totals.select("facility", "sku_id", "usable_units", "held_units", rate.alias("weekly_picks"))
    return cover.withColumn("weeks_left", F.try_divide(F.col("usable_units").cast("double"), F.col("weekly_picks")))
