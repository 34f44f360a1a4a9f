"""Split each lot's unexplained stock variance across known causes.

For every end-of-week reconciliation row with a variance, four candidate
explanations are measured for the same lot and facility:

* ``receiving_units``: opening stock above the quantity received (the
  snapshot overstates what ever arrived), from ``dq_boh_exceeds_received``;
* ``picking_units``: units picked from this lot but booked to another
  facility, so never subtracted here (``dq_facility_mismatch``);
* ``temperature_units``: for a breached lot, the expected closing stock,
  which is written off or quarantined rather than left on the shelf;
* ``stalled_units``: units on this lot's stalled lines at this facility,
  already subtracted as dispatched but still staged in the building.

A shortage (variance above zero: less stock found than expected) is
explained by receiving, picking and temperature, in that order; a surplus
(variance below zero) by stalled units. Each cause takes at most what is
still unexplained, so the attributed units and ``unexplained_units`` always
add up to the variance. ``primary_cause`` names the cause with the most
units (earlier causes win ties), ``UNEXPLAINED`` when none applies and
``NONE`` for a zero variance.

Every order line is judged by its current status record, so a line that was
once open but has since been completed is not stalled, and its units are
counted once. All signals are computed at lot grain from pre-aggregated feed totals and
joined to the reconciliation rows, so the feed is never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.aging import AS_OF, STALLED, stalled_order_flags
from lotledger.operators.current_state import latest_records
from lotledger.operators.excursions import excursion_lots
from lotledger.operators.quality import dq_boh_exceeds_received
from lotledger.operators.reconciliation import reconcile
from lotledger.sources.storage import settled
from lotledger.sources.tables import InventoryTables

CAUSES = ("receiving", "picking", "temperature", "stalled")
SHORTAGE_ORDER = ("receiving", "picking", "temperature")
SIGNAL_COLUMNS = ["order_id", "facility", "lot_id", "order_date", "qty_fulfilled", "lifecycle_status"]


def cause_signals(t: InventoryTables, as_of: str = AS_OF, stall_days: int = 2) -> DataFrame:
    """Reconciliation rows with the units each cause could explain (0 when it does not apply)."""
    lines = settled(latest_records(t.lines, SIGNAL_COLUMNS))
    rows = reconcile(t.lots, t.boh, t.counts, lines).where(F.col("variance_units").isNotNull())
    receiving = dq_boh_exceeds_received(t.boh, t.lots).groupBy("lot_id", "facility", "boh_qty").agg(
        F.max("excess_qty").alias("receiving_cap")
    )
    per_booking = lines.where(F.col("lot_id").isNotNull()).groupBy("lot_id", F.col("facility").alias("booked_at")).agg(
        F.sum("qty_fulfilled").alias("units")
    )
    homes = rows.select("lot_id", "facility").distinct()
    picking = (
        homes.join(per_booking, "lot_id")
        .where(F.col("booked_at") != F.col("facility"))
        .groupBy("lot_id", "facility")
        .agg(F.sum("units").alias("picking_cap"))
    )
    breached = excursion_lots(t.skus, t.lots).select("lot_id").distinct().withColumn("breached", F.lit(True))
    stalled = (
        stalled_order_flags(lines, as_of, stall_days)
        .where(F.col("stalled_flag") == STALLED)
        .groupBy("lot_id", "facility")
        .agg(F.sum("qty_fulfilled").alias("stalled_cap"))
    )
    joined = (
        rows.join(receiving, ["lot_id", "facility", "boh_qty"], "left")
        .join(picking, ["lot_id", "facility"], "left")
        .join(breached, "lot_id", "left")
        .join(stalled, ["lot_id", "facility"], "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "lot_id",
        "sku_id",
        "facility",
        "boh_qty",
        "physical_qty",
        "variance_units",
        F.greatest(F.coalesce(F.col("receiving_cap"), zero), zero).alias("receiving_cap"),
        F.greatest(F.coalesce(F.col("picking_cap"), zero), zero).alias("picking_cap"),
        F.when(F.col("breached"), F.greatest(F.col("expected_eow"), zero)).otherwise(zero).alias("temperature_cap"),
        F.greatest(F.coalesce(F.col("stalled_cap"), zero), zero).alias("stalled_cap"),
    )


def variance_root_cause_attribution(t: InventoryTables, as_of: str = AS_OF, stall_days: int = 2) -> DataFrame:
    """Per reconciled lot: variance split into receiving, picking, temperature, stalled and unexplained units."""
    df = cause_signals(t, as_of, stall_days)
    v = F.col("variance_units")
    shortage = F.greatest(v, F.lit(0))
    surplus = F.greatest(-v, F.lit(0))
    remaining = shortage
    for cause in SHORTAGE_ORDER:
        take = F.least(remaining, F.col(f"{cause}_cap"))
        df = df.withColumn(f"{cause}_units", take.cast("long"))
        remaining = remaining - F.col(f"{cause}_units")
    df = df.withColumn("stalled_units", F.least(surplus, F.col("stalled_cap")).cast("long"))
    explained = sum((F.col(f"{c}_units") for c in SHORTAGE_ORDER), F.lit(0)) - F.col("stalled_units")
    df = df.withColumn("unexplained_units", (v - explained).cast("long"))
    units = [F.col(f"{c}_units") for c in CAUSES]
    best = F.greatest(*units)
    primary = F.when(v == 0, F.lit("NONE")).when(best == 0, F.lit("UNEXPLAINED"))
    for cause in CAUSES:
        primary = primary.when(F.col(f"{cause}_units") == best, F.lit(cause.upper()))
    return df.select(
        "lot_id",
        "sku_id",
        "facility",
        "boh_qty",
        "physical_qty",
        "variance_units",
        *[f"{c}_units" for c in CAUSES],
        "unexplained_units",
        primary.alias("primary_cause"),
    )
