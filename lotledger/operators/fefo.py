"""First-expired-first-out compliance.

A picked line violates FEFO when a stocked lot of the same product and
facility expires strictly earlier than the lot it was picked from. The
violation is a *pair* (line, earlier lot), so a line with two earlier lots
counts twice and the share of units can pass 100%.

Plan shape. Pairs are first formed at lot grain: the distinct
(sku_id, facility, lot_id) combinations the feed picked from are matched to
the lot master (for their expiry) and to the stocked lots that expire
earlier. That join grows with lots squared per product and facility, never
with lines. The feed then meets the pairs on an equi-join of
(sku_id, facility, lot_id), with no residual inequality and so no wasted
candidate rows. Aggregates (summary, compliance) go further: lines are summed
to (facility, sku_id, lot_id) grain before they meet the pairs, so no line-level
row is ever paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotledger.functions.measures import days_between, pct, row_count

VIOLATION_COLUMNS = [
    "order_line_id",
    "order_id",
    "facility",
    "sku_id",
    "dispatched_lot",
    "dispatched_lot_expiry",
    "lot_that_should_have_been_picked",
    "correct_lot_expiry",
    "days_difference",
    "units_in_violation",
]


#: How many lines of one picked combination are paired with its earlier lots by one task, about.
LINES_PER_PART = 10_000


def dispatched_lots(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Each feed row with the expiry of the lot it was picked from.

    Facility and product are the line's. Lines of unknown or NULL lots are
    absent; a lot sent twice in the master gives two rows.
    """
    return lines.select("order_line_id", "order_id", "facility", "sku_id", "lot_id", "qty_fulfilled").join(
        lots.select("lot_id", "expiration_date"), "lot_id"
    ).select("order_line_id", "order_id", "facility", "sku_id", "lot_id", "qty_fulfilled", "expiration_date")


def available_lots(lots: DataFrame, boh: DataFrame) -> DataFrame:
    """Lots with opening stock above zero at their own facility.

    Expired, breached and unknown-temperature lots are included, and stock is
    not reduced by the week's picks.
    """
    return (
        lots.select("lot_id", "sku_id", "facility", "expiration_date")
        .join(boh.where(F.col("boh_qty") > 0).select("lot_id", "facility", "boh_qty"), ["lot_id", "facility"])
        .select("lot_id", "sku_id", "facility", "expiration_date", "boh_qty")
    )


def stocked_lot_order_lines(lots: DataFrame, boh: DataFrame, lines: DataFrame) -> DataFrame:
    """Wide view of every feed row drawn from a lot that had opening stock.

    Lot, snapshot and feed rows share lot_id; facility is not compared and
    repeats on any side multiply. The lot row gives sku_id and facility, the
    snapshot ``boh_facility`` and ``boh_qty``, the feed row everything else.
    The stocked lots are hashed and the feed streams past them: it is never
    sorted, so a lot with a tenth of all lines takes no more memory.
    """
    stocked = lots.join(
        boh.where(F.col("boh_qty") > 0).select("lot_id", F.col("facility").alias("boh_facility"), "boh_qty"), "lot_id"
    )
    feed = lines.select(
        "lot_id",
        "order_line_id",
        "order_id",
        F.col("facility").alias("line_facility"),
        F.col("sku_id").alias("line_sku_id"),
        "order_date",
        "qty_ordered",
        "qty_fulfilled",
        "lifecycle_status",
        "notes",
        "status_updated_at",
    )
    return stocked.hint("shuffle_hash").join(feed, "lot_id").select(
        "lot_id",
        "sku_id",
        "facility",
        "manufacture_date",
        "receipt_date",
        "expiration_date",
        "qty_received",
        "excursion_flag",
        "excursion_temp_f",
        "boh_facility",
        "boh_qty",
        "order_line_id",
        "order_id",
        "line_facility",
        "line_sku_id",
        "order_date",
        "qty_ordered",
        "qty_fulfilled",
        "lifecycle_status",
        "notes",
        "status_updated_at",
    )


def picked_combinations(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Distinct (sku_id, facility, lot_id) the feed picked from, one row per matching lot row.

    ``lot_expiry`` is that lot row's expiry. Distinct is taken before the join,
    so the feed is reduced map-side to its combinations.
    """
    combos = lines.select("sku_id", "facility", "lot_id").distinct()
    return _with_lot_expiry(combos, lots)


def _with_lot_expiry(keyed: DataFrame, lots: DataFrame) -> DataFrame:
    usable = keyed.where(F.col("sku_id").isNotNull() & F.col("lot_id").isNotNull())
    return usable.join(lots.select("lot_id", F.col("expiration_date").alias("lot_expiry")), "lot_id")


def _stocked_for_pairs(lots: DataFrame, boh: DataFrame) -> DataFrame:
    return available_lots(lots, boh).select(
        "sku_id",
        "facility",
        F.col("lot_id").alias("earlier_lot"),
        F.col("expiration_date").alias("earlier_expiry"),
        F.col("boh_qty").alias("earlier_boh"),
    )


def _earlier_condition(picked: DataFrame, stocked: DataFrame) -> list:
    return [
        picked["sku_id"] == stocked["sku_id"],
        picked["facility"] == stocked["facility"],
        picked["lot_id"] != stocked["earlier_lot"],
        stocked["earlier_expiry"] < picked["lot_expiry"],
    ]


def with_earlier_lots(keyed: DataFrame, lots: DataFrame, boh: DataFrame, how: str = "inner") -> DataFrame:
    """Rows keyed by (sku_id, facility, lot_id), paired with every earlier-expiring stocked lot.

    Each row meets every lot-master row of its lot (for ``lot_expiry``) and
    then every stocked lot of its product and facility that expires strictly
    earlier (``earlier_lot``, ``earlier_expiry``, ``earlier_boh``). Extra
    columns of ``keyed`` are carried through, so measures summed per
    combination travel with the pairs. With ``how='left_semi'`` the rows that
    have at least one earlier lot are returned instead.
    """
    picked = _with_lot_expiry(keyed, lots)
    stocked = _stocked_for_pairs(lots, boh)
    joined = picked.join(stocked, _earlier_condition(picked, stocked), how)
    if how == "left_semi":
        return joined
    return joined.select(picked["*"], "earlier_lot", "earlier_expiry", "earlier_boh")


def earlier_lot_pairs(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """For each picked combination and lot row, every stocked lot that expires earlier.

    Columns: lot_id, sku_id, facility, lot_expiry, earlier_lot, earlier_expiry,
    earlier_boh.
    """
    return with_earlier_lots(lines.select("sku_id", "facility", "lot_id").distinct(), lots, boh)


def _violation_rows(joined: DataFrame) -> DataFrame:
    return joined.select(
        "order_line_id",
        "order_id",
        "facility",
        "sku_id",
        F.col("lot_id").alias("dispatched_lot"),
        F.col("lot_expiry").alias("dispatched_lot_expiry"),
        F.col("earlier_lot").alias("lot_that_should_have_been_picked"),
        F.col("earlier_expiry").alias("correct_lot_expiry"),
        days_between(F.col("earlier_expiry"), F.col("lot_expiry")).alias("days_difference"),
        F.col("qty_fulfilled").alias("units_in_violation"),
    )


def fefo_violations(lines: DataFrame, lots: DataFrame, boh: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Every (picked line, earlier stocked lot) pair of the same product and facility.

    ``days_difference`` is the earlier lot's expiry minus the picked lot's,
    always negative; the units are the line's whole fulfilled quantity.

    A lot with very many lines has as many rows here as lines times earlier
    lots, so its lines are dealt out over several parts, and its pairs are
    repeated for each. Only the few combinations with more than one part are
    sent to the feed. ``totals`` are the feed's ``aging.feed_totals``, if at hand; the combinations are then taken from them.
    """
    keys = ["sku_id", "facility", "lot_id"]
    combos = picked_by_combination(lines if totals is None else totals).select(
        *keys, F.expr(f"(line_rows - 1) div {LINES_PER_PART}").alias("last_part")
    )
    pairs = with_earlier_lots(combos, lots, boh).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "last_part")))
    part = F.pmod(F.xxhash64("order_line_id"), F.coalesce("last_part", F.lit(0)) + 1)
    feed = (
        lines.select("order_line_id", "order_id", "facility", "sku_id", "lot_id", "qty_fulfilled")
        .join(F.broadcast(combos.where("last_part > 0")), keys, "left")
        .withColumn("part", part)
        .drop("last_part")
    )
    return _violation_rows(feed.join(pairs.repartition(*keys, "part"), [*keys, "part"]))


def picked_by_combination(lines: DataFrame) -> DataFrame:
    """Feed rows and units picked per (sku_id, facility, lot_id), NULL keys included."""
    return lines.groupBy("sku_id", "facility", "lot_id").agg(
        row_count(lines).alias("line_rows"), F.sum("qty_fulfilled").alias("units")
    )


def _summary_from(per_combo: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    joined = with_earlier_lots(per_combo, lots, boh)
    return joined.groupBy("facility", "sku_id").agg(
        F.sum("line_rows").alias("total_violations"), F.sum("units").alias("total_units_violated")
    )


def fefo_summary(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """Violation pairs and their units per facility and product.

    Lines are summed per (sku_id, facility, lot_id) once; those totals meet
    the earlier lots, so the work grows with lots, not with lines, and the
    feed is read once.
    """
    return _summary_from(picked_by_combination(lines), lots, boh)


def dispatched_by_facility_sku(lines: DataFrame) -> DataFrame:
    """Units picked per facility and product over every record, unknown lots included."""
    return lines.groupBy("facility", "sku_id").agg(F.sum("qty_fulfilled").alias("total_dispatched"))


def by_facility_sku(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("facility").asc_nulls_last(), F.col("sku_id").asc_nulls_last())


def _compliance(summary: DataFrame, per_combo: DataFrame) -> DataFrame:
    # Per-product totals come from the same per-combination sums, so the feed is read once.
    totals = per_combo.groupBy("facility", "sku_id").agg(F.sum("units").alias("total_dispatched"))
    joined = summary.join(totals, ["facility", "sku_id"])
    return joined.select(
        "facility",
        "sku_id",
        "total_violations",
        "total_units_violated",
        "total_dispatched",
        pct(F.col("total_units_violated"), F.col("total_dispatched")).alias("pct_of_total_dispatched"),
    ).transform(by_facility_sku)


def fefo_compliance(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """Violation pairs and units per facility and product as a share of all units picked there.

    Groups without violations are absent. Sorted by facility, then product.
    """
    per_combo = picked_by_combination(lines)
    return _compliance(_summary_from(per_combo, lots, boh), per_combo)


def fefo_compliance_per_line(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """FEFO compliance counting each offending picked row once, so the share stays within 100%.

    A row of ``dispatched_lots`` (a feed row with one matching lot row)
    offends when at least one earlier stocked lot exists for it.
    """
    per_combo = picked_by_combination(lines)
    offending = with_earlier_lots(per_combo, lots, boh, how="left_semi")
    summary = offending.groupBy("facility", "sku_id").agg(
        F.sum("line_rows").alias("total_violations"), F.sum("units").alias("total_units_violated")
    )
    return _compliance(summary, per_combo)


def lot_run_out_dates(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """For each stocked lot row, the first order date its cumulative picks reach its opening stock.

    Picks at the lot's own facility count, every record, NULL quantities as 0,
    undated lines ignored. All picks of one day are added together. The
    running sum works on daily totals per lot, so each window partition holds
    one lot's days, however many lines the lot has. ``run_out_date`` is NULL
    when stock is never reached.
    """
    daily = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("lot_id", "facility", "order_date")
        .agg(F.sum(F.coalesce(F.col("qty_fulfilled"), F.lit(0))).alias("day_units"))
    )
    running = Window.partitionBy("lot_id", "facility").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = daily.withColumn("cum_units", F.sum("day_units").over(running))
    stocked = available_lots(lots, boh)
    levels = stocked.select("lot_id", "facility", "boh_qty").distinct()
    reached = levels.join(cumulative, ["lot_id", "facility"], "left").groupBy("lot_id", "facility", "boh_qty").agg(
        F.min(F.when(F.col("cum_units") >= F.col("boh_qty"), F.col("order_date"))).alias("run_out_date")
    )
    # Join back so repeated stocked rows keep their multiplicity.
    return stocked.join(reached, ["lot_id", "facility", "boh_qty"], "left").select(
        "lot_id", "sku_id", "facility", "expiration_date", "boh_qty", "run_out_date"
    )


def fefo_violations_depletion_aware(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """FEFO pairs, dropping an earlier lot that had run out before the line was ordered.

    A pair is dropped when the earlier lot's run-out date is strictly before
    the line's order date. Lines with no order date keep every pair.
    """
    stocked = lot_run_out_dates(lines, lots, boh).select(
        "sku_id",
        "facility",
        F.col("lot_id").alias("earlier_lot"),
        F.col("expiration_date").alias("earlier_expiry"),
        "boh_qty",
        "run_out_date",
    )
    picked = picked_combinations(lines, lots)
    pairs = picked.join(
        stocked,
        [
            picked["sku_id"] == stocked["sku_id"],
            picked["facility"] == stocked["facility"],
            picked["lot_id"] != stocked["earlier_lot"],
            stocked["earlier_expiry"] < picked["lot_expiry"],
        ],
    ).select(picked["sku_id"], picked["facility"], picked["lot_id"], "lot_expiry", "earlier_lot", "earlier_expiry", "run_out_date")
    feed = lines.select("order_line_id", "order_id", "facility", "sku_id", "lot_id", "qty_fulfilled", "order_date")
    joined = feed.join(pairs, ["sku_id", "facility", "lot_id"]).where(
        F.col("run_out_date").isNull()
        | F.col("order_date").isNull()
        | (F.col("run_out_date") >= F.col("order_date"))
    )
    return _violation_rows(joined)


# DuckDB statements of the same results, pairing raw rows directly.
STOCKED_LOT_ORDER_LINES_SQL = """
SELECT l.lot_id, l.sku_id, l.facility, l.manufacture_date, l.receipt_date, l.expiration_date, l.qty_received,
       l.excursion_flag, l.excursion_temp_f, b.facility AS boh_facility, b.boh_qty, o.order_line_id, o.order_id,
       o.facility AS line_facility, o.sku_id AS line_sku_id, o.order_date, o.qty_ordered, o.qty_fulfilled,
       o.lifecycle_status, o.notes, o.status_updated_at
FROM inv_lots l JOIN inv_boh_snapshot b ON b.lot_id = l.lot_id JOIN inv_order_lines o ON o.lot_id = l.lot_id
WHERE b.boh_qty > 0
"""

DISPATCHED_LOTS_SQL = """
SELECT o.order_line_id, o.order_id, o.facility, o.sku_id, o.lot_id, o.qty_fulfilled, l.expiration_date
FROM inv_order_lines o JOIN inv_lots l ON l.lot_id = o.lot_id
"""

AVAILABLE_LOTS_SQL = """
SELECT l.lot_id, l.sku_id, l.facility, l.expiration_date, b.boh_qty
FROM inv_lots l JOIN inv_boh_snapshot b ON b.lot_id = l.lot_id AND b.facility = l.facility
WHERE b.boh_qty > 0
"""

FEFO_VIOLATIONS_SQL = f"""
SELECT d.order_line_id, d.order_id, d.facility, d.sku_id, d.lot_id AS dispatched_lot,
       d.expiration_date AS dispatched_lot_expiry, a.lot_id AS lot_that_should_have_been_picked,
       a.expiration_date AS correct_lot_expiry,
       CAST(a.expiration_date - d.expiration_date AS INTEGER) AS days_difference,
       d.qty_fulfilled AS units_in_violation
FROM ({DISPATCHED_LOTS_SQL}) d
JOIN ({AVAILABLE_LOTS_SQL}) a
  ON a.sku_id = d.sku_id AND a.facility = d.facility AND a.lot_id <> d.lot_id
 AND a.expiration_date < d.expiration_date
"""

FEFO_SUMMARY_SQL = f"""
SELECT facility, sku_id, count(*) AS total_violations, CAST(sum(units_in_violation) AS BIGINT) AS total_units_violated
FROM ({FEFO_VIOLATIONS_SQL}) v GROUP BY facility, sku_id
"""

DISPATCHED_BY_FACILITY_SKU_SQL = """
SELECT facility, sku_id, CAST(sum(qty_fulfilled) AS BIGINT) AS total_dispatched
FROM inv_order_lines GROUP BY facility, sku_id
"""


def _compliance_sql(summary_sql: str) -> str:
    from lotledger.functions.sqltext import pct_sql

    return f"""
SELECT s.facility, s.sku_id, s.total_violations, s.total_units_violated, t.total_dispatched,
       {pct_sql('s.total_units_violated', 't.total_dispatched')} AS pct_of_total_dispatched
FROM ({summary_sql}) s JOIN ({DISPATCHED_BY_FACILITY_SKU_SQL}) t ON t.facility = s.facility AND t.sku_id = s.sku_id
ORDER BY s.facility, s.sku_id
"""


FEFO_COMPLIANCE_SQL = _compliance_sql(FEFO_SUMMARY_SQL)

FEFO_COMPLIANCE_PER_LINE_SQL = _compliance_sql(
    f"""
SELECT d.facility, d.sku_id, count(*) AS total_violations, CAST(sum(d.qty_fulfilled) AS BIGINT) AS total_units_violated
FROM ({DISPATCHED_LOTS_SQL}) d
WHERE EXISTS (SELECT 1 FROM ({AVAILABLE_LOTS_SQL}) a
              WHERE a.sku_id = d.sku_id AND a.facility = d.facility AND a.lot_id <> d.lot_id
                AND a.expiration_date < d.expiration_date)
GROUP BY d.facility, d.sku_id
"""
)

FEFO_VIOLATIONS_DEPLETION_AWARE_SQL = f"""
WITH daily AS (
  SELECT lot_id, facility, order_date, sum(coalesce(qty_fulfilled, 0)) AS day_units
  FROM inv_order_lines WHERE order_date IS NOT NULL GROUP BY lot_id, facility, order_date
), cum AS (
  SELECT lot_id, facility, order_date,
         sum(day_units) OVER (PARTITION BY lot_id, facility ORDER BY order_date) AS cum_units
  FROM daily
), avail AS (
  SELECT a.*, (SELECT min(c.order_date) FROM cum c
               WHERE c.lot_id = a.lot_id AND c.facility = a.facility AND c.cum_units >= a.boh_qty) AS run_out_date
  FROM ({AVAILABLE_LOTS_SQL}) a
)
SELECT o.order_line_id, o.order_id, o.facility, o.sku_id, o.lot_id AS dispatched_lot,
       l.expiration_date AS dispatched_lot_expiry, a.lot_id AS lot_that_should_have_been_picked,
       a.expiration_date AS correct_lot_expiry,
       CAST(a.expiration_date - l.expiration_date AS INTEGER) AS days_difference,
       o.qty_fulfilled AS units_in_violation
FROM inv_order_lines o
JOIN inv_lots l ON l.lot_id = o.lot_id
JOIN avail a ON a.sku_id = o.sku_id AND a.facility = o.facility AND a.lot_id <> o.lot_id
            AND a.expiration_date < l.expiration_date
WHERE a.run_out_date IS NULL OR o.order_date IS NULL OR a.run_out_date >= o.order_date
"""


def _current_lines_compliance_sql() -> str:
    from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL

    return FEFO_COMPLIANCE_SQL.replace("FROM inv_order_lines ", f"FROM ({ORDER_LINE_STATUS_UPSERT_SQL}) ")


# DuckDB statement of FEFO compliance over each line's current record.
FEFO_COMPLIANCE_CURRENT_LINES_SQL = _current_lines_compliance_sql()
