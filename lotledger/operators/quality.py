"""Data-quality checks: each returns the offending rows, never a cleaned table.

Identifiers are compared as exact text: case and surrounding spaces are part
of the value, so a lower-cased or padded lot id is a different lot. The checks
that match child rows to the lot master use anti and inner joins at lot grain;
the pick feed is never broadcast and never collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_STATUSES = ("Completed", "Shipped", "Awaiting Shipment")

BOH_EXCEEDS_RECEIVED = "BOH_EXCEEDS_RECEIVED"
MISSING_EXCURSION_DATA = "MISSING_EXCURSION_DATA"
FULFILLMENT_MISMATCH = "FULFILLMENT_MISMATCH"
ORPHAN_LOT = "ORPHAN_LOT"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dq_boh_exceeds_received(boh: DataFrame, lots: DataFrame) -> DataFrame:
    """Opening stock above the quantity received: a receiving or induction error.

    Matches on lot_id only; facility is the snapshot's, sku_id the lot's.
    Repeated rows on either side give one row per pair.
    """
    b = boh.select("lot_id", "facility", "boh_qty")
    lot = lots.select("lot_id", "sku_id", "qty_received")
    return (
        b.join(lot, "lot_id")
        .where(F.col("boh_qty") > F.col("qty_received"))
        .select(
            "lot_id",
            "sku_id",
            "facility",
            "boh_qty",
            "qty_received",
            (F.col("boh_qty") - F.col("qty_received")).alias("excess_qty"),
        )
    )


def dq_missing_excursion_data(lots: DataFrame) -> DataFrame:
    """Lots whose temperature record is missing: flag or temperature NULL.

    A lot flagged 'false' with no temperature is listed too: its integrity is
    unknown, not safe.
    """
    return lots.where(F.col("excursion_flag").isNull() | F.col("excursion_temp_f").isNull()).select(
        "lot_id", "sku_id", "facility", "excursion_flag", "excursion_temp_f"
    )


def dq_fulfillment_mismatch(lines: DataFrame) -> DataFrame:
    """Feed rows whose picked quantity differs from the ordered quantity.

    A NULL on either side is not a mismatch. ``shortfall_qty`` is negative for
    an over-pick.
    """
    return lines.where(F.col("qty_fulfilled") != F.col("qty_ordered")).select(
        "order_line_id",
        "lot_id",
        "facility",
        "qty_ordered",
        "qty_fulfilled",
        (F.col("qty_ordered") - F.col("qty_fulfilled")).alias("shortfall_qty"),
        "lifecycle_status",
        "notes",
    )


def _master_lot_ids(lots: DataFrame) -> DataFrame:
    return lots.select("lot_id").where(F.col("lot_id").isNotNull()).distinct()


def _not_in_master(child: DataFrame, lots: DataFrame) -> DataFrame:
    """Rows of ``child`` whose lot_id is NOT IN the master's lot ids, three-valued.

    If the master is empty every row qualifies; if it holds a NULL id no row
    does; otherwise non-NULL ids absent from the master qualify. The master's
    row and NULL counts arrive as one scalar subquery, so no side is forced
    into a broadcast.
    """
    stats = lots.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lot_id").isNull()).alias("nulls"),
        )
    ).scalar()
    keep = (stats.getField("rows") == 0) | ((stats.getField("nulls") == 0) & F.col("lot_id").isNotNull())
    return child.join(_master_lot_ids(lots), "lot_id", "left_anti").where(keep)


def dq_orphan_lots(lines: DataFrame, boh: DataFrame, lots: DataFrame) -> DataFrame:
    """Order lines and snapshot rows whose lot is not in the lot master, NOT IN semantics.

    One NULL id in the master hides every orphan, and NULL child ids qualify
    only when the master is empty; ``dq_orphan_lots_null_safe`` avoids both.
    """
    return _union_all(
        [
            _not_in_master(lines.select("lot_id"), lots).select(F.lit("order_lines").alias("source_table"), "lot_id"),
            _not_in_master(boh.select("lot_id"), lots).select(F.lit("boh_snapshot").alias("source_table"), "lot_id"),
        ]
    )


def dq_orphan_lots_null_safe(lines: DataFrame, boh: DataFrame, counts: DataFrame, lots: DataFrame) -> DataFrame:
    """Rows of every child table whose lot_id is NULL or absent from the master."""
    ids = _master_lot_ids(lots)

    def orphans(df: DataFrame, tag: str) -> DataFrame:
        return df.select("lot_id").join(ids, "lot_id", "left_anti").select(F.lit(tag).alias("source_table"), "lot_id")

    return _union_all([orphans(lines, "order_lines"), orphans(boh, "boh_snapshot"), orphans(counts, "cycle_counts")])


def dq_issue_log(lots: DataFrame, boh: DataFrame, lines: DataFrame) -> DataFrame:
    """All findings of the four cleaning checks in one typed log."""
    return issue_log_from(
        dq_boh_exceeds_received(boh, lots),
        dq_missing_excursion_data(lots),
        dq_fulfillment_mismatch(lines),
        dq_orphan_lots(lines, boh, lots),
    )


def issue_log_from(exceeds: DataFrame, no_excursion: DataFrame, mismatches: DataFrame, orphans: DataFrame) -> DataFrame:
    """One typed log of the findings of the four cleaning checks.

    The entity is the order line for fulfilment mismatches and the lot
    otherwise; ``qty_delta`` is the excess or the shortfall, NULL where a check
    has no quantity.
    """
    null_long = F.lit(None).cast("long")
    null_text = F.lit(None).cast("string")

    def entries(findings: DataFrame, issue: str, entity: str, facility: Column, delta: Column) -> DataFrame:
        return findings.select(
            F.lit(issue).alias("issue_type"), F.col(entity).alias("entity_id"), facility.alias("facility"), delta.alias("qty_delta")
        )

    return _union_all(
        [
            entries(exceeds, BOH_EXCEEDS_RECEIVED, "lot_id", F.col("facility"), F.col("excess_qty")),
            entries(no_excursion, MISSING_EXCURSION_DATA, "lot_id", F.col("facility"), null_long),
            entries(mismatches, FULFILLMENT_MISMATCH, "order_line_id", F.col("facility"), F.col("shortfall_qty")),
            entries(orphans, ORPHAN_LOT, "lot_id", null_text, null_long),
        ]
    )


def dq_boh_facility_mismatch(boh: DataFrame, lots: DataFrame) -> DataFrame:
    """Snapshot rows recorded at a facility other than the lot master's.

    The reconciliation matches on facility too, so these rows drop out of it.
    """
    b = boh.select("lot_id", F.col("facility").alias("boh_facility"), "boh_qty")
    lot = lots.select("lot_id", F.col("facility").alias("lot_facility"))
    return (
        b.join(lot, "lot_id")
        .where(F.col("boh_facility") != F.col("lot_facility"))
        .select("lot_id", "boh_facility", "lot_facility", "boh_qty")
    )


def dq_facility_mismatch(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Feed rows booked to a facility other than the one holding their lot."""
    lot = lots.select("lot_id", F.col("facility").alias("lot_facility"))
    return (
        lines.select("order_line_id", "lot_id", F.col("facility").alias("line_facility"), "qty_fulfilled")
        .join(lot, "lot_id")
        .where(F.col("line_facility") != F.col("lot_facility"))
        .select("order_line_id", "lot_id", "line_facility", "lot_facility", "qty_fulfilled")
    )


def dq_sku_mismatch(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Feed rows whose product is NULL or differs from the product of their lot."""
    lot = lots.select("lot_id", F.col("sku_id").alias("lot_sku_id"))
    return (
        lines.select("order_line_id", "lot_id", F.col("sku_id").alias("line_sku_id"), "qty_fulfilled")
        .join(lot, "lot_id")
        .where(F.col("line_sku_id").isNull() | (F.col("line_sku_id") != F.col("lot_sku_id")))
        .select("order_line_id", "lot_id", "line_sku_id", "lot_sku_id", "qty_fulfilled")
    )


def dq_date_anomalies(lots: DataFrame, lines: DataFrame, week_start: str = "2026-03-11", as_of: str = "2026-03-17") -> DataFrame:
    """Impossible or suspicious dates, one row per finding.

    Lots received before manufacture or after expiry, or expiring no later
    than manufacture; lines dated before the audit week or after the as-of
    date. NULL dates give no finding.
    """
    start, end = F.lit(week_start).cast("date"), F.lit(as_of).cast("date")
    mfg, rcv, exp = F.col("manufacture_date"), F.col("receipt_date"), F.col("expiration_date")

    def finding(df: DataFrame, cond: Column, name: str, table: str, entity: str, date: Column) -> DataFrame:
        return df.where(cond).select(
            F.lit(name).alias("anomaly"),
            F.lit(table).alias("source_table"),
            F.col(entity).alias("entity_id"),
            date.alias("event_date"),
        )

    return _union_all(
        [
            finding(lots, rcv < mfg, "RECEIVED_BEFORE_MANUFACTURE", "inv_lots", "lot_id", rcv),
            finding(lots, rcv > exp, "RECEIVED_AFTER_EXPIRY", "inv_lots", "lot_id", rcv),
            finding(lots, exp <= mfg, "EXPIRY_NOT_AFTER_MANUFACTURE", "inv_lots", "lot_id", exp),
            finding(lines, F.col("order_date") < start, "ORDER_BEFORE_WEEK", "inv_order_lines", "order_line_id", F.col("order_date")),
            finding(lines, F.col("order_date") > end, "ORDER_AFTER_AS_OF", "inv_order_lines", "order_line_id", F.col("order_date")),
        ]
    )


def _duplicates(df: DataFrame, table: str, keys: list[str], facility: str | None, updated: str | None) -> DataFrame:
    # Only keys and a fingerprint of the row are shuffled, reduced map-side, so long notes stay where they are and a
    # key with very many copies costs no task more. Fingerprints are compared within a key only. The hash skips NULLs;
    # the flags tell (NULL, 1) from (1, NULL).
    values = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    rows = df.select(*keys, F.xxhash64(*values).alias("version")).groupBy(*keys, "version").agg(F.count(F.lit(1)).alias("copies"))
    keyed = (
        rows.groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )
    return keyed.select(
        F.lit(table).alias("table_name"),
        F.col(keys[0]).cast("string").alias("entity_id"),
        (F.col(facility) if facility else F.lit(None)).cast("string").alias("facility"),
        (F.col(updated) if updated else F.lit(None)).cast("timestamp").alias("updated_at"),
        "row_count",
        "distinct_rows",
    )


def dq_duplicate_keys(skus: DataFrame, lots: DataFrame, boh: DataFrame, counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys held by more than one row, and how many distinct versions they carry.

    ``distinct_rows`` of 1 means the repeats are exact copies; more means the
    sources disagree. NULL key parts group together.
    """
    return _union_all(
        [
            _duplicates(skus, "inv_skus", ["sku_id"], None, None),
            _duplicates(lots, "inv_lots", ["lot_id"], None, None),
            _duplicates(boh, "inv_boh_snapshot", ["lot_id", "facility"], "facility", None),
            _duplicates(counts, "inv_cycle_counts", ["lot_id", "facility"], "facility", None),
            _duplicates(lines, "inv_order_lines", ["order_line_id", "status_updated_at"], None, "status_updated_at"),
        ]
    )


def dq_invalid_quantities(lots: DataFrame, boh: DataFrame, counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Missing or negative quantities, one row per stored row and column. Zero is valid."""

    def bad(df: DataFrame, table: str, column: str, entity: str) -> DataFrame:
        value = F.col(column)
        return df.where(value.isNull() | (value < 0)).select(
            F.lit(table).alias("source_table"),
            F.lit(column).alias("column_name"),
            F.col(entity).alias("entity_id"),
            value.cast("long").alias("qty"),
        )

    return _union_all(
        [
            bad(lots, "inv_lots", "qty_received", "lot_id"),
            bad(boh, "inv_boh_snapshot", "boh_qty", "lot_id"),
            bad(counts, "inv_cycle_counts", "physical_qty", "lot_id"),
            bad(lines, "inv_order_lines", "qty_ordered", "order_line_id"),
            bad(lines, "inv_order_lines", "qty_fulfilled", "order_line_id"),
        ]
    )


def dq_status_profile(lines: DataFrame, known: tuple[str, ...] = KNOWN_STATUSES) -> DataFrame:
    """Row count per exact status value, marking the known spellings."""
    return lines.groupBy("lifecycle_status").agg(F.count(F.lit(1)).alias("row_count")).select(
        "lifecycle_status",
        "row_count",
        F.coalesce(F.col("lifecycle_status").isin(*known), F.lit(False)).alias("is_known"),
    )


def dq_orphan_skus(lots: DataFrame, skus: DataFrame) -> DataFrame:
    """Lot rows whose product is NULL or missing from the product master."""
    ids = skus.select("sku_id").where(F.col("sku_id").isNotNull()).distinct()
    return lots.select("lot_id", "sku_id", "facility").join(ids, "sku_id", "left_anti").select("lot_id", "sku_id", "facility")


def dq_excursion_flag_variants(lots: DataFrame) -> DataFrame:
    """Lot rows whose excursion flag is spelt other than exactly 'true' or 'false'.

    The breach analyses accept only the exact text 'true', so a lot flagged
    'TRUE' or 'true ' is silently treated as not breached. ``reads_as`` is the
    flag trimmed and lower-cased; ``missed_breach`` marks the rows that read
    as 'true' but are not counted as breached.
    """
    flag = F.col("excursion_flag")
    reads_as = F.lower(F.trim(flag))
    return lots.where(flag.isNotNull() & ~flag.isin("true", "false")).select(
        "lot_id",
        "sku_id",
        "facility",
        "excursion_flag",
        reads_as.alias("reads_as"),
        (reads_as == "true").alias("missed_breach"),
    )


def check_counts(lots: DataFrame, boh: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of findings of each of the four cleaning checks, 0 included."""
    return check_counts_from_log(dq_issue_log(lots, boh, lines))


def check_counts_from_log(log: DataFrame) -> DataFrame:
    """Findings per check in an issue log: four rows, a check that found nothing included."""
    checks = [BOH_EXCEEDS_RECEIVED, MISSING_EXCURSION_DATA, FULFILLMENT_MISMATCH, ORPHAN_LOT]
    return log.agg(
        *[F.count_if(F.col("issue_type") == c).cast("long").alias(c) for c in checks]
    ).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("finding_rows")) for c in checks]
            )
        )
    ).select("check_name", "finding_rows", (F.col("finding_rows") == 0).alias("passed"))


# DuckDB statements of the same results.
DQ_BOH_EXCEEDS_RECEIVED_SQL = """
SELECT b.lot_id, l.sku_id, b.facility, b.boh_qty, l.qty_received, b.boh_qty - l.qty_received AS excess_qty
FROM inv_boh_snapshot b JOIN inv_lots l ON l.lot_id = b.lot_id
WHERE b.boh_qty > l.qty_received
"""

DQ_MISSING_EXCURSION_DATA_SQL = """
SELECT lot_id, sku_id, facility, excursion_flag, excursion_temp_f FROM inv_lots
WHERE excursion_flag IS NULL OR excursion_temp_f IS NULL
"""

DQ_FULFILLMENT_MISMATCH_SQL = """
SELECT order_line_id, lot_id, facility, qty_ordered, qty_fulfilled, qty_ordered - qty_fulfilled AS shortfall_qty,
       lifecycle_status, notes
FROM inv_order_lines WHERE qty_fulfilled <> qty_ordered
"""

DQ_ORPHAN_LOTS_SQL = """
SELECT 'order_lines' AS source_table, lot_id FROM inv_order_lines WHERE lot_id NOT IN (SELECT lot_id FROM inv_lots)
UNION ALL
SELECT 'boh_snapshot' AS source_table, lot_id FROM inv_boh_snapshot WHERE lot_id NOT IN (SELECT lot_id FROM inv_lots)
"""

DQ_ORPHAN_LOTS_NULL_SAFE_SQL = """
SELECT 'order_lines' AS source_table, o.lot_id FROM inv_order_lines o
WHERE NOT EXISTS (SELECT 1 FROM inv_lots l WHERE l.lot_id = o.lot_id)
UNION ALL
SELECT 'boh_snapshot', b.lot_id FROM inv_boh_snapshot b
WHERE NOT EXISTS (SELECT 1 FROM inv_lots l WHERE l.lot_id = b.lot_id)
UNION ALL
SELECT 'cycle_counts', c.lot_id FROM inv_cycle_counts c
WHERE NOT EXISTS (SELECT 1 FROM inv_lots l WHERE l.lot_id = c.lot_id)
"""

DQ_ISSUE_LOG_SQL = f"""
SELECT 'BOH_EXCEEDS_RECEIVED' AS issue_type, lot_id AS entity_id, facility, excess_qty AS qty_delta
FROM ({DQ_BOH_EXCEEDS_RECEIVED_SQL}) a
UNION ALL
SELECT 'MISSING_EXCURSION_DATA', lot_id, facility, CAST(NULL AS BIGINT) FROM ({DQ_MISSING_EXCURSION_DATA_SQL}) b
UNION ALL
SELECT 'FULFILLMENT_MISMATCH', order_line_id, facility, shortfall_qty FROM ({DQ_FULFILLMENT_MISMATCH_SQL}) c
UNION ALL
SELECT 'ORPHAN_LOT', lot_id, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM ({DQ_ORPHAN_LOTS_SQL}) d
"""

DATA_CLEANING_AUDIT_SQL = f"""
SELECT k.check_name, CAST(count(g.issue_type) AS BIGINT) AS finding_rows, count(g.issue_type) = 0 AS passed
FROM (VALUES ('BOH_EXCEEDS_RECEIVED'), ('MISSING_EXCURSION_DATA'), ('FULFILLMENT_MISMATCH'), ('ORPHAN_LOT')) k(check_name)
LEFT JOIN ({DQ_ISSUE_LOG_SQL}) g ON g.issue_type = k.check_name
GROUP BY k.check_name
"""

DQ_BOH_FACILITY_MISMATCH_SQL = """
SELECT b.lot_id, b.facility AS boh_facility, l.facility AS lot_facility, b.boh_qty
FROM inv_boh_snapshot b JOIN inv_lots l ON l.lot_id = b.lot_id
WHERE b.facility <> l.facility
"""

DQ_FACILITY_MISMATCH_SQL = """
SELECT o.order_line_id, o.lot_id, o.facility AS line_facility, l.facility AS lot_facility, o.qty_fulfilled
FROM inv_order_lines o JOIN inv_lots l ON l.lot_id = o.lot_id
WHERE o.facility <> l.facility
"""

DQ_SKU_MISMATCH_SQL = """
SELECT o.order_line_id, o.lot_id, o.sku_id AS line_sku_id, l.sku_id AS lot_sku_id, o.qty_fulfilled
FROM inv_order_lines o JOIN inv_lots l ON l.lot_id = o.lot_id
WHERE o.sku_id IS NULL OR o.sku_id <> l.sku_id
"""

DQ_DATE_ANOMALIES_SQL = """
SELECT 'RECEIVED_BEFORE_MANUFACTURE' AS anomaly, 'inv_lots' AS source_table, lot_id AS entity_id, receipt_date AS event_date
FROM inv_lots WHERE receipt_date < manufacture_date
UNION ALL
SELECT 'RECEIVED_AFTER_EXPIRY', 'inv_lots', lot_id, receipt_date FROM inv_lots WHERE receipt_date > expiration_date
UNION ALL
SELECT 'EXPIRY_NOT_AFTER_MANUFACTURE', 'inv_lots', lot_id, expiration_date FROM inv_lots
WHERE expiration_date <= manufacture_date
UNION ALL
SELECT 'ORDER_BEFORE_WEEK', 'inv_order_lines', order_line_id, order_date FROM inv_order_lines
WHERE order_date < DATE '2026-03-11'
UNION ALL
SELECT 'ORDER_AFTER_AS_OF', 'inv_order_lines', order_line_id, order_date FROM inv_order_lines
WHERE order_date > DATE '2026-03-17'
"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT 'inv_skus' AS table_name, sku_id AS entity_id, CAST(NULL AS VARCHAR) AS facility,
       CAST(NULL AS TIMESTAMP) AS updated_at, count(*) AS row_count,
       count(DISTINCT (sku_id, sku_name, storage_temp_f, shelf_life_days)) AS distinct_rows
FROM inv_skus GROUP BY sku_id HAVING count(*) > 1
UNION ALL
SELECT 'inv_lots', lot_id, NULL, NULL, count(*),
       count(DISTINCT (lot_id, sku_id, facility, manufacture_date, receipt_date, expiration_date, qty_received,
                       excursion_flag, excursion_temp_f))
FROM inv_lots GROUP BY lot_id HAVING count(*) > 1
UNION ALL
SELECT 'inv_boh_snapshot', lot_id, facility, NULL, count(*), count(DISTINCT (lot_id, facility, boh_qty))
FROM inv_boh_snapshot GROUP BY lot_id, facility HAVING count(*) > 1
UNION ALL
SELECT 'inv_cycle_counts', lot_id, facility, NULL, count(*), count(DISTINCT (lot_id, facility, physical_qty))
FROM inv_cycle_counts GROUP BY lot_id, facility HAVING count(*) > 1
UNION ALL
SELECT 'inv_order_lines', order_line_id, NULL, CAST(status_updated_at AS TIMESTAMP), count(*),
       count(DISTINCT (order_line_id, order_id, facility, sku_id, lot_id, order_date, qty_ordered, qty_fulfilled,
                       lifecycle_status, notes, status_updated_at))
FROM inv_order_lines GROUP BY order_line_id, status_updated_at HAVING count(*) > 1
"""

DQ_INVALID_QUANTITIES_SQL = """
SELECT 'inv_lots' AS source_table, 'qty_received' AS column_name, lot_id AS entity_id, qty_received AS qty
FROM inv_lots WHERE qty_received IS NULL OR qty_received < 0
UNION ALL
SELECT 'inv_boh_snapshot', 'boh_qty', lot_id, boh_qty FROM inv_boh_snapshot WHERE boh_qty IS NULL OR boh_qty < 0
UNION ALL
SELECT 'inv_cycle_counts', 'physical_qty', lot_id, physical_qty FROM inv_cycle_counts
WHERE physical_qty IS NULL OR physical_qty < 0
UNION ALL
SELECT 'inv_order_lines', 'qty_ordered', order_line_id, qty_ordered FROM inv_order_lines
WHERE qty_ordered IS NULL OR qty_ordered < 0
UNION ALL
SELECT 'inv_order_lines', 'qty_fulfilled', order_line_id, qty_fulfilled FROM inv_order_lines
WHERE qty_fulfilled IS NULL OR qty_fulfilled < 0
"""

DQ_STATUS_PROFILE_SQL = """
SELECT lifecycle_status, count(*) AS row_count,
       coalesce(lifecycle_status IN ('Completed', 'Shipped', 'Awaiting Shipment'), false) AS is_known
FROM inv_order_lines GROUP BY lifecycle_status
"""

DQ_ORPHAN_SKUS_SQL = """
SELECT l.lot_id, l.sku_id, l.facility FROM inv_lots l
WHERE NOT EXISTS (SELECT 1 FROM inv_skus s WHERE s.sku_id = l.sku_id)
"""

DQ_EXCURSION_FLAG_VARIANTS_SQL = """
SELECT lot_id, sku_id, facility, excursion_flag, lower(trim(excursion_flag)) AS reads_as,
       lower(trim(excursion_flag)) = 'true' AS missed_breach
FROM inv_lots WHERE excursion_flag IS NOT NULL AND excursion_flag NOT IN ('true', 'false')
"""
