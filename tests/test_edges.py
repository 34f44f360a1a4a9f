"""Boundaries and quirks, each one small change to the golden week."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotledger.operators import aging, excursions, fefo, profiling, quality, reports
from lotledger.operators import reconciliation as recon

from . import golden


def _replace(rows, key, index, value, pos=0):
    return [tuple(value if (i == index and r[pos] == key) else v for i, v in enumerate(r)) for r in rows]


def _compliance(t):
    return {(r.facility, r.sku_id): r for r in fefo.fefo_compliance(t.lines, t.lots, t.boh).collect()}


def _recon(t):
    return {(r.lot_id, r.physical_qty): r for r in recon.eow_reconciliation(t.lots, t.boh, t.counts, t.lines).collect()}


def test_pairs_count_twice_but_per_line_does_not(spark):
    lots = golden.LOTS + [("LOT-A-BRY-000", "BRY", "A", "2026-09-01", 100, "false", "0")]
    boh = golden.BOH + [("LOT-A-BRY-000", "A", 10)]
    t = golden.build(spark, lots=golden.lot_rows(lots), boh=boh)
    row = _compliance(t)[("A", "BRY")]
    assert (row.total_violations, row.total_units_violated, row.total_dispatched, row.pct_of_total_dispatched) == (5, 305, 255, 119.61)
    per_line = {(r.facility, r.sku_id): r for r in fefo.fefo_compliance_per_line(t.lines, t.lots, t.boh).collect()}
    row = per_line[("A", "BRY")]
    assert (row.total_violations, row.total_units_violated, row.pct_of_total_dispatched) == (4, 255, 100.0)


def test_depletion_drops_a_lot_that_ran_out(spark):
    boh = _replace(golden.BOH, "LOT-A-SAL-001", 2, 230)
    t = golden.build(spark, boh=boh)
    plain = {r.order_line_id for r in fefo.fefo_violations(t.lines, t.lots, t.boh).collect()}
    aware = {r.order_line_id for r in fefo.fefo_violations_depletion_aware(t.lines, t.lots, t.boh).collect()}
    assert "OL-A-008" in plain
    assert "OL-A-008" not in aware
    assert aware <= plain


def test_equal_expiry_is_not_a_violation(spark):
    lots = _replace(golden.LOTS, "LOT-A-BRY-002", 3, "2026-10-01")
    t = golden.build(spark, lots=golden.lot_rows(lots))
    assert ("A", "BRY") not in _compliance(t)


def test_breach_below_zero_classic_and_signed(spark):
    lots = _replace(golden.LOTS, "LOT-A-ICS-001", 6, "-2")
    t = golden.build(spark, lots=golden.lot_rows(lots))
    classic = {r.lot_id: r for r in excursions.excursion_lots(t.skus, t.lots).collect()}
    signed = {r.lot_id: r for r in excursions.excursion_lots_signed(t.skus, t.lots).collect()}
    assert float(classic["LOT-A-ICS-001"].temperature_breach_f) == -8.0
    assert float(signed["LOT-A-ICS-001"].temperature_breach_f) == 8.0


def test_not_in_semantics_of_orphans(spark):
    unknown = ("OL-A-099", "O-99", "A", "BRY", "LOT-X", "2026-03-12", 5, 5, "Completed", None)
    lines = golden.line_rows(golden.LINES + [unknown])
    t = golden.build(spark, lines=lines)
    assert [r.lot_id for r in quality.dq_orphan_lots(t.lines, t.boh, t.lots).collect()] == ["LOT-X"]
    with_null = golden.lot_rows(golden.LOTS + [(None, "BRY", "A", "2026-10-01", 1, "false", "0")])
    t2 = golden.build(spark, lots=with_null, lines=lines)
    assert quality.dq_orphan_lots(t2.lines, t2.boh, t2.lots).count() == 0
    safe = quality.dq_orphan_lots_null_safe(t2.lines, t2.boh, t2.counts, t2.lots).collect()
    assert [(r.source_table, r.lot_id) for r in safe] == [("order_lines", "LOT-X")]


def test_empty_master_makes_every_child_row_an_orphan(spark):
    t = golden.build(spark, lots=[])
    rows = quality.dq_orphan_lots(t.lines, t.boh, t.lots).collect()
    assert len(rows) == len(golden.LINES) + len(golden.BOH)


def test_reconciliation_and_cycle_variance_match_lines_differently(spark):
    lines = golden.line_rows(_replace(golden.LINES, "OL-A-006", 2, "B"))
    t = golden.build(spark, lines=lines)
    assert _recon(t)[("LOT-A-SAL-001", 120)].variance_units == 260
    impact = {r.lot_id: r for r in excursions.excursion_impact(t.skus, t.lots, t.boh, t.counts, t.lines).collect()}
    assert impact["LOT-A-SAL-001"].variance_units == 30


def test_identical_repeats_multiply_the_dispatched_sum(spark):
    counts = golden.COUNTS + [("LOT-A-ICS-001", "A", 195)]
    t = golden.build(spark, counts=counts)
    row = _recon(t)[("LOT-A-ICS-001", 195)]
    assert (row.total_dispatched, row.variance_units) == (360, -95)


def test_zero_opening_stock_leaves_reconciliation_and_fefo(spark):
    boh = _replace(golden.BOH, "LOT-A-BRY-001", 2, 0)
    t = golden.build(spark, boh=boh)
    assert "LOT-A-BRY-001" not in {k[0] for k in _recon(t)}
    assert ("A", "BRY") not in _compliance(t)


def test_percentage_is_exact_decimal(spark):
    boh = _replace(golden.BOH, "LOT-A-AVO-001", 2, 160)
    counts = _replace(golden.COUNTS, "LOT-A-AVO-001", 2, 92)
    row = _recon(golden.build(spark, boh=boh, counts=counts))[("LOT-A-AVO-001", 92)]
    assert (row.variance_units, row.variance_pct) == (23, 14.38)


@pytest.mark.parametrize("physical, expected", [(51, (4, 4.0, "NEEDS INVESTIGATION")), (52, (3, 3.0, "OK"))])
def test_percentage_tolerance_is_strict(spark, physical, expected):
    boh = _replace(golden.BOH, "LOT-A-AVO-001", 2, 100)
    counts = _replace(golden.COUNTS, "LOT-A-AVO-001", 2, physical)
    row = _recon(golden.build(spark, boh=boh, counts=counts))[("LOT-A-AVO-001", physical)]
    assert (row.variance_units, row.variance_pct, row.variance_flag) == expected


def test_zero_divisor_gives_null_share(spark):
    rows = [r if r[3] != "BRY" else r[:7] + (0,) + r[8:] for r in golden.LINES]
    t = golden.build(spark, lines=golden.line_rows(rows))
    row = _compliance(t)[("A", "BRY")]
    assert row.total_dispatched == 0
    assert row.pct_of_total_dispatched is None


def test_null_status_is_not_open_and_null_quantity_is_not_a_mismatch(spark):
    rows = _replace(golden.LINES, "OL-B-012", 8, None)
    rows = _replace(rows, "OL-A-005", 7, None)
    t = golden.build(spark, lines=golden.line_rows(rows))
    assert aging.stalled_order_detail(t.lines, t.lots).count() == 6
    assert quality.dq_fulfillment_mismatch(t.lines).count() == 1


def test_false_flag_without_temperature_is_missing_data(spark):
    lots = _replace(golden.LOTS, "LOT-A-AVO-001", 6, None)
    t = golden.build(spark, lots=golden.lot_rows(lots))
    assert quality.dq_missing_excursion_data(t.lots).count() == 2
    actions = {r.lot_id for r in reports.lot_action_list(t).collect()}
    assert "LOT-A-AVO-001" not in actions


@pytest.mark.parametrize(
    "expiry, days, flag",
    [("2026-05-16", 60, "HIGH RISK"), ("2026-05-17", 61, "MONITOR"), ("2026-03-01", -16, "HIGH RISK")],
)
def test_risk_window_is_inclusive(spark, expiry, days, flag):
    lots = _replace(golden.LOTS, "LOT-B-OSP-001", 3, expiry)
    t = golden.build(spark, lots=golden.lot_rows(lots))
    rows = {r.order_line_id: r for r in aging.stalled_order_detail(t.lines, t.lots).collect()}
    assert (rows["OL-B-012"].days_to_expiry, rows["OL-B-012"].risk_flag) == (days, flag)


def test_empty_tables(spark):
    t = golden.build(spark, skus=[], lots=[], boh=[], lines=[], counts=[])
    counts = {r.table_name: r.row_count for r in profiling.table_row_counts(t.by_name()).collect()}
    assert counts == {n.upper(): 0 for n in ("inv_skus", "inv_lots", "inv_boh_snapshot", "inv_order_lines", "inv_cycle_counts")}
    assert aging.stalled_order_detail(t.lines, t.lots).count() == 0
    assert recon.eow_reconciliation(t.lots, t.boh, t.counts, t.lines).count() == 0
    assert fefo.fefo_compliance(t.lines, t.lots, t.boh).count() == 0
    ranking = {r.root_cause: r.unit_impact for r in reports.root_cause_ranking(t).collect()}
    assert ranking == {"FEFO": 0, "TEMPERATURE": 0, "STALLED": 0}
    checks = {r.check_name: r.finding_rows for r in quality.check_counts(t.lots, t.boh, t.lines).collect()}
    assert checks == {"BOH_EXCEEDS_RECEIVED": 0, "MISSING_EXCURSION_DATA": 0, "FULFILLMENT_MISMATCH": 0, "ORPHAN_LOT": 0}
    schema = profiling.table_schema_report(t.by_name()).collect()
    assert len(schema) == 30 and all(r.null_count == 0 for r in schema)


def test_status_spellings_normalise_to_one(spark):
    # Made-up spellings of the feed's statuses, with tabs, doubled spaces, an empty one and a NULL.
    raw = ["completed ", "SHIPPED", "Awaiting  Shipment", "\tpicked\t", "BackOrdered", "", None]
    df = spark.createDataFrame([(s,) for s in raw], "lifecycle_status string")
    got = [r[0] for r in df.select(aging.normalised_status(df["lifecycle_status"])).collect()]
    assert got == ["Completed", "Shipped", "Awaiting Shipment", "Picked", "Backordered", "", None]


def test_normalised_stalled_detail_closes_misspelt_completed_lines(spark):
    t = golden.build(spark)
    plain = {r.order_line_id for r in aging.stalled_order_detail(t.lines, t.lots).collect()}
    # Respell every status of the golden feed the way a dirty feed might.
    respelt = t.lines.withColumn("lifecycle_status", F.concat(F.upper("lifecycle_status"), F.lit("  ")))
    misspelt = aging.stalled_order_detail(respelt, t.lots).collect()
    normalised = aging.stalled_order_detail_normalised(respelt, t.lots).collect()
    assert {r.order_line_id for r in normalised} == plain
    assert {r.lifecycle_status for r in normalised} <= {"Shipped", "Awaiting Shipment", "Picked", "Backordered", "Cancelled"}
    assert len(misspelt) >= len(normalised)
