"""The golden week reproduces the published results of the original analysis, in order."""

from __future__ import annotations

import pytest

from lotledger.operators import aging, excursions, fefo, quality, reports
from lotledger.operators import reconciliation as recon

from . import golden


@pytest.fixture(scope="module")
def week(spark):
    return golden.build(spark)


def test_data_cleaning_findings(week):
    boh = quality.dq_boh_exceeds_received(week.boh, week.lots).collect()
    assert [(r.lot_id, r.boh_qty, r.qty_received, r.excess_qty) for r in boh] == [("LOT-B-SAL-001", 620, 500, 120)]
    missing = quality.dq_missing_excursion_data(week.lots).collect()
    assert [r.lot_id for r in missing] == ["LOT-B-ICS-002"]
    mismatch = quality.dq_fulfillment_mismatch(week.lines).orderBy("order_line_id").collect()
    assert [(r.order_line_id, r.qty_ordered, r.qty_fulfilled, r.shortfall_qty) for r in mismatch] == [
        ("OL-A-005", 30, 25, 5),
        ("OL-B-007", 70, 50, 20),
    ]
    assert quality.dq_orphan_lots(week.lines, week.boh, week.lots).count() == 0
    counts = {r.check_name: (r.finding_rows, r.passed) for r in quality.check_counts(week.lots, week.boh, week.lines).collect()}
    assert counts == {
        "BOH_EXCEEDS_RECEIVED": (1, False),
        "MISSING_EXCURSION_DATA": (1, False),
        "FULFILLMENT_MISMATCH": (2, False),
        "ORPHAN_LOT": (0, True),
    }


def test_reconciliation_exceptions_in_published_order(week):
    rows = recon.reconciliation_exceptions(week.lots, week.boh, week.counts, week.lines).collect()
    assert [(r.lot_id, r.boh_qty, r.total_dispatched, r.expected_eow, r.physical_qty, r.variance_units, r.variance_pct) for r in rows] == [
        ("LOT-A-ICS-001", 460, 180, 280, 195, 85, 18.48),
        ("LOT-B-OSP-001", 360, 115, 245, 185, 60, 16.67),
        ("LOT-B-SAL-001", 620, 260, 360, 310, 50, 8.06),
        ("LOT-A-SAL-001", 380, 230, 150, 120, 30, 7.89),
        ("LOT-A-BRY-001", 310, 205, 105, 90, 15, 4.84),
    ]


def test_reconciliation_boundary_lot_is_ok(week):
    rows = {r.lot_id: r for r in recon.eow_reconciliation(week.lots, week.boh, week.counts, week.lines).collect()}
    assert len(rows) == 13
    avo = rows["LOT-A-AVO-001"]
    assert (avo.variance_units, avo.variance_pct, avo.variance_flag) == (5, 2.5, "OK")
    assert sum(r.variance_flag == "NEEDS INVESTIGATION" for r in rows.values()) == 5


def test_fefo_compliance(week):
    rows = fefo.fefo_compliance(week.lines, week.lots, week.boh).collect()
    assert [tuple(r) for r in rows] == [
        ("A", "BRY", 1, 50, 255, 19.61),
        ("A", "ICS", 1, 90, 270, 33.33),
        ("A", "SAL", 1, 60, 290, 20.69),
        ("B", "OSP", 1, 80, 195, 41.03),
        ("B", "SAL", 1, 100, 360, 27.78),
    ]


def test_excursion_impact_in_published_order(week):
    rows = excursions.excursion_impact(week.skus, week.lots, week.boh, week.counts, week.lines).collect()
    assert [(r.lot_id, float(r.temperature_breach_f), r.units_at_risk, r.total_dispatched, r.pct_units_at_risk, r.variance_units) for r in rows] == [
        ("LOT-A-SAL-001", 28.0, 230, 650, 35.38, 30),
        ("LOT-A-ICS-001", 5.0, 180, 580, 31.03, 85),
        ("LOT-B-SAL-002", 22.0, 100, 650, 15.38, None),
    ]


def test_stalled_order_detail_in_published_order(week):
    rows = aging.stalled_order_detail(week.lines, week.lots).collect()
    assert [(r.order_line_id, r.days_open, r.days_to_expiry, r.risk_flag) for r in rows] == [
        ("OL-B-012", 4, 41, "HIGH RISK"),
        ("OL-B-006", 3, 48, "HIGH RISK"),
        ("OL-A-014", 4, 76, "MONITOR"),
        ("OL-A-008", 3, 114, "MONITOR"),
        ("OL-A-017", 4, 124, "MONITOR"),
        ("OL-A-004", 3, 198, "MONITOR"),
        ("OL-A-003", 4, 243, "MONITOR"),
    ]


def test_stalled_order_breakdown(week):
    rows = aging.stalled_order_breakdown(week.lines, week.lots).collect()
    assert [tuple(r) for r in rows] == [
        ("A", "Awaiting Shipment", 3, 200, 2000, 0),
        ("A", "Shipped", 2, 100, 1000, 0),
        ("B", "Awaiting Shipment", 1, 80, 800, 1),
        ("B", "Shipped", 1, 60, 600, 1),
    ]


def test_root_cause_totals(week):
    rows = reports.root_cause_ranking(week).collect()
    assert [(r.impact_rank, r.root_cause, r.unit_impact, r.dollar_exposure) for r in rows] == [
        (1, "TEMPERATURE", 510, None),
        (2, "STALLED", 440, 4400),
        (3, "FEFO", 380, None),
    ]


def test_facility_risk_scorecard(week):
    rows = {r.facility: r for r in reports.facility_risk_scorecard(week).collect()}
    a, b = rows["A"], rows["B"]
    assert (a.breached_lots, a.stalled_lines, a.high_risk_lines, a.worst_variance_lot, a.worst_variance_units) == (
        2, 5, 0, "LOT-A-ICS-001", 85,
    )
    assert a.worst_variance_pct == 18.48
    assert (b.receiving_excess_units, b.unknown_temp_lots, b.high_risk_lines, b.breached_lots) == (120, 1, 2, 1)


def test_lot_action_list_in_published_order(week):
    rows = reports.lot_action_list(week).collect()
    assert [(r.lot_id, r.action) for r in rows] == [
        ("LOT-B-OSP-001", "SHIP_NOW"),
        ("LOT-B-SAL-001", "RECEIVING_AUDIT"),
        ("LOT-A-SAL-001", "HOLD"),
        ("LOT-A-ICS-001", "HOLD"),
        ("LOT-B-SAL-002", "HOLD"),
        ("LOT-B-ICS-002", "INVESTIGATE"),
        ("LOT-A-BRY-001", "RECOUNT"),
    ]
    units = {r.lot_id: r.units_affected for r in rows}
    assert units["LOT-B-OSP-001"] == 60
    assert units["LOT-B-SAL-001"] == 120
    assert units["LOT-A-BRY-001"] == 15
