"""Each analysis against an independent DuckDB statement of its result.

The DuckDB statements join raw rows the direct way; the Spark operators
pre-aggregate and pair at lot grain. Agreement on the shared tables (with
their dirty rows, repeated keys and skewed lots) checks those rewrites.
"""

from __future__ import annotations

import pytest

from lotledger.operators import aging, allocation, current_state, excursions, fefo, movement, profiling, quality, reports
from lotledger.operators import reconciliation as recon
from lotledger.plans import runs, weekly_audit
from lotledger.sources import tables

from .conftest import duckdb_over
from .rowcompare import multiset_diff

CASES = {
    "scan_skus": (runs.run_scan_skus, tables.SCAN_SKUS_SQL),
    "scan_lots": (runs.run_scan_lots, tables.SCAN_LOTS_SQL),
    "scan_boh_snapshot": (runs.run_scan_boh_snapshot, tables.SCAN_BOH_SNAPSHOT_SQL),
    "scan_cycle_counts": (runs.run_scan_cycle_counts, tables.SCAN_CYCLE_COUNTS_SQL),
    "scan_order_lines": (runs.run_scan_order_lines, tables.SCAN_ORDER_LINES_SQL),
    "order_line_stream_ingest": (runs.run_order_line_stream_ingest, tables.SCAN_ORDER_LINES_SQL),
    "dispatch_totals_stream": (runs.run_dispatch_totals_stream, fefo.DISPATCHED_BY_FACILITY_SKU_SQL),
    "excursion_units_at_risk_stream": (runs.run_excursion_units_at_risk_stream, excursions.UNITS_AT_RISK_SQL),
    "fefo_violation_alerts_stream": (runs.run_fefo_violation_alerts_stream, fefo.FEFO_VIOLATIONS_SQL),
    "stalled_order_monitor_stream": (runs.run_stalled_order_monitor_stream, aging.STALLED_ORDER_DETAIL_SQL),
    "table_row_counts": (runs.run_table_row_counts, profiling.TABLE_ROW_COUNTS_SQL),
    "table_schema_report": (runs.run_table_schema_report, profiling.TABLE_SCHEMA_REPORT_SQL),
    "warehouse_data_check": (runs.run_warehouse_data_check, profiling.WAREHOUSE_DATA_CHECK_SQL),
    "dq_boh_exceeds_received": (runs.run_dq_boh_exceeds_received, quality.DQ_BOH_EXCEEDS_RECEIVED_SQL),
    "dq_missing_excursion_data": (runs.run_dq_missing_excursion_data, quality.DQ_MISSING_EXCURSION_DATA_SQL),
    "dq_fulfillment_mismatch": (runs.run_dq_fulfillment_mismatch, quality.DQ_FULFILLMENT_MISMATCH_SQL),
    "dq_orphan_lots": (runs.run_dq_orphan_lots, quality.DQ_ORPHAN_LOTS_SQL),
    "dq_orphan_lots_null_safe": (runs.run_dq_orphan_lots_null_safe, quality.DQ_ORPHAN_LOTS_NULL_SAFE_SQL),
    "dq_issue_log": (runs.run_dq_issue_log, quality.DQ_ISSUE_LOG_SQL),
    "data_cleaning_audit": (runs.run_data_cleaning_audit, quality.DATA_CLEANING_AUDIT_SQL),
    "dq_duplicate_keys": (runs.run_dq_duplicate_keys, quality.DQ_DUPLICATE_KEYS_SQL),
    "dq_boh_facility_mismatch": (runs.run_dq_boh_facility_mismatch, quality.DQ_BOH_FACILITY_MISMATCH_SQL),
    "dq_facility_mismatch": (runs.run_dq_facility_mismatch, quality.DQ_FACILITY_MISMATCH_SQL),
    "dq_sku_mismatch": (runs.run_dq_sku_mismatch, quality.DQ_SKU_MISMATCH_SQL),
    "dq_date_anomalies": (runs.run_dq_date_anomalies, quality.DQ_DATE_ANOMALIES_SQL),
    "dq_invalid_quantities": (runs.run_dq_invalid_quantities, quality.DQ_INVALID_QUANTITIES_SQL),
    "dq_status_profile": (runs.run_dq_status_profile, quality.DQ_STATUS_PROFILE_SQL),
    "dq_orphan_skus": (runs.run_dq_orphan_skus, quality.DQ_ORPHAN_SKUS_SQL),
    "eow_reconciliation": (runs.run_eow_reconciliation, recon.EOW_RECONCILIATION_SQL),
    "reconciliation_exceptions": (runs.run_reconciliation_exceptions, recon.RECONCILIATION_EXCEPTIONS_SQL),
    "cycle_variance": (runs.run_cycle_variance, recon.CYCLE_VARIANCE_SQL),
    "uncounted_stocked_lots": (runs.run_uncounted_stocked_lots, recon.UNCOUNTED_STOCKED_LOTS_SQL),
    "facility_variance_summary": (runs.run_facility_variance_summary, recon.FACILITY_VARIANCE_SUMMARY_SQL),
    "eow_reconciliation_latest_lines": (
        runs.run_eow_reconciliation_latest_lines,
        recon.EOW_RECONCILIATION_LATEST_LINES_SQL,
    ),
    "stocked_lot_order_lines": (runs.run_stocked_lot_order_lines, fefo.STOCKED_LOT_ORDER_LINES_SQL),
    "dispatched_lots": (runs.run_dispatched_lots, fefo.DISPATCHED_LOTS_SQL),
    "available_lots": (runs.run_available_lots, fefo.AVAILABLE_LOTS_SQL),
    "fefo_violations": (runs.run_fefo_violations, fefo.FEFO_VIOLATIONS_SQL),
    "fefo_summary": (runs.run_fefo_summary, fefo.FEFO_SUMMARY_SQL),
    "dispatched_by_facility_sku": (runs.run_dispatched_by_facility_sku, fefo.DISPATCHED_BY_FACILITY_SKU_SQL),
    "fefo_compliance": (runs.run_fefo_compliance, fefo.FEFO_COMPLIANCE_SQL),
    "fefo_compliance_per_line": (runs.run_fefo_compliance_per_line, fefo.FEFO_COMPLIANCE_PER_LINE_SQL),
    "fefo_violations_depletion_aware": (
        runs.run_fefo_violations_depletion_aware,
        fefo.FEFO_VIOLATIONS_DEPLETION_AWARE_SQL,
    ),
    "excursion_lots": (runs.run_excursion_lots, excursions.EXCURSION_LOTS_SQL),
    "excursion_lots_signed": (runs.run_excursion_lots_signed, excursions.EXCURSION_LOTS_SIGNED_SQL),
    "units_at_risk": (runs.run_units_at_risk, excursions.UNITS_AT_RISK_SQL),
    "dispatched_by_sku": (runs.run_dispatched_by_sku, excursions.DISPATCHED_BY_SKU_SQL),
    "excursion_impact": (runs.run_excursion_impact, excursions.EXCURSION_IMPACT_SQL),
    "excursion_impact_signed": (runs.run_excursion_impact_signed, excursions.EXCURSION_IMPACT_SIGNED_SQL),
    "excursion_exposure_by_facility": (
        runs.run_excursion_exposure_by_facility,
        excursions.EXCURSION_EXPOSURE_BY_FACILITY_SQL,
    ),
    "open_order_aging": (runs.run_open_order_aging, aging.OPEN_ORDER_AGING_SQL),
    "stalled_order_flags": (runs.run_stalled_order_flags, aging.STALLED_ORDER_FLAGS_SQL),
    "stalled_order_detail": (runs.run_stalled_order_detail, aging.STALLED_ORDER_DETAIL_SQL),
    "stalled_order_breakdown": (runs.run_stalled_order_breakdown, aging.STALLED_ORDER_BREAKDOWN_SQL),
    "current_stalled_lines": (runs.run_current_stalled_lines, aging.CURRENT_STALLED_LINES_SQL),
    "expired_lot_dispatches": (runs.run_expired_lot_dispatches, aging.EXPIRED_LOT_DISPATCHES_SQL),
    "order_line_status_upsert": (runs.run_order_line_status_upsert, current_state.ORDER_LINE_STATUS_UPSERT_SQL),
    "line_status_transitions": (runs.run_line_status_transitions, current_state.LINE_STATUS_TRANSITIONS_SQL),
    "lot_dispatch_summary": (runs.run_lot_dispatch_summary, movement.LOT_DISPATCH_SUMMARY_SQL),
    "lot_stock_position": (runs.run_lot_stock_position, movement.LOT_STOCK_POSITION_SQL),
    "near_expiry_stock": (runs.run_near_expiry_stock, movement.NEAR_EXPIRY_STOCK_SQL),
    "order_fill_rate": (runs.run_order_fill_rate, movement.ORDER_FILL_RATE_SQL),
    "root_cause_ranking": (runs.run_root_cause_ranking, reports.ROOT_CAUSE_RANKING_SQL),
    "distinct_units_affected": (runs.run_distinct_units_affected, reports.DISTINCT_UNITS_AFFECTED_SQL),
    "facility_risk_scorecard": (runs.run_facility_risk_scorecard, reports.FACILITY_RISK_SCORECARD_SQL),
    "lot_action_list": (runs.run_lot_action_list, reports.LOT_ACTION_LIST_SQL),
    "weekly_inventory_audit": (runs.run_weekly_inventory_audit, weekly_audit.WEEKLY_INVENTORY_AUDIT_SQL),
    "fefo_allocation_replay": (runs.run_fefo_allocation_replay, allocation.FEFO_ALLOCATION_REPLAY_SQL),
    "short_shelf_life_dispatches": (runs.run_short_shelf_life_dispatches, movement.SHORT_SHELF_LIFE_DISPATCHES_SQL),
    "dq_excursion_flag_variants": (runs.run_dq_excursion_flag_variants, quality.DQ_EXCURSION_FLAG_VARIANTS_SQL),
    "expired_stock_write_off": (runs.run_expired_stock_write_off, movement.EXPIRED_STOCK_WRITE_OFF_SQL),
    "fefo_compliance_current_lines": (runs.run_fefo_compliance_current_lines, fefo.FEFO_COMPLIANCE_CURRENT_LINES_SQL),
    "stalled_order_detail_normalised": (runs.run_stalled_order_detail_normalised, aging.STALLED_ORDER_DETAIL_NORMALISED_SQL),
    "fefo_allocation_gap": (runs.run_fefo_allocation_gap, allocation.FEFO_ALLOCATION_GAP_SQL),
    "expiry_sell_through_risk": (runs.run_expiry_sell_through_risk, movement.EXPIRY_SELL_THROUGH_RISK_SQL),
    "excursion_impact_current_lines": (runs.run_excursion_impact_current_lines, excursions.EXCURSION_IMPACT_CURRENT_LINES_SQL),
    "root_cause_ranking_current_lines": (runs.run_root_cause_ranking_current_lines, reports.ROOT_CAUSE_RANKING_CURRENT_LINES_SQL),
    "lot_recall_scope": (runs.run_lot_recall_scope, excursions.LOT_RECALL_SCOPE_SQL),
}

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, con, name):
    run, sql = CASES[name]
    df = run(spark, folder)
    got = df.collect()
    want = con.execute(sql).fetchall()
    assert len(df.columns) == len(con.execute(sql).description)
    diff = multiset_diff(got, want)
    assert not diff, f"{name} at {folder}:\n{diff}"
