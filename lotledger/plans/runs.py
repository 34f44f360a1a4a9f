"""One callable per analysis, taking (spark, source_dir).

``source_dir`` holds the five tables as ``<name>.parquet``. Every callable
reads them with their declared schemas and returns a DataFrame; nothing is
collected. Jobs whose result is meant to be kept store it as a new version
under the output root (see ``lotledger.sources.storage``) and return the
stored rows, so later steps read the stored table instead of recomputing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import aging, approx, backlog, current_state, excursions, fefo, history, movement, orphans, profiling, quality
from lotledger.operators import reconciliation as recon
from lotledger.operators import reports
from lotledger.sources import storage
from lotledger.sources.schemas import LINES
from lotledger.sources.tables import InventoryTables, table_path
from lotledger.streaming import feed as streams


def _tables(spark: SparkSession, source_dir: str) -> InventoryTables:
    return InventoryTables.from_dir(spark, source_dir)


def _store(spark: SparkSession, df: DataFrame, job: str, source_dir: str, *parts: str) -> DataFrame:
    return storage.store_and_read(df, storage.result_dir(spark, job, source_dir, *parts))


# Scans and profiles.


def run_scan_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).skus


def run_scan_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).lots


def run_scan_boh_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).boh


def run_scan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).lines


def run_scan_cycle_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).counts


def run_table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.table_row_counts(_tables(spark, source_dir).by_name())


def run_table_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.table_schema_report(_tables(spark, source_dir).by_name())


def run_warehouse_data_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """First look at the tables: store the row-count report and the column listing."""
    tables = _tables(spark, source_dir).by_name()
    _store(spark, profiling.table_schema_report(tables), "warehouse_data_check", source_dir, "column_listing")
    return _store(spark, profiling.warehouse_data_check(tables), "warehouse_data_check", source_dir, "row_counts")


# Data quality.


def run_dq_boh_exceeds_received(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_boh_exceeds_received(t.boh, t.lots)


def run_dq_missing_excursion_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_missing_excursion_data(_tables(spark, source_dir).lots)


def run_dq_fulfillment_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_fulfillment_mismatch(_tables(spark, source_dir).lines)


def run_dq_orphan_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_orphan_lots(t.lines, t.boh, t.lots)


def run_dq_orphan_lots_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_orphan_lots_null_safe(t.lines, t.boh, t.counts, t.lots)


def run_dq_issue_log(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_issue_log(t.lots, t.boh, t.lines)


def run_data_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the four cleaning checks, store each check's findings and the combined log, count them."""
    t = _tables(spark, source_dir)
    job = "data_cleaning_audit"
    version = storage.new_version()
    checks = {
        "dq_boh_exceeds_received": quality.dq_boh_exceeds_received(t.boh, t.lots),
        "dq_missing_excursion_data": quality.dq_missing_excursion_data(t.lots),
        "dq_fulfillment_mismatch": quality.dq_fulfillment_mismatch(t.lines),
        "dq_orphan_lots": quality.dq_orphan_lots(t.lines, t.boh, t.lots),
    }
    findings = []
    for name, df in checks.items():
        path = storage.store_version(df, storage.result_dir(spark, job, source_dir, name), version)
        findings.append(spark.read.schema(df.schema).parquet(path))
    log_dir = storage.result_dir(spark, job, source_dir, "dq_issue_log")
    storage.store_version(quality.issue_log_from(*findings), log_dir, version)
    log = storage.read_latest(spark, log_dir)
    return quality.check_counts_from_log(log)


def run_dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_duplicate_keys(t.skus, t.lots, t.boh, t.counts, t.lines)


def run_dq_boh_facility_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_boh_facility_mismatch(t.boh, t.lots)


def run_dq_facility_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_facility_mismatch(t.lines, t.lots)


def run_dq_sku_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_sku_mismatch(t.lines, t.lots)


def run_dq_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_date_anomalies(t.lots, t.lines)


def run_dq_invalid_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_invalid_quantities(t.lots, t.boh, t.counts, t.lines)


def run_dq_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_status_profile(_tables(spark, source_dir).lines)


def run_dq_orphan_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dq_orphan_skus(t.lots, t.skus)


# Reconciliation.


def run_eow_reconciliation(spark: SparkSession, source_dir: str, unit_tolerance: int = 5, pct_tolerance: float = 3) -> DataFrame:
    """Reconcile the week and store the result; a rerun stores a new version that replaces it."""
    t = _tables(spark, source_dir)
    rows = recon.reconcile(t.lots, t.boh, t.counts, t.lines, unit_tolerance, pct_tolerance)
    return recon.by_abs_variance(_store(spark, rows, "eow_reconciliation", source_dir))


def run_reconciliation_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recon.reconciliation_exceptions(t.lots, t.boh, t.counts, t.lines)


def run_cycle_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recon.cycle_variance(t.boh, t.lines, t.counts)


def run_uncounted_stocked_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recon.uncounted_stocked_lots(t.lots, t.boh, t.counts)


def run_facility_variance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recon.facility_variance_summary(recon.reconcile(t.lots, t.boh, t.counts, t.lines))


def run_eow_reconciliation_latest_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation counting each order line once, by its current status record."""
    t = _tables(spark, source_dir)
    current = current_state.latest_records(t.lines, ["lot_id", "facility", "qty_fulfilled"])
    return recon.eow_reconciliation(t.lots, t.boh, t.counts, current)


# FEFO.


def run_stocked_lot_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fefo.stocked_lot_order_lines(t.lots, t.boh, t.lines)


def run_dispatched_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fefo.dispatched_lots(t.lines, t.lots)


def run_available_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fefo.available_lots(t.lots, t.boh)


def run_fefo_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fefo.fefo_violations(t.lines, t.lots, t.boh)


def run_fefo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fefo.fefo_summary(t.lines, t.lots, t.boh)


def run_dispatched_by_facility_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return fefo.dispatched_by_facility_sku(_tables(spark, source_dir).lines)


def run_fefo_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """FEFO compliance; stores the compliance table and the line-level violation pairs."""
    t = _tables(spark, source_dir)
    version = storage.new_version()
    pairs_dir = storage.result_dir(spark, "fefo_compliance", source_dir, "fefo_violations")
    storage.store_version(fefo.fefo_violations(t.lines, t.lots, t.boh), pairs_dir, version)
    table_dir = storage.result_dir(spark, "fefo_compliance", source_dir, "fefo_compliance")
    storage.store_version(fefo.fefo_compliance(t.lines, t.lots, t.boh), table_dir, version)
    return fefo.by_facility_sku(storage.read_latest(spark, table_dir))


def run_fefo_compliance_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fefo.fefo_compliance_per_line(t.lines, t.lots, t.boh)


def run_fefo_violations_depletion_aware(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fefo.fefo_violations_depletion_aware(t.lines, t.lots, t.boh)


# Excursions.


def run_excursion_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return excursions.excursion_lots(t.skus, t.lots)


def run_excursion_lots_signed(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return excursions.excursion_lots_signed(t.skus, t.lots)


def run_units_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return excursions.units_at_risk(t.skus, t.lots, t.lines)


def run_dispatched_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return excursions.dispatched_by_sku(_tables(spark, source_dir).lines)


def run_excursion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excursion impact; stores the impact table and returns it, largest share first."""
    t = _tables(spark, source_dir)
    rows = excursions.excursion_impact(t.skus, t.lots, t.boh, t.counts, t.lines)
    return excursions.by_share(_store(spark, rows, "excursion_impact", source_dir))


def run_excursion_impact_signed(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return excursions.excursion_impact_signed(t.skus, t.lots, t.boh, t.counts, t.lines)


def run_excursion_exposure_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return excursions.excursion_exposure_by_facility(t.skus, t.lots, t.lines)


# Ageing and stalled orders.


def run_open_order_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.open_order_aging(_tables(spark, source_dir).lines)


def run_stalled_order_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.stalled_order_flags(_tables(spark, source_dir).lines)


def run_stalled_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stalled-order job: stores the stalled-line table and returns it, soonest expiry first."""
    t = _tables(spark, source_dir)
    rows = aging.stalled_lines_with_expiry(t.lines, t.lots).select(*aging.DETAIL_COLUMNS)
    return aging.by_days_to_expiry(_store(spark, rows, "stalled_order_detail", source_dir))


def run_stalled_order_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stalled lines per facility and status; stores the breakdown table."""
    t = _tables(spark, source_dir)
    rows = aging.stalled_order_breakdown(t.lines, t.lots)
    return aging.by_facility_status(_store(spark, rows, "stalled_order_breakdown", source_dir))


def run_current_stalled_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    current = current_state.latest_records(
        t.lines, ["order_id", "facility", "lot_id", "lifecycle_status", "order_date", "qty_fulfilled"]
    )
    return aging.stalled_order_detail(current, t.lots)


def run_expired_lot_dispatches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return aging.expired_lot_dispatches(t.lines, t.lots)


# Current state and history.


def run_order_line_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into the stored current-state line table and return the table."""
    from lotledger.plans.state_table import merge_into_state

    lines = _tables(spark, source_dir).lines
    return merge_into_state(spark, lines, storage.result_dir(spark, "order_line_status", source_dir))


def run_line_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.line_status_transitions(_tables(spark, source_dir).lines)


# Movement and positions.


def run_lot_dispatch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return movement.lot_dispatch_summary(_tables(spark, source_dir).lines)


def run_lot_stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return movement.lot_stock_position(t.lots, t.boh, t.counts, t.lines)


def run_near_expiry_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return movement.near_expiry_stock(t.lots, t.boh, t.lines)


def run_order_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return movement.order_fill_rate(_tables(spark, source_dir).lines)


# Approximate measures.


def run_approx_distinct_orders_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_orders_by_facility(_tables(spark, source_dir).lines)


def run_approx_fulfilled_quantiles_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_fulfilled_quantiles_by_sku(_tables(spark, source_dir).lines)


def run_approx_top_dispatched_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_dispatched_lots(_tables(spark, source_dir).lines)


# Reports.


def run_root_cause_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.root_cause_ranking(_tables(spark, source_dir))


def run_distinct_units_affected(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_units_affected(_tables(spark, source_dir))


def run_facility_risk_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.facility_risk_scorecard(_tables(spark, source_dir))


def run_lot_action_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lot_action_list(_tables(spark, source_dir))


# Streams over the pick feed (run until caught up, then the stored result is returned).


def _feed_source(source_dir: str) -> str:
    return table_path(source_dir, LINES)


def run_order_line_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.ingest_order_lines(spark, _feed_source(source_dir))


def run_dispatch_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.dispatch_totals(spark, _feed_source(source_dir))


def run_excursion_units_at_risk_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return streams.excursion_units_at_risk(spark, _feed_source(source_dir), t.skus, t.lots)


def run_fefo_violation_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return streams.fefo_violation_alerts(spark, _feed_source(source_dir), t.lots, t.boh)


def run_stalled_order_monitor_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return streams.stalled_order_monitor(spark, _feed_source(source_dir), t.lots)


def run_stall_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stall_alerts(spark, _feed_source(source_dir))


# The weekly audit.


def run_weekly_inventory_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run or resume the weekly audit at the default as-of date; return its manifest."""
    from lotledger.plans.weekly_audit import weekly_inventory_audit

    return weekly_inventory_audit(spark, source_dir)


def run_fefo_allocation_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    from lotledger.operators.allocation import fefo_allocation_replay

    t = _tables(spark, source_dir)
    return fefo_allocation_replay(t.lines, t.lots, t.boh)


def run_variance_root_cause_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    from lotledger.operators.attribution import variance_root_cause_attribution

    return variance_root_cause_attribution(_tables(spark, source_dir))


def run_short_shelf_life_dispatches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return movement.short_shelf_life_dispatches(t.lines, t.lots, t.skus)


def run_dq_excursion_flag_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_excursion_flag_variants(_tables(spark, source_dir).lots)


def run_expired_stock_write_off(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return movement.expired_stock_write_off(
        t.lots, t.boh, current_state.latest_records(t.lines, ["lot_id", "facility", "qty_fulfilled"])
    )


def run_fefo_compliance_current_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """FEFO compliance counting each order line once, by its current status record."""
    t = _tables(spark, source_dir)
    current = current_state.latest_records(t.lines, ["sku_id", "facility", "lot_id", "qty_fulfilled"])
    return fefo.fefo_compliance(current, t.lots, t.boh)


def run_stalled_order_detail_normalised(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return aging.stalled_order_detail_normalised(t.lines, t.lots)


def run_fefo_allocation_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    from lotledger.operators.allocation import fefo_allocation_gap, fefo_allocation_replay

    t = _tables(spark, source_dir)
    return fefo_allocation_gap(fefo_allocation_replay(t.lines, t.lots, t.boh))


def run_expiry_sell_through_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    current = current_state.latest_records(t.lines, ["lot_id", "facility", "order_date", "qty_fulfilled"])
    return movement.expiry_sell_through_risk(t.lots, t.boh, current)


def run_lot_recall_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    current = current_state.latest_records(t.lines, ["order_id", "facility", "lot_id", "order_date", "qty_fulfilled"])
    return excursions.lot_recall_scope(t.skus, t.lots, current)


def _current_tables(spark: SparkSession, source_dir: str, columns: list[str]) -> InventoryTables:
    """The tables with each order line's current status record alone in place of the feed."""
    t = _tables(spark, source_dir)
    return replace(t, lines=storage.settled(current_state.latest_records(t.lines, columns)))


def run_excursion_impact_current_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excursion impact counting each order line once, by its current status record."""
    t = _current_tables(spark, source_dir, ["sku_id", "facility", "lot_id", "qty_fulfilled"])
    return excursions.excursion_impact(t.skus, t.lots, t.boh, t.counts, t.lines)


def run_root_cause_ranking_current_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The root-cause ranking judging each order line once, by its current status record."""
    columns = ["order_id", "sku_id", "facility", "lot_id", "order_date", "qty_fulfilled", "lifecycle_status"]
    return reports.root_cause_ranking(_current_tables(spark, source_dir, columns))


def run_open_order_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    from lotledger.operators.allocation import open_order_allocation

    t = _tables(spark, source_dir)
    return open_order_allocation(t.lines, t.lots, t.counts)


def run_open_lines_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return backlog.open_lines_by_day(_tables(spark, source_dir).lines)


def run_orphan_lot_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return orphans.orphan_lot_matches(t.lines, t.boh, t.counts, t.lots)


# The audit week beside earlier weeks.


def run_count_variance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    weeks = history.WeeklyTables.from_dir(spark, source_dir).plus(history.audit_week(t))
    return history.count_variance_trend(weeks, t.lots)


def run_stock_roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    weeks = history.WeeklyTables.from_dir(spark, source_dir).plus(history.audit_week(_tables(spark, source_dir)))
    return history.stock_roll_forward(weeks.boh, weeks.counts)


def run_lot_lifetime_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    weeks = history.WeeklyTables.from_dir(spark, source_dir).plus(history.audit_week(t))
    return history.lot_lifetime_balance(t.lots, weeks.picks, t.counts)


def run_usable_stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    weeks = history.WeeklyTables.from_dir(spark, source_dir).plus(history.audit_week(t))
    return history.usable_stock_cover(t.lots, t.counts, weeks.picks)
