"""Streaming jobs: the feed arrives in parts, late records included, and restarts count nothing twice."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.operators import aging, excursions, fefo
from lotledger.plans import state_table
from lotledger.plans.state_table import merge_into_state, read_state
from lotledger.sources import storage
from lotledger.streaming import feed as streams

from . import golden


@pytest.fixture()
def arriving_feed(spark):
    """The golden feed split in two deliveries; the second one is late (earlier timestamps)."""
    folder = tempfile.mkdtemp(prefix="lotledger-feed-")
    rows = golden.line_rows()
    late = [r[:10] + (r[10] - dt.timedelta(hours=72),) for r in rows[9:]]
    first = golden.build(spark, lines=rows[:9]).lines
    second = golden.build(spark, lines=late).lines

    def deliver(part: int):
        (first if part == 1 else second).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part={part}")

    return folder, deliver, rows[:9] + late


def _fresh_output(spark):
    spark.conf.set("spark.lotledger.output.dir", tempfile.mkdtemp(prefix="lotledger-out-"))


def test_ingest_is_exactly_once_across_restarts(spark, arriving_feed):
    _fresh_output(spark)
    folder, deliver, rows = arriving_feed
    deliver(1)
    assert streams.ingest_order_lines(spark, folder).count() == 9
    assert streams.ingest_order_lines(spark, folder).count() == 9
    deliver(2)
    got = Counter(tuple(r) for r in streams.ingest_order_lines(spark, folder).collect())
    assert got == Counter(rows)


def test_running_totals_and_alerts_over_deliveries(spark, arriving_feed):
    _fresh_output(spark)
    folder, deliver, rows = arriving_feed
    week = golden.build(spark, lines=rows)
    deliver(1)
    streams.dispatch_totals(spark, folder)
    streams.fefo_violation_alerts(spark, folder, week.lots, week.boh)
    deliver(2)
    totals = streams.dispatch_totals(spark, folder)
    want = fefo.dispatched_by_facility_sku(week.lines)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, want.collect()))
    alerts = streams.fefo_violation_alerts(spark, folder, week.lots, week.boh)
    again = streams.fefo_violation_alerts(spark, folder, week.lots, week.boh)
    want_alerts = Counter(map(tuple, fefo.fefo_violations(week.lines, week.lots, week.boh).collect()))
    assert Counter(map(tuple, alerts.collect())) == want_alerts
    assert Counter(map(tuple, again.collect())) == want_alerts


def test_at_risk_and_stalled_streams(spark, arriving_feed):
    _fresh_output(spark)
    folder, deliver, rows = arriving_feed
    week = golden.build(spark, lines=rows)
    deliver(1)
    streams.excursion_units_at_risk(spark, folder, week.skus, week.lots)
    deliver(2)
    at_risk = streams.excursion_units_at_risk(spark, folder, week.skus, week.lots)
    want = excursions.units_at_risk(week.skus, week.lots, week.lines)
    assert sorted(map(tuple, at_risk.collect())) == sorted(map(tuple, want.collect()))
    stalled = streams.stalled_order_monitor(spark, folder, week.lots).collect()
    assert [tuple(r) for r in stalled] == [tuple(r) for r in aging.stalled_order_detail(week.lines, week.lots).collect()]


def test_state_table_merge_is_idempotent(spark):
    _fresh_output(spark)
    table = tempfile.mkdtemp(prefix="lotledger-state-") + "/lines"
    rows = golden.line_rows()
    older = [r[:8] + ("Picked",) + r[9:10] + (r[10] - dt.timedelta(days=1),) for r in rows]
    merge_into_state(spark, golden.build(spark, lines=rows).lines, table)
    merge_into_state(spark, golden.build(spark, lines=older).lines, table)
    merge_into_state(spark, golden.build(spark, lines=rows[:5]).lines, table)
    state = sorted(tuple(r) for r in read_state(spark, table).collect())
    assert state == sorted(tuple(r) for r in golden.build(spark, lines=rows).lines.collect())


def test_state_table_is_written_whole_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(state_table, "MOST_BATCHES", 3)
    table = tempfile.mkdtemp(prefix="lotledger-state-") + "/lines"
    assert read_state(spark, table) is None
    rows, merged = golden.line_rows(), {}
    for day in (0, 3, 1, 2, 5, 4, 6, 7):
        batch = [r[:8] + (f"Day {day}",) + r[9:10] + (r[10] + dt.timedelta(days=day),) for r in rows[day : day + 4]]
        merged |= {r[0]: r for r in batch if r[0] not in merged or r[10] > merged[r[0]][10]}
        state = merge_into_state(spark, golden.build(spark, lines=batch).lines, table)
        assert sorted(map(tuple, state.collect())) == sorted(merged.values())
    assert len(storage.complete_versions(spark, f"{table}/whole")) == 2
    picked = read_state(spark, table, ["lifecycle_status"]).collect()
    assert {tuple(r) for r in picked} == {(r[0], r[8]) for r in merged.values()}


def test_state_table_deals_large_batches_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(state_table, "TASK_ROWS", 20)
    table = tempfile.mkdtemp(prefix="lotledger-state-") + "/lines"
    rows = [(f"{r[0]}-{i}", *r[1:]) for r in golden.line_rows()[:8] for i in range(50)]
    for _ in range(2):
        state = merge_into_state(spark, golden.build(spark, lines=rows).lines, table)
        assert sorted(r[0] for r in state.collect()) == sorted(r[0] for r in rows)
    for version in storage.complete_versions(spark, table):
        sizes = spark.read.parquet(f"{table}/{version}").groupBy(F.input_file_name()).count().collect()
        assert sum(r["count"] for r in sizes) == len(rows) and max(r["count"] for r in sizes) < 80


def _stalled_by_hand(rows, days: int = 2) -> set:
    """Stalled records of a whole feed, line by line."""
    limit, records = dt.timedelta(days=days), {}
    for r in rows:
        records.setdefault(r.order_line_id, {})[r.status_updated_at] = r
    now = max(r.status_updated_at for r in rows)
    found = set()
    for line, known in records.items():
        times = sorted(known)
        for at, after in zip(times, [*times[1:], None]):
            r = known[at]
            if r.lifecycle_status not in (None, "Completed") and (after is None or after - at > limit) and now - at > limit:
                found.add((line, r.order_id, r.facility, r.lot_id, r.lifecycle_status, at, at + limit, after))
    return found


def test_stall_alerts_come_without_a_record_and_go_with_a_late_one(spark):
    _fresh_output(spark)
    folder, start = tempfile.mkdtemp(prefix="lotledger-feed-"), dt.datetime(2026, 3, 11, 8)
    template = golden.line_rows()[0]

    def deliver(part: int, *records):
        rows = [(line, *template[1:8], status, None, start + dt.timedelta(hours=hours)) for line, status, hours in records]
        golden.build(spark, lines=rows).lines.coalesce(1).write.parquet(f"{folder}/part={part}")
        return {(r.order_line_id, r.lifecycle_status, r.resumed_at and (r.resumed_at - start) // dt.timedelta(hours=1)) for r in streams.stall_alerts(spark, folder).collect()}

    assert deliver(1, ("quiet", "Picked", 0), ("done", "Completed", 0), ("none", None, 0), ("brief", "Picked", 0)) == set()
    assert deliver(2, ("other", "Picked", 48), ("brief", "Shipped", 48)) == set()  # exactly two days is not yet too long
    assert deliver(3, ("other", "Picked", 49)) == {("quiet", "Picked", None)}
    assert deliver(4, ("other", "Picked", 49), ("quiet", "Shipped", 60)) == {("quiet", "Picked", 60)}
    assert deliver(5, ("quiet", "Awaiting Shipment", 30)) == set()
    assert deliver(6, ("other", "Completed", 200)) == {("quiet", "Shipped", None), ("brief", "Shipped", None), ("other", "Picked", 200)}
    assert streams.stall_alerts(spark, folder).count() == 3


def test_stall_alerts_of_the_dirty_feed_equal_a_plain_loop(spark, data_dir):
    _fresh_output(spark)
    source = f"{data_dir}/odd/inv_order_lines.parquet"
    expected = _stalled_by_hand(streams.conform(spark.read.parquet(source), streams.LINES_SCHEMA, source).collect())
    got = streams.stall_alerts(spark, source).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
