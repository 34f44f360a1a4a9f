"""Queries without a SQL statement, checked against plain Python over rows the test builds.

The rows are made up for the test and include odd ones: NULL products and
dates, repeated records, lines of unknown lots, lots without expiry, and a
product whose demand exceeds its stock.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lotledger.operators import approx
from lotledger.operators.allocation import fefo_allocation_gap, fefo_allocation_replay
from lotledger.operators.attribution import cause_signals, variance_root_cause_attribution
from lotledger.operators.current_state import latest_records, line_status_transitions, merge_latest
from lotledger.operators.movement import expiry_sell_through_risk

from . import golden

D = dt.date.fromisoformat
T = dt.datetime(2026, 3, 1)


def _lines(rows):
    # order_line_id, facility, sku, lot, date, qty, seconds after T
    return [
        (ol, "SO-1", f, s, lot, None if d is None else D(d), q, q, "Completed", None, T + dt.timedelta(seconds=sec))
        for ol, f, s, lot, d, q, sec in rows
    ]


LOTS = [
    ("L1", "P", "A", None, None, D("2026-05-01"), 100, "false", None),
    ("L2", "P", "A", None, None, D("2026-04-01"), 100, "false", None),
    ("L3", "P", "A", None, None, None, 100, "false", None),
    ("L4", "P", "B", None, None, D("2026-04-01"), 100, "false", None),
    ("L5", "Q", "A", None, None, D("2026-06-01"), 100, "false", None),
    ("L2", "P", "A", None, None, D("2026-03-20"), 100, "false", None),
]
BOH = [("L1", "A", 30), ("L2", "A", 20), ("L2", "A", 25), ("L3", "A", 10), ("L4", "B", 50), ("L5", "A", 5), ("L9", "A", 7)]
FEED = [
    ("OL-1", "A", "P", "L1", "2026-03-11", 12, 0),
    ("OL-1", "A", "P", "L1", "2026-03-11", 15, 5),
    ("OL-2", "A", "P", "L3", "2026-03-11", 40, 1),
    ("OL-3", "A", "P", "L1", "2026-03-12", 9, 2),
    ("OL-4", "A", None, "L1", "2026-03-12", 4, 3),
    ("OL-5", "A", "P", "L2", None, 6, 4),
    ("OL-6", "B", "P", "L4", "2026-03-13", 70, 6),
    ("OL-7", "A", "Q", "L5", "2026-03-13", 3, 7),
    ("OL-8", "A", "Q", "L5", "2026-03-14", 4, 8),
    ("OL-9", "A", "R", "L9", "2026-03-14", 2, 9),
    ("OL-10", "A", "P", "L2", "2026-03-14", 0, 10),
]


def _greedy(lines, lots, boh):
    """The replay the job describes, one line at a time."""
    latest = {}
    for r in lines:
        if r[0] not in latest or r[10] > latest[r[0]][10]:
            latest[r[0]] = r
    stock = defaultdict(dict)
    for lot_id, sku, fac, _, _, exp, *_ in lots:
        for b_lot, b_fac, qty in boh:
            if b_lot == lot_id and b_fac == fac and qty > 0:
                bins = stock[(fac, sku)]
                old = bins.get(lot_id)
                bins[lot_id] = (max(qty, old[0]) if old else qty, min(exp, old[1]) if old and old[1] and exp else (exp or (old[1] if old else None)))
    out = Counter()
    groups = defaultdict(list)
    for r in latest.values():
        if r[5] is not None and r[7] > 0:
            groups[(r[2], r[3])].append(r)
    for g, rows in groups.items():
        bins = sorted(stock.get(g, {}).items(), key=lambda kv: (kv[1][1] is None, kv[1][1] or D("9999-12-31"), kv[0]))
        left = {lot: s for lot, (s, _) in bins}
        for r in sorted(rows, key=lambda r: (r[5], r[0])):
            need = r[7]
            for lot, _ in bins:
                take = min(need, left[lot])
                if take > 0:
                    out[(r[0], r[2], r[3], r[5], r[4], lot, take)] += 1
                    left[lot] -= take
                    need -= take
            if need > 0:
                out[(r[0], r[2], r[3], r[5], r[4], None, need)] += 1
    return out


def test_allocation_replay_equals_greedy(spark):
    lines = _lines(FEED)
    t = golden.build(spark, skus=[], lots=LOTS, boh=BOH, lines=lines, counts=[])
    got = Counter(tuple(r) for r in fefo_allocation_replay(t.lines, t.lots, t.boh).collect())
    assert got == _greedy(lines, LOTS, BOH)
    per_line = defaultdict(int)
    for (ol, *_rest, qty), n in got.items():
        per_line[ol] += qty * n
    assert per_line["OL-1"] == 15 and per_line["OL-6"] == 70


def test_allocation_replay_of_one_hot_group(spark):
    many = [(f"OL-{i:04d}", "A", "P", "L1", "2026-03-11", 1 + i % 3, i) for i in range(400)]
    lines = _lines(many)
    t = golden.build(spark, skus=[], lots=LOTS, boh=BOH, lines=lines, counts=[])
    got = Counter(tuple(r) for r in fefo_allocation_replay(t.lines, t.lots, t.boh).collect())
    assert got == _greedy(lines, LOTS, BOH)


def test_allocation_gap_sums_the_greedy_replay(spark):
    lines = _lines(FEED)
    t = golden.build(spark, skus=[], lots=LOTS, boh=BOH, lines=lines, counts=[])
    want = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for (ol, fac, sku, _, picked, fefo_lot, qty), n in _greedy(lines, LOTS, BOH).items():
        row = want[(fac, sku)]
        row[0].add(ol)
        row[1] += qty * n
        if fefo_lot is None:
            row[4] += qty * n
        elif fefo_lot == picked:
            row[2] += qty * n
        else:
            row[3] += qty * n
    got = {(r.facility, r.sku_id): r for r in fefo_allocation_gap(fefo_allocation_replay(t.lines, t.lots, t.boh)).collect()}
    assert set(got) == set(want)
    for key, (ols, units, matched, off, unserved) in want.items():
        r = got[key]
        assert (r.replayed_lines, r.replayed_units, r.matched_units, r.off_fefo_units, r.unserved_units) == (
            len(ols), units, matched, off, unserved
        )
        assert r.off_fefo_pct == (round(100 * off / units + 1e-9, 2) if units else None)


def test_sell_through_risk_by_hand(spark):
    # Made-up extra lots: one expiring on the as-of date, one the day before.
    lots = LOTS + [
        ("L6", "Q", "A", None, None, D("2026-03-17"), 100, "false", None),
        ("L7", "Q", "A", None, None, D("2026-03-16"), 100, "false", None),
    ]
    boh = BOH + [("L6", "A", 9), ("L7", "A", 4)]
    lines = _lines(FEED)
    t = golden.build(spark, skus=[], lots=lots, boh=boh, lines=lines, counts=[])
    got = {
        (r.facility, r.sku_id, r.lot_id): (r.days_to_expiry, r.remaining_units, r.recent_units, r.units_left_at_expiry)
        for r in expiry_sell_through_risk(t.lots, t.boh, latest_records(t.lines)).collect()
    }
    # L1 sells its last 2 units long before May; L4 and L5 are oversold; L3 has no expiry;
    # L2 keeps 19 of its larger opening 25 (its one pick is undated, so its recent pace is 0).
    assert got == {("A", "P", "L2"): (3, 19, 0, 19), ("A", "Q", "L6"): (0, 9, 0, 9)}


def test_latest_records_and_merge_are_order_free_and_idempotent(spark):
    lines = golden.line_rows()
    early = [r[:8] + ("Picked",) + r[9:10] + (r[10] - dt.timedelta(days=1),) for r in lines]
    t = golden.build(spark, lines=lines + early + lines[:3])
    want = sorted(tuple(r) for r in golden.build(spark).lines.collect())
    assert sorted(tuple(r) for r in latest_records(t.lines).collect()) == want
    old = golden.build(spark, lines=early).lines
    new = golden.build(spark, lines=lines).lines
    once = merge_latest(merge_latest(old, new), old)
    twice = merge_latest(once, new)
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_variance_attribution_adds_up_and_follows_its_order(spark):
    t = golden.build(spark)
    rows = {r.lot_id: r for r in variance_root_cause_attribution(t).collect()}
    for r in rows.values():
        parts = r.receiving_units + r.picking_units + r.temperature_units - r.stalled_units + r.unexplained_units
        assert parts == r.variance_units
        assert min(r.receiving_units, r.picking_units, r.temperature_units, r.stalled_units) >= 0
    sal = rows["LOT-B-SAL-001"]
    # Variance 50, opening stock 120 above receipts: receiving explains all of it.
    assert (sal.receiving_units, sal.unexplained_units, sal.primary_cause) == (50, 0, "RECEIVING")
    ics = rows["LOT-A-ICS-001"]
    # Breached lot with 280 expected on the shelf: temperature explains the 85 missing units.
    assert (ics.temperature_units, ics.primary_cause) == (85, "TEMPERATURE")
    bry = rows["LOT-A-BRY-001"]
    assert (bry.unexplained_units, bry.primary_cause) == (15, "UNEXPLAINED")


def test_variance_attribution_picking_and_stalled(spark):
    moved = ("OL-A-090", "O-90", "B", "BRY", "LOT-A-BRY-001", "2026-03-12", 10, 10, "Completed", None)
    staged = ("OL-A-091", "O-91", "A", "BRY", "LOT-A-BRY-002", "2026-03-12", 30, 30, "Shipped", None)
    t = golden.build(spark, lines=golden.line_rows(golden.LINES + [moved, staged]))
    rows = {r.lot_id: r for r in variance_root_cause_attribution(t).collect()}
    bry1 = rows["LOT-A-BRY-001"]
    assert (bry1.variance_units, bry1.picking_units, bry1.unexplained_units, bry1.primary_cause) == (15, 10, 5, "PICKING")
    bry2 = rows["LOT-A-BRY-002"]
    # 50 + 30 picked, 150 counted: a surplus of 30, all of it on stalled lines still in the building.
    assert (bry2.variance_units, bry2.stalled_units, bry2.unexplained_units, bry2.primary_cause) == (-30, 30, 0, "STALLED")


def test_transitions_of_a_long_history(spark):
    # A made-up line with many status changes.
    t0 = dt.datetime(2026, 3, 11)
    statuses = ["Awaiting Shipment", "Shipped", "Completed"]
    rows = [("OL-LONG", statuses[i % 3], t0 + dt.timedelta(hours=i)) for i in range(500)]
    rows += [("OL-LONG", statuses[0], t0)]  # an exact re-send
    rows += [("OL-ONE", "Completed", t0)]
    df = spark.createDataFrame(rows, "order_line_id string, lifecycle_status string, status_updated_at timestamp")
    got = {r["order_line_id"] + str(r["seq"]): r for r in line_status_transitions(df).collect()}
    assert len(got) == 501
    for i in range(1, 501):
        r = got[f"OL-LONG{i}"]
        assert r["lifecycle_status"] == statuses[(i - 1) % 3]
        if i < 500:
            assert r["next_status"] == statuses[i % 3]
            assert r["hours_in_status"] == 1.0
        else:
            assert r["next_status"] is None and r["hours_in_status"] is None
    assert got["OL-ONE1"]["next_status"] is None


def test_variance_attribution_judges_lines_by_their_current_status(spark):
    # The line was open for days and has since been completed, so it is not stalled and counts once.
    staged = ("OL-A-091", "O-91", "A", "BRY", "LOT-A-BRY-002", "2026-03-12", 30, 30, "Shipped", None)
    rows = golden.line_rows(golden.LINES + [staged])
    done = rows[-1][:8] + ("Completed",) + rows[-1][9:10] + (rows[-1][10] + dt.timedelta(days=3),)
    signals = [
        {r.lot_id: r for r in cause_signals(golden.build(spark, lines=feed)).collect()}["LOT-A-BRY-002"]
        for feed in (rows, rows + [done])
    ]
    assert [s.variance_units for s in signals] == [-30, -30]
    assert signals[0].stalled_cap - signals[1].stalled_cap == 30


def test_approximate_measures_against_exact_values(spark):
    # Made-up feed: two products, a NULL lot and a NULL quantity.
    feed = [(f"OL-{i}", "A", "P" if i % 2 else "Q", "L1" if i % 10 else "L2", "2026-03-11", i, 0) for i in range(1, 2001)]
    rows = [r[:1] + (f"O-{i % 500}",) + r[2:] for i, r in enumerate(_lines(feed))]
    rows += [rows[0][:4] + (None,) + rows[0][5:7] + (5,) + rows[0][8:], rows[1][:7] + (None,) + rows[1][8:]]
    lines = golden.build(spark, skus=[], lots=LOTS, boh=BOH, lines=rows, counts=[]).lines
    orders = approx.approx_distinct_orders_by_facility(lines).collect()
    assert [r.facility for r in orders] == ["A"] and abs(orders[0].approx_orders - 500) <= 25
    for r in approx.approx_fulfilled_quantiles_by_sku(lines).collect():
        values = sorted(x[7] for x in rows if x[3] == r.sku_id and x[7] is not None)
        assert r.lines == len(values)
        assert all(abs(got - values[int(q * len(values))]) <= 4 for got, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))
    total = sum(r[7] or 0 for r in rows)
    for r in approx.approx_top_dispatched_lots(lines).collect():
        units = sum(x[7] or 0 for x in rows if x[4] == r.lot_id)
        assert r.est_units == units and abs(r.share_pct - 100 * units / total) < 1e-9
    nothing = lines.withColumn("qty_fulfilled", F.lit(0).cast("long"))
    assert all(r.share_pct is None for r in approx.approx_top_dispatched_lots(nothing).collect())
