"""Analyses over several weeks: small weeks worked out by hand, and the dirty tables against plain loops."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest

from lotledger.operators import history
from lotledger.plans import runs, upkeep
from lotledger.sources.tables import InventoryTables

W1, W2, W4 = date(2026, 1, 7), date(2026, 1, 14), date(2026, 1, 28)
BOH = "week_start date, lot_id string, facility string, boh_qty long"
COUNTS = "week_start date, lot_id string, facility string, physical_qty long"
PICKS = "week_start date, order_date date, facility string, lot_id string, qty_fulfilled long"


def test_trend_compares_with_the_last_week_that_has_a_row(spark):
    lots = spark.createDataFrame([("L1", "S", "A"), ("L2", "S", "A"), ("L3", "T", "A")], "lot_id string, sku_id string, facility string")
    weeks = history.WeeklyTables(
        spark.createDataFrame([(W1, "L1", "A", 100), (W1, "L2", "A", 60), (W2, "L1", "A", 0), (W4, "L1", "A", 80), (W4, "L3", "A", 10), (W1, "L3", "A", 10)], BOH),
        spark.createDataFrame([(W1, "L1", "A", 70), (W1, "L2", "A", 60), (W2, "L1", "A", 5), (W4, "L1", "A", 71), (W4, "L3", "A", None), (W1, "L3", "A", 10)], COUNTS),
        spark.createDataFrame([(W1, W1, "A", "L1", 10), (W1, W2, "A", "L1", 10), (W2, W2, "A", "L1", 7), (W4, None, "A", "L1", 5), (W4, W4, "B", "L1", 9)], PICKS),
    )
    columns = ["week_start", "sku_id", "lots_reconciled", "lots_flagged", "boh_units", "variance_units", "variance_pct", "variance_change"]
    # Week 2 opens without stock, so week 4 is compared with week 1.
    assert {tuple(r[c] for c in columns) for r in history.count_variance_trend(weeks, lots).collect()} == {
        (W1, "S", 2, 1, 160, 10, 6.25, None),
        (W4, "S", 1, 1, 80, 4, 5.0, -6),
        (W1, "T", 1, 0, 10, 0, 0.0, None),
        (W4, "T", 1, 0, 10, None, None, None),
    }


def test_roll_forward_shows_new_and_vanished_lots(spark):
    boh = spark.createDataFrame([(W1, "OLD", "A", 9), (W2, "OLD", "A", 7), (W2, "OLD", "A", 8), (W2, "NEW", "A", 3), (W2, "NULL", "A", None), (W4, "OLD", "A", 1)], BOH)
    counts = spark.createDataFrame([(W1, "OLD", "A", 10), (W1, "GONE", "A", 4), (W1, "NULL", "A", 2), (W2, "OLD", "A", 8), (W4, "OLD", "A", 1)], COUNTS)
    # The count of week 2 has no snapshot a week later, the one of week 4 no later week at all.
    assert {tuple(r) for r in history.stock_roll_forward(boh, counts).collect()} == {
        (W2, "OLD", "A", 10, 8, -2), (W2, "NEW", "A", None, 3, None), (W2, "GONE", "A", 4, None, None), (W2, "NULL", "A", 2, None, None), (W4, "OLD", "A", None, 1, None),
    }


@pytest.fixture(scope="module")
def odd_weeks(spark, data_dir):
    source = f"{data_dir}/odd"
    tables = InventoryTables.from_dir(spark, source)
    past = history.WeeklyTables.from_dir(spark, source)
    now = date.fromisoformat(history.AUDIT_WEEK)
    current = {}
    for r in tables.lines.collect():
        if r.order_line_id not in current or r.status_updated_at > current[r.order_line_id].status_updated_at:
            current[r.order_line_id] = r
    boh = [tuple(r) for r in past.boh.collect()] + [(now, *r) for r in tables.boh.collect()]
    counts = [tuple(r) for r in past.counts.collect()] + [(now, *r) for r in tables.counts.collect()]
    picks = [tuple(r) for r in past.picks.collect()] + [(now, r.order_date, r.facility, r.lot_id, r.qty_fulfilled) for r in current.values()]
    return source, [tuple(r) for r in tables.lots.select("lot_id", "sku_id", "facility").collect()], boh, counts, picks


def test_trend_of_the_dirty_tables_equals_a_plain_loop(spark, odd_weeks):
    source, lots, boh, counts, picks = odd_weeks
    picked, stocked, counted = defaultdict(list), defaultdict(list), defaultdict(list)
    for week, _, facility, lot, units in picks:
        picked[week, lot, facility] += [] if units is None else [units]
    for week, lot, facility, units in boh:
        stocked[lot, facility].append((week, units))
    for week, lot, facility, units in counts:
        counted[week, lot, facility].append(units)
    rows = defaultdict(int)
    for lot, sku, facility in lots:
        for week, opening in stocked[lot, facility] if lot else []:
            for count in counted[week, lot, facility] if opening and opening > 0 else []:
                rows[week, lot, sku, facility, opening, count] += sum(picked[week, lot, facility])
    weekly = defaultdict(list)
    for (week, _, sku, facility, opening, count), out in rows.items():
        weekly[facility, sku, week].append((opening, None if count is None else opening - out - count))
    expected, last = {}, {}
    for (facility, sku, week), found in sorted(weekly.items()):
        known = [v for _, v in found if v is not None]
        total = sum(known) if known else None
        before = last.get((facility, sku))
        expected[week, facility, sku] = (len(found), sum(o for o, _ in found), total, None if None in (total, before) else total - before)
        last[facility, sku] = total
    got = {(r.week_start, r.facility, r.sku_id): (r.lots_reconciled, r.boh_units, r.variance_units, r.variance_change) for r in runs.run_count_variance_trend(spark, source).collect()}
    assert got == expected and len({week for week, *_ in got}) == 8


def test_roll_forward_of_the_dirty_tables_equals_a_plain_loop(spark, odd_weeks):
    source, _, boh, counts, _ = odd_weeks
    largest = lambda values: max((v for v in values if v is not None), default=None)
    opened, closed = defaultdict(list), defaultdict(list)
    for week, *place, units in boh:
        opened[week, *place].append(units)
    for week, *place, units in counts:
        closed[week + timedelta(days=7), *place].append(units)
    weeks = sorted({week for week, *_ in opened})[1:]
    expected = {k: (largest(closed[k]), largest(opened[k])) for k in opened.keys() | closed.keys() if k[0] in weeks}
    rows = runs.run_stock_roll_forward(spark, source).collect()
    assert {tuple(r)[:3]: (r.last_count, r.opening_qty) for r in rows} == expected and len(rows) == len(expected)


def test_closing_a_week_twice_changes_nothing(spark, odd_weeks, tmp_path):
    source, _, boh, _, picks = odd_weeks
    first = {tuple(r) for r in upkeep.close_audit_week(spark, source).collect()}
    now = date.fromisoformat(history.AUDIT_WEEK)
    sizes = {(name, week): (rows, units) for name, week, rows, units in first}
    assert len(first) == 24
    assert sizes["inv_boh_history", now] == (sum(r[0] == now for r in boh), sum(r[3] or 0 for r in boh if r[0] == now))
    assert sizes["inv_pick_history", now] == (len({r[1:4] for r in picks if r[0] == now}), sum(r[4] or 0 for r in picks if r[0] == now))
    names = ["inv_boh_history", "inv_cycle_count_history", "inv_pick_history"]
    for name, table in zip(names, upkeep.stored_tables(spark, upkeep.CLOSING, source, *names)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("inv_skus", "inv_lots", "inv_boh_snapshot", "inv_cycle_counts", "inv_order_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert {tuple(r) for r in upkeep.close_audit_week(spark, str(tmp_path)).collect()} == first


def test_lifetime_balance_equals_a_plain_loop(spark, odd_weeks):
    source, _, _, _, picks = odd_weeks
    tables = InventoryTables.from_dir(spark, source)
    master, counted = defaultdict(list), defaultdict(list)
    for r in tables.lots.collect():
        master[r.lot_id].append(r)
    for r in tables.counts.collect():
        counted[r.lot_id, r.facility] += [] if r.physical_qty is None else [r.physical_qty]
    expected = {}
    for lot, rows in master.items():
        days = [r.receipt_date for r in rows if r.receipt_date]
        if lot is None or not days or min(days) < date(2026, 1, 21):
            continue
        received = max((r.qty_received for r in rows if r.qty_received is not None), default=None)
        largest = [max(units) for (of, _), units in counted.items() if of == lot and units]
        here = sum(largest) if largest else None
        out = sum(units or 0 for *_, of, units in picks if of == lot)
        expected[lot] = (min(r.sku_id for r in rows), received, out, here, None if None in (received, here) else received - out - here)
    rows = runs.run_lot_lifetime_balance(spark, source).collect()
    assert {r.lot_id: tuple(r)[1:6] for r in rows} == expected and len(rows) == len(expected) > 0
    assert all((r.missing_pct is None) == (r.missing_units is None or r.qty_received == 0) for r in rows)


def test_stock_cover_equals_a_plain_loop(spark, odd_weeks):
    source, _, _, _, picks = odd_weeks
    tables = InventoryTables.from_dir(spark, source)
    safe, products, places, counted = defaultdict(lambda: True), defaultdict(set), set(), defaultdict(list)
    for r in tables.lots.where("lot_id is not null").collect():
        safe[r.lot_id] &= r.excursion_flag == "false" and r.expiration_date is not None and r.expiration_date >= date(2026, 3, 17)
        products[r.lot_id].add(r.sku_id)
        places.add((r.facility, r.sku_id, r.lot_id))
    for r in tables.counts.collect():
        counted[r.facility, r.lot_id].append(r.physical_qty or 0)
    usable, held, out = defaultdict(int), defaultdict(int), defaultdict(int)
    for facility, sku, lot in places:
        if (facility, lot) in counted:
            (usable if safe[lot] else held)[facility, sku] += max(counted[facility, lot])
    for *_, facility, lot, units in picks:
        for sku in products.get(lot, ()):
            out[facility, sku] += units or 0
    weeks = len({p[0] for p in picks})
    expected = {k: (usable[k], held[k], out[k] / weeks) for k in usable.keys() | held.keys() | out.keys()}
    rows = runs.run_usable_stock_cover(spark, source).collect()
    assert {(r.facility, r.sku_id): (r.usable_units, r.held_units, r.weekly_picks) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.weeks_left == (r.usable_units / r.weekly_picks if r.weekly_picks else None) for r in rows)


def test_stock_cover_without_picks_or_counts(spark):
    lots = spark.createDataFrame([("L1", "S", "A", "false", date(2026, 4, 1)), ("L2", "S", "A", "TRUE", date(2026, 4, 1))], "lot_id string, sku_id string, facility string, excursion_flag string, expiration_date date")
    counts = spark.createDataFrame([("L1", "A", 5), ("L2", "A", 3), (None, "A", 9)], "lot_id string, facility string, physical_qty long")
    none = spark.createDataFrame([], PICKS)
    assert [tuple(r) for r in history.usable_stock_cover(lots, counts, none).collect()] == [("A", "S", 5, 3, 0.0, None)]
    assert history.usable_stock_cover(lots, counts.limit(0), none).count() == 0
