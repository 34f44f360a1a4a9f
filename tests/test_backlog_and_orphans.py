"""The daily backlog and the proposals for unknown lot ids against plain loops over the dirty tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

from lotledger.operators import backlog, orphans
from lotledger.sources.tables import InventoryTables

LAST = date(2026, 3, 17)


def expected_backlog(lines):
    history = defaultdict(dict)
    for r in lines:
        history[r.order_line_id][r.status_updated_at] = r
    days = [min(t for h in history.values() for t in h).date() + timedelta(days=d) for d in range(200)]
    totals = defaultdict(lambda: [0, 0, 0])
    for records in history.values():
        for day in (d for d in days if d <= LAST):
            known = [t for t in records if t.date() <= day]
            r = records[max(known)] if known else None
            if r and r.lifecycle_status not in (None, "Completed"):
                late = r.order_date is not None and (day - r.order_date).days > 2
                for i, n in enumerate((1, r.qty_fulfilled or 0, late)):
                    totals[day, r.facility][i] += n
    return {k: tuple(v) for k, v in totals.items()}


def test_backlog_equals_a_count_of_each_day(spark, data_dir):
    lines = InventoryTables.from_dir(spark, f"{data_dir}/odd").lines
    rows = backlog.open_lines_by_day(lines).collect()
    got = {(r.day, r.facility): (r.open_lines, r.open_units, r.stalled_lines) for r in rows}
    assert got == expected_backlog(lines.collect()) and len(got) == len(rows) > 30


def test_quiet_days_keep_the_backlog(spark):
    records = [("1", "2026-03-02 23:00:00", "Picked", 4), ("1", "2026-03-02 01:00:00", "Completed", 9), ("1", "2026-03-09 00:00:00", "Completed", 4), ("2", "2026-03-15 00:00:00", "Picked", None)]
    lines = spark.createDataFrame([(i, "A", s, date(2026, 3, 3), q, t) for i, t, s, q in records], "order_line_id string, facility string, lifecycle_status string, order_date date, qty_fulfilled long, t string")
    lines = lines.selectExpr("*", "CAST(t AS timestamp) AS status_updated_at")
    rows = {r.day.day: tuple(r)[2:] for r in backlog.open_lines_by_day(lines).collect()}
    quiet, stalled = (1, 4, 0), (1, 4, 1)
    assert rows == {2: quiet, 3: quiet, 4: quiet, 5: quiet, 6: stalled, 7: stalled, 8: stalled, 15: (1, 0, 1), 16: (1, 0, 1), 17: (1, 0, 1)}
    assert backlog.open_lines_by_day(lines.limit(0)).collect() == []


def edits(a, b):
    if a == b:
        return 0
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    a, b = sorted((a, b), key=len)
    return 1 if len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b))) else None


def expected_matches(lines, boh, counts, lots):
    skus, rows, by_sku = defaultdict(set), Counter(), Counter()
    for r in lots:
        skus[r.lot_id].add(r.sku_id)
    for r in [*lines, *boh, *counts]:
        rows[r.lot_id] += 1
    for r in lines:
        by_sku[r.lot_id, r.sku_id] += r.sku_id is not None
    plain = lambda x: x.strip(" ").upper()
    for orphan in rows.keys() - skus.keys() - {None}:
        for lot in skus.keys() - {None}:
            n = edits(plain(orphan), plain(lot))
            if n is not None:
                yield orphan, lot, n, rows[orphan], sum(by_sku[orphan, sku] for sku in skus[lot])


def test_matches_equal_a_comparison_of_all_ids(spark, data_dir):
    t = InventoryTables.from_dir(spark, f"{data_dir}/odd")
    rows = [tuple(r) for r in orphans.orphan_lot_matches(t.lines, t.boh, t.counts, t.lots).collect()]
    assert sorted(rows) == sorted(expected_matches(t.lines.collect(), t.boh.collect(), t.counts.collect(), t.lots.collect())) and rows


def test_one_edit_anywhere_is_found(spark):
    known = ["LOT-1", "LOT-12", "AAB", "", "A"]
    asked = ["lot-1", "OT-1", "LOT1", "LOT-2 ", "LOT-1X", "XLOT-1", "BAA", "ABA", "B", "LTO-1"]
    lots = spark.createDataFrame([(x, "S") for x in known] + [(None, "S")], "lot_id string, sku_id string")
    used = spark.createDataFrame([(x, "S") for x in asked] + [(None, "S"), ("AAB", "S")], "lot_id string, sku_id string")
    got = {tuple(r) for r in orphans.orphan_lot_matches(used, used.limit(0), used.limit(0), lots).collect()}
    pairs = {(a, b, edits(a.strip().upper(), b)) for a in asked for b in known}
    assert got == {(a, b, n, 1, 1) for a, b, n in pairs if n is not None}


def test_shortened_forms_are_never_broadcast(spark):
    left = spark.sql("SELECT * FROM VALUES ('LOT-1') AS t(a)")
    right = spark.sql("SELECT * FROM VALUES ('LOT-12'), ('LOT-345') AS t(b)")
    near = orphans.within_one_edit(left, right)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert [tuple(r) for r in near.collect()] == [("LOT-1", "LOT-12", 1)]
