"""Allocation of stock to lines against a greedy loop, with one product holding nearly every line."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from lotledger.operators import allocation

DAY = date(2026, 3, 17)
LOTS = "lot_id string, facility string, sku_id string, excursion_flag string, expiration_date date"
LINES = (
    "order_line_id string, order_id string, facility string, sku_id string, order_date date, qty_ordered long, "
    "qty_fulfilled long, lifecycle_status string, status_updated_at timestamp"
)


def greedy(demand, stock):
    left = defaultdict(list)
    for facility, sku, lot, expiry, units in sorted(stock, key=lambda x: (x[3] is None, x[3] or DAY, x[2])):
        left[facility, sku].append([lot, units])
    rows = []
    for facility, sku, day, line, qty in sorted(demand, key=lambda x: (x[2] is None, x[2] or DAY, x[3])):
        for bin_ in left[facility, sku] if sku else []:
            drawn = min(qty, bin_[1])
            if drawn > 0:
                rows.append((line, bin_[0], drawn))
                bin_[1] -= drawn
                qty -= drawn
        if qty:
            rows.append((line, None, qty))
    return sorted(rows, key=str)


@pytest.mark.parametrize("lines_per_stretch", [10_000, 7])
@pytest.mark.parametrize("lots", [1, 60])
def test_equals_a_greedy_loop(spark, monkeypatch, lots, lines_per_stretch):
    monkeypatch.setattr(allocation, "LINES_PER_STRETCH", lines_per_stretch)
    pick = random.Random(lots)
    some_day = lambda: pick.choice([None, *(DAY + timedelta(days=d) for d in range(4))])
    product = lambda: "hot" if pick.random() < 0.9 else pick.choice(["cold", "unknown", None])
    demand = [("A", product(), some_day(), f"OL-{i:04}", pick.choice([1, 2, 5, 300])) for i in range(900)]
    stock = [("A", "hot", f"L{i:02}", some_day(), pick.choice([0, 1, 9, 2500])) for i in range(lots)] + [("A", "cold", "C", DAY, 40), ("B", "hot", "B", DAY, 10**6)]
    got = allocation.allocate(
        spark.createDataFrame(demand, "facility string, sku_id string, order_date date, order_line_id string, qty long"),
        spark.createDataFrame(stock, "facility string, sku_id string, lot_id string, expiry date, units long"),
    )
    assert sorted(((r.order_line_id, r.from_lot, r.allocated_qty) for r in got.collect()), key=str) == greedy(demand, stock)


def test_open_orders_draw_on_safe_counted_lots(spark):
    later, soon = DAY + timedelta(days=9), DAY
    lots = spark.createDataFrame(
        [
            ("LATE", "A", "S", "false", later), ("SOON", "A", "S", "false", soon), ("GONE", "A", "S", "false", DAY - timedelta(days=1)),
            ("WARM", "A", "S", "true", later), ("BOTH", "A", "S", "false", later), ("BOTH", "A", "S", "FALSE", later), ("NONE", "A", "S", None, later),
        ],
        LOTS,
    )
    counted = [("LATE", "A", 5), ("SOON", "A", 2), ("SOON", "A", 3), ("SOON", "B", 99), ("LATE", "A", None)]
    counts = spark.createDataFrame(counted + [(x, "A", 50) for x in ("GONE", "WARM", "BOTH", "NONE")], "lot_id string, facility string, physical_qty long")
    stamp = lambda h: f"2026-03-16 {h:02}:00:00"
    lines = spark.createDataFrame(
        [
            ("1", "O", "A", "S", DAY, 4, None, "Picked", stamp(1)), ("2", "O", "A", "S", None, 9, 2, "Backordered", stamp(1)),
            ("3", "O", "A", "S", DAY, 9, 2, "Picked", stamp(1)), ("3", "O", "A", "S", DAY, 9, 9, "Shipped", stamp(2)),
            ("4", "O", "A", "S", DAY, 9, 0, "Completed", stamp(1)), ("5", "O", "A", "S", DAY, 9, 0, None, stamp(1)),
            ("6", "O", "A", None, DAY, 1, 0, "completed", stamp(1)),
        ],
        LINES.replace("timestamp", "string"),
    )
    rows = allocation.open_order_allocation(lines, lots, counts).collect()
    assert {(r.order_line_id, r.lot_id, r.allocated_qty) for r in rows} == {("1", "SOON", 3), ("1", "LATE", 1), ("2", "LATE", 4), ("2", None, 3), ("6", None, 1)}
    assert len(rows) == 5
