"""Stock positions, stock near its expiry and fill rates on small tables, with results worked out by hand."""

from __future__ import annotations

from datetime import date

from lotledger.operators import movement


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_stock_position_keeps_every_lot_of_any_table(spark):
    lots = spark.createDataFrame([("L1", "A", 100), ("L1", "A", 50), ("L2", "A", 10)], "lot_id string, facility string, qty_received long")
    boh = spark.createDataFrame([("L1", "A", 80), ("L3", "B", 5)], "lot_id string, facility string, boh_qty long")
    counts = spark.createDataFrame([("L1", "A", 60), ("L2", "A", None)], "lot_id string, facility string, physical_qty long")
    picks = [("L1", "A", 10), ("L1", "A", 5), ("L4", "A", None), (None, "A", 7)]
    lines = spark.createDataFrame(picks, "lot_id string, facility string, qty_fulfilled long")
    assert _rows(movement.lot_stock_position(lots, boh, counts, lines)) == {
        ("L1", "A", True, 150, 80, 15, 65, 60, 5),
        ("L2", "A", True, 10, None, None, None, None, None),
        ("L3", "B", False, None, 5, None, 5, None, None),
        ("L4", "A", False, None, None, None, None, None, None),
    }


def test_near_expiry_includes_the_last_day_and_expired_stock(spark):
    expiry = [("L1", date(2026, 5, 16)), ("L2", date(2026, 5, 17)), ("L3", date(2026, 3, 1)), ("L4", date(2026, 3, 20)), ("L5", None)]
    lots = spark.createDataFrame([(lot, "S", "A", day) for lot, day in expiry], "lot_id string, sku_id string, facility string, expiration_date date")
    stock = [("L1", 40), ("L2", 40), ("L3", 7), ("L4", 0), ("L5", 9)]
    boh = spark.createDataFrame([(lot, "A", units) for lot, units in stock], "lot_id string, facility string, boh_qty long")
    lines = spark.createDataFrame([("L1", "A", 30), ("L1", "B", 4)], "lot_id string, facility string, qty_fulfilled long")
    assert _rows(movement.near_expiry_stock(lots, boh, lines)) == {
        ("L1", "S", "A", date(2026, 5, 16), 60, 40, 30, 10),
        ("L3", "S", "A", date(2026, 3, 1), -16, 7, 0, 7),
    }


def test_fill_rate_counts_rows_with_both_quantities(spark):
    picks = [("A", "S", 10, 10), ("A", "S", 10, 5), ("A", "S", None, 4), ("A", "S", 8, None), ("B", "S", 0, 0)]
    lines = spark.createDataFrame(picks, "facility string, sku_id string, qty_ordered long, qty_fulfilled long")
    assert _rows(movement.order_fill_rate(lines)) == {("A", "S", 2, 20, 15, 1, 75.0), ("B", "S", 1, 0, 0, 0, None)}
