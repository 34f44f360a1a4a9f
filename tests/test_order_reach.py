"""Orders reached in a range of days, from stored sketches, against exact counts."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from lotledger.operators.approx import daily_order_sketches, orders_reached
from lotledger.plans import upkeep
from lotledger.sources.tables import InventoryTables


def _exact(lines, first: date, last: date) -> dict:
    orders = defaultdict(set, {("all", ""): set()})
    for r in lines:
        if r.order_date and first <= r.order_date <= last and (r.qty_fulfilled or 0) > 0:
            for key in (("lot", r.lot_id), ("product", r.sku_id), ("facility", r.facility), ("all", "")):
                if key[1] is not None:
                    orders[key].add(r.order_id)
    return {key: len(found) for key, found in orders.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_any_range_of_days_comes_from_the_stored_sketches(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    lines = InventoryTables.from_dir(spark, source).lines.select("order_id", "facility", "sku_id", "lot_id", "order_date", "qty_fulfilled").collect()
    upkeep.store_order_sketches(spark, source)
    for first, last in (("2026-03-11", "2026-03-17"), ("2026-02-01", "2026-03-12"), ("2026-03-14", "2026-03-14"), ("2020-01-01", "2020-01-02")):
        expected = _exact(lines, date.fromisoformat(first), date.fromisoformat(last))
        rows = upkeep.stored_order_reach(spark, source, first, last).collect()
        got = {(r.level, r.group_id): r.approx_orders for r in rows}
        assert got.keys() == expected.keys() and len(rows) == len(got)
        assert all(abs(got[key] - n) <= 0.05 * n for key, n in expected.items())


def test_large_counts_stay_close_however_they_are_combined(spark):
    lines = spark.range(400_000).selectExpr(
        "concat('SO-', id % 150000) AS order_id", "'A' AS facility", "'S' AS sku_id", "concat('L', id % 7) AS lot_id", "date_add(date'2026-03-11', cast(id % 5 as int)) AS order_date", "1L AS qty_fulfilled"
    )
    rows = {(r.level, r.group_id): r.approx_orders for r in orders_reached(daily_order_sketches(lines), "2026-03-11", "2026-03-17").collect()}
    assert abs(rows["all", ""] - 150_000) < 7_500 and abs(rows["facility", "A"] - 150_000) < 7_500
    assert abs(rows["lot", "L3"] - lines.where("lot_id = 'L3'").select("order_id").distinct().count()) < 2_500
