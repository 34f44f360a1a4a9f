"""A small audit week built to reproduce the published results of the original analysis.

The balances, expiry dates, stalled-line ages and dispatch totals that the
published tables fix are used as given; temperatures, other balances, order
ids and how totals split into lines are made up for the test. SKUs use the
three-letter code of the lot id. The as-of date is 2026-03-17.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lotledger.sources import schemas as S
from lotledger.sources.tables import InventoryTables, conform

D = dt.date.fromisoformat
T0 = dt.datetime(2026, 3, 17, 12, 0, 0)

SKUS = [
    ("BRY", "FrozenBerryMix-1lb", Decimal("0"), 365),
    ("SAL", "SalmonFillet-6oz", Decimal("0"), 270),
    ("AVO", "AvocadoChunks-2lb", Decimal("0"), 365),
    ("OSP", "OrganicSmoothiePack-12ct", Decimal("0"), 180),
    ("ICS", "IceCreamSandwich-8ct", Decimal("-10"), 270),
]

# lot_id, sku_id, facility, expiration_date, qty_received, excursion_flag, excursion_temp_f
LOTS = [
    ("LOT-A-AVO-001", "AVO", "A", "2026-08-01", 200, "false", "0"),
    ("LOT-A-BRY-001", "BRY", "A", "2026-10-01", 400, "false", "0"),
    ("LOT-A-BRY-002", "BRY", "A", "2026-11-15", 200, "false", "0"),
    ("LOT-A-ICS-001", "ICS", "A", "2026-06-10", 500, "true", "15"),
    ("LOT-A-ICS-002", "ICS", "A", "2026-07-19", 300, "false", "-10"),
    ("LOT-A-OSP-001", "OSP", "A", "2026-06-01", 200, "false", "0"),
    ("LOT-A-SAL-001", "SAL", "A", "2026-05-20", 400, "true", "28"),
    ("LOT-A-SAL-002", "SAL", "A", "2026-07-09", 200, "false", "0"),
    ("LOT-B-ICS-001", "ICS", "B", "2026-06-20", 400, "false", "-10"),
    ("LOT-B-ICS-002", "ICS", "B", "2026-09-10", 100, None, None),
    ("LOT-B-OSP-001", "OSP", "B", "2026-04-27", 400, "false", "0"),
    ("LOT-B-OSP-002", "OSP", "B", "2026-09-01", 200, "false", "0"),
    ("LOT-B-SAL-001", "SAL", "B", "2026-05-04", 500, "false", "0"),
    ("LOT-B-SAL-002", "SAL", "B", "2026-08-15", 300, "true", "22"),
]

BOH = [
    ("LOT-A-AVO-001", "A", 200),
    ("LOT-A-BRY-001", "A", 310),
    ("LOT-A-BRY-002", "A", 200),
    ("LOT-A-ICS-001", "A", 460),
    ("LOT-A-ICS-002", "A", 300),
    ("LOT-A-OSP-001", "A", 150),
    ("LOT-A-SAL-001", "A", 380),
    ("LOT-A-SAL-002", "A", 200),
    ("LOT-B-ICS-001", "B", 400),
    ("LOT-B-ICS-002", "B", 100),
    ("LOT-B-OSP-001", "B", 360),
    ("LOT-B-OSP-002", "B", 200),
    ("LOT-B-SAL-001", "B", 620),
    ("LOT-B-SAL-002", "B", 250),
]

# order_line_id, order_id, facility, sku_id, lot_id, order_date, qty_ordered, qty_fulfilled, status, notes
LINES = [
    ("OL-A-001", "O-01", "A", "BRY", "LOT-A-BRY-001", "2026-03-11", 120, 120, "Completed", None),
    ("OL-A-003", "O-02", "A", "BRY", "LOT-A-BRY-002", "2026-03-13", 50, 50, "Awaiting Shipment", None),
    ("OL-A-004", "O-03", "A", "BRY", "LOT-A-BRY-001", "2026-03-14", 60, 60, "Shipped", None),
    ("OL-A-005", "O-04", "A", "BRY", "LOT-A-BRY-001", "2026-03-15", 30, 25, "Completed", "short pick"),
    ("OL-A-006", "O-01", "A", "SAL", "LOT-A-SAL-001", "2026-03-11", 230, 230, "Completed", None),
    ("OL-A-008", "O-05", "A", "SAL", "LOT-A-SAL-002", "2026-03-14", 60, 60, "Awaiting Shipment", None),
    ("OL-A-010", "O-06", "A", "AVO", "LOT-A-AVO-001", "2026-03-15", 45, 45, "Shipped", None),
    ("OL-A-014", "O-07", "A", "OSP", "LOT-A-OSP-001", "2026-03-13", 40, 40, "Shipped", None),
    ("OL-A-015", "O-08", "A", "ICS", "LOT-A-ICS-001", "2026-03-12", 180, 180, "Completed", None),
    ("OL-A-017", "O-02", "A", "ICS", "LOT-A-ICS-002", "2026-03-13", 90, 90, "Awaiting Shipment", None),
    ("OL-B-005", "O-09", "B", "SAL", "LOT-B-SAL-001", "2026-03-11", 130, 130, "Completed", None),
    ("OL-B-006", "O-10", "B", "SAL", "LOT-B-SAL-001", "2026-03-14", 80, 80, "Awaiting Shipment", None),
    ("OL-B-007", "O-11", "B", "SAL", "LOT-B-SAL-001", "2026-03-15", 70, 50, "Completed", "short pick"),
    ("OL-B-008", "O-12", "B", "SAL", "LOT-B-SAL-002", "2026-03-12", 100, 100, "Completed", None),
    ("OL-B-011", "O-09", "B", "OSP", "LOT-B-OSP-001", "2026-03-11", 55, 55, "Completed", None),
    ("OL-B-012", "O-13", "B", "OSP", "LOT-B-OSP-001", "2026-03-13", 60, 60, "Shipped", None),
    ("OL-B-013", "O-14", "B", "OSP", "LOT-B-OSP-002", "2026-03-16", 80, 80, "Completed", None),
    ("OL-B-015", "O-12", "B", "ICS", "LOT-B-ICS-001", "2026-03-12", 310, 310, "Completed", None),
]

COUNTS = [
    ("LOT-A-AVO-001", "A", 150),
    ("LOT-A-BRY-001", "A", 90),
    ("LOT-A-BRY-002", "A", 150),
    ("LOT-A-ICS-001", "A", 195),
    ("LOT-A-ICS-002", "A", 210),
    ("LOT-A-OSP-001", "A", 110),
    ("LOT-A-SAL-001", "A", 120),
    ("LOT-A-SAL-002", "A", 140),
    ("LOT-B-ICS-001", "B", 90),
    ("LOT-B-ICS-002", "B", 100),
    ("LOT-B-OSP-001", "B", 185),
    ("LOT-B-OSP-002", "B", 120),
    ("LOT-B-SAL-001", "B", 310),
]


def _dec(v):
    return None if v is None else Decimal(v)


def _date(v):
    return None if v is None else D(v)


def lot_rows(rows=LOTS):
    return [(l, s, f, None, None, _date(e), q, fl, _dec(t)) for l, s, f, e, q, fl, t in rows]


def line_rows(rows=LINES):
    out = []
    for i, (ol, o, f, s, lot, d, qo, qf, st, n) in enumerate(rows):
        out.append((ol, o, f, s, lot, _date(d), qo, qf, st, n, T0 + dt.timedelta(seconds=i)))
    return out


def build(spark, skus=SKUS, lots=None, boh=BOH, lines=None, counts=COUNTS) -> InventoryTables:
    """The golden week (or a variant of it) as InventoryTables."""
    lots = lot_rows() if lots is None else lots
    lines = line_rows() if lines is None else lines

    def df(rows, schema):
        return conform(spark.createDataFrame(rows, schema), schema)

    return InventoryTables(
        skus=df(skus, S.SKUS_SCHEMA),
        lots=df(lots, S.LOTS_SCHEMA),
        boh=df(boh, S.BOH_SCHEMA),
        lines=df(lines, S.LINES_SCHEMA),
        counts=df(counts, S.COUNTS_SCHEMA),
    )
