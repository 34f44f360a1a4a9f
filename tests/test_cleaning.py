"""The cleaning job on small tables with every kind of fault, and on the dirty tables of the test data."""

from __future__ import annotations

import pytest

from lotledger.operators import cleaning
from lotledger.plans import upkeep
from lotledger.sources import schemas as S
from lotledger.sources.tables import InventoryTables

REASONS = {"lot id missing", "key shared with a different row", "lot not in the cleaned lot master"}


def write(spark, folder, **rows):
    """Tables with the given columns filled, all others NULL."""
    for name, schema in S.SCHEMAS.items():
        full = [[r.get(f.name) for f in schema.fields] for r in rows.get(name, [])]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def counts(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_faults_worked_out_by_hand(spark, tmp_path):
    lot = lambda lot_id, qty=1, **more: {"lot_id": lot_id, "sku_id": "S", "facility": "A", "qty_received": qty, **more}
    line = lambda i, lot_id, status: {"order_line_id": i, "lot_id": lot_id, "lifecycle_status": status}
    write(
        spark,
        tmp_path,
        inv_skus=[{"sku_id": "s1 "}, {"sku_id": "S1"}, {"sku_id": "S2", "shelf_life_days": 1}, {"sku_id": "s2"}],
        inv_lots=[
            lot("l1", excursion_flag="TRUE "), lot(" L1", excursion_flag="true"), lot("L2", 1), lot("L2", 2), lot(None), lot(None), lot("Lé"),
        ],
        inv_boh_snapshot=[
            {"lot_id": "L1", "facility": "a", "boh_qty": 5}, {"lot_id": "l1", "facility": "A ", "boh_qty": 5}, {"lot_id": "L1", "facility": "B", "boh_qty": 5},
            {"lot_id": "L2", "facility": "A"}, {"lot_id": None, "facility": "A"},
        ],
        inv_order_lines=[line("1", "L1", " awaiting   SHIPMENT"), line("1 ", "l1", "Awaiting Shipment"), line("2", "L9", None)],
    )
    report = upkeep.clean_inventory_tables(spark, str(tmp_path))
    assert counts(report) == {
        "inv_skus": (4, 1, 2, 1), "inv_lots": (7, 2, 3, 2), "inv_boh_snapshot": (5, 1, 2, 2), "inv_cycle_counts": (0, 0, 0, 0), "inv_order_lines": (3, 1, 1, 1),
    }
    lots, lines, aside = upkeep.stored_tables(spark, upkeep.CLEANING, str(tmp_path), S.LOTS, S.LINES, "quarantine/inv_lots")
    assert {(r.lot_id, r.excursion_flag) for r in lots.collect()} == {("L1", "true"), ("Lé", None)}
    assert [(r.order_line_id, r.lot_id, r.lifecycle_status) for r in lines.collect()] == [("1", "L1", "Awaiting Shipment")]
    assert sorted(r.quarantine_reason for r in aside.collect()) == ["key shared with a different row"] * 2 + ["lot id missing"]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_cleaning_again_changes_nothing(spark, data_dir, tmp_path, size):
    source = f"{data_dir}/{size}"
    first = counts(upkeep.clean_inventory_tables(spark, source))
    raw = InventoryTables.from_dir(spark, source).by_name()
    for name, (read, repeats, aside, kept) in first.items():
        assert read == raw[name].count() == repeats + aside + kept
        (cleaned, quarantine) = upkeep.stored_tables(spark, upkeep.CLEANING, source, name, f"quarantine/{name}")
        assert (cleaned.count(), quarantine.count()) == (kept, aside)
        assert {r[0] for r in quarantine.select("quarantine_reason").distinct().collect()} <= REASONS
        cleaned.write.parquet(f"{tmp_path}/{name}.parquet")
    again = counts(upkeep.clean_inventory_tables(spark, str(tmp_path)))
    assert again == {name: (row[3], 0, 0, row[3]) for name, row in first.items()}


def test_a_stopped_run_is_not_read(spark, tmp_path, monkeypatch):
    write(spark, tmp_path, inv_skus=[{"sku_id": "S1"}])
    with pytest.raises(FileNotFoundError):
        upkeep.stored_tables(spark, upkeep.CLEANING, str(tmp_path), S.SKUS)
    upkeep.clean_inventory_tables(spark, str(tmp_path))
    (before,) = upkeep.stored_tables(spark, upkeep.CLEANING, str(tmp_path), S.SKUS)
    real, calls = upkeep._stored, []

    def stop_midway(*args):
        calls.append(args)
        if len(calls) > 4:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(upkeep, "_stored", stop_midway)
    with pytest.raises(RuntimeError):
        upkeep.clean_inventory_tables(spark, str(tmp_path))
    (after,) = upkeep.stored_tables(spark, upkeep.CLEANING, str(tmp_path), S.SKUS)
    assert after.inputFiles() == before.inputFiles()


def test_rows_are_moved_by_their_key_and_stored_once(spark, tmp_path, monkeypatch):
    write(spark, tmp_path, inv_skus=[{"sku_id": "S1"}, {"sku_id": "s1"}, {"sku_id": "S2"}, {"sku_id": "S2", "shelf_life_days": 1}])
    skus = InventoryTables.from_dir(spark, str(tmp_path)).skus
    judged = cleaning.marked(cleaning.clean_rows(skus, S.SKUS), S.SKUS)
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    monkeypatch.setattr(upkeep.storage, "settled", lambda df: pytest.fail("rows are stored in between"))
    upkeep.clean_inventory_tables(spark, str(tmp_path))
    kept, aside, none = upkeep.stored_tables(spark, upkeep.CLEANING, str(tmp_path), S.SKUS, "quarantine/inv_skus", S.LINES)
    assert (kept.count(), aside.count(), none.count()) == (1, 2, 0)
