"""Repeated keys, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from lotledger.operators import quality
from lotledger.plans import runs
from lotledger.sources import storage

from . import golden


def _repeats(t):
    found = quality.dq_duplicate_keys(t.skus, t.lots, t.boh, t.counts, t.lines).collect()
    return {(r.table_name, r.entity_id, r.facility): (r.row_count, r.distinct_rows) for r in found}


def test_exact_conflicting_and_null_keys(spark):
    lot, line = golden.lot_rows()[0], golden.line_rows()[0]
    lots = [*golden.lot_rows(), lot, lot]
    boh = [*golden.BOH, (golden.BOH[0][0], golden.BOH[0][1], 987_654), (None, "A", None), (None, "A", 1), (None, None, 1)]
    conflicting = line[:9] + ("another note",) + line[10:]
    t = golden.build(spark, lots=lots, boh=boh, lines=[*golden.line_rows(), line, conflicting])
    assert _repeats(t) == {
        ("inv_lots", lot[0], None): (3, 1),
        ("inv_boh_snapshot", golden.BOH[0][0], golden.BOH[0][1]): (2, 2),
        ("inv_boh_snapshot", None, "A"): (2, 2),
        ("inv_order_lines", line[0], None): (3, 2),
    }


def test_a_value_that_moves_to_another_column_is_another_row(spark):
    lot = golden.lot_rows()[0]
    names = golden.build(spark).lots.columns
    made, received = names.index("manufacture_date"), names.index("receipt_date")
    one, other = list(lot), list(lot)
    one[made] = other[received] = dt.date(2026, 1, 5)
    t = golden.build(spark, lots=[tuple(one), tuple(other)])
    assert _repeats(t) == {("inv_lots", lot[0], None): (2, 2)}


def test_only_keys_are_shuffled(spark):
    t = golden.build(spark)
    plan = quality.dq_duplicate_keys(t.skus, t.lots, t.boh, t.counts, t.lines)._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate" in x and "notes" in x]


def test_the_cleaning_audit_stores_each_check_and_their_log(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.check_name: r.finding_rows for r in runs.run_data_cleaning_audit(spark, folder).collect()}
    stored = lambda name: storage.read_latest(spark, storage.result_dir(spark, "data_cleaning_audit", folder, name))
    for name, run in (
        ("dq_boh_exceeds_received", runs.run_dq_boh_exceeds_received),
        ("dq_missing_excursion_data", runs.run_dq_missing_excursion_data),
        ("dq_fulfillment_mismatch", runs.run_dq_fulfillment_mismatch),
        ("dq_orphan_lots", runs.run_dq_orphan_lots),
        ("dq_issue_log", runs.run_dq_issue_log),
    ):
        assert sorted(map(str, stored(name).collect())) == sorted(map(str, run(spark, folder).collect()))
    assert sum(counts.values()) == stored("dq_issue_log").count() > 0
