"""Readers check declared columns; physical plans stay JVM-side, pruned and free of pair explosions."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from lotledger.operators import aging, allocation, fefo, movement, reports
from lotledger.operators import reconciliation as recon
from lotledger.plans import weekly_audit
from lotledger.sources import schemas as S
from lotledger.sources.storage import settled
from lotledger.sources.tables import InventoryTables, MissingColumnError, scan_boh_snapshot, scan_skus

from .rowcompare import multiset_diff


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_declared_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="lotledger-src-")
    spark.createDataFrame([("L1", 5)], "lot_id string, boh_qty long").write.parquet(f"{folder}/boh")
    with pytest.raises(MissingColumnError):
        scan_boh_snapshot(spark, f"{folder}/boh")


def test_extra_columns_are_ignored_and_types_cast(spark):
    folder = tempfile.mkdtemp(prefix="lotledger-src-")
    spark.createDataFrame(
        [("S1", "Name", 1.5, 10, "x")], "SKU_ID string, sku_name string, storage_temp_f double, shelf_life_days long, extra string"
    ).write.parquet(f"{folder}/skus")
    df = scan_skus(spark, f"{folder}/skus")
    assert df.schema == S.SKUS_SCHEMA or [f.dataType for f in df.schema] == [f.dataType for f in S.SKUS_SCHEMA]
    assert df.columns == [f.name for f in S.SKUS_SCHEMA]


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    t = InventoryTables.from_dir(spark, f"{data_dir}/sf0.001")
    plan = _plan(recon.reconcile(t.lots, t.boh, t.counts, t.lines))
    assert "PushedFilters: [IsNotNull(boh_qty), GreaterThan(boh_qty,0)" in plan or "GreaterThan(boh_qty,0)" in plan
    lines_scan = [line for line in plan.split("\n") if "inv_order_lines" in line]
    assert lines_scan and all("notes" not in line for line in lines_scan)


@pytest.mark.parametrize(
    "build",
    [
        lambda t: recon.eow_reconciliation(t.lots, t.boh, t.counts, t.lines),
        lambda t: fefo.fefo_compliance(t.lines, t.lots, t.boh),
        lambda t: fefo.fefo_violations(t.lines, t.lots, t.boh),
        lambda t: reports.lot_action_list(t),
        lambda t: reports.facility_risk_scorecard(t),
        lambda t: allocation.fefo_allocation_replay(t.lines, t.lots, t.boh),
    ],
)
def test_plans_have_no_python_and_no_cartesian(spark, data_dir, build):
    t = InventoryTables.from_dir(spark, f"{data_dir}/sf0.001")
    plan = _plan(build(t))
    for node in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_weekly_audit_follows_its_input(spark, data_dir, tmp_path):
    source = f"{tmp_path}/week"
    shutil.copytree(f"{data_dir}/sf0.001", source, copy_function=shutil.copyfile)
    os.chmod(source, 0o755)
    count = lambda: {r.output_name: r.row_count for r in weekly_audit.weekly_inventory_audit(spark, source).collect()}
    first = count()
    kept = weekly_audit.completed_manifest(spark, source, aging.AS_OF)
    assert count() == first and weekly_audit.completed_manifest(spark, source, aging.AS_OF) == kept
    shutil.copyfile(f"{data_dir}/sf0.01/inv_order_lines.parquet", f"{source}/inv_order_lines.parquet")
    spark.catalog.refreshByPath(source)
    second = count()
    assert second["dq_issue_log"] > first["dq_issue_log"]
    assert weekly_audit.completed_manifest(spark, source, aging.AS_OF) != kept
    t = InventoryTables.from_dir(spark, source)
    for name, build in weekly_audit.audit_results(t, aging.AS_OF).items():
        stored = weekly_audit.read_audit_result(spark, source, aging.AS_OF, name)
        assert not multiset_diff(stored.collect(), [tuple(r) for r in build().collect()]), name


def test_audit_reads_the_feed_once_for_all_sums(spark, data_dir):
    t = InventoryTables.from_dir(spark, f"{data_dir}/sf0.001")
    totals = settled(aging.feed_totals(t.lines))
    plans = {name: _plan(build()) for name, build in weekly_audit.audit_results(t, aging.AS_OF, totals).items()}
    scans = {name: sum("FileScan" in x and "inv_order_lines" in x for x in plan.splitlines()) for name, plan in plans.items()}
    assert {name: n for name, n in scans.items() if n} == {"dq_issue_log": 2, "fefo_violations": 1, "stalled_order_detail": 1}


def test_totals_give_the_same_audit_as_the_feed(spark, data_dir):
    t = InventoryTables.from_dir(spark, f"{data_dir}/sf0.001")
    # Made up for the test: rows that come twice and rows that lack a value.
    some = t.lines.where("crc32(order_line_id) % 5 = 0")
    lines = t.lines.unionByName(some)
    for column in ("sku_id", "facility", "lot_id", "lifecycle_status", "order_date", "qty_fulfilled"):
        lines = lines.unionByName(some.withColumn(column, F.lit(None).cast(some.schema[column].dataType)))
    t = t.with_lines(settled(lines))
    plain = weekly_audit.audit_results(t, aging.AS_OF)
    for name, build in weekly_audit.audit_results(t, aging.AS_OF, settled(aging.feed_totals(t.lines))).items():
        assert not multiset_diff(build().collect(), [tuple(r) for r in plain[name]().collect()]), name


def test_ids_are_told_apart_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(movement, "TASK_IDS", 50, raising=False)
    # Made up for the test: a hot lot, lines that come twice, and rows without a lot or an id.
    rows = [(None if i % 7 == 0 else "L1" if i % 3 else "L2", "A", f"N{i // 2}" if i % 11 else None, f"O{i // 5}" if i % 13 else None, i, None) for i in range(300)]
    lines = spark.createDataFrame(rows, "lot_id string, facility string, order_line_id string, order_id string, qty_ordered long, qty_fulfilled long")
    summary = movement.lot_dispatch_summary(lines)
    assert re.findall(r", (\d+)\), REPARTITION_BY_NUM", _plan(summary)) == ["12"]
    expected = []
    for lot in (None, "L1", "L2"):
        own = [r for r in rows if r[0] == lot]
        expected.append((lot, "A", len(own), len({r[2] for r in own} - {None}), len({r[3] for r in own} - {None}), sum(r[4] for r in own), None))
    assert not multiset_diff(summary.collect(), expected)
    assert movement.lot_dispatch_summary(lines.limit(0)).collect() == []


def test_wide_view_streams_the_feed_past_hashed_lots(spark, data_dir):
    t = InventoryTables.from_dir(spark, f"{data_dir}/sf0.01")
    join = _plan(fefo.stocked_lot_order_lines(t.lots, t.boh, t.lines)).split("ShuffledHashJoin [lot_id")
    assert len(join) == 2 and "BuildLeft" in join[1].splitlines()[0]


def test_lines_of_a_hot_lot_are_paired_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(fefo, "LINES_PER_PART", 5, raising=False)
    lots = spark.sql("SELECT * FROM VALUES ('L1', 'S', 'A', DATE'2026-04-01'), ('L2', 'S', 'A', DATE'2026-05-01') AS t(lot_id, sku_id, facility, expiration_date)")
    boh = spark.sql("SELECT 'L1' AS lot_id, 'A' AS facility, 9L AS boh_qty")
    # Cut out of the data, as constants would be taken out of the join.
    keys = [f"substring(concat('{v}', id), 1, {len(v)}) AS {c}" for c, v in {"facility": "A", "sku_id": "S", "lot_id": "L2"}.items()]
    lines = spark.range(200).selectExpr("CAST(id AS STRING) AS order_line_id", "'O' AS order_id", *keys, "id AS qty_fulfilled")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = fefo.fefo_violations(lines, lots, boh).selectExpr("units_in_violation", "spark_partition_id() AS task").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.units_in_violation for r in rows) == list(range(200))
    assert len({r.task for r in rows}) > 1
