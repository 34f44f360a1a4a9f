"""The weekly inventory audit: every result table for one as-of date, restartable.

Layout under the output root::

    weekly_inventory_audit/<input>/as_of=<date>/input=<state>/r=<run>/<result>/v=<version>/
    weekly_inventory_audit/<input>/as_of=<date>/input=<state>/r=<run>/_manifest/v=<version>/

A run stores the ten results one by one, each as a committed version, and
publishes its manifest (result name and row count) only after all ten are
complete. ``<state>`` stands for the files of the input tables as they are now, so a
run never mixes results of different inputs, and changed tables start a new run.
Calling the job again on the same tables:

* with the newest run complete, returns its manifest and stores nothing;
* with the newest run cut short, resumes it, skipping the results already
  complete (a result whose write was interrupted is written again as a new
  version; the partial one is never read);
* with ``replace=True``, starts a new run, whose manifest then supersedes the
  earlier week's results. Nothing is appended to an earlier run and nothing
  is deleted.

Most results only add up the pick feed. Its totals are therefore computed once
for each call and shared by them, and rows are counted as they are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import aging, excursions, fefo, quality, reports
from lotledger.operators import reconciliation as recon
from lotledger.sources import schemas as S
from lotledger.sources import storage, tables
from lotledger.sources.tables import InventoryTables

JOB = "weekly_inventory_audit"
RUN_PREFIX = "r="
MANIFEST = "_manifest"


def audit_results(t: InventoryTables, as_of: str, totals: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The ten results of the audit, in storing order, as deferred DataFrames.

    With ``totals``, the ``aging.feed_totals`` at ``as_of``, the feed itself is read only for results that list its rows.
    """
    added = t if totals is None else t.with_lines(totals)
    return {
        "dq_issue_log": lambda: quality.dq_issue_log(t.lots, t.boh, t.lines),
        "eow_reconciliation": lambda: recon.reconcile(t.lots, t.boh, t.counts, added.lines),
        "fefo_compliance": lambda: fefo.fefo_compliance(added.lines, t.lots, t.boh),
        "fefo_violations": lambda: fefo.fefo_violations(t.lines, t.lots, t.boh, totals),
        "excursion_impact": lambda: excursions.excursion_impact(t.skus, t.lots, t.boh, t.counts, added.lines),
        "stalled_order_detail": lambda: aging.stalled_lines_with_expiry(t.lines, t.lots, as_of).select(*aging.DETAIL_COLUMNS),
        "stalled_order_breakdown": lambda: aging.stalled_order_breakdown(added.lines, t.lots, as_of),
        "root_cause_ranking": lambda: reports.root_cause_ranking(added, as_of),
        "facility_risk_scorecard": lambda: reports.facility_risk_scorecard(added, as_of),
        "lot_action_list": lambda: reports.lot_action_list(added, as_of),
    }


def _week_dir(spark: SparkSession, source_dir: str, as_of: str) -> str:
    inputs = [tables.table_path(source_dir, name, ".parquet") for name in (S.SKUS, S.LOTS, S.BOH, S.LINES, S.COUNTS)]
    return storage.result_dir(spark, JOB, source_dir, f"as_of={as_of}", f"input={storage.input_state(spark, inputs)}")


def _runs(spark: SparkSession, week_dir: str) -> list[str]:
    if not storage.path_exists(spark, week_dir):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(week_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.getPath().getName().startswith(RUN_PREFIX))


def completed_manifest(spark: SparkSession, source_dir: str, as_of: str) -> str | None:
    """Folder of the newest complete run of the week, or None."""
    week = _week_dir(spark, source_dir, as_of)
    for run in reversed(_runs(spark, week)):
        if storage.latest_version_path(spark, f"{week}/{run}/{MANIFEST}"):
            return f"{week}/{run}"
    return None


def read_audit_result(spark: SparkSession, source_dir: str, as_of: str, name: str) -> DataFrame:
    """A stored result of the newest complete audit run of the week."""
    run = completed_manifest(spark, source_dir, as_of)
    if run is None:
        raise FileNotFoundError(f"no complete audit for {as_of}")
    return storage.read_latest(spark, f"{run}/{name}")


def weekly_inventory_audit(spark: SparkSession, source_dir: str, as_of: str = aging.AS_OF, replace: bool = False) -> DataFrame:
    """Run (or resume) the weekly audit for ``as_of`` and return its manifest."""
    week = _week_dir(spark, source_dir, as_of)
    runs = _runs(spark, week)
    if runs and not replace:
        run_dir = f"{week}/{runs[-1]}"
        done = storage.latest_version_path(spark, f"{run_dir}/{MANIFEST}")
        if done:
            return spark.read.parquet(done)
    else:
        run_dir = f"{week}/{RUN_PREFIX}{storage.new_version()}"

    t = InventoryTables.from_dir(spark, source_dir)
    counts = []
    with storage.passing(spark) as settle:
        for name, build in audit_results(t, as_of, settle(aging.feed_totals(t.lines, as_of))).items():
            result_dir = f"{run_dir}/{name}"
            path = storage.latest_version_path(spark, result_dir)
            if path is None:
                stored = Observation()
                storage.store_version(build().observe(stored, F.count(F.lit(1)).alias("row_count")), result_dir)
                counts.append((name, stored.get["row_count"]))
            else:
                counts.append((name, spark.read.parquet(path).count()))
    rows = [F.struct(F.lit(name).alias("output_name"), F.lit(n).cast("long").alias("row_count")) for name, n in counts]
    manifest = spark.range(1).select(F.inline(F.array(*rows)))
    path = storage.store_version(manifest.coalesce(1), f"{run_dir}/{MANIFEST}")
    return spark.read.parquet(path)


def _manifest_sql() -> str:
    sql = {
        "dq_issue_log": quality.DQ_ISSUE_LOG_SQL,
        "eow_reconciliation": recon.EOW_RECONCILIATION_SQL,
        "fefo_compliance": fefo.FEFO_COMPLIANCE_SQL,
        "fefo_violations": fefo.FEFO_VIOLATIONS_SQL,
        "excursion_impact": excursions.EXCURSION_IMPACT_SQL,
        "stalled_order_detail": aging.STALLED_ORDER_DETAIL_SQL,
        "stalled_order_breakdown": aging.STALLED_ORDER_BREAKDOWN_SQL,
        "root_cause_ranking": reports.ROOT_CAUSE_RANKING_SQL,
        "facility_risk_scorecard": reports.FACILITY_RISK_SCORECARD_SQL,
        "lot_action_list": reports.LOT_ACTION_LIST_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({body}) q{i}" for i, (name, body) in enumerate(sql.items())
    )


# DuckDB statement of the manifest: each result's row count at the default as-of date.
WEEKLY_INVENTORY_AUDIT_SQL = _manifest_sql()
