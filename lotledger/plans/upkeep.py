"""Jobs that store corrected or extended copies of the tables for later analyses.

Each run stores its tables under one new version and its report last, under the same version. Readers start from
the newest report (``stored_tables``), so they see all tables of a run or none; a stopped run leaves nothing behind
that is read, and a rerun replaces what an earlier one stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.operators.approx import daily_order_sketches, orders_reached
from lotledger.operators.cleaning import REASON, clean_rows, marked
from lotledger.operators.history import AUDIT_WEEK, WeeklyTables, audit_week
from lotledger.sources import storage
from lotledger.sources.schemas import BOH_HISTORY, COUNT_HISTORY, LOTS, PICK_HISTORY, SCHEMAS, SKUS
from lotledger.sources.tables import InventoryTables

REPORT = "report"
QUARANTINE, SET_ASIDE = "quarantine/", "set_aside"
CLEANING, CLOSING = "clean_inventory_tables", "close_audit_week"
REACH = "order_reach_rollup"


def stored_tables(spark: SparkSession, job: str, source_dir: str, *names: str) -> list[DataFrame]:
    """Tables of the last complete run of ``job`` over ``source_dir``; ``quarantine/<table>`` names what cleaning set aside."""
    report = storage.latest_version_path(spark, storage.result_dir(spark, job, source_dir, REPORT))
    if report is None:
        raise FileNotFoundError(f"{job} has not run over {source_dir}")
    version = report.rsplit("/", 1)[-1]
    folder = lambda name: f"{storage.result_dir(spark, job, source_dir, name)}/{version}"
    if job != CLEANING:
        return [spark.read.parquet(folder(name)) for name in names]
    return [_one_part(_read_judged(spark, folder(name.removeprefix(QUARANTINE)), name.removeprefix(QUARANTINE)), name.startswith(QUARANTINE)) for name in names]


def _read_judged(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Kept and quarantined rows of a cleaned table; its schema is given, as a table without rows has no files."""
    added = [T.StructField(REASON, T.StringType()), T.StructField(SET_ASIDE, T.BooleanType())]
    return spark.read.schema(T.StructType([*SCHEMAS[table].fields, *added])).parquet(path)


def _one_part(judged: DataFrame, aside: bool) -> DataFrame:
    """The quarantined rows with their reason, or the kept ones without; each are in a folder of their own."""
    return judged.where(F.col(SET_ASIDE) == aside).drop(SET_ASIDE, *([] if aside else [REASON]))


def _stored(spark: SparkSession, df: DataFrame, job: str, source_dir: str, name: str, version: str, by: str | None = None) -> DataFrame:
    path = storage.store_version(df, storage.result_dir(spark, job, source_dir, name), version, by=by)
    return spark.read.schema(df.schema).parquet(path)


def clean_inventory_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the five tables cleaned, and what had to be quarantined with the reason; one row of counts per table."""
    tables = InventoryTables.from_dir(spark, source_dir).by_name()
    version = storage.new_version()
    kept_lots, counts = None, []
    for name in sorted(tables, key=lambda t: t != LOTS):
        judged = marked(clean_rows(tables[name], name), name, None if name in (SKUS, LOTS) else kept_lots)
        # Written once, kept and quarantined rows side by side: long rows are neither stored in between nor computed again.
        stored = _stored(spark, judged.withColumn(SET_ASIDE, F.col(REASON).isNotNull()), CLEANING, source_dir, name, version, SET_ASIDE)
        if name == LOTS:
            kept_lots = _one_part(stored, False)
        read, aside, kept = tables[name].count(), _one_part(stored, True).count(), _one_part(stored, False).count()
        counts.append((name, read, read - aside - kept, aside, kept))
    schema = "table_name string, rows_read long, repeats_dropped long, rows_quarantined long, rows_kept long"
    return _stored(spark, spark.createDataFrame(counts, schema).coalesce(1), CLEANING, source_dir, REPORT, version)


def close_audit_week(spark: SparkSession, source_dir: str, week_start: str = AUDIT_WEEK) -> DataFrame:
    """Store the history tables with the finished audit week added, in place of what they held for that week.

    Returns rows and units for each table and week.
    """
    week = audit_week(InventoryTables.from_dir(spark, source_dir), week_start)
    weeks = WeeklyTables.from_dir(spark, source_dir).without(week_start).plus(week)
    version = storage.new_version()
    sizes = []
    for name, rows, quantity in ((BOH_HISTORY, weeks.boh, "boh_qty"), (COUNT_HISTORY, weeks.counts, "physical_qty"), (PICK_HISTORY, weeks.picks, "qty_fulfilled")):
        stored = _stored(spark, rows, CLOSING, source_dir, name, version)
        sizes.append(stored.groupBy(F.lit(name).alias("table_name"), "week_start").agg(F.count(F.lit(1)).alias("row_count"), F.sum(quantity).alias("units")))
    return _stored(spark, sizes[0].unionByName(sizes[1]).unionByName(sizes[2]).coalesce(1), CLOSING, source_dir, REPORT, version)


def store_order_sketches(spark: SparkSession, source_dir: str) -> None:
    """Store the daily order sketches of the feed, in the order of their days so that a range of days reads few files."""
    sketches = daily_order_sketches(InventoryTables.from_dir(spark, source_dir).lines)
    by_day = sketches.repartitionByRange("order_date", "lot_id").sortWithinPartitions("order_date")
    storage.store_version(by_day, storage.result_dir(spark, REACH, source_dir))


def stored_order_reach(spark: SparkSession, source_dir: str, from_day: str, to_day: str) -> DataFrame:
    """Orders reached in a range of days, from the stored sketches alone."""
    return orders_reached(storage.read_latest(spark, storage.result_dir(spark, REACH, source_dir)), from_day, to_day)


def order_reach_rollup(spark: SparkSession, source_dir: str, from_day: str = "2026-03-11", to_day: str = "2026-03-17") -> DataFrame:
    """Bring the stored sketches up to date, then count the orders reached in the given days."""
    store_order_sketches(spark, source_dir)
    return stored_order_reach(spark, source_dir, from_day, to_day)
