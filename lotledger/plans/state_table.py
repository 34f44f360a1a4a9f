"""The stored current-state line table, keyed by order_line_id.

A merge stores the batch's latest record of each line and leaves the rest of the table alone, so its cost follows the
batch and not the table. Readers take each line's latest record over all that was stored. After ``MOST_BATCHES``
merges, the table is also written as a whole, and readers start from there.

The reduction is idempotent and order-free: replaying a batch, merging the same feed twice or merging batches out of
order all leave the same table, and an older record never overwrites a newer one. A merge cut short leaves an
incomplete version that readers ignore; rerunning it is safe. One merge runs at a time.

Records are dealt out by line to as many tasks as there are rows to sort, so that a task's memory does not grow with
the feed. Nothing is sorted before that: few lines have several records in the same part of the feed.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.current_state import latest_records
from lotledger.sources import storage
from lotledger.sources.schemas import LINES_SCHEMA

MOST_BATCHES = 16
#: Records that one task sorts, about.
TASK_ROWS = 500_000


def _latest(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``latest_records`` in tasks of bounded size."""
    tasks = max(1, ceil(records.count() / TASK_ROWS))
    return latest_records(records.repartition(tasks, "order_line_id"), columns)


def _parts(spark: SparkSession, table_dir: str) -> tuple[list[str], list[str]]:
    """Folders of the newest whole table, if there is one, and of the batches merged since."""
    whole = storage.complete_versions(spark, f"{table_dir}/whole")[-1:]
    batches = [v for v in storage.complete_versions(spark, table_dir) if not whole or v > whole[0]]
    return [f"{table_dir}/whole/{v}" for v in whole], [f"{table_dir}/{v}" for v in batches]


def read_state(spark: SparkSession, table_dir: str, columns: list[str] | None = None) -> DataFrame | None:
    """Each line's current record, or its named ``columns``; None before the first merge."""
    whole, batches = _parts(spark, table_dir)
    if not whole + batches:
        return None
    stored = spark.read.schema(LINES_SCHEMA).parquet(*whole, *batches)
    if len(whole + batches) > 1:
        return _latest(stored, columns)
    return stored.select("order_line_id", *[c for c in columns if c != "order_line_id"]) if columns else stored


def merge_into_state(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``batch`` into the table at ``table_dir`` and return the new current state."""
    storage.store_version(_latest(batch), table_dir)
    batches = _parts(spark, table_dir)[1]
    if len(batches) >= MOST_BATCHES:
        # The whole table bears the name of the last batch in it, so later batches sort behind it.
        last = batches[-1].rsplit(storage.VERSION_PREFIX, 1)[-1]
        storage.store_version(read_state(spark, table_dir), f"{table_dir}/whole", last)
    return read_state(spark, table_dir)
