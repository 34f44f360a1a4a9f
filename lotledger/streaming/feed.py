"""Streaming jobs over the pick feed, each exactly-once across stops and restarts.

The feed is read as a file stream with its declared schema. Progress lives in
a checkpoint folder per job and input, so a restarted query resumes from the
last committed micro-batch: nothing is lost and nothing is counted twice.
No watermark is set, so records arriving late (hours or days behind their
timestamp) are never dropped.

Four sink shapes are used:

* Row outputs (ingest, stalled lines) append to a Parquet file sink, whose
  commit log makes each micro-batch visible exactly once.
* FEFO alerts are found per micro-batch and stored in a folder per epoch;
  readers take all complete ones.
* Stall alerts keep each line's records in the checkpoint. A micro-batch
  stores its lines' silent records anew, and readers take each line's latest.
* Running totals keep their state in the checkpoint (a streaming
  aggregation with map-side partial sums per micro-batch) and publish the
  complete table after every micro-batch as a new snapshot version. A
  replayed micro-batch whose snapshot is already complete is skipped, so
  the snapshot for an epoch is written once; readers take the newest
  complete snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import aging, excursions, fefo, stalls
from lotledger.sources import storage
from lotledger.sources.schemas import LINES_SCHEMA
from lotledger.sources.tables import conform


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The pick feed as a stream, with its declared schema.

    ``source`` is a folder of Parquet files or a single Parquet file; a
    single file is streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if path.endswith(".parquet") and not storage.path_exists(spark, f"{path}/_SUCCESS") and _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return conform(reader.option("pathGlobFilter", name).parquet(folder), LINES_SCHEMA, source)
    return conform(reader.parquet(path), LINES_SCHEMA, source)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(rows: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True):
    """Append a row stream to a Parquet file sink; with ``available_now`` run until caught up."""
    writer = rows.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        _run_to_end(query)
    return query


def epoch_writer(table_dir: str, result: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores each epoch's ``result`` once."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        prefix = f"{storage.VERSION_PREFIX}{epoch_id:020d}-"
        done = [v for v in storage.complete_versions(spark, table_dir) if v.startswith(prefix)]
        if done:
            return
        storage.store_version(result(batch), table_dir, f"{epoch_id:020d}-{storage.new_version()[-8:]}")

    return write


def batch_stream(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str, available_now: bool = True):
    """Hand each micro-batch to ``write``: the new rows (``append``), a running aggregate's changed groups (``update``) or all of them (``complete``)."""
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        _run_to_end(query)
    return query


def _dirs(spark: SparkSession, job: str, source: str, *parts: str) -> tuple[str, str]:
    base = storage.result_dir(spark, job, source, *parts)
    return f"{base}/table", f"{base}/_checkpoint"


def _read_epochs(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The rows of all complete epochs."""
    epochs = [f"{table_dir}/{version}" for version in storage.complete_versions(spark, table_dir)]
    return spark.read.schema(schema).parquet(*epochs) if epochs else spark.createDataFrame([], schema)


def _read_sink(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(sink_dir)


def ingest_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Append every feed record to the stored line table, exactly once; return the table."""
    sink, checkpoint = _dirs(spark, "order_line_stream_ingest", source)
    append_stream(read_feed_stream(spark, source), sink, checkpoint)
    return _read_sink(spark, sink, LINES_SCHEMA)


def dispatch_totals(spark: SparkSession, source: str) -> DataFrame:
    """Running units picked per facility and product; return the newest snapshot."""
    table, checkpoint = _dirs(spark, "dispatch_totals_stream", source)
    batch_stream(fefo.dispatched_by_facility_sku(read_feed_stream(spark, source)), epoch_writer(table), checkpoint, "complete")
    return storage.read_latest(spark, table)


def excursion_units_at_risk(spark: SparkSession, source: str, skus: DataFrame, lots: DataFrame) -> DataFrame:
    """Running units shipped from breached lots; products and lots are static.

    The stream keeps one sum per lot, and the sums meet the breached lots when they are published: a lot with
    very many picks is reduced before any join.
    """
    table, checkpoint = _dirs(spark, "excursion_units_at_risk_stream", source)
    breached = excursions.excursion_lots(skus, lots)
    write = epoch_writer(table, lambda picked: excursions.breached_units(breached, picked))
    batch_stream(excursions.picked_units_per_lot(read_feed_stream(spark, source)), write, checkpoint, "complete")
    return storage.read_latest(spark, table)


def fefo_violation_alerts(spark: SparkSession, source: str, lots: DataFrame, boh: DataFrame) -> DataFrame:
    """One alert per (arriving line, earlier stocked lot) pair, stored exactly once.

    Each micro-batch pairs its distinct lots with the earlier ones first and then finds the lines of these pairs.
    """
    table, checkpoint = _dirs(spark, "fefo_violation_alerts_stream", source)
    feed = read_feed_stream(spark, source).select("order_line_id", "order_id", "facility", "sku_id", "lot_id", "qty_fulfilled")
    batch_stream(feed, epoch_writer(table, lambda lines: fefo.fefo_violations(lines, lots, boh)), checkpoint, "append")
    schema = fefo.fefo_violations(spark.createDataFrame([], feed.schema), lots, boh).schema
    return _read_epochs(spark, table, schema)


def stalled_order_monitor(
    spark: SparkSession, source: str, lots: DataFrame, as_of: str = aging.AS_OF, stall_days: int = 2, risk_days: int = 60
) -> DataFrame:
    """Append each arriving record that is a stalled line of a known lot; return the list, soonest expiry first."""
    sink, checkpoint = _dirs(spark, "stalled_order_monitor_stream", source)
    rows = aging.stalled_lines_with_expiry(read_feed_stream(spark, source), lots, as_of, stall_days, risk_days)
    append_stream(rows.select(*aging.DETAIL_COLUMNS), sink, checkpoint)
    return aging.by_days_to_expiry(spark.read.parquet(sink))


def stall_alerts(spark: SparkSession, source: str, stall_days: int = 2) -> DataFrame:
    """Alerts for open order lines that had no new status record for ``stall_days``; return those that stand.

    A line's alert appears as soon as records of other lines show that its time is up, and goes if a late record
    disproves it. Each micro-batch writes only the lines that it touches. Lines stay in the stream's state for good,
    as a record may be late by any time.
    """
    table, checkpoint = _dirs(spark, "stall_alerts_stream", source, f"days={stall_days}")
    histories = stalls.line_histories(read_feed_stream(spark, source))
    batch_stream(histories, epoch_writer(table, lambda changed: stalls.silent_records(changed, stall_days)), checkpoint, "update")
    schema = stalls.silent_records(spark.createDataFrame([], histories.schema), stall_days).schema
    return stalls.stall_alerts(_read_epochs(spark, table, schema))
