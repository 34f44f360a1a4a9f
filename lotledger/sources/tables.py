"""Readers for the five inventory tables.

Each reader checks that every declared column exists *before* casting, because
reading with an explicit schema would silently turn a missing column into
NULLs. Extra source columns are dropped, values are cast to the declared type
and otherwise left exactly as stored: no trimming, case folding or
deduplication. Filters and projections applied later are pushed into the
Parquet scan by Catalyst, so reading through these helpers costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.sources import schemas as S


class MissingColumnError(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order, cast to type.

    Raises MissingColumnError when a declared column is absent. Column names
    match case-insensitively, as Spark resolves them.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks declared column(s): {', '.join(missing)}")
    return df.select(
        *[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table from a path (``fmt`` files) or, with ``fmt='table'``, the catalog."""
    if fmt == "table":
        raw = spark.table(source)
    else:
        raw = spark.read.format(fmt).load(source)
    return conform(raw, schema, source)


def table_path(source_dir: str, table: str, suffix: str = ".parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}{suffix}"


def scan_skus(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Product master: sku_id, sku_name, storage_temp_f, shelf_life_days."""
    return read_table(spark, source, S.SKUS_SCHEMA, fmt)


def scan_lots(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Lot master, with the excursion flag kept as the stored text."""
    return read_table(spark, source, S.LOTS_SCHEMA, fmt)


def scan_boh_snapshot(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Opening stock per lot and facility."""
    return read_table(spark, source, S.BOH_SCHEMA, fmt)


def scan_order_lines(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The pick feed: every status record of every order line."""
    return read_table(spark, source, S.LINES_SCHEMA, fmt)


def scan_cycle_counts(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Closing physical count per lot and facility."""
    return read_table(spark, source, S.COUNTS_SCHEMA, fmt)


@dataclass(frozen=True)
class InventoryTables:
    """The five inventory tables of one audit period, as DataFrames."""

    skus: DataFrame
    lots: DataFrame
    boh: DataFrame
    lines: DataFrame
    counts: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, suffix: str = ".parquet") -> "InventoryTables":
        """Read ``<source_dir>/<table><suffix>`` for each of the five tables."""
        return cls(
            skus=scan_skus(spark, table_path(source_dir, S.SKUS, suffix)),
            lots=scan_lots(spark, table_path(source_dir, S.LOTS, suffix)),
            boh=scan_boh_snapshot(spark, table_path(source_dir, S.BOH, suffix)),
            lines=scan_order_lines(spark, table_path(source_dir, S.LINES, suffix)),
            counts=scan_cycle_counts(spark, table_path(source_dir, S.COUNTS, suffix)),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "InventoryTables":
        """Read the five tables from the session catalog, optionally within ``database``."""

        def name(t: str) -> str:
            return f"{database}.{t}" if database else t

        return cls(
            skus=scan_skus(spark, name(S.SKUS), "table"),
            lots=scan_lots(spark, name(S.LOTS), "table"),
            boh=scan_boh_snapshot(spark, name(S.BOH), "table"),
            lines=scan_order_lines(spark, name(S.LINES), "table"),
            counts=scan_cycle_counts(spark, name(S.COUNTS), "table"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {S.SKUS: self.skus, S.LOTS: self.lots, S.BOH: self.boh, S.LINES: self.lines, S.COUNTS: self.counts}

    def with_lines(self, lines: DataFrame) -> "InventoryTables":
        """The same tables with a different pick feed (for example, its current state)."""
        return InventoryTables(self.skus, self.lots, self.boh, lines, self.counts)


def _scan_sql(table: str) -> str:
    columns = ", ".join(f.name for f in S.SCHEMAS[table].fields)
    return f"SELECT {columns} FROM {table}"


# DuckDB statements of the scans: the declared columns, every stored row.
SCAN_SKUS_SQL = _scan_sql(S.SKUS)
SCAN_LOTS_SQL = _scan_sql(S.LOTS)
SCAN_BOH_SNAPSHOT_SQL = _scan_sql(S.BOH)
SCAN_ORDER_LINES_SQL = _scan_sql(S.LINES)
SCAN_CYCLE_COUNTS_SQL = _scan_sql(S.COUNTS)
