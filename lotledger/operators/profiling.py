"""Table-level profiles: row counts, declared columns and observed NULLs.

Each profile reads a table once with a single global aggregate, so it costs a
scan of the columns involved and nothing more; Parquet row counts need no
column data at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.sources.schemas import SCHEMAS, TABLE_NAMES


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: upper-case name and stored row count (0 when empty)."""
    return _union_all(
        [
            tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.upper()).alias("table_name"), "row_count"
            )
            for name in TABLE_NAMES
        ]
    )


def table_schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared column: position, type, nullability and observed NULL count."""
    frames = []
    for name in TABLE_NAMES:
        fields = SCHEMAS[name].fields
        counts = tables[name].agg(
            *[F.count_if(F.col(f.name).isNull()).cast("long").alias(f"n{i}") for i, f in enumerate(fields)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(f.name.lower()).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(True).alias("nullable"),
                    F.col(f"n{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(counts.select(F.lit(name.upper()).alias("table_name"), F.inline(rows)))
    return _union_all(frames)


def warehouse_data_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, declared column count and emptiness of each table."""
    widths = {name: len(SCHEMAS[name].fields) for name in TABLE_NAMES}
    counts = table_row_counts(tables)
    column_count = F.lit(None).cast("int")
    for name, n in widths.items():
        column_count = F.when(F.col("table_name") == name.upper(), F.lit(n)).otherwise(column_count)
    return counts.select(
        "table_name",
        "row_count",
        column_count.cast("int").alias("column_count"),
        (F.col("row_count") == 0).alias("is_empty"),
    )


# DuckDB statements of the same results.
TABLE_ROW_COUNTS_SQL = """
SELECT 'INV_SKUS' AS table_name, count(*) AS row_count FROM inv_skus
UNION ALL SELECT 'INV_LOTS', count(*) FROM inv_lots
UNION ALL SELECT 'INV_BOH_SNAPSHOT', count(*) FROM inv_boh_snapshot
UNION ALL SELECT 'INV_ORDER_LINES', count(*) FROM inv_order_lines
UNION ALL SELECT 'INV_CYCLE_COUNTS', count(*) FROM inv_cycle_counts
"""

WAREHOUSE_DATA_CHECK_SQL = f"""
SELECT r.table_name, r.row_count, CAST(w.n AS INTEGER) AS column_count, r.row_count = 0 AS is_empty
FROM ({TABLE_ROW_COUNTS_SQL}) r JOIN (VALUES ('INV_SKUS', 4), ('INV_LOTS', 9), ('INV_BOH_SNAPSHOT', 3),
  ('INV_ORDER_LINES', 11), ('INV_CYCLE_COUNTS', 3)) w(table_name, n) ON w.table_name = r.table_name
"""


def _schema_report_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for i, f in enumerate(SCHEMAS[name].fields):
            parts.append(
                f"SELECT '{name.upper()}' AS table_name, {i + 1} AS ordinal, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, true AS nullable, "
                f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_SCHEMA_REPORT_SQL = _schema_report_sql()
