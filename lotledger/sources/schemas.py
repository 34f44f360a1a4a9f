"""Declared schemas of the five inventory tables and of the history of earlier weeks.

Every field is nullable: finding bad rows is part of the job, so nothing is
rejected at read time. Column order here is the declared position reported by
the schema profile.
"""

from __future__ import annotations

from pyspark.sql import types as T

SKUS = "inv_skus"
LOTS = "inv_lots"
BOH = "inv_boh_snapshot"
LINES = "inv_order_lines"
COUNTS = "inv_cycle_counts"

TABLE_NAMES = (SKUS, LOTS, BOH, LINES, COUNTS)

TEMP_F = T.DecimalType(5, 1)

SKUS_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("storage_temp_f", TEMP_F),
        T.StructField("shelf_life_days", T.IntegerType()),
    ]
)

LOTS_SCHEMA = T.StructType(
    [
        T.StructField("lot_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("manufacture_date", T.DateType()),
        T.StructField("receipt_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
        T.StructField("qty_received", T.LongType()),
        T.StructField("excursion_flag", T.StringType()),
        T.StructField("excursion_temp_f", TEMP_F),
    ]
)

BOH_SCHEMA = T.StructType(
    [
        T.StructField("lot_id", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("boh_qty", T.LongType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_line_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("lot_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("qty_ordered", T.LongType()),
        T.StructField("qty_fulfilled", T.LongType()),
        T.StructField("lifecycle_status", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("status_updated_at", T.TimestampType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("lot_id", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("physical_qty", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    SKUS: SKUS_SCHEMA,
    LOTS: LOTS_SCHEMA,
    BOH: BOH_SCHEMA,
    LINES: LINES_SCHEMA,
    COUNTS: COUNTS_SCHEMA,
}

BOH_HISTORY = "inv_boh_history"
COUNT_HISTORY = "inv_cycle_count_history"
PICK_HISTORY = "inv_pick_history"

_WEEK = T.StructField("week_start", T.DateType())

HISTORY_SCHEMAS: dict[str, T.StructType] = {
    BOH_HISTORY: T.StructType([_WEEK, *BOH_SCHEMA.fields]),
    COUNT_HISTORY: T.StructType([_WEEK, *COUNTS_SCHEMA.fields]),
    PICK_HISTORY: T.StructType(
        [
            _WEEK,
            T.StructField("order_date", T.DateType()),
            T.StructField("facility", T.StringType()),
            T.StructField("lot_id", T.StringType()),
            T.StructField("qty_fulfilled", T.LongType()),
        ]
    ),
}
