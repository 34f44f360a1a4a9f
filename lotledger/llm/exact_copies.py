"""Exact deduplication with counting quotient filters.

Every partition counts the fingerprints of its texts in a filter of its own: a
fingerprint's high bits, the quotient, choose a run, and the run holds the low
bits, the remainders, sorted and counted. No bit of a fingerprint is lost, so
filters merge without loss. They are cut into ranges of quotients, the pieces
of a range meet in one task, and equal remainders of a run add their counts.
Only texts whose fingerprint counts more than one are compared byte by byte;
the others cannot have a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.tables import settled

REMAINDER_BITS = 40
#: So many high bits of the quotient name its range; fingerprints spread evenly, so ranges are equally large.
RANGE_BITS = 12
_PIECE = pa.schema({"range": pa.int32(), "quotients": pa.binary(), "remainders": pa.binary(), "counts": pa.binary()})


def _fill_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of one partition, cut into ranges of quotients. Runs and their remainders are in ascending order."""
    parts = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
    if not parts:
        return
    prints, counts = np.unique(np.concatenate(parts), return_counts=True)
    quotients = (prints >> np.uint64(REMAINDER_BITS)).astype(np.uint32)
    remainders = prints & np.uint64((1 << REMAINDER_BITS) - 1)
    ranges, first = np.unique(prints >> np.uint64(64 - RANGE_BITS), return_index=True)
    packed = [[x.tobytes() for x in np.split(column, first[1:])] for column in (quotients, remainders, counts.astype(np.int64))]
    yield pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *[pa.array(x, pa.binary()) for x in packed]], schema=_PIECE)


def _merged(pieces: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
    """Merge the pieces of one range and return the fingerprints that count more than one."""
    quotients, remainders, counts = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*pieces), (np.uint32, np.uint64, np.int64)))
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    slots = np.flatnonzero(new)
    several = slots[np.add.reduceat(counts[order], slots) > 1]
    return (quotients[several].astype(np.uint64) << np.uint64(REMAINDER_BITS) | remainders[several]).view(np.int64)


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by range; the pieces of a range are merged together."""
    current, pieces = None, []
    for batch in batches:
        for quotient_range, *piece in zip(*[c.to_pylist() for c in batch.columns]):
            if quotient_range != current and pieces:
                yield pa.RecordBatch.from_pydict({"print": _merged(pieces)})
                pieces = []
            current = quotient_range
            pieces.append(piece)
    if pieces:
        yield pa.RecordBatch.from_pydict({"print": _merged(pieces)})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The ``print`` values that occur more than once in a one-column table of longs, each once."""
    filters = prints.mapInArrow(_fill_filter, "range int, quotients binary, remainders binary, counts binary")
    return filters.repartition("range").sortWithinPartitions("range").mapInArrow(_merge_filters, "print long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal byte for byte and keep the one with the largest id.

    Returns one row per document: the id, ``keep_id`` (the document of its group that stays), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty, so null and empty texts form one group. Other
    columns are ignored. Ids must be unique and not null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("print"))
    suspects = texts.join(settled(repeated_fingerprints(texts.select("print"))), "print")
    groups = (
        suspects.groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keep = F.coalesce("keep_id", "id")
    return (
        texts.select("id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), (keep == F.col("id")).alias("kept"), "text_sha256")
    )


def exact_copy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of which, and which one of each group stays."""
    return exact_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
