"""Removal of long byte strings that occur more than once, for highly repetitive text.

Rolling-hash triggers cut the corpus into overlapping phrases, as in prefix-free
parsing: the distinct phrases are a dictionary, and a passage with a million
copies is one entry of it. No suffix array is built. Only equal strings of
``length`` bytes matter, so those behind one trigger are brought together by
fingerprint instead of being put in order, and the result goes back to every
copy of their phrase (``repeats.repeated_windows``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.repeats import covered, repeated_windows

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, runs in zip(batch.column(1), batch.column(2).to_pylist()):
                data = (text.as_py() or "").encode()
                if not runs:
                    kept.append(data)
                    spans.append([])
                    continue
                gone = covered(runs, length, len(data))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, _SPANS)], ["id", "kept", "removed"])

    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = 200, trigger: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    All copies go, the first one too. Strings are judged on the input and never cross documents; overlapping
    repeats inside one document count. Returns one row per document: the id, ``kept`` (the remaining bytes,
    which may begin or end inside a character) and ``removed`` (the maximal removed spans, as byte offsets).
    A null text counts as empty; texts under ``length`` bytes stay whole. Other columns are ignored. Ids must
    be unique integers; a row without one stays whole and is compared with nothing. ``trigger`` is the length in bytes of the strings whose hashes cut the phrases.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = repeated_windows(docs.filter("id is not null"), "byte", length, trigger)
    cut = docs.join(runs, "id", "left").select("id", "text", "runs").mapInArrow(_cut(length), "id long, kept binary, removed array<struct<start:int,end:int>>")
    return cut.withColumnRenamed("id", id_col)


def byte_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 200-byte strings from the documents; sizes and a digest of what is left of each."""
    result = remove_repeated_bytes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return result.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
