"""Removal of passages of many words that occur more than once.

Winnowing picks seeds, short word sequences, so that each passage of the
threshold length holds at least one, and documents are joined on their seeds.
Around a shared seed, all passages of the threshold length are compared by
fingerprint, each distinct surrounding once. Together they cover what extending
the seed to both sides would give, but a passage that n documents share costs n
rows and never n * n pairs (``repeats.repeated_windows``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import fingerprints as fp
from lotledger.llm.repeats import covered, repeated_windows


def _keep_words(length: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            runs = batch.column(2).to_pylist()
            for row, _, data, offsets in fp.text_chunks(batch.column(1)):
                starts, ends, first = fp.word_bounds(data, offsets)
                for i in range(len(offsets) - 1):
                    own = slice(first[i], first[i + 1])
                    stay = ~covered(runs[row + i], length, first[i + 1] - first[i])
                    text = data[offsets[i] : offsets[i + 1]].tobytes()
                    words = zip((starts[own][stay] - offsets[i]).tolist(), (ends[own][stay] - offsets[i]).tolist())
                    kept.append(b" ".join([text[a:b] for a, b in words]))
                    counts.append(len(stay))
                    removed.append(int(np.count_nonzero(~stay)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["id", "kept", "n_words", "n_removed"],
            )

    return keep


def remove_repeated_passages(docs: DataFrame, length: int = 35, seed: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a sequence of ``length`` words that also starts anywhere else in the corpus.

    Words are what stands between spaces, tabs and line breaks, compared unchanged. All copies of a passage
    go, the first one too; passages are judged on the input and never cross documents. Returns one row per
    document: the id, ``kept`` (the remaining words, joined by one space), ``n_words`` and ``n_removed``.
    A null text has no words; texts under ``length`` words stay whole. Other columns are ignored. Ids must be
    unique integers; a row without one stays whole and is compared with nothing. ``seed`` is the number of words of a seed.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = repeated_windows(docs.filter("id is not null"), "word", length, seed)
    kept = docs.join(runs, "id", "left").select("id", "text", "runs").mapInArrow(_keep_words(length), "id long, kept string, n_words long, n_removed long")
    return kept.withColumnRenamed("id", id_col)


def passage_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words from the documents; sizes and a digest of what is left of each."""
    result = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
