"""Language identification: multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams of its documents per language, hashed into a
fixed number of buckets; the counts of all tasks add up to the model. The model
is a matrix of log-probabilities with a row for each bucket and a column for
each language. Its size is fixed by these two numbers, so it can be broadcast.
Documents are scored in batches: their n-grams pick rows of the matrix, which
are added up per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.fingerprints import LOWER_ASCII, text_chunks

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
#: Lengths of the n-grams in UTF-8 bytes, up to 4.
LENGTHS = (2, 3, 4)
#: More languages than this are an error: the column holds something else then.
MAX_LANGUAGES = 500
UNKNOWN = "und"
_SMOOTHING = 0.5
_CELLS_PER_STEP = 1 << 22


def _buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram at every byte; ``BUCKETS`` where it would leave its text."""
    packed = LOWER_ASCII[data].astype(np.uint32)
    codes = packed.copy()
    for n in range(2, max(LENGTHS) + 1):
        codes = codes << np.uint32(8)
        codes[: max(0, len(data) - n + 1)] |= packed[n - 1 :]
        if n in LENGTHS:
            spread = (codes ^ np.uint32(n * 0x01000193)) * np.uint32(0x9E3779B1)
            spread ^= spread >> np.uint32(15)
            found = ((spread * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
            for back in range(1, n):
                at = offsets[1:] - back
                found[at[at >= offsets[:-1]]] = BUCKETS
            yield found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's n-gram counts per language; bucket -1 counts the documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for row, end, data, offsets in text_chunks(batch.column(1)):
            names = sorted(set(languages[row:end]))
            code = np.array([names.index(x) for x in languages[row:end]], np.int32)
            base = np.repeat(code * (BUCKETS + 1), np.diff(offsets))
            found = sum(np.bincount(base + b, minlength=len(names) * (BUCKETS + 1)) for b in _buckets(data, offsets))
            for i, name in enumerate(names):
                own = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                own += found[i * (BUCKETS + 1) : (i + 1) * (BUCKETS + 1)]
                own[BUCKETS] = own[BUCKETS] - found[(i + 1) * (BUCKETS + 1) - 1] + np.count_nonzero(code == i)
    for name, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "bucket": at.astype(np.int32), "n": own[at]})


@dataclass
class LanguageModel:
    """``weights[bucket, language]``: log-probabilities, with a last row of zeros; ``priors``: log shares of documents."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every document that has a text and a language. The model's size depends on the languages alone."""
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = labelled.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    documents = totals.filter(F.col("bucket") == BUCKETS).orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(documents) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values; it should hold language codes")
    languages = [r["lang"] for r in documents]
    grams = totals.filter(F.col("bucket") < BUCKETS).toPandas() if languages else None
    counts = np.zeros((BUCKETS, len(languages)))
    if languages:
        counts[grams["bucket"], grams["lang"].map({x: i for i, x in enumerate(languages)})] = grams["n"]
    weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    weights[:BUCKETS] = np.log((counts + _SMOOTHING) / (counts.sum(axis=0) + _SMOOTHING * BUCKETS))
    shares = np.array([r["n"] for r in documents], float)
    return LanguageModel(languages, weights, np.log(shares / shares.sum()) if languages else shares)


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, priors = model.value.languages, model.value.weights, model.value.priors
        step = max(1 << 12, _CELLS_PER_STEP // max(1, len(languages)))
        for batch in batches:
            names, scores, fits = [], [], []
            for _, _, data, offsets in text_chunks(batch.column(1), limit=step):
                sums = np.tile(priors, (len(offsets) - 1, 1))
                full = np.flatnonzero(np.diff(offsets))
                for buckets in _buckets(data, offsets):
                    for at in range(0, len(data), step):  # a text longer than a step is added up piece by piece
                        own = full[(offsets[full] < at + step) & (offsets[full + 1] > at)]
                        rows = weights[buckets[at : at + step]]
                        sums[own] += np.add.reduceat(rows, np.maximum(offsets[own] - at, 0), axis=0, dtype=np.float64)
                best = sums.argmax(axis=1)
                names += [languages[i] for i in best]
                scores.append(1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1))
                grams = sum(np.maximum(np.diff(offsets) - n + 1, 0) for n in LENGTHS)
                fits.append((sums.max(axis=1) - priors[best]) / np.maximum(grams, 1))
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            names = [x if ok else UNKNOWN for x, ok in zip(names, letters)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.where(letters, np.concatenate(scores), 0.0)), pa.array(np.concatenate(fits), mask=~letters)], ["id", "lang_pred", "score", "fit"])

    return score


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every document from its text alone.

    Returns the id, ``lang_pred``, ``score``, the model's probability of that language among those it knows, and ``fit``,
    the mean log-probability of the text's n-grams in it. The score is near 1 for most texts, also in a language that
    the model has never seen; their fit is low. A text that is null or has no letter is ``und`` with score 0 and no fit,
    as is every text if the model has seen no language. Equal texts get equal results. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    if not model.languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("fit"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), f"id {kind}, lang_pred string, score double, fit double")
    return scored.withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, chosen by id, that the model never learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train_languages(docs.filter(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
