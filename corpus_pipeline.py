"""From raw documents to a training set: five stages, each of which works on all that the one before it kept.

``run`` writes every stage's result below the session's shared checkpoint folder and reads it back, so a lost
executor never costs more than the stage at hand. A stage is a function of the session, the documents and the
folder with the other tables. All but the last return documents with their columns unchanged.

Documents may come twice, share an id or have none; the stages tell them apart by ``keyed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.benchmark_leaks import benchmark_leaks
from lotledger.llm.curriculum import curriculum
from lotledger.llm.exact_copies import exact_copies
from lotledger.llm.languages import UNKNOWN, identify_languages, train_languages
from lotledger.llm.near_copies import near_copies
from lotledger.llm.tables import settled

#: A document is rejected if it fits its language worse than all but this share of the documents labelled with it.
LEAST_FIT = 0.002


KEY = "document_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``document_key``: the id, or a negative number made from id and text where the id is missing or not unique.

    Only rows with the same id and text share a key.
    """
    unclear = settled(docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("unclear")))
    own = -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    key = F.when(F.col("doc_id").isNull() | F.col("unclear").isNotNull(), own).otherwise(F.col("doc_id"))
    return docs.join(unclear, F.col("doc_id") == F.col("unclear"), "left").withColumn(KEY, key).drop("unclear")


def unrepeated(docs: DataFrame) -> DataFrame:
    """``keyed`` documents, with one row for each key."""
    rows = keyed(docs)
    return rows.filter(F.col(KEY) >= 0).unionByName(rows.filter(F.col(KEY) < 0).dropDuplicates([KEY]))


def among(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``rows`` whose key is in ``kept``. Most are, so the keys are merged with them at any size and never sent around."""
    return rows.join(kept.select(KEY).hint("merge"), KEY, "left_semi").drop(KEY)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that do not read like any language of the labelled documents.

    Without any labelled document there is nothing to judge by, and all stay; so do documents in a language that no
    labelled document was recognised as. An empty table stays empty.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs
    rows = keyed(docs)
    found = identify_languages(rows, model, id_col=KEY).filter(F.col("lang_pred") != UNKNOWN).dropDuplicates([KEY])
    found = settled(found.join(rows.select(KEY, "lang"), KEY))
    least = found.filter("lang = lang_pred").groupBy("lang_pred").agg(F.percentile_approx("fit", LEAST_FIT, 10_000).alias("least"))
    fitting = found.join(F.broadcast(least), "lang_pred", "left").filter("least IS NULL OR fit >= least")
    return among(rows, fitting)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text, and one row of each document."""
    rows = unrepeated(docs)
    return among(rows, exact_copies(rows, id_col=KEY).filter("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each document."""
    rows = unrepeated(docs)
    return among(rows, near_copies(rows, id_col=KEY).filter("kept"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    rows = keyed(docs)
    leaks = benchmark_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=KEY)
    return rows.join(leaks.select(KEY).distinct(), KEY, "left_anti").drop(KEY)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training order: a row for each pass over a document that the mix takes, with its words taken and position.

    The texts stay in the documents; ``doc_id`` leads to them. Where their own id is missing or not unique, it is
    the key that ``keyed`` gives them.
    """
    return curriculum(unrepeated(docs), id_col=KEY).withColumnRenamed(KEY, "doc_id").filter("taken > 0")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmark_leaks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
