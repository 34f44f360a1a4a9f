"""Mixing of sources to target weights, with shares that change during training.

Each source has a target, the words that the mix takes from it, and a schedule,
its rate of use over the training time from 0 to 1. The integral of the rate is
the source's cumulative demand. A document stands at some place in its source's
word stream; inverting the demand there gives the time at which it is due. Sorting
all documents by time gives the training order. A source whose target exceeds its
size is passed through again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.tables import settled

#: Weights dealt to the sources in order of their names, again and again, and the rate at which a source of
#: that weight starts; it ends at 2 minus this, so the heavy sources come late.
WEIGHTS = (5.0, 2.0, 1.0)
START_RATES = (0.5, 1.0, 1.5)
#: A source's documents are dealt into 2^12 runs by hash, so no task has to order a whole source.
_RUN_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words, that is of runs without spaces, tabs or line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source``, ``source_size``), which has one row per source.

    The targets add up to ``share`` times all sizes, in proportion to the weights, but none exceeds ``most``
    times its source's size; what that cuts off goes to the others by weight. So each target is the lesser of
    its cap and a common level times its weight. The level follows from running sums over the sources in the
    order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), turn.cast("int"))
    cap = most * F.col("source_size")
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.select("source", "source_size", cap.alias("cap"), pick(WEIGHTS).alias("weight"), pick(START_RATES).alias("start_rate"))
        .withColumn("level", (share * F.sum("source_size").over(everything) - capped) / open_weight)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "start_rate", "target")
    )


def curriculum(docs: DataFrame, share: float = 1.5, most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Put documents into training order so that every source gets its target and its schedule.

    Returns a row for each pass of the mix over a document, sorted by ``position`` (the training time, from 0
    to 1): the id, ``source``, ``size`` in words, ``source_size``, ``target``, ``pass`` (from 0) and ``taken``,
    the words taken in that pass. A source's taken words add up to its target, rounded; to that end its last
    document may be taken in part. A document that the mix leaves out has one row with ``taken`` 0 and no
    position, at the end, as has one without words. Null is a source like any other. The order within a
    source is pseudo-random but fixed by the ids, so reruns agree; ids must be unique.
    """
    place = F.xxhash64(id_col)
    sized = settled(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            place.alias("place"),
            F.shiftrightunsigned(place, 64 - _RUN_BITS).alias("run"),
        )
    )
    runs = sized.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    targets = source_targets(runs.groupBy("source").agg(F.sum("run_size").alias("source_size")), share, most)
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    begins = runs.select(F.col("source").alias("of"), F.col("run").alias("at"), F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_begin"))
    plan = begins.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    before = F.sum("size").over(Window.partitionBy("source", "run").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sized.withColumn("before", before).join(plan, F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("run")))
    quota = F.round("target").cast("long")
    begin = F.col("run_begin") + F.col("before") + F.col("pass") * F.col("source_size")
    passes = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(quota / F.greatest("source_size", F.lit(1))).cast("int") - 1)))
    # The rate runs straight from r to 2 - r, so the demand up to time t is r t + (1 - r) t^2; this solves it for t.
    part, rate = F.col("begin") / quota, F.col("start_rate")
    due = 2 * part / (rate + F.sqrt(rate * rate + 4 * (1 - rate) * part))
    return (
        placed.withColumn("pass", passes)
        .withColumn("begin", begin)
        .withColumn("taken", F.greatest(F.lit(0), F.least("size", quota - F.col("begin"))))
        .filter("taken > 0 or pass = 0")
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "pass", "taken", F.when(F.col("taken") > 0, due).alias("position"))
        .orderBy(F.col("position").asc_nulls_last(), id_col, "pass")
    )


def mixture_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the documents' sources and report how many words the mix takes from each document, and when first."""
    order = curriculum(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return order.groupBy("doc_id").agg(
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.sum("taken").alias("taken"),
        F.min("position").alias("first_position"),
    )
