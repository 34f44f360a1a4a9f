"""Quality filter: perplexity under two n-gram models of trusted text.

One model reads words and their order (``word_model.py``); it grows with the trusted
text. The other reads characters and so judges the spelling of words that no trusted text
has. A document has to pass both.

The character model is an interpolated modified Kneser-Ney model (Chen and Goodman, 1999) over
symbols. Tasks count the trusted text's n-grams; the counts are dealt out by
n-gram and joined with the totals of their contexts to give discounted shares and
back-off weights. Bytes are read as 64 symbols, so the model has at most 64^4 entries
however much text it has seen, and it can be broadcast. Scoring is a table lookup
per character and shuffles no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.fingerprints import IS_SPACE, text_chunks
from lotledger.llm.tables import passing, settled, with_ids
from lotledger.llm.word_model import train_words, word_perplexities

ORDER = 4
_BITS = 6
#: Share of a language's trusted documents whose perplexity is still accepted, counted from below.
ACCEPTED = 0.995
#: One in so many trusted documents is kept from the word model, which knows the word order of those it has learnt from.
HELD_OUT = 5


def _symbols() -> np.ndarray:
    """Letters stand for themselves; space, digits, sentence marks, other marks and bytes beyond ASCII in classes."""
    kinds = np.full(256, 55, np.int32)
    kinds[ord("a") : ord("z") + 1] = np.arange(26)
    kinds[ord("A") : ord("Z") + 1] = np.arange(26, 52)
    kinds[IS_SPACE] = 52
    kinds[ord("0") : ord("9") + 1] = 53
    kinds[[ord("."), ord(",")]] = 54
    kinds[128:] = 56 + np.arange(128) % 8
    return kinds


_SYMBOLS = _symbols()


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram of ``ORDER`` symbols that starts at each byte, as a number."""
    symbols = _SYMBOLS[data]
    count = max(0, len(symbols) - ORDER + 1)
    return reduce(lambda code, i: (code << _BITS) | symbols[i : i + count], range(ORDER), np.zeros(count, np.int32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << (_BITS * ORDER), np.uint32)
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            grams = _grams(data)
            inside = np.ones(len(grams), bool)
            for back in range(1, ORDER):  # n-grams that would run into the next text
                at = offsets[1:-1] - back
                inside[at[(at >= 0) & (at < len(grams))]] = False
            found, n = np.unique(grams[inside], return_counts=True)
            counts[found] += n.astype(np.uint32)
    at = np.flatnonzero(counts)
    for i in range(0, len(at), 100_000):
        part = at[i : i + 100_000]
        yield pa.RecordBatch.from_pydict({"gram": part, "n": counts[part].astype(np.int64)})


def train_model(texts: DataFrame) -> np.ndarray | None:
    """Log2-probability of the last symbol of every possible n-gram, from the one text column of ``texts``.

    None if there is no text of at least ``ORDER`` bytes.
    """
    counts = settled(texts.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    orders = [counts.select(F.lit(ORDER).alias("k"), "gram", "n")]
    for k in range(ORDER - 1, 0, -1):  # a shorter n-gram counts once for each symbol seen before it
        orders.append(orders[-1].groupBy(F.col("gram").bitwiseAND((1 << (_BITS * k)) - 1).alias("gram")).agg(F.count("*").alias("n")).select(F.lit(k).alias("k"), "gram", "n"))
    grams = settled(reduce(DataFrame.unionByName, orders).withColumn("context", F.shiftright("gram", _BITS)))

    times = lambda i: F.count(F.when(F.col("n") == i, 1))
    rare = {r["k"]: r for r in grams.groupBy("k").agg(*(times(i).alias(f"n{i}") for i in range(1, 5))).collect()}
    if not rare:
        return None
    discounts = {}
    for k, r in rare.items():
        base = r["n1"] / max(1, r["n1"] + 2 * r["n2"])
        discounts[k] = [min(max(i - (i + 1) * base * r[f"n{i + 1}"] / max(1, r[f"n{i}"]), 0.1), i - 0.1) for i in (1, 2, 3)]
    level = F.least("n", F.lit(3)).cast("int")
    discount = F.element_at(F.element_at(F.lit(np.array([discounts[k] for k in range(1, ORDER + 1)]).tolist()), F.col("k")), level)
    taken = grams.withColumn("off", discount)
    contexts = taken.groupBy("k", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("off_total"))
    shares = taken.join(contexts, ["k", "context"]).select("k", "gram", ((F.col("n") - F.col("off")) / F.col("total")).cast("float").alias("x"))
    backoffs = contexts.select((-F.col("k")).alias("k"), F.col("context").alias("gram"), (F.col("off_total") / F.col("total")).cast("float").alias("x"))
    entries = shares.unionByName(backoffs).toArrow()  # at most 64^4 entries per order
    k, gram, x = (entries[name].to_numpy() for name in ("k", "gram", "x"))
    table = np.full(1, 1 / (1 << _BITS), np.float32)
    for order in range(1, ORDER + 1):
        backoff = np.ones(1 << (_BITS * (order - 1)), np.float32)
        backoff[gram[k == -order]] = x[k == -order]
        shorter = table if order > 1 else np.repeat(table, 1 << _BITS)
        table = np.repeat(backoff, 1 << _BITS) * np.resize(shorter, 1 << (_BITS * order))
        table[gram[k == order]] += x[k == order]
    return np.log2(table).astype(np.float16)


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for _, _, data, offsets in text_chunks(batch.column(1)):
                sums = np.append(0.0, np.cumsum(model.value[_grams(data)], dtype=np.float64))
                count = np.diff(offsets) - ORDER + 1
                full = count > 0
                mean = np.full(len(count), np.nan)
                mean[full] = (sums[(offsets[1:] - ORDER + 1)[full]] - sums[offsets[:-1][full]]) / count[full]
                scores.append(np.exp2(-mean))
            values = np.concatenate([*scores, np.empty(0)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, mask=np.isnan(values)), batch.column(2)], ["id", "perplexity", "lang"])

    return score


def _scored_by_words(rows: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``word_perplexity`` of the ``rows``, and the ids of the trusted ones that the model has not seen.

    With too few trusted documents to hold any out, all of them serve for both.
    """
    held = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    texts = lambda ids: with_ids(rows.select("id", "text"), ids).select("text")
    judges = known.filter(held)
    model = None if with_ids(rows.select("id"), judges).isEmpty() else train_words(texts(known.filter(~held)))
    if model is None:
        judges, model = known, train_words(texts(known))
    return word_perplexities(rows, *model).withColumnRenamed("perplexity", "word_perplexity"), judges


def quality_by_perplexity(docs: DataFrame, trusted: DataFrame, accepted: float = ACCEPTED, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Score documents with models of the trusted ones and keep those that read like them.

    ``trusted`` names the trusted documents by id. A document is kept if its perplexities are at most the
    ``accepted`` quantiles of the trusted documents of its language; a language without any takes the quantiles
    over all. For words, only trusted documents that the model has not learnt from count. Null is a language like any
    other. Returns the id, the language, ``perplexity`` (per character), ``threshold``, ``word_perplexity`` (per word),
    ``word_threshold`` and ``kept``. Texts under 4 bytes, null ones included, have no perplexity and are not kept.
    Without trusted text, nothing is. Other columns are ignored. Ids must be unique.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = settled(trusted.select(F.col(id_col).alias("id")).distinct())
    with passing(docs.sparkSession):
        model = train_model(with_ids(rows.select("id", "text"), known).select("text"))
    measures = {"perplexity": "threshold", "word_perplexity": "word_threshold"}
    if model is None:
        nothing = [F.lit(None).cast("double").alias(x) for pair in measures.items() for x in pair]
        return rows.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), *nothing, F.lit(False).alias("kept"))
    kinds = {x: rows.schema[x].dataType.simpleString() for x in ("id", "lang")}
    spelt = rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), f"id {kinds['id']}, perplexity double, lang {kinds['lang']}")
    worded, unseen = _scored_by_words(rows, known)
    worded = worded.withColumnRenamed("id", "of")
    scored = settled(spelt.join(worded, F.col("id").eqNullSafe(F.col("of")), "left").drop("of"))
    for (measure, limit), ids in zip(measures.items(), (known, unseen)):
        quantile = F.percentile_approx(measure, accepted, 10_000).alias("own")
        judges = settled(scored.join(ids, "id", "left_semi"))
        limits = settled(judges.groupBy(F.col("lang").alias("of")).agg(quantile))
        overall = judges.agg(quantile).first()["own"]
        scored = scored.join(limits, F.col("of").eqNullSafe(F.col("lang")), "left").withColumn(limit, F.coalesce("own", F.lit(overall).cast("double"))).drop("of", "own")
    kept = F.coalesce((F.col("perplexity") <= F.col("threshold")) & (F.col("word_perplexity") <= F.col("word_threshold")), F.lit(False))
    return scored.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), *(x for pair in measures.items() for x in pair), kept.alias("kept"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all documents by a model of those labelled as good and not toxic."""
    trusted = spark.read.parquet(f"{source_dir}/labels.parquet").filter("quality = 1 and toxic = 0")
    return quality_by_perplexity(spark.read.parquet(f"{source_dir}/documents.parquet"), trusted)
