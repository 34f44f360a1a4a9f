"""Perplexity of texts under a word n-gram model.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman, 1999) over words,
punctuation marks included. Its probabilities are kept as one weight per n-gram, what the n-gram
adds to the log-probability of a text that contains it, so a text's score is a sum over its
n-grams and no lookup depends on another.

Model and texts both grow with the corpus, so neither is sent to every task. Both are dealt into
shards by n-gram. The n-grams of a block of texts travel sorted and packed, each once with the
texts that contain it, and every shard returns what its n-grams add to each text.

The n-grams take several times the space of the texts. So the model is trained, and texts are scored,
in parts, and what a part has stored or shuffled is deleted before the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, log2
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm import fingerprints as fp
from lotledger.llm.tables import new_folder, passing, settled

ORDER = 3
#: Texts with fewer bytes are not scored.
LEAST_BYTES = 4
#: Weights in a shard, about.
SHARD = 2_000_000
#: The model is trained, and texts are scored, in up to so many parts, to need less disk at a time.
PARTS = 8
#: Bytes of text in a part, at least.
PART_BYTES = 1 << 22
_BLOCK_BYTES = 1 << 22
_EDGE = np.uint64(0x9E3779B97F4A7C15)
_TURN = 21
#: Keys of n-grams are looked up by their first 56 bits.
_LOOKED_UP = np.uint64(2**64 - 256)


def _byte_kinds() -> np.ndarray:
    """0 for white space, 1 for bytes of words, 2 for punctuation marks."""
    kinds = np.full(256, 2, np.uint8)
    for first, last in ("az", "AZ", "09"):
        kinds[ord(first) : ord(last) + 1] = 1
    kinds[128:] = 1
    kinds[fp.IS_SPACE] = 0
    return kinds


_KINDS = _byte_kinds()
_PLAIN = fp.LOWER_ASCII.copy()
_PLAIN[ord("0") : ord("9") + 1] = ord("0")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words and runs of marks, with two edges before and one behind each text, and the text of each.

    Case is ignored and digits are alike. Characters of East Asian scripts are words of their own.
    """
    kinds = _KINDS[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[offsets] = True
    single = np.flatnonzero((data >= 0xE3) & (data < 0xF0))
    new[single] = True
    new[np.minimum(single + 3, len(data))] = True
    bounds = np.flatnonzero(new)
    starts, ends = bounds[:-1], bounds[1:]
    full = kinds[starts] > 0
    starts, ends = starts[full], ends[full]
    first = np.searchsorted(starts, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first) + ORDER)
    words = np.full(len(texts), _EDGE)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words[np.arange(len(starts)) + ORDER * own + ORDER - 1] = fp.word_values(_PLAIN[data], starts, ends)
    return words, texts


def _grams(words: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams inside each text, and their texts. A word counts from behind the leading edges."""
    if length == 1:
        inside = np.ones(len(words), bool)
        for back in range(1, ORDER):
            inside[:back] = False
            inside[back:] &= texts[back:] == texts[:-back]
        return words[inside], texts[inside]
    count = max(0, len(words) - length + 1)
    keys = words[:count].copy()
    for i in range(1, length):
        word, turn = words[i : i + count], np.uint64(_TURN * i)
        keys ^= (word << turn) | (word >> (np.uint64(64) - turn))
    inside = texts[:count] == texts[length - 1 :]
    return keys[inside], texts[:count][inside]


def _key(*words: str) -> Column:
    """The key that ``_grams`` gives to these columns' words."""
    key = F.col(words[0])
    for i, word in enumerate(words[1:], 1):
        key = key.bitwiseXOR(F.shiftleft(word, _TURN * i).bitwiseOR(F.shiftrightunsigned(word, 64 - _TURN * i)))
    return key


def _parts(texts: DataFrame) -> int:
    """In how many parts to work through a table with the column ``text``."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return min(PARTS, 1 + size // PART_BYTES)


def _count(part: int, parts: int):
    """Count the n-grams whose middle word belongs to this part of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in fp.text_chunks(batch.column(0), _BLOCK_BYTES):
                words, texts = _words(data, offsets)
                keys, _ = _grams(words, texts, ORDER)
                at = np.flatnonzero(texts[: len(texts) - ORDER + 1] == texts[ORDER - 1 :])
                own = (words[at + 1] >> np.uint64(20)) % np.uint64(parts) == part
                _, first, n = np.unique(keys[own], return_index=True, return_counts=True)
                at = at[own][first]
                for i in range(0, len(at), 100_000):
                    some = at[i : i + 100_000]
                    yield pa.RecordBatch.from_pydict({"a": words[some].view(np.int64), "b": words[some + 1].view(np.int64), "c": words[some + 2].view(np.int64), "n": n[i : i + 100_000]})

    return count


def _triples(texts: DataFrame, part: int, parts: int) -> DataFrame:
    """The part's n-grams of three words and their counts ``n``; those with the same first two words are in one partition."""
    return texts.mapInArrow(_count(part, parts), "a long, b long, c long, n long").repartition("a", "b").groupBy("a", "b", "c").agg(F.sum("n").alias("n"))


def _times(name: str) -> list[Column]:
    """How many rows have a count ``n`` of 1, 2, 3 and 4."""
    return [F.count(F.when(F.col("n") == i, 1)).alias(f"{name}{i}") for i in range(1, 5)]


def _summed(*names: str) -> list[Column]:
    return [F.sum(f"{name}{i}").alias(f"{name}{i}") for name in names for i in range(1, 5)]


def _discounted(counts: DataFrame, rare: Row, name: str) -> DataFrame:
    """Add ``off``, what modified Kneser-Ney smoothing takes from each count ``n``; ``rare`` has the ``_times`` of all counts."""
    n = {i: rare[f"{name}{i}"] for i in range(1, 5)}
    base = n[1] / max(1, n[1] + 2 * n[2])
    off = [min(max(i - (i + 1) * base * n[i + 1] / max(1, n[i]), 0.1), i - 0.1) for i in (1, 2, 3)]
    return counts.withColumn("off", F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2]))


def train_words(texts: DataFrame) -> tuple[DataFrame, int, float] | None:
    """Learn from the one text column of ``texts``: the weights, the bits of their shards' numbers, and the log2-probability of an unknown word.

    The weights are packed, a row for each shard and part; those of the same n-gram add up. A text's log2-probability is
    the sum of its n-grams' weights and, for each of its words and its end, that of an unknown word. None if there is no text.

    All n-grams that smoothing compares with each other share their middle word (of two, the first). So the words are
    taken in parts, one after the other, and only one part's n-grams are on disk unpacked.
    """
    spark = texts.sparkSession
    with passing(spark) as settle:
        texts = settle(texts.toDF("text").filter(F.octet_length("text") >= LEAST_BYTES))
        found, parts = [], _parts(texts)
        for part in range(parts):
            pairs = _triples(texts, part, parts).groupBy("b", "c").agg(F.count("*").alias("n"), *_times("triples"))  # a shorter n-gram counts once for each word seen before it
            found.append(settle(pairs.groupBy("c").agg(F.sum("n").alias("triples"), F.count("*").alias("n"), *_summed("triples"), *_times("pairs")).withColumn("part", F.lit(part))))
        found = reduce(DataFrame.union, found)
        rare = found.agg(F.sum("triples").alias("triples"), F.sum("n").alias("pairs"), *_summed("triples", "pairs")).first()
        if not rare["pairs"]:
            return None
        words = settle(found.groupBy("c").agg(F.sum("n").alias("n")))
        words = _discounted(words, words.agg(*_times("words")).first(), "words")
        whole = words.agg(F.sum("n").alias("total"), F.sum("off").alias("rest"), F.count("*").alias("known")).first()
        unknown = whole["rest"] / whole["total"] / (whole["known"] + 1)
        own = F.col("n") - F.col("off")
        words = settle(words.select("c", (own / whole["total"] + unknown).alias("lower")))

        weights = _Weights(spark, rare["triples"] + 2 * rare["pairs"] + 2 * whole["known"])
        weights.add(words.select("c", F.log2(F.col("lower") / unknown)))
        sizes = {r["part"]: r["n"] for r in found.groupBy("part").agg(F.sum("triples").alias("n")).collect()}
        for part in sorted(sizes, key=sizes.get, reverse=True):  # the largest while few weights are stored
            with passing(spark) as settle_part:
                weights.add(_part_weights(_discounted(_triples(texts, part, parts), rare, "triples"), words, rare, settle_part))
        return weights.table(), weights.bits, log2(unknown)


def _part_weights(triples: DataFrame, words: DataFrame, rare: Row, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keys and weights of the n-grams of two and three words, and what their contexts add."""
    own, total, rest = F.col("n") - F.col("off"), F.sum("n"), F.sum("off")
    same = Window.partitionBy("a", "b")
    backoff = F.when(F.col("c") == F.min("c").over(same), F.log2(rest.over(same) / total.over(same)))  # once for each context
    triples = settle(triples.select("a", "b", "c", (own / rest.over(same)).alias("share"), backoff.alias("backoff")))
    pairs = settle(_discounted(triples.groupBy("b", "c").agg(F.count("*").alias("n")), rare, "pairs"))
    after_word = pairs.groupBy("b").agg(total.alias("total"), rest.alias("rest"))
    pairs = settle(pairs.join(after_word, "b").join(words, "c").select("b", "c", (own / F.col("total") + F.col("rest") / F.col("total") * F.col("lower")).alias("p"), F.log2(1 + own / (F.col("rest") * F.col("lower"))).alias("gain")))
    parts = [
        triples.join(pairs.select("b", "c", "p"), ["b", "c"]).select(_key("a", "b", "c"), F.log2(1 + F.col("share") / F.col("p"))),
        triples.filter("backoff is not null").select(_key("a", "b"), "backoff"),
        pairs.select(_key("b", "c"), "gain"),
        after_word.select("b", F.log2(F.col("rest") / F.col("total"))),
    ]
    return reduce(DataFrame.union, parts)


class _Weights:
    """A table of packed weights, bucketed by shard so that looking them up does not shuffle them."""

    def __init__(self, spark: SparkSession, count: int):
        self.spark, self.folder = spark, new_folder(spark)
        self.name = f"word_weights_{uuid4().hex}"
        self.bits = max(4, ceil(log2(count / SHARD)))

    def add(self, weights: DataFrame) -> None:
        shard = F.shiftrightunsigned("gram", 64 - self.bits)
        rows = weights.toDF("gram", "weight").select("gram", F.col("weight").cast("float")).repartition(1 << self.bits, shard)
        packed = rows.mapInArrow(_pack_weights(self.bits), "shard int, grams binary, x binary")
        packed.write.mode("append").option("compression", "zstd").bucketBy(1 << self.bits, "shard").option("path", self.folder).saveAsTable(self.name)

    def table(self) -> DataFrame:
        """The stored rows. The catalog forgets the table; its files stay."""
        stored = self.spark.table(self.name)
        self.spark.sql(f"DROP TABLE {self.name}")
        return stored


def _packed(values: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _steps(grams: np.ndarray) -> bytes:
    return _packed(np.diff(grams, prepend=np.uint64(0)))


def _shards(grams: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The stretch of sorted ``grams`` that belongs to each shard."""
    number = (grams >> np.uint64(64 - bits)).astype(np.int32)
    edges = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
    for first, last in zip(edges[:-1], edges[1:]):
        yield int(number[first]), slice(first, last)


def _pack_weights(bits: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()) for batch in batches]
        if found:
            grams, weights = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(grams)
            grams, weights = grams[order] & _LOOKED_UP, weights[order]
            for shard, at in _shards(grams, bits):
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "grams": [_steps(grams[at])], "x": [_packed(weights[at])]})

    return pack


def _deal_texts(bits: int, schema: pa.Schema):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in fp.text_chunks(batch.column(1), _BLOCK_BYTES):
                ids = batch.column(0).slice(row, end - row)
                words, texts = _words(data, offsets)
                found = [_grams(words, texts, k) for k in range(1, ORDER + 1)]
                sizes = np.bincount(found[0][1], minlength=end - row).astype(np.int32)
                grams, texts = (np.concatenate(x) for x in zip(*found))
                grams &= _LOOKED_UP
                order = np.argsort(grams, kind="stable")
                grams, texts = grams[order], texts[order].astype(np.int32)
                new = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])))
                times = np.diff(new, append=len(grams)).astype(np.int32)
                grams, texts = grams[new], texts[new]
                yield pa.RecordBatch.from_pylist([{"shard": row % (1 << bits), "ids": ids.to_pylist(), "x": _packed(sizes)}], schema)
                for shard, at in _shards(grams, bits):
                    used, text = np.unique(texts[at], return_inverse=True)
                    part = {"shard": shard, "ids": ids.take(pa.array(used)).to_pylist(), "grams": _steps(grams[at]), "x": _packed(times[at]), "texts": _packed(text.astype(np.int32))}
                    yield pa.RecordBatch.from_pylist([part], schema)

    return deal


def _look_up(weights: pa.Table, asked: pa.Table) -> pa.Table:
    """Answer the texts' n-grams from the weights of the same shard."""
    grams = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in weights["grams"]]
    grams, place = np.unique(np.concatenate([*grams, np.empty(0, np.uint64)]), return_inverse=True)
    sums = np.bincount(place, np.concatenate([*(_unpacked(x.as_py(), np.float32) for x in weights["x"]), np.empty(0)]))
    kind = asked.schema.field("ids").type.value_type
    found = [pa.table({"id": pa.array([], kind), "bits": pa.array([], pa.float64()), "words": pa.array([], pa.int64())})]
    for ids, keys, x, texts in zip(*(asked[name] for name in ("ids", "grams", "x", "texts"))):
        times, bits = _unpacked(x.as_py(), np.int32), np.zeros(len(ids.values))
        if not keys.is_valid:
            found.append(pa.table({"id": ids.values, "bits": bits, "words": times.astype(np.int64)}))
        elif len(grams):
            keys = np.cumsum(_unpacked(keys.as_py(), np.uint64), dtype=np.uint64)
            at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
            added = np.where(grams[at] == keys, sums[at], 0.0) * times
            bits = np.bincount(_unpacked(texts.as_py(), np.int32), added, minlength=len(bits))
            found.append(pa.table({"id": ids.values, "bits": bits, "words": np.zeros(len(bits), np.int64)}))
    return pa.concat_tables([x.cast(found[0].schema) for x in found])


def word_perplexities(rows: DataFrame, weights: DataFrame, bits: int, unknown: float) -> DataFrame:
    """``id`` and ``perplexity`` per word of every text in ``rows``, which has the columns ``id`` and ``text``.

    The texts are taken in parts, one after the other, and only one part's n-grams are on disk.
    """
    kind = rows.schema["id"].dataType
    names = f"shard int, ids array<{kind.simpleString()}>, grams binary, x binary, texts binary"
    fields = [("shard", pa.int32()), ("ids", pa.list_(rows.select("id").limit(0).toArrow().schema.field(0).type)), ("grams", pa.binary()), ("x", pa.binary()), ("texts", pa.binary())]
    scored = rows.select("id", "text").filter(F.octet_length("text") >= LEAST_BYTES)
    added, parts = [], _parts(scored)
    with passing(rows.sparkSession):
        for part in range(parts):
            asked = scored.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).mapInArrow(_deal_texts(bits, pa.schema(fields)), names)
            answers = weights.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(_look_up, f"id {kind.simpleString()}, bits double, words long")
            added.append(settled(answers.groupBy("id").agg(F.sum("bits").alias("bits"), F.sum("words").alias("words"))))
    return reduce(DataFrame.union, added).select("id", F.pow(F.lit(2.0), -(F.col("bits") / F.col("words") + unknown)).alias("perplexity"))
