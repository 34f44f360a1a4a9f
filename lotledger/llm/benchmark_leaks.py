"""Benchmark decontamination with spaced seeds.

A spaced seed hashes some words of a short stretch and ignores the others, so it
still matches where an ignored word was replaced. The masks are chosen so that
in any ``WINDOW`` words with up to ``SUBSTITUTIONS`` replaced ones, at least one
seed is untouched. Documents are joined with the benchmark on these hashes, and
around every hit the words are compared one by one.

The benchmark side of the join is the small one. It is taken in blocks of a fixed
size, each of which every task can hold; the documents are read once per block and
never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import fingerprints as fp

#: Word positions that each mask hashes.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 4, 6, 7, 8))
WINDOW = 13
SUBSTITUTIONS = 2
#: Shorter items must match as a whole, with one word replaced at most, or none under this many words.
ONE_SUBSTITUTION_FROM = 9
SHORTEST_ITEM = 7
BLOCK_BYTES = 8 << 20
_TABLE_BITS = 22
#: Pairs of matching places that a task looks at together.
PAIRS = 1 << 17
#: Scripts without spaces between words, each character of which counts as a word: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF))
#: Punctuation in general, East Asian and full-width. The marks from U+0080 to U+00BF stand between words too.
MARKS = ((0x2000, 0x206F), (0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))
#: Everything in ASCII that is not a letter or digit stands between words.
_SEPARATORS = np.array([i < 128 and not re.match("[0-9a-z]", chr(i)) for i in range(256)])


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with spaces in place of marks beyond ASCII and around the characters of ``UNSPACED`` scripts."""
    two, three = np.flatnonzero(data == 0xC2), np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    high, middle, low = (data[three + i].astype(np.int32) & 63 for i in range(3))
    point = (high & 15) << 12 | middle << 6 | low
    among = lambda ranges: three[np.logical_or.reduce([(point >= first) & (point <= last) for first, last in ranges])]
    marks, alone = among(MARKS), among(UNSPACED)
    if len(two) or len(marks):
        data = data.copy()
        data[np.concatenate([two, two + 1, marks, marks + 1, marks + 2])] = ord(" ")
    if len(alone):
        edges = np.union1d(alone, alone + 3)
        data, offsets = np.insert(data, edges, ord(" ")), offsets + np.searchsorted(edges, offsets, "right")
    return data, offsets


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _spaced(data, offsets)
    starts, ends, first = fp.word_bounds(data, offsets, _SEPARATORS)
    return fp.word_values(data, starts, ends), first


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    count = max(0, len(words) - mask[-1])
    total = np.full(count, len(mask) * mask[-1], np.uint64)
    for i, at in enumerate(mask):
        total += words[at : at + count] * np.uint64(2 * i + 3)
    return fp.mix(total)


class BenchmarkBlock:
    """The words of some benchmark items, and for each mask their seeds, sorted, with a bit table in front."""

    def __init__(self, texts: list[str]):
        words = [_words(np.frombuffer(x.encode(), np.uint8), np.array([0, len(x.encode())]))[0] for x in texts]
        sizes = np.array([len(x) for x in words], np.int64)
        self.words = np.concatenate([*words, np.empty(0, np.uint64)])
        self.item = np.repeat(np.arange(len(words)), sizes)
        self.begin, self.end = (np.repeat(x, sizes) for x in (np.cumsum(sizes) - sizes, np.cumsum(sizes)))
        self.seeds = []
        for mask in MASKS:
            found = _seeds(self.words, mask)
            at = np.flatnonzero(np.arange(len(found)) + mask[-1] < self.end[: len(found)])
            at = at[np.argsort(found[at], kind="stable")]
            known = np.zeros(1 << _TABLE_BITS, bool)
            known[found[at] >> np.uint64(64 - _TABLE_BITS)] = True
            self.seeds.append((found[at], at, known))

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places, in ``words`` and in the benchmark, where a seed matches; at most ``PAIRS`` at a time."""
        for mask, (seeds, places, known) in zip(MASKS, self.seeds):
            found = _seeds(words, mask)
            at = np.flatnonzero(known[found >> np.uint64(64 - _TABLE_BITS)])
            low, high = (np.searchsorted(seeds, found[at], side) for side in ("left", "right"))
            ends = np.cumsum(high - low)
            for first in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
                pair = np.arange(first, min(first + PAIRS, ends[-1]))
                which = np.searchsorted(ends, pair, "right")
                yield at[which], places[high[which] - ends[which] + pair]

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of the texts whose first words are at ``first``: text, item, place of the closest overlap in the text, equal words."""
        best = tuple(np.empty(0, np.int64) for _ in range(4))
        for here, there in self.hits(words):
            best = _closest(*map(np.append, best, self._verified(words, first, here, there)))
        return best

    def _verified(self, words: np.ndarray, first: np.ndarray, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
        """The overlaps around these matching places, compared word by word."""
        text = np.searchsorted(first, here, "right") - 1
        steps = np.arange(1 - WINDOW, WINDOW)
        a, b = here[:, None] + steps, there[:, None] + steps
        inside = (b >= self.begin[there][:, None]) & (b < self.end[there][:, None]) & (a >= first[text][:, None]) & (a < first[text + 1][:, None])
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        equal = np.cumsum(np.pad(inside & (words[a] == self.words[b]), ((0, 0), (1, 0))), axis=1)
        length = (self.end - self.begin)[there]
        need = np.minimum(length, WINDOW)
        allowed = np.where(need >= WINDOW, SUBSTITUTIONS, np.where(need >= ONE_SUBSTITUTION_FROM, 1, 0))
        best, place = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
        for size in np.unique(need):  # at most WINDOW values
            rows = np.flatnonzero(need == size)
            sums = equal[rows, size:] - equal[rows, : equal.shape[1] - size]
            best[rows] = sums.max(axis=1)
            place[rows] = here[rows] + steps[sums.argmax(axis=1)]
        real = (best >= need - allowed) & (need >= SHORTEST_ITEM)
        return text[real], self.item[there[real]], np.maximum(place[real] - first[text[real]], 0), best[real]


def _closest(text: np.ndarray, item: np.ndarray, place: np.ndarray, equal: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each text and item the overlap with the most equal words, the first one of several."""
    order = np.lexsort((place, -equal, item, text))
    text, item, place, equal = (x[order] for x in (text, item, place, equal))
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))[: len(text)])
    return text[new], item[new], place[new], equal[new]


def _search(block):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, index = block.value
        for batch in batches:
            for row, _, data, offsets in fp.text_chunks(batch.column(1), limit=1 << 18):
                words, first = _words(data, offsets)
                if len(words) == 0:
                    continue
                text, item, place, equal = index.overlaps(words, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + text)), items.take(pa.array(item)), pa.array(place), pa.array(equal)],
                    ["id", "item", "word", "equal_words"],
                )

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that contain a passage of a benchmark item, also with some words replaced.

    A passage is 13 consecutive words of the item of which at most 2 differ; an item of 9 to 12 words must match
    as a whole with one word replaced at most, one of 7 or 8 words exactly. Items under 7 words are too short to
    tell a leak from chance and are not searched. Where the document begins or ends inside a passage, the missing
    words count as replaced. Case and punctuation do not count. In scripts without spaces, such as Chinese, Japanese
    and Thai, each character counts as a word. Returns one row for each
    document and item that overlap: the id, the item's id, ``word`` (where in the document the closest passage
    starts, in words) and ``equal_words``. Null texts on either side match nothing; repeated items are reported
    under each of their ids, once per document. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.lower(item_text_col).alias("text")).filter("text is not null").distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).filter("text is not null")
    kinds = [df.schema[k].dataType.simpleString() for df, k in ((rows, "id"), (items, "item"))]
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = []
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        held = spark.sparkContext.broadcast((block["item"].combine_chunks(), BenchmarkBlock(block["text"].to_pylist())))
        found.append(rows.mapInArrow(_search(held), f"id {kinds[0]}, item {kinds[1]}, word long, equal_words long"))
    leaks = reduce(DataFrame.unionByName, found)
    return leaks.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "word", "equal_words")


def benchmark_leak_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items they leak."""
    return benchmark_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
