"""Groups of words that differ by one letter: misspellings and variant spellings with the form they belong to.

Comparing all words with each other is out of reach, and most pairs share no rare letter pair. The method is that
of pivotal grams. A word's bigrams are put in order of rarity, over all words. Its three rarest are its prefix, and
the two cheapest of them that do not overlap are its pivots. One edit spoils at most one of two disjoint bigrams, so
of two words that differ by one edit, the one whose prefix ends earlier keeps a pivot in the prefix of the other.

The pivots also limit the positions. Either the edit is behind the first pivot, and both words begin alike up to its
end, or it is in front of the second, and both end alike from its start. Of the rest, the edit spoils the first or
the last half, and the other half is the same too. So a pivot is looked up with its side of the word and such a half,
which makes the lists short however many words share a letter pair. What is found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, inf, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.tables import settled

WORD = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One edit spoils up to two bigrams; a third one must survive it.
PREFIX = 3
_ENTRIES = pa.schema({"word": pa.string(), "n": pa.int64(), "place": pa.string(), "is_pivot": pa.bool_(), "last": pa.int32()})


def lower_case(text: str | Column) -> Column:
    """``text`` with A to Z in lower case, and nothing else."""
    return F.translate(text, _UPPER, _LOWER)


def runs_of_letters(text: str | Column) -> Column:
    """The words of a text column as they are written."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The words of whole texts (``word``, ``n``) with at least ``min_length`` letters and ``min_count`` occurrences.

    Words are counted as written first, so that each spelling is put in lower case once and not at every occurrence.
    """
    written = docs.select(F.explode(runs_of_letters(F.col(text_col))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = written.filter(F.char_length("word") >= min_length).groupBy(lower_case("word").alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= min_count)


def bigram_counts(words: DataFrame) -> dict[str, int]:
    """In how many places of the distinct words each bigram stands; with 90 letters, at most 8,100 entries."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    bigrams = words.select(F.explode(F.transform(places, lambda at: F.substring("word", at, F.lit(2)))).alias("bigram"))
    return {r["bigram"]: r["count"] for r in bigrams.groupBy("bigram").count().collect()}


def pivots(costs: list[float]) -> tuple[int, int]:
    """The two places, at least two apart, with the least total cost: for each second place, the cheapest first one."""
    least, chosen, first = inf, (0, 0), 0
    for second in range(2, len(costs)):
        if costs[second - 2] < costs[first]:
            first = second - 2
        if costs[first] + costs[second] < least:
            least, chosen = costs[first] + costs[second], (first, second)
    return chosen


def places(word: str, at: int) -> tuple[list[str], list[str]]:
    """Where a bigram stands, for an edit behind it and for one in front of it: the side without the edit, and half of
    the other side, its first or its last. An odd number of letters is halved both ways: with the smaller half, the word
    meets words of its length and shorter ones, with the larger half longer ones."""
    described = []
    for mark, side, rest in (("^", word[: at + 2], word[at + 2 :]), ("$", word[at:], word[:at])):
        halves = sorted({len(rest) // 2, (len(rest) + 1) // 2})
        kept = [f"first {rest[:n]}" for n in halves] + [f"last {rest[len(rest) - n :]}" for n in halves if n]
        described.append([f"{mark}{side} {x}" for x in kept])
    return tuple(described)


def _index(counts: dict[str, int]):
    """The places of every bigram in a word's prefix. Of the pivots, the first is marked for edits behind it, the second
    for edits in front of it."""
    order = {bigram: rank for rank, (_, bigram) in enumerate(sorted((n, b) for b, n in counts.items()))}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {k: [] for k in _ENTRIES.names}
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                bigrams = [word[i : i + 2] for i in range(len(word) - 1)]
                ranks = [order[b] for b in bigrams]
                last = sorted(ranks)[PREFIX - 1]
                chosen = pivots([counts[b] if r <= last else inf for b, r in zip(bigrams, ranks)])
                for at in (i for i, r in enumerate(ranks) if r <= last):
                    for pivot, own in zip(chosen, places(word, at)):
                        for place in own:
                            for column, value in zip(rows.values(), (word, n, place, at == pivot, last)):
                                column.append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=_ENTRIES)

    return index


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter, both ways round.

    Returns ``word``, ``n``, ``other`` and ``other_n``. Words need four letters or more.
    """
    indexed = words.select("word", "n").mapInArrow(_index(bigram_counts(words)), "word string, n long, place string, is_pivot boolean, last int")
    entries = settled(indexed.withColumn("place", F.xxhash64("place")))
    others = entries.select("place", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"))
    # Of two words whose prefixes end alike, either would find the other.
    found = (
        entries.filter("is_pivot")
        .join(others, "place")
        .filter("last < other_last OR last = other_last AND word < other")
        .filter(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
        .distinct()
    )
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return found.select(F.inline(both))


def roots(forms: DataFrame, most: int) -> DataFrame:
    """Follow ``word`` to ``form`` until a word has none. A form is twice as frequent, so ``most`` occurrences bound the way."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(2, log2(max(2, most)))))):
        reached = settled(reached)
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Group the words of a corpus by the spelling that they most likely stand for.

    A word is a run of the letters A to Z and U+00C0 to U+00FF, with only A to Z in lower case. Two words are near if
    they differ by one inserted, deleted or replaced letter. A word's ``form`` is its most frequent near word (the
    first in code-point order of equally frequent ones), if that is at least twice as frequent. Returns one row per
    word of ``min_length`` letters (four or more) and ``min_count`` occurrences: ``word``; ``form``, null if it has
    none; ``root``, the last word on the way from form to form, or the word itself; ``n``, ``n_near`` and ``form_n``.

    Null texts have no words; repeated rows count as often as they come. Other columns are ignored.
    """
    words = settled(word_counts(docs, text_col, min_length, min_count))
    nearest = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), nearest.alias("nearest"))
    twice = -F.col("nearest.minus_n") >= 2 * F.col("n")
    near = settled(near.select("word", "n_near", F.when(twice, F.col("nearest.other")).alias("form"), F.when(twice, -F.col("nearest.minus_n")).alias("form_n")))
    most = words.agg(F.max("n")).first()[0] or 0
    return (
        words.join(near, "word", "left")
        .join(roots(near.filter("form IS NOT NULL"), most), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
