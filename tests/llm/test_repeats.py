"""Repeated bytes and passages against a count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from lotledger.llm.byte_repeats import remove_repeated_bytes
from lotledger.llm.near_copies import near_copies
from lotledger.llm.passage_repeats import remove_repeated_passages


def repeated(sequences, length):
    """For each sequence, which of its units a window that starts elsewhere too covers."""
    windows = Counter(s[i : i + length] for s in sequences for i in range(len(s) - length + 1))
    marks = []
    for s in sequences:
        hit = [False] * len(s)
        for i in range(len(s) - length + 1):
            if windows[s[i : i + length]] > 1:
                hit[i : i + length] = [True] * length
        marks.append(hit)
    return marks


def texts():
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    passage, other = words(70), words(45)
    out = [None, "", " \t\n", "short", words(300), "ab " * 400, "x" * 900, f"{passage} {words(4)} {passage}"]
    out += [f"{words(rng.randint(0, 90))} {passage[rng.randint(0, 60):]}  {words(20)}\n{other}" for _ in range(25)]
    out += [words(200)] * 2 + [passage[:250], other + "\t", f"{other[:199]}", f"{other[:200]}", f"{other[:201]}"]
    return out


def test_bytes_match_a_count_of_every_string(documents):
    given = texts()
    encoded = [(t or "").encode() for t in given]
    rows = {r["doc_id"]: r for r in remove_repeated_bytes(documents(given), length=200).collect()}
    assert len(rows) == len(given)
    for i, hit in enumerate(repeated(encoded, 200)):
        assert bytes(rows[i]["kept"]) == bytes(b for b, h in zip(encoded[i], hit) if not h), i
        assert sum(s["end"] - s["start"] for s in rows[i]["removed"]) == sum(hit)
        assert len(rows[i]["removed"]) == sum(h and not (j and hit[j - 1]) for j, h in enumerate(hit))


def test_passages_match_a_count_of_every_window(documents):
    given = texts()
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in given]
    rows = {r["doc_id"]: r for r in remove_repeated_passages(documents(given), length=35).collect()}
    assert len(rows) == len(given)
    for i, hit in enumerate(repeated(words, 35)):
        assert rows[i]["kept"] == " ".join(w for w, h in zip(words[i], hit) if not h), i
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(words[i]), sum(hit))


def test_an_anchor_with_many_phrases_is_dealt_out(documents, monkeypatch):
    monkeypatch.setattr("lotledger.llm.repeats.PHRASES_PER_PART", 3)
    test_passages_match_a_count_of_every_window(documents)


def test_empty_table(documents):
    assert remove_repeated_bytes(documents([])).count() == 0
    assert remove_repeated_passages(documents([])).count() == 0


def test_long_words_that_polynomials_cannot_tell_apart(documents):
    # Each letter pair swaps with the bits of its place; the two words collide modulo 2^64 for every factor.
    words = ["".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")]
    shared = " ".join(f"word{i}" for i in range(34))
    rows = remove_repeated_passages(documents([f"{shared} {w}" for w in words]), length=35).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]
    assert all(r["kept"] for r in near_copies(documents(words), percent=85, shingle=3).collect())


def test_rows_without_an_id_stay_whole(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, passage), (None, passage), (1, passage), (None, None)], "doc_id long, text string")
    for kept in (remove_repeated_passages(docs), remove_repeated_bytes(docs)):
        assert sorted((r["doc_id"] or 0, bytes(r["kept"], "utf-8") if isinstance(r["kept"], str) else bytes(r["kept"])) for r in kept.collect()) == sorted(
            [(0, passage.encode()), (0, passage.encode()), (1, passage.encode()), (0, b"")]
        )
