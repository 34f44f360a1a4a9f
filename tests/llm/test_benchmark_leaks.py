"""Benchmark leaks: replaced words, short items, and a comparison of every stretch."""

from __future__ import annotations

import itertools
import random

from lotledger.llm import benchmark_leaks as leaks


def test_masks_survive_any_two_replaced_words():
    for length, errors in ((leaks.WINDOW, leaks.SUBSTITUTIONS), (12, 1), (leaks.ONE_SUBSTITUTION_FROM, 1), (leaks.SHORTEST_ITEM, 0)):
        for wrong in itertools.combinations(range(length), errors):
            assert any(not {at + i for i in m} & {*wrong} for m in leaks.MASKS for at in range(length - m[-1])), wrong


def plainly(texts, items):
    found = set()
    for (i, t), (k, item) in itertools.product(enumerate(texts), enumerate(items)):
        edge = [None] * leaks.SUBSTITUTIONS
        a, b = [*edge, *(t or "").lower().split(), *edge], (item or "").lower().split()
        n = min(len(b), leaks.WINDOW)
        allowed = leaks.SUBSTITUTIONS if n == leaks.WINDOW else int(n >= leaks.ONE_SUBSTITUTION_FROM)
        if n >= leaks.SHORTEST_ITEM and any(sum(x != y for x, y in zip(a[p : p + n], b[q : q + n])) <= allowed for p in range(len(a) - n + 1) for q in range(len(b) - n + 1)):
            found.add((i, k))
    return found


def test_matches_a_comparison_of_every_stretch(documents, spark, monkeypatch):
    rng = random.Random(8)
    words = lambda n: rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)
    items = [" ".join(words(n)) for n in (5, 7, 8, 9, 12, 13, 14, 30, 60, 60)] + [None, "", "the the the the the the the the"]
    texts = [None, "", "the " * 30, " ".join(words(400))]
    for item in items[:10] * 12:
        copy = item.split()
        for at in rng.sample(range(len(copy)), rng.randint(0, min(5, len(copy)))):
            copy[at] = "ß"
        part = copy[rng.randint(0, 3) :]
        texts.append(" ".join(words(rng.randint(0, 30)) + [w.upper() if w != "ß" else w for w in part] + words(rng.randint(0, 30))))
    benchmark = spark.createDataFrame([(k, t, 1) for k, t in enumerate(items)], "item_id int, text string, doc_id int")
    got = lambda: {(r["doc_id"], r["item_id"]) for r in leaks.benchmark_leaks(documents(texts), benchmark).collect()}
    expected = plainly(texts, items)
    assert got() == expected and len(expected) > 30
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 150)
    assert got() == expected


def test_punctuation_case_and_empty_tables(documents, spark):
    item = "Éone, two-three four? five (six) seven eight nine ten."
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = ["éONE two three; FOUR five six seven\neight nine ten", "one two three four"]
    rows = leaks.benchmark_leaks(documents(texts), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["word"], r["equal_words"]) for r in rows] == [(0, 1, 0, 10)]
    assert leaks.benchmark_leaks(documents([]), benchmark).count() == 0
    assert leaks.benchmark_leaks(documents(texts), benchmark.limit(0)).count() == 0


def test_scripts_without_spaces_and_marks_beyond_ascii(documents, spark):
    items = ["水的沸点在海平面上是多少摄氏度？", "โลกหมุนรอบดวงอาทิตย์ใช้เวลากี่วัน", "who – after “all” these years… wrote the seventh letter home"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [
        "问题：水的沸点在海平面上是多少摄氏度，请回答。", "水在高山上沸腾得更快，因为那里的气压比较低。",
        f"คำถาม {items[1]} ตอบ", "Who after all these years wrote the seventh letter home?",
    ]
    assert {(r["doc_id"], r["item_id"]) for r in leaks.benchmark_leaks(documents(texts), benchmark).collect()} == {(0, 0), (2, 1), (3, 2)}


def test_a_phrase_common_to_many_items_is_looked_at_in_parts(documents, spark, monkeypatch):
    common = "which of the following best describes the main idea of"
    items = [f"{common} text{k} and of chapter{k} in volume{k}" for k in range(60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    given = documents([f"{common} nothing at all", f"so {items[7]} then", f"{common} " * 20])
    found = lambda: sorted(map(tuple, leaks.benchmark_leaks(given, benchmark).collect()))
    rows = found()
    assert (1, 7, 1, 13) in rows
    monkeypatch.setattr(leaks, "PAIRS", 50)
    assert found() == rows
