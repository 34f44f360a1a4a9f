"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lotledger.llm.components import components
from lotledger.llm.near_copies import _forest, near_copies


def plainly(texts, percent, size):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("percent, size", [(85, 3), (80, 5)])
def test_groups_match_a_comparison_of_all_pairs(documents, percent, size):
    rng = random.Random(size)
    vocabulary = ["".join(rng.choices("abcdefgÉ", k=rng.randint(1, 6))) for _ in range(400)]
    words = lambda n: rng.choices(vocabulary, k=n)
    texts = [None, "", " \n ", "a", "A", "a b", "a  B", "b a", "a b c", "a b c d", "x " * 50]
    passage = words(30)
    texts += [" ".join(words(rng.randint(1, 80)) + passage + words(50)) for _ in range(40)]
    for length in (8, 30, 150, 150, 700):
        base = words(length)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randint(0, length // 20) :]))
    texts += texts[60:70]
    rng.shuffle(texts)
    sets, group = plainly(texts, percent, size)
    rows = {r["doc_id"]: r for r in near_copies(documents(texts), percent, size).collect()}
    assert len(rows) == len(texts)
    assert {i: r["component_id"] for i, r in rows.items()} == dict(enumerate(group))
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (r["component_id"] == i) for i, r in rows.items())


def test_groups_over_several_blocks(documents, monkeypatch):
    monkeypatch.setattr("lotledger.llm.near_copies.GROUP", 7)
    monkeypatch.setattr("lotledger.llm.near_copies._COLUMNS", 50)
    monkeypatch.setattr("lotledger.llm.tables.HASHES", 3)
    test_groups_match_a_comparison_of_all_pairs(documents, 85, 3)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 299), (299, 300), (129, 131)]
    rows = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 130), 131]} | {300: 299}
    assert {k: v for k, v in rows.items() if k != v} == expected


def test_empty_table(documents):
    assert near_copies(documents([])).count() == 0


def test_open_pairs_are_reduced_to_the_likeliest_ones_that_connect_as_much():
    a, b = np.triu_indices(50, 1)
    apart = (a < 20) == (b < 20)
    a, b = a[apart], b[apart]
    likely = np.where(b == a + 1, 0.99, 0.9)
    label = np.arange(50)
    label[1] = 0
    chosen = _forest(a, b, likely, label)
    assert sorted(zip(a[chosen], b[chosen])) == [(i, i + 1) for i in range(1, 49) if i != 19]


def test_rows_without_an_id_do_not_part_the_others(spark):
    words = [f"w{i}" for i in range(400)]
    text, other = " ".join(words), " ".join(words[:-1])
    docs = spark.createDataFrame([(None, text), (None, other), (3, text), (4, other), (None, None)], "doc_id long, text string")
    found = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_copies(docs).collect()]
    assert sorted(found, key=str) == [(3, 3, True), (4, 3, False)] + [(None, None, None)] * 3
