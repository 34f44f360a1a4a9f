"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from lotledger.llm.spelling_variants import near_words, pivots, places, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cuts = range(len(b))
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in cuts)


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, words[w], len(near[w]), words.get(form[w])


def misspelt_texts():
    """Made up for the test: few letters, so that bigrams repeat within words, and many words one edit apart."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abé") for _ in range(pick.randrange(4, 9))) for _ in range(60)]
    words += ["Colour", "color", "colours", "Straße", "aaaaa", "aaaaaa", "aaaaaaa"]
    texts = []
    for _ in range(2500):
        word = pick.choice(words[: pick.randrange(1, len(words) + 1)])
        at = pick.randrange(len(word))
        texts.append(" ".join([word, word.upper(), word[:at] + pick.choice(["", "b", "é"]) + word[at + pick.randrange(2) :]]))
    return [None, "", "1 2", "É" * 3000, *texts]


def test_variants_equal_a_plain_comparison(documents):
    texts = misspelt_texts()
    rows = [tuple(r) for r in spelling_variants(documents(texts)).collect()]
    wanted = list(expected(texts))
    assert len(wanted) > 100 and any(root not in (word, form) for word, form, root, *_ in wanted)
    assert sorted(rows, key=str) == sorted(wanted, key=str)


def test_long_chains_of_forms_lead_to_the_last(documents):
    words = ["abcdefgh" + "x" * i for i in range(6)]
    texts = [" ".join([w] * (3 * 2**i)) for i, w in enumerate(words)]
    assert {r.root for r in spelling_variants(documents(texts)).collect()} == {words[-1]}


def test_pivots_do_not_overlap():
    assert pivots([2, 1, 5, 2]) == (1, 3)
    assert pivots([4, 1, 1, 4]) in [(0, 2), (1, 3)]


def test_words_share_a_place_only_with_half_of_the_edited_side():
    shared = lambda a, b: set(places(a, 0)[0]) & set(places(b, 0)[0])
    assert not shared("xyabcdef", "xyaghijf") and not shared("xyabcd", "xyaefd")
    sides = ["", "a", "b", "ab", "ba", "aab", "aba", "bab", "abab", "abba", "babab", "ababab"]
    for a in sides:
        for b in sides:
            if one_edit(a, b):
                assert shared(f"xy{a}", f"xy{b}"), (a, b)
                assert set(places(f"{a}xy", len(a))[1]) & set(places(f"{b}xy", len(b))[1]), (a, b)


def test_tables_without_words(documents):
    assert spelling_variants(documents([None, "one two"])).collect() == []
    assert near_words(documents(["x"]).selectExpr("text AS word", "doc_id AS n").limit(0)).collect() == []
