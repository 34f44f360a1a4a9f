"""Mixing: targets against a step-by-step sharing, and the words taken."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lotledger.llm.curriculum import WEIGHTS, curriculum


def shared_out(sizes, share, most):
    """Hand out words by weight, fix the sources that overflow, and start again with what is left."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        rest = share * sum(sizes.values()) - sum(fixed.values())
        open_ = [s for s in names if s not in fixed]
        got = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if got[s] > most * sizes[s]]
        if not over:
            return fixed | got
        fixed |= {s: most * sizes[s] for s in over}


def test_targets_and_words_taken(documents):
    rng = random.Random(3)
    sources = [rng.choice(["a", "a", "a", "a", "b", "B", "é", None, "tiny"]) for _ in range(300)]
    texts = [" \t".join(["w"] * (1 if s == "tiny" else rng.randint(0, 40))) for s in sources]
    texts[0], texts[1] = None, ""
    counts = [len((t or "").split()) for t in texts]
    sizes = defaultdict(int)
    for s, n in zip(sources, counts):
        sizes[s] += n
    expected = shared_out(sizes, 1.5, 2.0)

    rows = curriculum(documents(texts, source=sources)).collect()
    assert {r["doc_id"] for r in rows} == set(range(300))
    taken, by_doc = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == counts[r["doc_id"]] and r["source"] == sources[r["doc_id"]]
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        taken[r["source"]] += r["taken"]
        by_doc[r["doc_id"]] += r["taken"]
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    assert all(by_doc[i] <= 2 * n for i, n in enumerate(counts))
    positions = [r["position"] for r in rows if r["position"] is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    assert [r["position"] for r in rows[: len(positions)]] == positions
    again = curriculum(documents(texts, source=sources).repartition(7)).collect()
    assert again == rows


def test_heavy_sources_come_later(documents):
    rows = curriculum(documents(["w " * 5] * 900, source=["a", "b", "c"] * 300)).filter("taken > 0").collect()
    half = {s: [r["position"] < 0.5 for r in rows if r["source"] == s] for s in "abc"}
    assert sum(half["a"]) / len(half["a"]) < sum(half["c"]) / len(half["c"])


def test_no_words_at_all(documents):
    rows = curriculum(documents([None, "", " "], source=["a", None, "b"])).collect()
    assert len(rows) == 3 and all(r["taken"] == 0 and r["position"] is None for r in rows)
    assert curriculum(documents([], source=[])).count() == 0
