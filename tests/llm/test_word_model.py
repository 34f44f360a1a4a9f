"""The word model against a slow one built from its definition, and its part in the quality filter."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import perplexity, word_model
from lotledger.sources.storage import checkpoint_dir


def slow_model(texts):
    """Interpolated modified Kneser-Ney probabilities from plain counts."""
    split = lambda t: ["<", "<", *re.findall(r"\w+|[^\w\s]+", t.lower()), ">"]
    as_edge = lambda words: ["<" if w == ">" else w for w in words]
    counts = {3: Counter(tuple(s[i : i + 3]) for s in map(as_edge, map(split, texts)) for i in range(len(s) - 2))}
    for k in (2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts = {}
    for k, c in counts.items():
        n = Counter(c.values())
        base = n[1] / max(1, n[1] + 2 * n[2])
        discounts[k] = {i: min(max(i - (i + 1) * base * n[i + 1] / max(1, n[i]), 0.1), i - 0.1) for i in (1, 2, 3)}

    def probability(gram):
        k = len(gram)
        if k == 0:
            return 1 / (len(counts[1]) + 1)
        same = {g: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        if not same:
            return probability(gram[1:])
        total, off = sum(same.values()), {g: discounts[k][min(n, 3)] for g, n in same.items()}
        own = (same[gram] - off[gram]) / total if gram in same else 0
        return own + sum(off.values()) / total * probability(gram[1:])

    def perplexity_of(text):
        s = as_edge(split(text))
        return np.exp2(-np.mean([np.log2(probability(tuple(s[i : i + 3]))) for i in range(len(s) - 2)]))

    return perplexity_of


def test_scores_match_the_definition(documents):
    texts = ["the cat sat on the mat, the end", "a cat and a hat", "the cat and the hat é", "the mat sat on a cat", "thee end"]
    asked = [*texts, "the hat sat on the cat", "mat the on sat cat the", "nothing known here", "cat cat cat, cat", "a dog and a hat!!"]
    expected = slow_model(texts)
    model = word_model.train_words(documents(texts).select("text"))
    rows = word_model.word_perplexities(documents(asked).select(F.col("doc_id").alias("id"), "text"), *model).collect()
    assert {r["id"]: r["perplexity"] for r in rows} == pytest.approx({i: expected(t) for i, t in enumerate(asked)}, rel=1e-4)


def test_work_in_parts(documents, spark, monkeypatch):
    """Every part counts, and of the tables in between only the packed weights and the texts' sums stay on disk."""
    monkeypatch.setattr(word_model, "PART_BYTES", 16)
    texts = ["the cat sat on the mat, the end", "a cat and a hat", "the cat and the hat é", "the mat sat on a cat", "thee end"]
    asked = [*texts, "the hat sat on the cat", "nothing known here"]
    expected = slow_model(texts)
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    before = set(folder.iterdir())
    model = word_model.train_words(documents(texts).select("text"))
    rows = word_model.word_perplexities(documents(asked).select(F.col("doc_id").alias("id"), "text"), *model).collect()
    assert {r["id"]: r["perplexity"] for r in rows} == pytest.approx({i: expected(t) for i, t in enumerate(asked)}, rel=1e-4)
    columns = {tuple(spark.read.parquet(str(made)).columns) for made in set(folder.iterdir()) - before}
    assert columns == {("shard", "grams", "x"), ("id", "bits", "words")}


def test_shuffled_words_read_worse(documents, spark):
    rng = random.Random(3)
    sentence = lambda: f"the {rng.choice(['old', 'young', 'tired'])} {rng.choice(['cat', 'dog', 'horse'])} sat on the {rng.choice(['mat', 'chair', 'grass'])} and looked at a {rng.choice(['bird', 'tree', 'cloud'])}."
    good = [" ".join(sentence() for _ in range(5)) for _ in range(150)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good[100:]]
    docs = documents([*good, *mixed], lang=["en"] * 200)
    trusted = spark.range(100).withColumnRenamed("id", "doc_id")
    kept = {r["doc_id"] for r in perplexity.quality_by_perplexity(docs, trusted).filter("kept").collect()}
    assert len(kept & set(range(100, 150))) >= 40 and not kept & set(range(150, 200))
