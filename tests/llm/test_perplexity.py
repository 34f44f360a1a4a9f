"""The n-gram model against a slow one built from its definition, and the filter's decisions."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import perplexity


def slow_model(texts):
    """Interpolated modified Kneser-Ney probabilities from plain counts."""
    symbols = [[int(s) for s in perplexity._SYMBOLS[np.frombuffer(t.encode(), np.uint8)]] for t in texts]
    counts = {4: Counter(tuple(s[i : i + 4]) for s in symbols for i in range(len(s) - 3))}
    for k in (3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts = {}
    for k, c in counts.items():
        n = Counter(c.values())
        base = n[1] / max(1, n[1] + 2 * n[2])
        discounts[k] = {i: min(max(i - (i + 1) * base * n[i + 1] / max(1, n[i]), 0.1), i - 0.1) for i in (1, 2, 3)}

    def probability(gram):
        k = len(gram)
        if k == 0:
            return 1 / 64
        same = {g: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        if not same:
            return probability(gram[1:])
        total, off = sum(same.values()), {g: discounts[k][min(n, 3)] for g, n in same.items()}
        own = (same[gram] - off[gram]) / total if gram in same else 0
        return own + sum(off.values()) / total * probability(gram[1:])

    return symbols, probability


def test_model_matches_its_definition(documents):
    texts = ["the cat sat on the mat, the end", "a cat and a hat", "that 42 é", "", "abc", "thee"]
    table = perplexity.train_model(documents(texts).select("text"))
    symbols, probability = slow_model(texts)
    grams = [tuple(s[i : i + 4]) for s in symbols for i in range(len(s) - 3)] + [(0, 1, 2, 3), (63, 63, 63, 63), (19, 7, 4, 63)]
    for g in grams:
        code = ((g[0] * 64 + g[1]) * 64 + g[2]) * 64 + g[3]
        assert table[code] == pytest.approx(np.log2(probability(g)), abs=0.01)
    assert np.exp2(table.reshape(-1, 64)[:500].astype(float)).sum(axis=1) == pytest.approx(1, abs=0.01)


def test_labelled_documents(spark):
    source_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    rows = perplexity.quality_report(spark, source_dir).join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in rows.filter("toxic = 0").groupBy("quality").agg(F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.2


def test_odd_texts(documents, spark):
    texts = ["the cat sat on the mat"] * 30 + [None, "", "abc", "THE!! CAT!! SAT!!", "the cat sat", "the mat"]
    docs = documents(texts, lang=["en"] * 30 + ["en", None, "en", "en", None, "xx"])
    trusted = spark.createDataFrame([(i, 1) for i in [*range(20), 5, 999]], "doc_id long, lang int")
    rows = {r["doc_id"]: r for r in perplexity.quality_by_perplexity(docs, trusted).collect()}
    assert len(rows) == len(texts)
    assert [rows[i]["perplexity"] for i in (30, 31, 32)] == [None] * 3
    assert not any(rows[i]["kept"] for i in range(30, 34))
    assert all(rows[i]["kept"] for i in range(30))
    assert rows[34]["threshold"] == rows[0]["threshold"]
    nothing = perplexity.quality_by_perplexity(docs, trusted.limit(0)).collect()
    assert len(nothing) == len(texts) and not any(r["kept"] for r in nothing)
    assert perplexity.quality_by_perplexity(documents([], lang=[]), trusted).count() == 0
