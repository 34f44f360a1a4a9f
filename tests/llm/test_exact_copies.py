"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa

from lotledger.llm import exact_copies


def test_groups_match_a_plain_grouping(documents):
    texts = ["a b", "a b", None, "", "a b ", "A b", "é" * 5000, "é" * 5000, "x", "a b", "\n"] + ["same"] * 40
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    rows = exact_copies.exact_copies(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["keep_id"], r["group_size"]) == (max(groups[text]), len(groups[text]))
        assert r["kept"] == (r["keep_id"] == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_filters_keep_every_bit_of_a_fingerprint(spark):
    prints = [-1, -1, 0, 0, 1 << 62, -(1 << 63), -(1 << 63), (1 << 44) - 1, 5, 5 | 1 << 44]
    table = spark.createDataFrame([(p,) for p in prints], "print long").repartition(4)
    assert sorted(r["print"] for r in exact_copies.repeated_fingerprints(table).collect()) == [-(1 << 63), -1, 0]


def test_texts_that_share_a_fingerprint_stay_apart(documents, monkeypatch):
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda *_: exact_copies.F.lit(7).cast("long"))
    rows = {r["doc_id"]: r["keep_id"] for r in exact_copies.exact_copies(documents(["a", "b", "a"])).collect()}
    assert rows == {0: 2, 1: 1, 2: 2}


def test_empty_table(documents):
    assert exact_copies.exact_copies(documents([])).count() == 0
    assert list(exact_copies._fill_filter(iter([]))) == []
    assert isinstance(next(exact_copies._fill_filter(iter([pa.RecordBatch.from_pydict({"p": pa.array([1, 1])})]))), pa.RecordBatch)
