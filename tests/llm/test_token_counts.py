"""Token counts of prefixes against the tokenizer itself, run on every prefix."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from lotledger.llm.token_counts import PIECES_32K, PrefixCounter, longest_prefixes, prefix_token_counts

#: Made up for the test: characters without pieces, marks that look like special tokens, runs of spaces, long words.
ODD = [
    None, "", " ", "   ", "\n\t ", " a", "a\0b", "the quick   brown fox ", "<s>text</s><unk><0x0A>", "▁a ▁", "ﬁ Ａ　x",
    "北京大学のテスト", "\U0001f600\U0001f44d\U0001f3fd!", "a" * 90, "=" * 33 + "----", "0123 4.5e-10", "word " * 12,
]


@pytest.fixture(scope="module")
def encode():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.expandvars(PIECES_32K)).encode


def random_texts(n):
    pick = random.Random(7)
    return ["".join(pick.choice("abehint  .\né▁=") for _ in range(pick.randrange(1, 70))) for _ in range(n)]


def test_every_prefix_counts_as_if_encoded_alone(encode):
    counter = PrefixCounter(PIECES_32K)
    for text in [t for t in ODD if t] + random_texts(150):
        assert np.cumsum(counter.steps(text)).tolist() == [len(encode(text[: i + 1])) for i in range(len(text))], text


def test_counts_of_a_very_long_text_do_not_depend_on_its_stretches(encode, monkeypatch):
    text = " ".join(random_texts(200))
    whole = PrefixCounter(PIECES_32K).steps(text)
    monkeypatch.setattr("lotledger.llm.token_counts._STRETCH", 50)
    assert np.array_equal(PrefixCounter(PIECES_32K).steps(text), whole)
    assert whole.sum() == len(encode(text))


def test_tables_keep_every_row_and_cut_at_the_budget(documents, encode):
    texts = ODD + ODD[7:9]
    docs = documents(texts)
    docs = docs.unionByName(docs.filter("doc_id = 7"))
    counted = longest_prefixes(prefix_token_counts(docs), 4)
    assert counted.columns == ["doc_id", "n_bytes", "n_tokens", "n_chars_fit"]
    rows = counted.collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 7])
    for r in rows:
        text = texts[r.doc_id] or ""
        fits = [i for i in range(len(text) + 1) if len(encode(text[:i])) <= 4]
        assert (r.n_bytes, r.n_tokens, r.n_chars_fit) == (len(text.encode()), len(encode(text)), fits[-1])


def test_empty_table(documents):
    assert longest_prefixes(prefix_token_counts(documents(["x"]).limit(0)), 4).collect() == []
