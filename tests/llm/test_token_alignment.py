"""Alignment of two tokenizers against a plain comparison of every token with every other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from lotledger.llm import token_alignment as ta

#: Made up for the test: copies, odd characters, texts that look like special tokens, a mark that B reads as a space.
TEXTS = [
    "the tokens of a text", "the tokens of a text", "the tokens of a text", None, "", " ", "  two  spaces ", "a▁b", "a\0b\n\n",
    "<|endoftext|> <s> <0x0A>", "naïve café – “quoted”", "\U0001f600 \U0001f468‍\U0001f469", "北京大学 the text", "\t\ttabs", "x" * 70,
    "of the text the tokens 12345 of", "don't we've THE tokens" * 3,
]


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(os.path.expandvars(ta.BYTES_50K))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.expandvars(ta.PIECES_32K))
    byte_of = ta._byte_of_character()
    assert decoders.ByteLevel().decode(list(byte_of)[:10]) == bytes(list(byte_of.values())[:10]).decode()

    def spans(pieces):
        out, at = [], 0
        for token, data in pieces:
            out.append((token, at, at + len(data)))
            at += len(data)
        return out, b"".join(data for _, data in pieces)

    links, groups = [], []
    for text in texts:
        text = text or ""
        of_a, joined_a = spans([(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids])
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        of_b, joined_b = spans([(i, bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or joined_a != (" " + text).encode() or joined_b != joined_a:
            links.append([])
            groups.append(([], [], []))
            continue
        links.append([(x, y) for x, s, e in of_a for y, t, f in of_b if s < f and t < e])
        ends = sorted({e for *_, e in of_a} & {e for *_, e in of_b})
        inside = lambda tokens, lo, hi: ",".join(str(i) for i, s, e in tokens if lo <= s and e <= hi)
        groups.append((of_a, of_b, [f"{inside(of_a, lo, hi)}|{inside(of_b, lo, hi)}" for lo, hi in zip([0, *ends], ends)]))
    counts = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    for own, (of_a, of_b, written) in zip(links, groups):
        digest = hashlib.sha256(";".join(written).encode()).hexdigest() if written else ""
        yield len(of_a), len(of_b), len(written), len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own), digest


@pytest.mark.parametrize("links_per_block", [1 << 21, 25])
def test_measures_equal_a_plain_comparison(documents, links_per_block):
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r.doc_id: tuple(r[c] for c in columns) for r in ta.token_alignment(documents(TEXTS), block_links=links_per_block).collect()}
    assert rows == dict(enumerate(expected(TEXTS)))


def test_a_very_long_text_gives_the_same_tokens_in_parts(monkeypatch):
    pair = ta.TokenizerPair(ta.BYTES_50K, ta.PIECES_32K)
    text = "  ".join(t for t in TEXTS if t) + " and a few words more, 12 345 of them "
    (whole,) = pair.encode([text])
    monkeypatch.setattr(ta, "_PART", 9)
    parts, short = pair.encode([text, "short"])
    assert all((x == y).all() for x, y in zip(whole, parts)) and len(short[0]) == 1


def test_tables_without_texts_and_rows_without_ids(documents):
    assert ta.token_alignment(documents(["x"]).limit(0)).collect() == []
    docs = documents([None, "", "same", "same"])
    docs = docs.unionByName(docs).replace(3, 2, "doc_id").selectExpr("nullif(doc_id, 2) AS doc_id", "text", "n", "id AS block")
    rows = ta.token_alignment(docs).collect()
    assert sorted((r.doc_id is None, r.n_links, r.count_sum) for r in rows) == [(False, 0, 0)] * 4 + [(True, 1, 4)] * 4
