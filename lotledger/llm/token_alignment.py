"""How two tokenizers cut the same corpus: which tokens of one meet which tokens of the other.

Equal texts are aligned once. The texts are shuffled whole, each distinct one is encoded by both tokenizers and
aligned, and what it adds to the corpus-wide counts is weighted by its number of copies. Its measures then go back
to every document that holds it.

A text's measures need the counts of all its token pairs. Sending each text's pairs to the counts would shuffle
more than the texts. So the texts are aligned in blocks of bounded size: a block lists its distinct pairs once, the
list is joined with the counts, and the answers return to the block, whose texts refer to the list by number.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.tables import settled

#: Variables in a path are filled in where the file is read, in the task.
BYTES_50K = "$TOKENIZER_DIR/byte_bpe_50k.json"
PIECES_32K = "$TOKENIZER_DIR/piece_bpe_32k.model"
#: A block is full at so many links; its list of pairs is never longer than that plus one text's.
BLOCK_LINKS = 1 << 21
_PART = 1 << 20
_ROWS = 100
#: Neither tokenizer joins anything across a single space between two of these characters.
_CUT = re.compile("(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    own = [b for b in range(256) if 33 <= b < 127 or b > 160 and b != 173]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer, A, and a SentencePiece model, B, that puts a space in front of each text."""

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(os.path.expandvars(a_file))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.expandvars(b_file))
        byte_of, ids = _byte_of_character(), range(self.a.get_vocab_size())
        a_bytes = [bytes(byte_of.get(c, 0) for c in self.a.id_to_token(i)) for i in ids]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.bytes = [np.array([*x, None], object)[:-1] for x in (a_bytes, b_bytes)]
        self.sizes = [np.array([len(t) for t in x], np.int64) for x in (a_bytes, b_bytes)]
        self.inner = [np.array([f"{i}," for i in range(len(x))], object) for x in (a_bytes, b_bytes)]
        self.final = [np.array([f"{i}{mark}" for i in range(len(x))], object) for x, mark in ((a_bytes, "|"), (b_bytes, ";"))]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids that A and B give each text. A very long text is cut where both tokenizers cut it anyway."""
        parts, owner = [], []
        for n, text in enumerate(texts):
            begin = 0
            while cut := _CUT.search(text, begin + _PART):
                parts.append(text[begin : cut.start()])
                begin = cut.end()
            parts.append(text[begin:])
            owner += [n] * (len(parts) - len(owner))
        a = (x.ids for x in self.a.encode_batch_fast([" " + p for p in parts], add_special_tokens=False))
        b = self.b.encode(parts, num_threads=1)
        for _, own in groupby(zip(owner, a, b), key=lambda x: x[0]):
            own = list(own)
            yield tuple(np.concatenate([np.array(x[side], np.int64) for x in own]) for side in (1, 2))

    def align(self, text: str, ids: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int, str] | None:
        """The linked pairs (A's id in the high half), the number of groups and the digest of the groups.

        None if the tokens of A or B do not give the text back.
        """
        spaced = b" " + text.encode()
        if any(b"".join(self.bytes[side][ids[side]].tolist()) != spaced for side in (0, 1)):
            return None
        ends = [np.cumsum(self.sizes[side][ids[side]]) for side in (0, 1)]
        # Between two neighbouring ends, of A or B, lies the overlap of exactly one A token with one B token.
        overlaps = np.union1d(*ends)
        pairs = ids[0][np.searchsorted(ends[0], overlaps)] << 32 | ids[1][np.searchsorted(ends[1], overlaps)]
        shared = np.intersect1d(*ends, assume_unique=True)
        names, places = [], []
        for side in (0, 1):
            group = np.searchsorted(shared, ends[side])
            names.append(np.where(shared[group] == ends[side], self.final[side][ids[side]], self.inner[side][ids[side]]))
            places.append(2 * group + side)
        written = "".join(np.concatenate(names)[np.argsort(np.concatenate(places), kind="stable")].tolist())
        return pairs, len(shared), hashlib.sha256(written[:-1].encode()).hexdigest()


@lru_cache(1)
def tokenizer_pair(a_file: str, b_file: str) -> TokenizerPair:
    """The tokenizers of a Python process, loaded once and not for each task."""
    return TokenizerPair(a_file, b_file)


#: A row is either one of a block's distinct pairs, with its number in the block, or a text.
_ALIGNED = pa.schema(
    {"block": pa.int64(), "number": pa.int32(), "pair": pa.int64(), "links": pa.int64(), "text_key": pa.binary()}
    | {k: pa.int64() for k in _MEASURES}
    | {"groups_sha256": pa.string(), "numbers": pa.binary(), "times": pa.binary()}
)
_ALIGNED_SQL = (
    "block long, number int, pair long, links long, text_key binary, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, numbers binary, times binary"
)


def _rows(**columns) -> pa.RecordBatch:
    size = max(len(v) for v in columns.values() if not isinstance(v, int))
    filled = {k: [v] * size if isinstance(v, int) else v for k, v in columns.items()}
    return pa.RecordBatch.from_arrays([pa.array(filled[f.name], f.type) if f.name in filled else pa.nulls(size, f.type) for f in _ALIGNED], schema=_ALIGNED)


def _align(a_file: str, b_file: str, block_links: int):
    """Align distinct texts, block by block; a block's texts are held until its list of pairs is known."""

    def close(block: int, texts: list[tuple], found: list[np.ndarray], times: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pairs, numbers = np.unique(np.concatenate(found), return_inverse=True)
        copies = np.repeat([t[0] for t in texts], [len(x) for x in found])
        links = np.zeros(len(pairs), np.int64)
        np.add.at(links, numbers, np.concatenate(times) * copies)
        yield _rows(block=block, number=np.arange(len(pairs), dtype=np.int32), pair=pairs, links=links)
        own = np.split(numbers.astype(np.int32), np.cumsum([len(x) for x in found])[:-1])
        columns = dict(zip(("text_key", *_MEASURES, "groups_sha256"), zip(*[t[1:] for t in texts])))
        yield _rows(block=block, numbers=[x.tobytes() for x in own], times=[x.astype(np.int32).tobytes() for x in times], **columns)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        block = TaskContext.get().partitionId() << 32
        texts, found, times, size = [], [], [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(first, _ROWS)
                some = rows.column(0).to_pylist()
                for text, copies, ids in zip(some, rows.column(1).to_pylist(), pair.encode(some)):
                    aligned = pair.align(text, ids)
                    if aligned is None:
                        continue
                    pairs, groups, digest = aligned
                    distinct, counts = np.unique(pairs, return_counts=True)
                    found.append(distinct)
                    times.append(counts)
                    texts.append((copies, hashlib.sha256(text.encode()).digest(), len(ids[0]), len(ids[1]), groups, len(pairs), digest))
                    size += len(pairs)
                    if size >= block_links:
                        yield from close(block, texts, found, times)
                        block += 1
                        texts, found, times, size = [], [], [], 0
        if texts:
            yield from close(block, texts, found, times)

    return align


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block, a block's answered pairs before its texts."""
    block, answers, counts, best = None, [], None, None
    for batch in batches:
        blocks, is_text = batch["block"].to_numpy(), ~np.asarray(batch["text_key"].is_null())
        edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_text.astype(np.int8)) != 0)) + 1
        for begin, end in zip([0, *edges], [*edges, batch.num_rows]):
            rows = batch.slice(begin, end - begin)
            if blocks[begin] != block:
                block, answers, counts = blocks[begin], [], None
            if not is_text[begin]:
                answers.append([rows[k].to_numpy(zero_copy_only=False) for k in ("number", "links", "best")])
                continue
            if counts is None:
                number, links, highest = (np.concatenate(x) for x in zip(*answers))
                counts, best = np.empty(len(number), np.int64), np.empty(len(number), bool)
                counts[number], best[number] = links, highest
            sums, n_best = [], []
            for numbers, times in zip(rows["numbers"], rows["times"]):
                numbers, times = np.frombuffer(numbers.as_buffer(), np.int32), np.frombuffer(times.as_buffer(), np.int32).astype(np.int64)
                sums.append(int((counts[numbers] * times).sum()))
                n_best.append(int(times[best[numbers]].sum()))
            kept = rows.select(["text_key", *_MEASURES, "groups_sha256"])
            yield kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def align_distinct_texts(docs: DataFrame, a_file: str, b_file: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Encode and align each distinct text of ``docs`` (``text``) once, see ``_ALIGNED`` for the stored rows."""
    distinct = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return settled(distinct.mapInArrow(_align(a_file, b_file, block_links), _ALIGNED_SQL))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair (``pair``, ``links``), and whether its B token has none with more (``best``)."""
    counts = settled(aligned.filter("pair IS NOT NULL").groupBy("pair").agg(F.sum("links").alias("links")))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("highest"))
    return counts.withColumn("b_id", b_id).join(highest, "b_id").select("pair", "links", (F.col("links") == F.col("highest")).alias("best"))


def token_alignment(
    docs: DataFrame,
    a_file: str = BYTES_50K,
    b_file: str = PIECES_32K,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) with those of a SentencePiece model (B) in every document.

    Both encode the text with a space in front and without special tokens. Tokens whose bytes overlap are linked;
    places where tokens of both end cut the text into groups. Returns one row per document: the id, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links to the A token that the corpus most often links with
    that B token, ties included), ``count_sum`` (over the links, how often the corpus links the same two tokens) and
    ``groups_sha256``, a digest of the groups, written as A's ids, a bar, B's ids and a semicolon between groups.

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have zeros and an empty
    digest. Repeated rows and rows without an id count and give a row each. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = align_distinct_texts(docs, a_file, b_file, block_links)
    answers = aligned.filter("pair IS NOT NULL").select("block", "number", "pair").join(pair_counts(aligned), "pair").drop("pair")
    texts = aligned.filter("pair IS NULL").drop("number", "pair", "links")
    blocks = answers.unionByName(texts, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("text_key").asc_nulls_first())
    measured = blocks.mapInArrow(_measure, "text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")

    numbers = [*_MEASURES, "n_best", "count_sum"]
    empty = docs.filter("text IS NULL OR text = ''").select("id", *[F.lit(0).cast("long").alias(k) for k in numbers], F.lit("").alias("groups_sha256"))
    keyed = docs.filter("text <> ''").select("id", F.unhex(F.sha2("text", 256)).alias("text_key"))
    known = keyed.join(settled(measured), "text_key", "left").select(
        "id", *[F.coalesce(k, F.lit(0)).alias(k) for k in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
    return known.unionByName(empty).withColumnRenamed("id", id_col)


def token_alignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of how the two tokenizers cut each document."""
    return token_alignment(spark.read.parquet(f"{source_dir}/documents.parquet"))
