"""Exact token counts at every prefix of a text.

How many tokens fit a budget, or where to cut a text, cannot be read off the tokens of the whole text: a cut
changes the tokens before it. Encoding every prefix anew would cost the square of the length. Instead a dynamic
programme finds each prefix's last token. A row of pieces is what byte-pair encoding gives exactly when each two
neighbours, encoded on their own, stay those two pieces. So the last token of a prefix is the one piece that ends
there and stands beside the last token of the shorter prefix, and the count is that prefix's count plus one.

No piece reaches from one word into the next, so every distinct word is worked out once and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a space in the pieces of a SentencePiece model.
SPACE = "▁"
#: Variables in a path are filled in where the file is read, in the task.
PIECES_32K = "$TOKENIZER_DIR/piece_bpe_32k.model"
REMEMBERED = 1 << 18
_NEIGHBOURS = 1 << 19
_STRETCH = 1 << 20
_ROWS = 100


class PrefixCounter:
    """Counts the tokens of every prefix as a SentencePiece BPE model gives them, without begin and end tokens.

    The model must leave texts as they are but for a space put in front, fall back to bytes, have no pieces added
    by a user and none that continues behind a word's end.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.path.expandvars(model_file))
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = ["", *map(model.id_to_piece, ids)]
        self.scores = dict(zip(self.pieces[1:], map(model.get_score, ids)))
        #: A piece's place in ``pieces``; 0 stands for no piece.
        self.numbers = {piece: n for n, piece in enumerate(self.pieces) if n}
        self.lengths = list(map(len, self.pieces))
        self.longest = max(self.lengths)
        self.neighbours: dict[tuple[int, int], bool] = {}
        #: Neighbouring characters inside a piece; between any others, no piece ever joins a text.
        self.joins = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        joined = set("".join(self.joins)) | {SPACE}
        lonely = "".join(re.escape(piece) for piece in self.scores if len(piece) == 1 and piece not in joined)
        self.words = re.compile(f"[{lonely}]|{SPACE}*[^{SPACE}{lonely}]+|{SPACE}+" if lonely else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.part_steps = lru_cache(REMEMBERED)(self.part_steps)
        self.word_steps = lru_cache(REMEMBERED)(self.word_steps)

    def stays(self, left: str, right: str) -> bool:
        """Whether the text of two neighbouring pieces is encoded as these two; ``left`` may be empty."""
        parts = [*left, *right]
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([left, right] if left else [right])

    def stand_together(self, left: int, right: int | None) -> bool:
        """``stays`` for two numbers of pieces, remembered."""
        if right is None:
            return False
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= _NEIGHBOURS:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self.stays(self.pieces[left], self.pieces[right])
        return known

    def part_steps(self, part: str) -> bytes:
        """By how much each character changes the count, as 16-bit numbers."""
        number, neighbours = self.numbers.get, self.neighbours.get
        last, counts = [0], [0]
        for end in range(1, len(part) + 1):
            start = end - 1 - self.lengths[last[-1]]  # most often the last piece goes on
            piece = number(part[start:end])
            if not (neighbours((last[start], piece)) or self.stand_together(last[start], piece)):
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    piece = number(part[start:end])
                    if piece and (neighbours((last[start], piece)) or self.stand_together(last[start], piece)):
                        break
                else:  # a character without a piece: one token for each of its bytes, and nothing joins it
                    last.append(0)
                    counts.append(counts[-1] + len(part[end - 1].encode()))
                    continue
            last.append(piece)
            counts.append(counts[start] + 1)
        return array("h", [b - a for a, b in zip(counts, counts[1:])]).tobytes()

    def word_steps(self, word: str) -> bytes:
        """``part_steps`` of a word, cut where no piece joins its characters."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joins]
        return b"".join([self.part_steps(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)])])

    def steps(self, text: str) -> np.ndarray:
        """By how much each character of a text changes the count; the sum over a prefix is its number of tokens."""
        if not text:
            return np.empty(0, np.int16)
        text = SPACE + text.replace(" ", SPACE)
        parts, begin = [], 0
        while begin < len(text):
            end = text.find(SPACE, begin + _STRETCH)
            while end > 0 and text[end - 1] == SPACE:
                end -= 1
            end = end if end > begin else len(text)
            parts.append(b"".join(map(self.word_steps, self.words.findall(text, begin, end))))
            begin = end
        steps = np.frombuffer(b"".join(parts), np.int16)
        return np.append(steps[0] + steps[1], steps[2:]).astype(np.int16)


@lru_cache(1)
def prefix_counter(model_file: str) -> PrefixCounter:
    """The counter of a Python process, which keeps what it remembers from task to task."""
    return PrefixCounter(model_file)


def _count(model_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model_file)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(first, _ROWS)
                sizes = pc.fill_null(pc.binary_length(rows.column(1)), 0).cast(pa.int64())
                steps = [counter.steps(text or "") for text in rows.column(1).to_pylist()]
                totals = pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64())
                packed = pa.array([s.tobytes() for s in steps], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), sizes, totals, packed], ["id", "n_bytes", "n_tokens", "steps"])

    return count


def prefix_token_counts(docs: DataFrame, model_file: str = PIECES_32K, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token counts of whole texts and of all their prefixes.

    Returns one row per document: the id (a long), ``n_bytes`` in UTF-8, ``n_tokens`` and ``steps``, by how much each character changes
    the count, as 16-bit numbers in a binary column (a longer prefix can have fewer tokens). Store the table to answer
    questions about budgets later, see ``longest_prefixes``. A null text counts as empty and has no tokens.
    Repeated rows and rows without an id give a row each. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_count(model_file), "id long, n_bytes long, n_tokens long, steps binary").withColumnRenamed("id", id_col)


def _fit(budget: int):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting = []
            for steps in batch.column("steps"):
                within = np.flatnonzero(np.cumsum(np.frombuffer(steps.as_buffer(), np.int16), dtype=np.int64) <= budget)
                fitting.append(int(within[-1]) + 1 if len(within) else 0)
            kept = batch.drop_columns(["steps"])
            yield kept.append_column("n_chars_fit", pa.array(fitting, pa.int64()))

    return fit


def longest_prefixes(counted: DataFrame, budget: int) -> DataFrame:
    """Where to cut each text so that at most ``budget`` tokens are left, from the rows of ``prefix_token_counts``.

    Replaces ``steps`` with ``n_chars_fit``, the length in characters of the longest prefix that fits. Nothing is
    encoded again.
    """
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema.fields if f.name != "steps"]
    return counted.mapInArrow(_fit(budget), ", ".join([*columns, "n_chars_fit long"]))


def token_count_report(spark: SparkSession, source_dir: str, limit: int = 4096) -> DataFrame:
    """Size of each document in bytes and tokens, whether it is over the limit, and how many characters are within."""
    counted = longest_prefixes(prefix_token_counts(spark.read.parquet(f"{source_dir}/documents.parquet")), limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_chars_fit")
