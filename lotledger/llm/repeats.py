"""Find every window of a fixed length that occurs more than once in a corpus.

A window is ``window`` consecutive units (bytes or words) of one text. Hashing
each window and grouping the hashes would shuffle many times the corpus, so
the work is done in steps that each keep only what may still repeat:

1. Rolling-hash anchors cut every text into overlapping phrases: all windows
   that share an anchor (``fingerprints.anchors``). A phrase's fingerprint and
   place are a short row. Equal windows have equal anchors.
2. Phrases whose anchor occurs nowhere else hold no repeated window. They are
   dropped by a join on the anchors.
3. Phrases that occur more than once, as a whole, repeat in full.
4. The others share an anchor with different phrases: they lie at the edges of
   a repeated passage. Only their windows are compared one by one, and each
   distinct phrase once, however many documents hold it. The windows of one
   anchor are sorted by fingerprint, so equal ones meet.

An anchor with very many phrases is dealt out over several tasks by the
windows' fingerprints, which keeps equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm import fingerprints as fp
from lotledger.llm.tables import settled

#: Phrases of one anchor that a task compares together; an anchor with more is dealt out.
PHRASES_PER_PART = 20_000
_PRINTS_PER_STEP = 1 << 20


def units(kind: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value for each byte or word of a chunk of texts, and each text's first one."""
    if kind == "byte":
        return fp.BYTE_VALUES[data], offsets
    starts, ends, first_words = fp.word_bounds(data, offsets)
    return fp.word_values(data, starts, ends), first_words


def _find_phrases(kind: str, window: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in fp.text_chunks(batch.column(1)):
                values, begins = units(kind, data, offsets)
                found = fp.anchors(values, begins, window, gram)
                text = np.searchsorted(begins, found["first"], "right") - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": found["gram"].view(np.int64),
                        "phrase": found["context"].view(np.int64),
                        "id": ids[row:end][text],
                        "first": (found["first"] - begins[text]).astype(np.int32),
                        "last": (found["last"] - begins[text]).astype(np.int32),
                    }
                )

    return find


def _window_prints(kind: str, window: int):
    """The fingerprints of the windows of each listed phrase, dealt into as many parts as its anchor needs."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = batch.column(2)
            for row, end, data, offsets in fp.text_chunks(batch.column(1)):
                values, begins = units(kind, data, offsets)
                hashed = fp.grams(values, window)
                out: dict[str, list] = {k: [] for k in _PRINTS.names}
                ids = batch.column(0).slice(row, end - row).to_pylist()
                for doc, begin, listed in zip(ids, begins, phrases.slice(row, end - row).to_pylist()):
                    for x in listed:
                        own = hashed[begin + x["first"] : begin + x["last"] + 1]
                        part = own % np.uint64(x["parts"])
                        for p in np.unique(part) if x["parts"] > 1 else [0]:
                            here = np.flatnonzero(part == p)
                            places = here.astype(np.int32).tobytes() if x["parts"] > 1 else None
                            for k, v in zip(out, (x["anchor"], int(p), doc, x["copies"], x["first"], places, own[here].tobytes())):
                                out[k].append(v)
                yield pa.RecordBatch.from_pydict(out, schema=_PRINTS)

    return prints


#: ``prints`` are those of consecutive windows from ``first`` on, unless ``places`` says which (32-bit steps from ``first``).
_PRINTS = pa.schema({"anchor": pa.int64(), "part": pa.int32(), "id": pa.int64(), "copies": pa.int32(), "first": pa.int32(), "places": pa.binary(), "prints": pa.binary()})


def _repeated_starts(rows: pa.Table) -> pa.RecordBatch:
    """Of phrases that occur once, the runs of windows that also occur in another phrase of their anchor."""
    packed, places = rows["prints"].to_pylist(), rows["places"].to_pylist()
    prints = np.frombuffer(b"".join(packed), np.uint64)
    sizes = np.array([len(x) // 8 for x in packed], np.int64)
    spread = lambda k: np.repeat(rows[k].to_numpy(), sizes)
    steps = np.arange(len(prints), dtype=np.int32) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int32)
    steps[np.repeat([x is not None for x in places], sizes)] = np.frombuffer(b"".join(x for x in places if x is not None), np.int32)
    starts = spread("first") + steps
    keys = prints ^ fp.mix(spread("anchor").view(np.uint64))
    _, which = np.unique(keys, return_inverse=True)
    copies = spread("copies")
    again = (np.bincount(which, weights=copies)[which] > 1) & (copies == 1)
    phrase, at = np.repeat(np.arange(len(sizes)), sizes)[again], starts[again]
    new = np.ones(len(at), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at))[: len(begin)] - 1
    return pa.RecordBatch.from_pydict({"id": rows["id"].to_numpy()[phrase[begin]], "first": at[begin], "last": at[last]})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor and part; each group is compared as a whole, small ones together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes // 8
        if size < _PRINTS_PER_STEP:
            continue
        rows = pa.Table.from_batches(held)
        anchor, part = rows["anchor"].to_numpy(), rows["part"].to_numpy()
        whole = int(np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))[-1]) + 1 if (anchor[0], part[0]) != (anchor[-1], part[-1]) else 0
        if whole:
            yield _repeated_starts(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held) // 8
    if held:
        yield _repeated_starts(pa.Table.from_batches(held))


def repeated_windows(docs: DataFrame, kind: str, window: int, gram: int) -> DataFrame:
    """The windows of ``docs`` (``id`` long, ``text`` string) that start anywhere else too.

    Returns ``id`` and ``runs``: runs of such windows by their first and last start, in units from the
    beginning of the text, in no order. Texts without any are absent. ``kind`` is ``byte`` or ``word``;
    ``gram`` is the length of an anchor in units, at most ``window``.
    """
    phrases = docs.mapInArrow(_find_phrases(kind, window, gram), "anchor long, phrase long, id long, first int, last int")
    # Stored first, so that the join reads both sides from plain shuffles, of which Spark can split a hot anchor's.
    shared = settled(phrases.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"))
    held = settled(phrases.join(shared, "anchor"))

    dictionary = settled(held.groupBy("anchor", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("seat")))
    copies = held.join(dictionary.filter("n > 1").select("anchor", "phrase"), ["anchor", "phrase"]).select("id", "first", "last")

    mixed = settled(dictionary.groupBy("anchor").agg(F.count("*").alias("phrases")).filter("phrases > 1"))
    edges = (
        dictionary.join(mixed, "anchor")
        .select(
            "seat.id",
            F.struct(
                "anchor", "seat.first", "seat.last",
                F.least("n", F.lit(2)).cast("int").alias("copies"),
                F.ceil(F.col("phrases") / PHRASES_PER_PART).cast("int").alias("parts"),
            ).alias("phrase"),
        )
        .groupBy("id")
        .agg(F.collect_list("phrase").alias("phrases"))
    )
    prints = docs.join(edges, "id").select("id", "text", "phrases").mapInArrow(_window_prints(kind, window), "anchor long, part int, id long, copies int, first int, places binary, prints binary")
    compared = prints.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(_compare, "id long, first int, last int")
    return copies.unionByName(compared).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def covered(runs: list[dict], window: int, length: int) -> np.ndarray:
    """Which of a text's ``length`` units lie in a window of ``runs``."""
    steps = np.zeros(length + 1, np.int32)
    if runs:
        np.add.at(steps, [r["first"] for r in runs], 1)
        np.add.at(steps, [r["last"] + window for r in runs], -1)
    return np.cumsum(steps[:-1]) > 0
