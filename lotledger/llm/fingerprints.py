"""Fingerprints of words and of runs of words or bytes, for many texts at once.

The functions work on the buffers of an Arrow text column, so one call covers
every text of a chunk and no Python code runs per text. A sequence is hashed
as a polynomial modulo 2^64; with running sums, the fingerprint of any stretch
of it costs two lookups. Every value depends on the content alone, never on
the chunk, the task or the position, so tasks agree without talking.

Modulo 2^64, some sequences of about a thousand values collide for every factor.
Stretches of a few hundred values are safe from that; words, which can have any
length, are hashed with a cryptographic digest when they are long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Words of more bytes get a digest of their own.
LONG_WORD = 32
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_LOW_32 = np.uint64(0xFFFFFFFF)

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: The word separators: space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into chunks of about ``limit`` bytes: first row, row behind the last, UTF-8 bytes, offsets.

    A text is never cut; one longer than ``limit`` is a chunk of its own. A null text has no bytes.
    """
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        tables = []
        for factor in (_FACTOR, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``stretch`` reads the fingerprint of any stretch of ``values``."""
    powers, _ = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the stretches from ``start`` up to, not including, ``end``."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def grams(values: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` values from each position on."""
    count = max(0, len(values) - length + 1)
    sums = running_sums(values)
    _, inverse = _power_tables(len(sums))
    return mix((sums[length : length + count] - sums[:count]) * inverse[:count])


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one entry more than texts)."""
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint for each word."""
    values = stretch(running_sums(BYTE_VALUES[data]), starts, ends)
    for word in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(data[starts[word] : ends[word]], digest_size=8).digest()
        values[word] = int.from_bytes(digest, "little")
    return values


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def anchors(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Give every window of ``window`` values an anchor: the gram inside it with the least fingerprint.

    Equal windows have equal anchors at the same place. Neighbouring windows mostly share theirs; each
    run of such windows is one entry: ``first`` and ``last`` window, the anchor's fingerprint ``gram``,
    and ``context``, the fingerprint of all that the run's windows cover and where the anchor lies in it.
    """
    count = len(values) - window + 1
    if count <= 0:
        return {"first": np.empty(0, np.int64), "last": np.empty(0, np.int64)} | {k: np.empty(0, np.uint64) for k in ("gram", "context")}
    found = grams(values, gram)
    ranked = (found & ~_LOW_32) | np.arange(len(found), dtype=np.uint64)
    pick = (sliding_minimum(ranked, window - gram + 1) & _LOW_32).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    whole = np.flatnonzero(np.arange(window, window + count) <= ends)
    pick = pick[whole]
    new = np.ones(len(whole), bool)
    new[1:] = pick[1:] != pick[:-1]
    at = np.flatnonzero(new)
    first, last = whole[at], whole[np.append(at[1:], len(whole)) - 1] if len(at) else whole[at]
    place = pick[at]
    shape = ((place - first).astype(np.uint64) << np.uint64(32)) | (last - first).astype(np.uint64)
    context = mix(stretch(running_sums(values), first, last + window) ^ mix(shape + np.uint64(1)))
    return {"first": first, "last": last, "gram": found[place], "context": context}
