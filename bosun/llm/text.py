"""Words, hashes and n-grams of whole columns of text, worked on as byte arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Everything here works on the UTF-8 bytes that Arrow hands to a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Chunk(NamedTuple):
    """Some neighbouring texts: their first and last row, their bytes and where each begins."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """First byte and end of each word, and the range of words of each text."""
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cuts a column into runs of whole texts of about `limit` bytes; a longer text stands alone.
    Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(chunk: Chunk, separators: np.ndarray = SPACE) -> Words:
    data, offsets = chunk.data, chunk.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:] = ~inside[:-1]
    closes[:-1] = ~inside[1:]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    start = np.flatnonzero(inside & opens)
    return Words(start, np.flatnonzero(inside & closes) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that each bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(data: np.ndarray, first: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each run of bytes that begins at `first` (from 0) and ends where the next begins.
    `values` has an odd number for each byte, or 0 for bytes that don't count."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE), dtype=np.uint64)
    return mix(np.add.reduceat(values[data] * powers[place], first))


def hash_words(chunk: Chunk, words: Words, lower: bool = False, separators: np.ndarray = SPACE) -> np.ndarray:
    """A 64-bit hash of each word; with `lower`, A-Z count as a-z."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    values = np.where(separators, np.uint64(0), _LOWER_VALUES if lower else _BYTE_VALUES)
    return hash_runs(chunk.data[words.start[0]:], words.start - words.start[0], values)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every n neighbouring values."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n if len(out) else 0):
        out = out * _BASE + hashes[i:len(out) + i]
    return mix(out)


def within_rows(words: Words, n: int) -> np.ndarray:
    """For each place where n words begin: whether they all lie in one text."""
    rows = words.rows()
    return rows[:max(0, len(rows) - n + 1)] == rows[n - 1:]
