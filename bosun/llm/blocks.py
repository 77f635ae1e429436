"""Texts in blocks, each of which gets the corpus-wide values of its own keys only.

A value for every key of a corpus (a pair of tokens, a run of letters) can be a table too large for
one task. A block of texts holds few of these keys, so only those are sent to it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.llm.plans import limit_batches

BLOCK_BYTES = 12 << 20


def in_blocks(texts: DataFrame) -> DataFrame:
    """Adds `block`. Blocks have about BLOCK_BYTES of text and depend on `doc_id` and `text` alone."""
    limit_batches()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))


def different(keys: np.ndarray) -> np.ndarray:
    """Different keys in ascending order, found by sorting, which for many keys takes less time than hashing."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]


def sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order and the sum of the counts of each."""
    key, count = np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return key[first], np.add.reduceat(count, first) if len(first) else count


class Lookup:
    """The values of many 64-bit keys from a list of different keys; 0 for keys that aren't in it."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 2).bit_length())
        self.keys, self.values = np.zeros(1 << self.bits, np.int64), np.zeros(1 << self.bits, values.dtype)
        taken = np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = taken[slot] < 0
            taken[slot[free]] = left[free]
            wrong = taken[slot] != left
            left, slot = left[wrong], self._after(slot[wrong])
        full = taken >= 0
        self.keys[full], self.values[full] = keys[taken[full]], values[taken[full]]
        self.free = ~full

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def _after(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & (len(self.keys) - 1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        out = self.values[slot]
        wrong = np.flatnonzero(self.keys[slot] != keys)
        slot, keys = slot[wrong], keys[wrong]
        while len(wrong):
            on = ~self.free[slot]
            out[wrong[~on]] = 0
            wrong, slot, keys = wrong[on], self._after(slot[on]), keys[on]
            out[wrong] = self.values[slot]
            other = self.keys[slot] != keys
            wrong, slot, keys = wrong[other], slot[other], keys[other]
        return out


def numbers(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """A column without nulls as an array."""
    values = table.column(column)
    return (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values).to_numpy(zero_copy_only=False)
