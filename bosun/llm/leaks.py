"""Finds benchmark passages in training documents, also with some words exchanged.

Twelve neighbouring words are cut into four parts of three. A mask looks at two parts and
ignores the other six words; there are six masks. Two exchanged words spoil two parts at most,
so some mask sees only equal words. Where masked hashes of a benchmark item and a document
meet, the full twelve words are compared. Items of five to eleven words are looked for as a whole:
they are cut into three parts, and one word may be exchanged. Shorter items occur by chance within
other sentences, so they count only where they stand alone, word for word.

Scripts that put no spaces between words count by character."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.plans import limit_batches
from bosun.llm.text import PUNCTUATION, Chunk, Words, chunks, find_words, hash_ngrams, hash_words, mix, within_rows

SPAN, EXCHANGED = 12, 2
LEAST_WORDS = 5
BLOCK_WORDS = 100_000
#: Thai to Tibetan, Burmese, Khmer, Japanese kana, and Chinese characters: first and last code point.
_UNSPACED = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
             (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
#: Punctuation of these scripts, and full-width forms of that in ASCII.
_MARKS = [(0x3000, 0x3004), (0x3008, 0x3020), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Items(NamedTuple):
    """Benchmark items: ids, the hashes of all words, where each item's begin, and every masked
    hash in order with the word that it begins at and the number of words it covers."""
    ids: list
    words: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    spans: np.ndarray


def _spaced(chunk: Chunk) -> Chunk:
    """The texts with spaces around each character of a script that has none, and line ends instead of its punctuation."""
    data = chunk.data
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return chunk
    size = np.where(data[at] >= 0xF0, 4, 3)
    code = (data[at] & np.where(size == 4, 7, 15)).astype(np.int64)
    for i in range(1, 4):
        code = np.where(i < size, code << 6 | data[np.minimum(at + i, len(data) - 1)] & 63, code)
    within = lambda ranges: np.any([(code >= a) & (code <= b) for a, b in ranges], 0)
    marks, alone = at[within(_MARKS)], within(_UNSPACED) & ~within(_MARKS)
    data = data.copy()
    for i in range(3):
        data[marks + i] = 10
    edges = np.sort(np.concatenate([at[alone], (at + size)[alone]]))
    return chunk._replace(data=np.insert(data, edges, 32), offsets=chunk.offsets + np.searchsorted(edges, chunk.offsets))


def _hashed(chunk: Chunk):
    words = find_words(chunk, PUNCTUATION)
    return words, hash_words(chunk, words, lower=True, separators=PUNCTUATION)


def _opens_sentence(chunk: Chunk, words: Words) -> np.ndarray:
    """Whether a sentence, line or text begins with each word; one more for the end."""
    rows, ends = words.rows(), np.concatenate([[0], np.cumsum(_ENDS[chunk.data])])[words.start]
    opens = np.ones(len(rows) + 1, bool)
    opens[1:-1] = (rows[1:] != rows[:-1]) | (ends[1:] != ends[:-1])
    return opens


def _exchanged(span: int) -> int:
    """How many of so many words may differ."""
    return EXCHANGED if span == SPAN else int(span >= LEAST_WORDS)


def _masked(hashes: np.ndarray, span: int = SPAN):
    """For each mask, a hash for each place where `span` words begin."""
    parts, n = _exchanged(span) + 2, max(0, len(hashes) - span + 1)
    edges = [span * p // parts for p in range(parts + 1)]
    grams = {size: hash_ngrams(hashes, size) for size in set(np.diff(edges).tolist())}
    for number, mask in enumerate(combinations(range(parts), 2)):
        out = np.full(n, number + 1, np.uint64)
        for p in mask:
            out = mix(out) + grams[edges[p + 1] - edges[p]][edges[p]:edges[p] + n]
        yield out


def index_items(rows: list, least: int = 1) -> Items:
    """`rows` has pairs (item_id, text). Items of fewer than twelve words must occur in full,
    but for one word; those of fewer than five, word for word. Those of fewer than `least` are left out."""
    words, size, at = [np.zeros(0, np.uint64)], [0], [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for _, text in rows:
        for chunk in chunks(pa.array([text], pa.string())):
            _, own = _hashed(_spaced(chunk))
            begin = sum(size)
            if len(own) >= least:
                span = min(SPAN, len(own))
                at += [(h, begin + np.arange(len(h)), np.full(len(h), span)) for h in _masked(own, span)]
            words.append(own)
            size.append(len(own))
    hashes, starts, spans = (np.concatenate(x) for x in zip(*at))
    order = np.argsort(hashes, kind="stable")
    return Items([i for i, _ in rows], np.concatenate(words), np.cumsum(size), hashes[order], starts[order], spans[order])


def _meet(items: Items, rare: np.ndarray, chunk: Chunk):
    """(text, item, number of its words that lie in matches) for each text and item that overlap."""
    chunk = _spaced(chunk)
    words, hashes = _hashed(chunk)
    rows = words.rows()
    found = []
    for span in {SPAN, *np.unique(items.spans).tolist()}:
        inside = within_rows(words, span)
        for masked in _masked(hashes, span):
            at = np.flatnonzero(rare[(masked & np.uint64(len(rare) - 1)).astype(np.int64)] & inside)
            first, last = (np.searchsorted(items.hashes, masked[at], side) for side in ("left", "right"))
            count = last - first
            at, first = np.repeat(at, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            same = np.zeros(len(at), np.int64)
            for i in range(span):
                same += hashes[at + i] == items.words[np.minimum(items.starts[first] + i, len(items.words) - 1)]
            good = (items.spans[first] == span) & (same >= span - _exchanged(span))
            if span < LEAST_WORDS:
                opens = _opens_sentence(chunk, words)
                good &= opens[at] & opens[at + span]
            item = np.searchsorted(items.bounds, items.starts[first[good]], "right") - 1
            found.append(np.stack([rows[at[good]], item, at[good], at[good] + span], 1))
    found = np.unique(np.concatenate(found), axis=0)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    covered = found[:, 3] - found[:, 2]
    covered[1:] -= np.where(new[1:], 0, np.maximum(0, found[:-1, 3] - found[1:, 2]))
    starts = np.flatnonzero(new)
    return found[starts, 0], found[starts, 1], np.add.reduceat(covered, starts) if len(starts) else covered


def overlaps(text: Column, items: Items) -> Column:
    """The items that a text overlaps with, as an array of `item_id` and `n_words`; null overlaps with none."""
    limit_batches()
    bits = max(16, int(32 * len(items.hashes)).bit_length())

    @F.arrow_udf("array<struct<item_id: long, n_words: long>>")
    def find(texts: pa.Array) -> pa.Array:
        rare = np.zeros(1 << bits, bool)
        rare[(items.hashes & np.uint64(len(rare) - 1)).astype(np.int64)] = True
        rows, ids, covered = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
        for chunk in chunks(texts):
            row, item, count = _meet(items, rare, chunk)
            rows.append(row + chunk.first)
            ids += [items.ids[i] for i in item]
            covered.append(count)
        offsets = np.searchsorted(np.concatenate(rows), np.arange(len(texts) + 1))
        values = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(covered))], ["item_id", "n_words"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return find(text)


def benchmark_blocks(benchmark: DataFrame, least: int = 1) -> list[Items]:
    """The benchmark in blocks of about BLOCK_WORDS words, one block after another.

    Every task needs all items of a block. A larger benchmark has more blocks, not larger ones,
    and documents are read once for each."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) / 5 + 1
    blocks = max(1, int(-(-(benchmark.agg(F.sum(size)).first()[0] or 0) // BLOCK_WORDS)))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    rows = lambda b: sorted(map(tuple, benchmark.where(block == b).select("item_id", "text").distinct().collect()), key=str)
    return [index_items(rows(b), least) for b in range(blocks)]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document that overlaps with a benchmark item: `doc_id`, `item_id` and how many of its words match.

    Words are runs of letters and digits, or single characters of scripts without spaces; a to z and
    A to Z are alike. Items of fewer than LEAST_WORDS words count where they make up a whole sentence, line or text; items
    without words occur nowhere. A document row gives one row for each item; clean documents give none."""
    found = None
    for items in benchmark_blocks(benchmark):
        rows = documents.select("doc_id", F.inline(overlaps(F.col("text"), items)))
        found = rows if found is None else found.union(rows)
    return found


def leaked_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns.

    A sentence of fewer than LEAST_WORDS words that a document shares with the benchmark, such as a
    bare "yes", is no reason to drop it; `find_leaks` reports these."""
    for items in benchmark_blocks(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), LEAST_WORDS):
        docs = docs.where(F.size(overlaps(F.col("text"), items)) == 0)
    return docs
