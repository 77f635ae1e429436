"""How likely texts are under a language model of the corpus: context-tree weighting over bytes.

The model reads a text as its words in lower case, each followed by a space, and an end mark. Each
byte is eight yes-or-no decisions. For every decision and every context of zero to DEPTH preceding
bytes, the Krichevsky-Trofimov estimate follows from two counts. A context's estimate is mixed with
those of the longer contexts that end in it; the weight is what each of them would have needed to
code the training texts. So no depth has to be chosen: frequent contexts are read at length, rare
ones briefly.

All counts are those of runs of DEPTH + 1 bytes, which Spark sums over the corpus. The tree is worked
out in parts that share the last two bytes of context; only the two levels above, with at most 65,280
decisions, pass through the driver. Texts then look up the runs that they contain (`blocks`)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.blocks import Lookup, different, in_blocks, numbers, sum_by_key
from bosun.llm.labels import id_fold
from bosun.llm.plans import limit_batches
from bosun.llm.text import SPACE, Chunk, chunks, mix
from bosun.session import work_dir

DEPTH = 5
FOLDS, HELD_OUT = 10, 0
TREE_RUNS = 250_000
PENDING_KEYS = 1 << 20
#: Each byte read takes up to a hundred bytes of arrays, so texts are read in small runs.
READ_BYTES = 1 << 18
_END = 10
_FOLDED = np.where(SPACE, 32, np.arange(256)).astype(np.uint8)
_FOLDED[65:91] += 32
_CLOSES = np.isin(np.arange(256), [32, _END])
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)
#: Sums of logarithms are kept in whole steps, so that they don't depend on the order of adding.
_STEPS = 1024.0


def _sequences(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the model reads, and where each text begins. Texts come with ` \\n` at their end."""
    data, ends = chunk.data, chunk.offsets[1:] - 1
    inside = ~SPACE[data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    keep[ends] = True
    folded = _FOLDED[data]
    folded[ends] = _END
    begins = np.concatenate([[0], np.cumsum(np.add.reduceat(keep, chunk.offsets[:-1], dtype=np.int64))])
    return folded[keep], begins[:-1]


def _runs(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each byte, a number made of the DEPTH bytes before it, the nearest first, and itself."""
    padded = np.concatenate([np.full(DEPTH, _END, np.uint8), data]).astype(np.uint32)
    two = padded[1:] << 8 | padded[:-1]
    four = two[2:] << 16 | two[:-2]
    runs = four[1:-1].astype(np.int64) << 16 | (padded[:len(data)] << 8 | padded[DEPTH:])
    size = np.diff(np.append(begins, len(data)))
    for place in range(DEPTH):
        at = begins[size > place] + place
        before = sum(_END << (8 * (DEPTH + 1 - d)) for d in range(place + 1, DEPTH + 1))
        known = (1 << 8 * (DEPTH + 1)) - (1 << 8 * (DEPTH + 1 - place)) | 255
        runs[at] = (runs[at] & known) | before
    return runs


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A negative key for each word and end mark, and where it begins."""
    first = np.flatnonzero(np.concatenate([[True], _CLOSES[data[:-1]]])[:len(data)])
    up, down = _powers(1 << max(18, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:len(data)], dtype=np.uint64)])
    hashes = mix((sums[np.append(first[1:], len(data))] - sums[first]) * down[first])
    return (hashes | np.uint64(1 << 63)).view(np.int64), first


def _all_keys(texts: pa.Array) -> Iterator[tuple[Chunk, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for chunk in chunks(texts, READ_BYTES):
        data, begins = _sequences(chunk)
        yield chunk, begins, _runs(data, begins), *_words(data)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run and word with how often training texts hold it, summed over many texts at a time."""
    keys, counts, pending = [], [], 0
    for batch in batches:
        held_out = numbers(batch, "held_out")
        for chunk, begins, runs, words, first in _all_keys(batch.column("text")):
            learned = ~held_out[chunk.first:chunk.last]
            for key, bounds in ((runs, begins), (words, np.searchsorted(first, begins))):
                use = np.repeat(learned, np.diff(np.append(bounds, len(key))))
                for part, weight in ((key[use], 1), (key[~use], 0)):
                    part, count = np.unique(part, return_counts=True)
                    keys.append(part)
                    counts.append(count * weight)
                    pending += len(part)
            if pending > PENDING_KEYS:
                key, count = sum_by_key(keys, counts)
                keys, counts, pending = [key], [count], len(key)
                if pending > PENDING_KEYS // 2:
                    yield pa.record_batch({"key": key, "n": count})
                    keys, counts, pending = [], [], 0
    key, count = sum_by_key(keys, counts)
    yield pa.record_batch({"key": key, "n": count})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    less, y = np.ones_like(x), x + 8
    for i in range(8):
        less *= x + i
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(less)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many noes and yeses."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _own_share(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """The weight of a context's own estimate beside the longer contexts."""
    return 1 / (1 + np.exp(np.clip(longer - own, -700, 700)))


def _next(zeros, ones, yes):
    """Probability of the next decision."""
    return (np.where(yes, ones, zeros) + 0.5) / (zeros + ones + 1.0)


def _trees(runs: np.ndarray, counts: np.ndarray):
    """For each of the eight decisions: the order of the runs by context, the decisions taken, and from
    DEPTH to two bytes of context where each context begins, its counts, its own share and its log probability."""
    symbol, context = runs & 255, runs >> 8
    for bit in range(8):
        key = (symbol >> (8 - bit) << (8 * DEPTH)) | context
        order = np.argsort(key)
        key, yes = key[order], (symbol[order] >> (7 - bit) & 1).astype(bool)
        ones = counts[order] * yes
        zeros = counts[order] - ones
        levels, inner, total = [], None, None
        for depth in range(DEPTH, 1, -1):
            level = key >> (8 * (DEPTH - depth))
            first = np.flatnonzero(np.concatenate([[True], level[1:] != level[:-1]]))
            a, b = np.add.reduceat(zeros, first), np.add.reduceat(ones, first)
            own = _estimate(a, b)
            if inner is None:
                share, total = np.ones(len(first)), own
            else:
                longer = np.add.reduceat(total, np.searchsorted(inner, first))
                share, total = _own_share(own, longer), np.logaddexp(own, longer) - np.log(2)
            inner = first
            levels.append((first, a, b, share))
        yield bit, key, order, yes, levels, total


def _upper_sums(table: pa.Table) -> pa.Table:
    """What two bytes of context bring to the context of one byte, by decision."""
    out = []
    for bit, key, _, _, levels, total in _trees(numbers(table, "key"), numbers(table, "n")):
        first, a, b, _ = levels[-1]
        node = (key[first] >> (8 * DEPTH)) + (1 << bit)
        near = key[first] >> (8 * (DEPTH - 1)) & 255
        out.append((near * 256 + node, a, b, np.round(total * _STEPS).astype(np.int64)))
    return pa.table(dict(zip(("node", "zeros", "ones", "longer"), map(np.concatenate, zip(*out)))))


def _upper_levels(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """By context byte and decision: what no and one byte of context add to the probability of no and yes,
    and the weight that is left for longer contexts."""
    zeros, ones, longer = np.zeros((3, 65536))
    for node, a, b, total in rows:
        zeros[node], ones[node], longer[node] = a, b, total / _STEPS
    own = _estimate(zeros, ones)
    share, total = _own_share(own, longer), np.logaddexp(own, longer) - np.log(2)
    by_byte = lambda x: x.reshape(256, 256)
    a, b = by_byte(zeros).sum(0), by_byte(ones).sum(0)
    top = _own_share(_estimate(a, b), by_byte(total).sum(0))
    added = [np.tile(top * _next(a, b, yes), 256) + np.tile(1 - top, 256) * share * _next(zeros, ones, yes) for yes in (False, True)]
    return np.stack(added), np.tile(1 - top, 256) * (1 - share)


def _run_scores(table: pa.Table, added: np.ndarray, left: np.ndarray) -> pa.Table:
    """The log10 probability of the last byte of each run after the others."""
    runs = numbers(table, "key")
    score = np.zeros(len(runs))
    for bit, key, order, yes, levels, _ in _trees(runs, numbers(table, "n")):
        node = (key >> (8 * (DEPTH - 1)) & 255) * 256 + (key >> (8 * DEPTH)) + (1 << bit)
        chance, weight = added[yes.astype(int), node], left[node]
        for first, a, b, share in reversed(levels):
            spread = lambda x: np.repeat(x, np.diff(np.append(first, len(key))))
            own = spread(share)
            chance += weight * own * _next(spread(a), spread(b), yes)
            weight = weight * (1 - own)
        score[order] += np.log10(chance)
    # Values of a million steps a unit take half the space in a shuffle.
    return pa.table({"key": runs, "value": np.round(score * 2**20) / 2**20})


def _keys_of_block(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, pending = np.zeros(0, np.int64), []
    for batch in batches:
        pending += [different(keys) for _, _, runs, words, _ in _all_keys(batch.column("text")) for keys in (runs, words)]
        if sum(map(len, pending)) > PENDING_KEYS:
            found, pending = different(np.concatenate([found, *pending])), []
    found = different(np.concatenate([found, *pending]))
    yield pa.record_batch({"block": np.full(len(found), key[0].as_py()), "key": found})


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores all documents with a model of those for which `held_out` is false or null.

    Returns one row per document: `doc_id`, `held_out`, `n_tokens` (words and one end mark), `n_known`
    (tokens that the training texts have), `train_tokens` (tokens of all training texts), `base_score`
    (log10 probability by smoothed word counts) and `score` (log10 probability by the model).

    A null text counts as empty: it is an end mark only. Repeated rows count and are scored each time;
    other columns are ignored. An empty table gives no rows. Words are told apart by 63-bit hashes."""
    spark = documents.sparkSession
    limit_batches()
    texts = documents.select("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit(" \n")).alias("text"),
                             F.coalesce(held_out, F.lit(False)).alias("held_out"))
    path = work_dir(spark, "likelihood")
    texts.select("text", "held_out").mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    words, runs = counts.where("key < 0"), counts.where("key >= 0")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    parts = F.pmod(F.xxhash64(F.shiftright("key", 8 * (DEPTH - 1))), F.lit(runs.count() // TREE_RUNS + 1))
    trees = runs.groupBy(parts.alias("part"))
    sums = trees.applyInArrow(_upper_sums, "node long, zeros long, ones long, longer long").groupBy("node")
    added, left = _upper_levels(sums.agg(F.sum("zeros"), F.sum("ones"), F.sum("longer")).collect())

    def run_scores(table: pa.Table) -> pa.Table:
        return _run_scores(table, added, left)

    def score(mine: pa.Table, values: pa.Table) -> pa.Table:
        value, out = Lookup(numbers(values, "key"), numbers(values, "value")), []
        for chunk, begins, runs, words, first in _all_keys(mine.column("text")):
            known = value(words)
            base = np.log10((known + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
            bounds = np.searchsorted(first, begins)
            out.append((np.diff(np.append(bounds, len(first))), np.add.reduceat((known > 0).astype(np.int64), bounds),
                        np.add.reduceat(base, bounds), np.add.reduceat(value(runs), begins)))
        n_tokens, n_known, base, total = map(np.concatenate, zip(*out)) if out else np.zeros((4, 0))
        return pa.table({"doc_id": mine.column("doc_id"), "held_out": mine.column("held_out"), "n_tokens": n_tokens.astype(np.int64),
                         "n_known": n_known.astype(np.int64), "train_tokens": np.full(len(n_tokens), tokens), "base_score": base, "score": total})
    values = words.select("key", F.col("n").cast("double").alias("value")).union(trees.applyInArrow(run_scores, "key long, value double"))
    blocks = in_blocks(texts)
    wanted = blocks.groupBy("block").applyInArrow(_keys_of_block, "block long, key long").join(values, "key")
    return blocks.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The likelihood of every document under a model of nine tenths of them."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), id_fold(F.col("doc_id"), FOLDS) == HELD_OUT)
