"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary, and the way back.

All ways to write a stretch of text as pieces form a lattice. Going forward, each place gets the
total weight of the ways that lead to it; going backward from the end, each piece is drawn in
proportion to the weight that it brings. That draws a segmentation with exactly its probability
under the vocabulary. Pieces don't reach over the end of a word, so the lattice of each distinct
word, with all spaces before it, is built once for many texts. Draws depend on the row's key alone: the same row always gets
the same pieces."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.plans import limit_batches
from bosun.llm.text import chunks, hash_runs, mix

CHUNK_BYTES = 1 << 18
_BYTE_WEIGHT = -20.0
_STEP = 2.0**-28
_OTHER_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)


def load_vocabulary(path: str | None = None) -> tuple:
    """Reads a model file: (bytes, log weight, whether it is a single byte's) for each id.

    By default the file is piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Unigram
    models have log probabilities. Models made by merging only rank their pieces; these get the
    probabilities of Zipf's law. Control pieces have no bytes and are never drawn."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.vocab_size())
    score = np.array([model.get_score(i) for i in ids])
    if (score == np.round(score)).all():
        score = -np.log(1 - score) - np.log(np.log(len(score)) + 0.5772)

    def content(i):
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return tuple((content(i), float(score[i]), model.is_byte(i)) for i in ids)


@lru_cache(maxsize=2)
def _tables(vocabulary: tuple):
    """A tree of all pieces' bytes, which piece ends at each of its nodes, weights and the ids of single bytes."""
    nodes, ends, byte_ids = {b"": 0}, {}, np.zeros(256, np.int64)
    for i, (piece, _, single) in enumerate(vocabulary):
        if single:
            byte_ids[piece[0]] = i
        elif piece:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
            ends[nodes[piece]] = i
    follow = np.zeros((len(nodes), 256), np.uint16 if len(nodes) < 65536 else np.int32)
    for prefix, node in nodes.items():
        if prefix:
            follow[nodes[prefix[:-1]], prefix[-1]] = node
    piece_at = np.full(len(nodes), -1)
    piece_at[list(ends)] = list(ends.values())
    weight = np.array([_BYTE_WEIGHT if single else w for _, w, single in vocabulary])
    return follow, piece_at, weight, byte_ids


def _edges(data: np.ndarray, end_of: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that fit into runs of text: first byte, length and id. Characters that are no piece fall into bytes."""
    follow, piece_at, _, byte_ids = tables
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.zeros(len(data), np.int64)
    width[begins] = np.diff(np.append(begins, len(data)))
    alone = np.ones(len(data), bool)
    at, node, length, out = begins, np.zeros(len(begins), np.int64), 0, []
    while len(at):
        node = follow[node, data[at + length]].astype(np.int64)
        length += 1
        piece = piece_at[node]
        fits = (node > 0) & (piece >= 0)
        out.append((at[fits], np.full(int(fits.sum()), length), piece[fits]))
        alone[at[fits & (width[at] == length)]] = False
        on = (node > 0) & (at + length < end_of[at])
        at, node = at[on], node[on]
    first = begins[alone[begins]]
    bytes_of = np.repeat(first - np.cumsum(width[first]) + width[first], width[first]) + np.arange(width[first].sum())
    out.append((bytes_of, np.ones(len(bytes_of), np.int64), byte_ids[data[bytes_of]]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _sample(data: np.ndarray, starts: np.ndarray, seeds: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of runs of text that begin at `starts`, one run after another, and how many each has."""
    size = np.diff(np.append(starts, len(data)))
    name, other = hash_runs(data, starts), hash_runs(data, starts, _OTHER_VALUES)
    _, index, of = np.unique(name, return_index=True, return_inverse=True)
    if (other != other[index][of]).any() or (size != size[index][of]).any():
        index = of = np.arange(len(starts))
    length = size[index]
    bounds = np.concatenate([[0], np.cumsum(length)])
    run = np.repeat(np.arange(len(index)), length)
    text = data[np.repeat(starts[index] - bounds[:-1], length) + np.arange(bounds[-1])]
    first, width, piece = _edges(text, bounds[1:][run], tables)
    source, target = first + run[first], first + run[first] + width
    origin = bounds[:-1] + np.arange(len(index))
    depth = target - origin[run[first]]
    order = np.argsort(depth * (len(text) + len(index) + 1) + target, kind="stable")
    source, target, piece, depth = source[order], target[order], piece[order], depth[order]
    weight = tables[2][piece]
    new = np.concatenate([[True], target[1:] != target[:-1]])
    group = np.cumsum(new) - 1
    opens = np.flatnonzero(new)
    total = np.full(len(text) + len(index), -np.inf)
    total[origin] = 0
    share = np.empty(len(source))
    cuts = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a == b:
            continue
        heads, own = opens[group[a]:group[b - 1] + 1] - a, group[a:b] - group[a]
        reach = total[source[a:b]] + weight[a:b]
        most = np.maximum.reduceat(reach, heads)
        most = np.where(np.isfinite(most), most, 0)
        with np.errstate(divide="ignore"):
            sums = np.add.reduceat(np.exp(reach - most[own]), heads)
            total[target[a:b][heads]] = most + np.log(sums)
        share[a:b] = np.exp(reach - most[own]) / np.maximum(sums[own], 1e-300)
    until, count = share.copy(), np.diff(np.append(opens, len(share)))
    for n in range(1, int(count.max())):
        at = opens[count > n] + n
        until[at] += until[at - 1]
    # Whole steps of a fixed size add up exactly, so that a draw doesn't depend on the word's neighbours.
    until = group + np.floor(until / _STEP) * _STEP
    until[opens + count - 1] = np.arange(1, len(opens) + 1)
    group_of = np.zeros(len(total), np.int64)
    group_of[target[opens]] = np.arange(len(opens))
    at, who, count = (origin + length)[of], np.arange(len(starts)), np.zeros(len(starts), np.int64)
    drawn = []
    while len(who):
        uniform = (mix(seeds[who] + np.uint64(len(drawn) + 1)) >> np.uint64(36)) * _STEP
        edge = np.searchsorted(until, group_of[at] + uniform, "right")
        drawn.append((who, piece[edge]))
        count[who] += 1
        at = source[edge]
        on = at != origin[of[who]]
        at, who = at[on], who[on]
    last = np.cumsum(count) - 1
    out = np.empty(count.sum(), np.int32)
    for step, (who, ids) in enumerate(drawn):
        out[last[who] - step] = ids
    return out, count


def encode(texts: pa.Array, keys: np.ndarray, vocabulary: tuple) -> pa.Array:
    """A list of piece ids for each text; none for null and empty ones."""
    tables, pieces, sizes = _tables(vocabulary), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for chunk in chunks(texts, CHUNK_BYTES):
        filled = np.diff(chunk.offsets) > 0
        data = np.insert(chunk.data, chunk.offsets[:-1][filled], 32)
        if not len(data):
            sizes.append(np.zeros(len(filled), np.int64))
            continue
        opens = data == 32
        opens[1:] &= data[:-1] != 32
        opens[chunk.offsets[:-1][filled] + np.arange(filled.sum())] = True
        starts = np.flatnonzero(opens)
        bounds = np.searchsorted(starts, chunk.offsets + np.concatenate([[0], np.cumsum(filled)]))
        rows = np.repeat(np.arange(len(filled)), np.diff(bounds))
        place = (np.arange(len(starts)) - bounds[rows]).astype(np.uint64)
        seeds = mix(mix(keys[chunk.first + rows].view(np.uint64)) + place)
        ids, count = _sample(data, starts, seeds, tables)
        pieces.append(ids)
        sizes.append(np.bincount(rows, count, len(filled)).astype(np.int64))
    offsets = np.cumsum(np.concatenate(sizes))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(pieces)))


def decode(lists: pa.Array, vocabulary: tuple) -> pa.Array:
    """The texts that lists of piece ids stand for. Unknown ids stand for nothing."""
    content = [piece for piece, _, _ in vocabulary]
    table = np.frombuffer(b"".join(content), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in content])])
    out = []
    for first in range(0, len(lists), 512):
        part = lists.slice(first, 512)
        ids = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        known = (ids >= 0) & (ids < len(content))
        begin = np.where(known, bounds[np.where(known, ids, 0)], 0)
        size = np.where(known, bounds[np.where(known, ids, 0) + 1] - begin, 0)
        until = np.concatenate([[0], np.cumsum(size)])
        data = table[np.repeat(begin - until[:-1], size) + np.arange(until[-1])].tobytes()
        out += [data[a:b][1:].decode("utf-8", "replace") for a, b in zip(until[ends[:-1]], until[ends[1:]])]
    return pa.array(out, pa.string())


def sample_pieces(text: Column, key: Column, vocabulary: tuple) -> Column:
    """`pieces`, a segmentation drawn for the row's key, and `restored`: whether it decodes to the very text."""
    limit_batches()

    @F.arrow_udf("struct<pieces: array<int>, restored: boolean>")
    def draw(texts: pa.Array, keys: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        pieces = encode(texts, keys.to_numpy(), vocabulary)
        same = pc.equal(decode(pieces, vocabulary), texts)
        return pa.StructArray.from_arrays([pieces, same], ["pieces", "restored"])
    return draw(text, F.coalesce(key.cast("long"), F.lit(-1)))


def decode_pieces(pieces: Column, vocabulary: tuple) -> Column:
    """The text of an array of piece ids."""
    @F.arrow_udf("string")
    def restore(lists: pa.Array) -> pa.Array:
        return decode(lists, vocabulary)
    return restore(pieces)


def encode_documents(documents: DataFrame, vocabulary: tuple) -> DataFrame:
    """`doc_id`, `pieces`, `n_pieces` and `restored` for each document, drawn by its id."""
    drawn = documents.select("doc_id", sample_pieces(F.col("text"), F.xxhash64("doc_id"), vocabulary).alias("drawn"))
    return drawn.select("doc_id", "drawn.pieces", F.size("drawn.pieces").cast("long").alias("n_pieces"), "drawn.restored")


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_vocabulary())


def encode_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The given documents as pieces."""
    return encode_documents(docs, load_vocabulary())
