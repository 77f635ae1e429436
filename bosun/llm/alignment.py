"""How the tokens of two vocabularies correspond over a corpus.

Both vocabularies cut the same bytes. Wherever a token of each ends, a group ends; tokens of one group
are linked. Most groups hold one token on each side with the same bytes. For these a table made in
advance names the partner, so documents are counted in one array as long as the vocabulary. Only links
between tokens of different bytes are counted and looked up by pair, through Spark's shuffle.

Neither vocabulary has a token that goes on after a space that follows visible text. So texts are cut
there into words, and each different word of a block of texts is encoded once."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.blocks import Lookup, different, in_blocks, numbers
from bosun.session import work_dir

#: How the byte-level vocabulary cuts text before it merges bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = re.compile(r" (?:[^ ]|(?<![!-~]) )*")
WORDS_AT_ONCE = 1 << 16
_NONE = np.zeros(0, np.int64)


class Vocabulary(NamedTuple):
    """An encoder of many words that begin with a space, and the bytes of each token id."""
    encode: Callable[[list[str]], list[list[int]]]
    content: list[bytes]


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """A byte-level vocabulary from its file of ranks. Special tokens are ordinary text."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda words: [encoding.encode_ordinary(w) for w in words], sorted(ranks, key=ranks.get))


@lru_cache(maxsize=2)
def pieces(path: str) -> Vocabulary:
    """A SentencePiece vocabulary that puts a space before a text and leaves it as it is otherwise."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    content = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.vocab_size())]
    space = [model.piece_to_id("▁")]
    return Vocabulary(lambda words: [ids or space for ids in model.encode([w[1:] for w in words], num_threads=1)], content)


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """The two vocabularies compared, by default in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


class Tokens(NamedTuple):
    """Bytes of all tokens of a vocabulary one after another, where each begins, and its id in decimals."""
    data: np.ndarray
    bounds: np.ndarray


def _joined(parts: list[bytes]) -> Tokens:
    return Tokens(np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64))


def _pick(table: Tokens, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given entries one after another, and where each ends."""
    size = table.bounds[at + 1] - table.bounds[at]
    ends = np.cumsum(size)
    return table.data[np.repeat(table.bounds[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], ends


@lru_cache(maxsize=2)
def _tables(files: tuple[str, str]):
    """Both vocabularies with their bytes, and for each token of the first the id of the second's token with the same bytes, or -1."""
    a, b = byte_level(files[0]), pieces(files[1])
    # Pieces follow the single bytes in the vocabulary, so that a character's piece takes the place of its byte.
    ids = {content: i for i, content in enumerate(b.content)}
    return a, b, _joined(a.content), _joined(b.content), np.array([ids.get(content, -1) for content in a.content])


class Words(NamedTuple):
    """Different words, by row: whether both vocabularies give back its bytes, its numbers of tokens and
    groups, and its links: where each word's links begin, their tokens on both sides."""
    exact: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    bounds: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    text: list[bytes]


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def align(words: list[str], files: tuple[str, str], with_text: bool = False) -> Words:
    """Encodes and links words that each begin with a space. `text` writes out the groups of each word."""
    a, b, bytes_a, bytes_b, _ = _tables(files)
    source = _joined([w.encode("utf-8", "surrogatepass") for w in words])
    sides = []
    for vocabulary, table in ((a, bytes_a), (b, bytes_b)):
        lists = vocabulary.encode(words)
        count = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter((i for ids in lists for i in ids), np.int64, count.sum())
        data, ends = _pick(table, ids)
        sides.append((ids, count, data, ends))
    (ids_a, n_a, data_a, _), (ids_b, n_b, data_b, _) = sides
    exact = np.ones(len(words), bool)
    for ids, count, data, ends in sides:
        size = np.concatenate([[0], ends])[_starts(count)]
        same = np.diff(size) == np.diff(source.bounds)
        if not same.all() or (data != source.data).any():
            same = [data[p:q].tobytes() == source.data[r:s].tobytes() for p, q, r, s in zip(size, size[1:], source.bounds, source.bounds[1:])]
        exact &= same
    if not exact.all():
        use = np.flatnonzero(exact)
        part = align([words[i] for i in use], files, with_text) if len(use) else Words(*[_NONE] * 4, np.zeros(1, np.int64), _NONE, _NONE, [])
        spread = lambda x: np.bincount(use, x, len(words)).astype(np.int64)
        text = dict(zip(use, part.text))
        return Words(exact, spread(part.n_a), spread(part.n_b), spread(part.n_groups), _starts(spread(np.diff(part.bounds))),
                     part.link_a, part.link_b, [text.get(i, b"") for i in range(len(words))])
    ends_a, ends_b = sides[0][3], sides[1][3]
    both = np.zeros(len(source.data) + 1, bool)
    both[ends_a] = True
    at_b = np.zeros(len(both), bool)
    at_b[ends_b] = True
    both &= at_b
    closed = np.cumsum(both)
    group_a, group_b = closed[ends_a - 1], closed[ends_b - 1]
    groups = int(closed[-1]) if len(closed) else 0
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    of_word = np.searchsorted(source.bounds, np.flatnonzero(both), "left") - 1
    links, first_a, first_b = in_a * in_b, _starts(in_a)[:-1], _starts(in_b)[:-1]
    place = np.arange(links.sum()) - np.repeat(_starts(links)[:-1], links)
    wide = np.repeat(in_b, links)
    link_a = ids_a[np.repeat(first_a, links) + place // np.maximum(wide, 1)]
    link_b = ids_b[np.repeat(first_b, links) + place % np.maximum(wide, 1)]
    bounds = _starts(np.bincount(of_word, links, len(words)))
    text = _written(ids_a, group_a, ids_b, group_b, n_a, n_b) if with_text else []
    return Words(exact, n_a, n_b, np.bincount(of_word, minlength=len(words)), bounds, link_a, link_b, text)


@lru_cache(maxsize=1)
def _decimals(size: int) -> Tokens:
    return _joined([b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)])


def _written(ids_a, group_a, ids_b, group_b, n_a, n_b) -> list[bytes]:
    """Each word's groups as `a1,a2|b1;`: ids of one side with commas, a bar, ids of the other side, a semicolon."""
    size = int(max(ids_a.max(initial=0), ids_b.max(initial=0), 65535)) + 1
    last = lambda group: np.concatenate([group[1:] != group[:-1], [True]])[:len(group)]
    token = np.concatenate([ids_a + size * last(group_a), ids_b + 2 * size * last(group_b)])
    order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
    data, ends = _pick(_decimals(size), token[order])
    bounds, data = np.concatenate([[0], ends])[_starts(n_a + n_b)].tolist(), data.tobytes()
    return [data[p:q] for p, q in zip(bounds, bounds[1:])]


class Block:
    """Texts as rows of different words. A null or empty text has no words."""

    def __init__(self, texts: list[str | None]):
        known: dict[str, int] = {}
        rows = [[known.setdefault(w, len(known)) for w in _WORD.findall(" " + t)] if t else [] for t in texts]
        self.words = list(known)
        self.count = np.fromiter(map(len, rows), np.int64, len(rows))
        self.word = np.fromiter((w for row in rows for w in row), np.int64, self.count.sum())
        self.row = np.repeat(np.arange(len(rows)), self.count)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over the words of each text."""
        total = np.concatenate([[0], np.cumsum(values[self.word])]).astype(np.int64)
        return np.diff(total[_starts(self.count)])

    def aligned(self, files: tuple[str, str], with_text: bool = False) -> Iterator[tuple[int, Words]]:
        """All different words, some at a time, with the number of the first."""
        for first in range(0, len(self.words), WORDS_AT_ONCE):
            yield first, align(self.words[first:first + WORDS_AT_ONCE], files, with_text)


def _together(parts: list[Words]) -> Words:
    """Some runs of words as one."""
    join = lambda name: np.concatenate([getattr(p, name) for p in parts] or [_NONE])
    return Words(join("exact").astype(bool), join("n_a"), join("n_b"), join("n_groups"), _starts(np.concatenate([np.diff(p.bounds) for p in parts] or [_NONE])),
                 join("link_a"), join("link_b"), [t for p in parts for t in p.text])


def _count_links(texts: list[str | None], files: tuple[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many of the texts link each token of the first vocabulary with its namesake, as an array over
    the vocabulary; and all other linked pairs with how many texts hold them."""
    block = Block(texts)
    words = _together([w for _, w in block.aligned(files)])
    _, b, _, _, namesake = _tables(files)
    whole = block.sums(~words.exact) == 0
    use = different((block.row * len(block.words) + block.word)[whole[block.row]])
    row, word = use // max(len(block.words), 1), use % max(len(block.words), 1)
    size = np.diff(words.bounds)
    same = words.link_b == namesake[words.link_a]
    regular = np.zeros(len(namesake), np.int64)
    code = words.link_a * len(b.content) + words.link_b
    found = []
    step = max(1, (1 << 23) // max(1, int(size[word].mean() if len(word) else 1)))
    cuts = np.searchsorted(row, row[::step]) if len(row) else _NONE
    for low, high in zip(cuts, [*cuts[1:], len(row)]):
        count = size[word[low:high]]
        link = np.repeat(words.bounds[word[low:high]] - _starts(count)[:-1], count) + np.arange(count.sum())
        of = np.repeat(row[low:high], count)
        direct = same[link]
        once = different(of[direct] * len(namesake) + words.link_a[link[direct]])
        regular += np.bincount(once % len(namesake), minlength=len(namesake))
        other = different(of[~direct] * (len(namesake) * len(b.content)) + code[link[~direct]])
        found.append(other % (len(namesake) * len(b.content)))
    pairs, count = np.unique(np.concatenate([_NONE, *found]), return_counts=True)
    return regular, pairs, count


def align_documents(documents: DataFrame, files: tuple[str, str]) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how common its links are.

    A link's count is the number of documents that hold it. Returns `doc_id`, `n_a` and `n_b` (tokens),
    `n_groups`, `n_links`, `n_best` (links whose count no other partner of their first token exceeds),
    `count_sum` (over all links) and `groups_sha256` (of the groups' ids, `a1,a2|b1;a3|b2`).

    Null and empty texts have no tokens, nor has a text that one of the vocabularies can't give back
    byte for byte: zeros and an empty hash. Repeated rows count each time; other columns are ignored."""
    spark, size_b = documents.sparkSession, len(_tables(files)[1].content)
    blocks = in_blocks(documents.select("doc_id", "text"))

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        regular, pairs, n = _count_links(table.column("text").to_pylist(), files)
        a = np.flatnonzero(regular)
        return pa.table({"block": pa.array([None] * len(a) + [key[0].as_py()] * len(pairs), pa.int64()),
                         "a": np.concatenate([a, pairs // size_b]), "b": np.concatenate([_tables(files)[4][a], pairs % size_b]),
                         "n": np.concatenate([regular[a], n])})
    path = work_dir(spark, "alignment")
    blocks.groupBy("block").applyInArrow(count, "block long, a long, b long, n long").write.parquet(path)
    parts = spark.read.parquet(path)
    counts = parts.groupBy("a", "b").agg(F.sum("n").alias("n"), F.bool_or(F.col("block").isNull()).alias("regular"))
    # At most one row for each token of the first vocabulary.
    top = counts.groupBy("a").agg(F.max("n"), F.coalesce(F.max(F.when(F.col("regular"), F.col("n"))), F.lit(0))).collect()
    highest, regular = np.zeros((2, len(_tables(files)[4])), np.int64)
    for a, most, own in top:
        highest[a], regular[a] = most, own

    def describe(mine: pa.Table, pairs: pa.Table) -> pa.Table:
        shared = Lookup(numbers(pairs, "a") * size_b + numbers(pairs, "b"), numbers(pairs, "n"))
        block, parts, sums = Block(mine.column("text").to_pylist()), [], []
        for _, words in block.aligned(files, with_text=True):
            a, b = words.link_a, words.link_b
            common = np.where(b == _tables(files)[4][a], regular[a], shared(a * size_b + b))
            of = np.repeat(np.arange(len(words.n_a)), np.diff(words.bounds))
            per_word = lambda x: np.bincount(of, x, len(words.n_a)).astype(np.int64)
            sums.append((words.exact, words.n_a, words.n_b, words.n_groups, np.diff(words.bounds), per_word(common == highest[a]), per_word(common)))
            parts += words.text
        exact, *sums = map(np.concatenate, zip(*sums)) if sums else [_NONE] * 7
        whole = block.sums(1 - exact.astype(np.int64)) == 0
        names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        starts, word = _starts(block.count), block.word.tolist()
        digests = [hashlib.sha256(b"".join([parts[w] for w in word[p:q]])[:-1]).hexdigest() if ok and q > p else ""
                   for p, q, ok in zip(starts, starts[1:], whole)]
        return pa.table({"doc_id": mine.column("doc_id"), **{name: np.where(whole, block.sums(x), 0) for name, x in zip(names, sums)},
                         "groups_sha256": pa.array(digests, pa.string())})
    wanted = parts.where(F.col("block").isNotNull()).select("block", "a", "b").join(counts.drop("regular"), ["a", "b"])
    return blocks.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        describe, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def compare_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The alignment of both vocabularies in every document."""
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_files())
