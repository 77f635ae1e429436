"""Removes passages that an earlier document has word for word.

Each run of `window` words is assigned to the smallest hash among the five-word sequences inside
it. Neighbouring runs with the same smallest hash form a passage, and equal runs of different
documents always lie in passages with the same hash. Only passages whose hash occurs in several
documents go on, each distinct one once, to shards by that hash. A shard keeps a compressed index
of its passages and searches it backwards for every run; the documents that hold the matches
tell the earliest one that has it.

Where a widespread paragraph begins or ends, each document has other words beside it, and so a
passage of its own with the same smallest hash. Runs with such a hash are assigned to a hash of all
their words instead: equal runs still meet, and no shard gets a whole crowd of passages."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bosun.llm.fm_index import FmIndex
from bosun.llm.plans import limit_batches
from bosun.llm.text import chunks, find_words, hash_ngrams, hash_words, mix, within_rows
from bosun.session import ensure_checkpoint_dir

WINDOW = 13
SHARD_WORDS = 1_000_000
#: One in SAMPLED documents tells which anchors are crowded: those with CROWD different passages there.
SAMPLED, CROWD = 256, 16
_ANCHOR = 5
_LAST = 2**63 - 1
_NONE = np.zeros(0, np.int64)


class Passages(NamedTuple):
    """For each passage: its text, its first word, how many windows begin in it, its anchor and its own hash."""
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def find_passages(chunk, words, window: int, crowded: np.ndarray = _NONE) -> Passages:
    """Cuts texts into passages; texts shorter than a window have none.

    `crowded` lists anchors in order; each window that has one of them gets an anchor of its own."""
    hashes = hash_words(chunk, words)
    at = np.flatnonzero(within_rows(words, window))
    if not len(at):
        return Passages(_NONE, _NONE, _NONE, _NONE, _NONE)
    reach = window - _ANCHOR + 1
    least, width = hash_ngrams(hashes, _ANCHOR), 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    anchor, runs = least[at], hash_ngrams(hashes, window)[at]
    if len(crowded):
        own = anchor.view(np.int64)
        anchor = np.where(crowded[np.minimum(np.searchsorted(crowded, own), len(crowded) - 1)] == own, mix(runs), anchor)
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)])
    place = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    place %= reach
    start = np.flatnonzero(place == 0)
    weight = mix(np.arange(1, reach + 1).astype(np.uint64)) | np.uint64(1)
    name = mix(np.add.reduceat(runs * weight[place], start))
    first = at[start]
    return Passages(np.searchsorted(words.bounds, first, "right") - 1, first, np.diff(np.append(start, len(at))),
                    anchor[start].view(np.int64), name.view(np.int64))


def crowded_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Anchors that very many different passages have, in order, judged by a fixed share of the documents.

    The list keeps shards small; what is found doesn't depend on it."""
    def anchors(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = find_passages(chunk, find_words(chunk), window)
                yield pa.record_batch({"anchor": found.anchor, "passage": found.name})
    some = texts.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0).select("text")
    passages = some.mapInArrow(anchors, "anchor long, passage long").distinct()
    return np.sort(passages.groupBy("anchor").count().where(F.col("count") >= CROWD).select("anchor").toArrow()["anchor"].to_numpy())


def _anchored(batches, window: int, crowded: np.ndarray):
    """Rows (anchor, passage, doc). An anchor that several documents of a batch have is known to be
    shared: its passages get anchors of their own, so that a passage which very many documents
    have doesn't gather in one task, and two rows without a passage tell the other batches."""
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        found = [(p.anchor, p.name, docs[c.first + p.row]) for c in chunks(batch.column("text"))
                 for p in [find_passages(c, find_words(c), window, crowded)]]
        anchor, name, doc = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
        order = np.argsort(anchor)
        anchor, name, doc = anchor[order], name[order], doc[order]
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)])
        known = np.zeros(len(anchor), bool)
        if len(first):
            least, most = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
            shared = least != most
            known = np.repeat(shared, np.diff(np.append(first, len(anchor))))
            tell = anchor[first][shared]
            own = mix(name.view(np.uint64) + mix(doc.view(np.uint64))).view(np.int64)
            anchor = np.concatenate([np.where(known, own, anchor), tell, tell])
            name = np.concatenate([name, np.zeros(2 * len(tell), np.int64)])
            doc = np.concatenate([doc, least[shared], most[shared]])
            known = np.concatenate([known, np.zeros(2 * len(tell), bool)])
        yield pa.record_batch({"anchor": anchor, "passage": name, "doc": doc, "known": known})


def _read_passages(batches, window: int, crowded: np.ndarray):
    """The words of the passages that each document was asked for: (anchor, passage, doc, words)."""
    for batch in batches:
        docs, wanted = batch.column("doc").to_numpy(), batch.column("passages")
        for chunk in chunks(batch.column("text")):
            words = find_words(chunk)
            found = find_passages(chunk, words, window, crowded)
            bounds = np.searchsorted(found.row, np.arange(chunk.last - chunk.first + 1))
            data, use = chunk.data.tobytes(), []
            for row in range(chunk.last - chunk.first):
                asked = wanted[chunk.first + row].values.to_numpy()
                names, at = np.unique(found.name[bounds[row]:bounds[row + 1]], return_index=True)
                use.append(bounds[row] + at[np.isin(names, asked)])
            use = np.concatenate(use) if use else np.zeros(0, np.int64)
            first, last = words.start[found.start[use]], words.end[found.start[use] + found.windows[use] + window - 2]
            yield pa.record_batch({
                "anchor": found.anchor[use], "passage": found.name[use], "doc": docs[chunk.first + found.row[use]],
                "words": pa.array([data[a:b].decode() for a, b in zip(first, last)], pa.string())})


def earliest_owners(texts: pa.Array, docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every passage, the smallest document that has it in any passage.

    Returns the figures one passage after another, and where each passage's begin."""
    hashes, sizes = [], []
    for chunk in chunks(texts):
        words = find_words(chunk)
        hashes.append(hash_words(chunk, words))
        sizes.append(np.diff(words.bounds))
    size = np.concatenate(sizes)
    _, symbol = np.unique(np.concatenate(hashes), return_inverse=True)
    owner = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(symbol)) + owner
    text = np.zeros(len(symbol) + len(size), np.int64)
    text[place] = symbol + 1
    holder = np.repeat(docs, size + 1)
    index = FmIndex(text, window)
    bounds = np.concatenate([[0], np.cumsum(size - window + 1)])
    passage = np.repeat(np.arange(len(size)), np.diff(bounds))
    start = np.arange(bounds[-1]) - bounds[passage] + (np.cumsum(size + 1) - size - 1)[passage]
    earliest = docs[passage].copy()
    last_word = text[start + window - 1]
    low, high, left = index.starts[last_word], index.starts[last_word + 1], np.arange(len(start))
    for back in range(2, window + 1):
        several = high - low > 1
        low, high, left = low[several], high[several], left[several]
        if not len(left):
            return earliest, bounds
        low, high = index.extend(text[start[left] + window - back], low, high)
    low_of, at = np.unique(low, return_inverse=True)
    high_of = np.zeros(len(low_of), np.int64)
    high_of[at] = high
    owners = np.append(holder[index.suffixes], _LAST)
    if len(low_of):
        earliest[left] = np.minimum.reduceat(owners, np.stack([low_of, high_of], 1).ravel())[::2][at]
    return earliest, bounds


def _search(batches, window: int):
    """Builds an index for each run of anchors of about SHARD_WORDS words: (passage, earliest)."""
    def answer(held):
        rows = pa.Table.from_batches(held)
        _, at = np.unique(rows["passage"].to_numpy(), return_index=True)
        rows = rows.take(pa.array(at))
        earliest, bounds = earliest_owners(rows["words"].combine_chunks(), rows["doc"].to_numpy(), window)
        return pa.record_batch({"passage": rows["passage"].combine_chunks(),
                                "earliest": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(earliest))})

    held, size = [], 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        first = 0
        while first < len(anchors):
            if size >= SHARD_WORDS:
                more = np.flatnonzero(anchors[first:] != held[-1].column("anchor")[-1].as_py())
                last = first + int(more[0]) if len(more) else len(anchors)
                if last > first:
                    held.append(batch.slice(first, last - first))
                if len(more):
                    yield answer(held)
                    held, size = [], 0
                first = last
                continue
            last = min(len(anchors), first + 1 + (SHARD_WORDS - size) // (2 * window))
            held.append(batch.slice(first, last - first))
            size += (last - first) * 2 * window
            first = last
    if held:
        yield answer(held)


def _without(text: Column, found: Column, window: int, crowded: np.ndarray) -> Column:
    """What is left of a text: its words, how many go, and the others joined by spaces."""
    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for chunk in chunks(texts):
            words = find_words(chunk)
            passages = find_passages(chunk, words, window, crowded)
            covered = np.zeros(len(words.start) + 1, np.int64)
            bounds = np.searchsorted(passages.row, np.arange(chunk.last - chunk.first + 1))
            for row in range(chunk.last - chunk.first):
                mark = marks[chunk.first + row].values
                if mark is None or not len(mark):
                    continue
                names, bits = mark.field("passage").to_numpy(), mark.field("bits").to_numpy()
                order = np.argsort(names)
                names, bits = names[order], bits[order]
                own = slice(bounds[row], bounds[row + 1])
                at = np.minimum(np.searchsorted(names, passages.name[own]), len(names) - 1)
                bits = np.where(names[at] == passages.name[own], bits[at], 0)
                count = passages.windows[own]
                for place in range(int(count.max(initial=0))):
                    hit = passages.start[own][(place < count) & ((bits >> np.maximum(count - 1 - place, 0)) & 1 == 1)] + place
                    np.add.at(covered, hit, 1)
                    np.add.at(covered, hit + window, -1)
            gone = np.cumsum(covered[:-1]) > 0
            data = chunk.data.tobytes()
            for row in range(chunk.last - chunk.first):
                own = slice(words.bounds[row], words.bounds[row + 1])
                stay = data[chunk.offsets[row]:chunk.offsets[row + 1]].split()
                if gone[own].any():
                    stay = [w for w, g in zip(stay, gone[own].tolist()) if not g]
                total.append(own.stop - own.start)
                removed.append(own.stop - own.start - len(stay))
                kept.append(b" ".join(stay).decode())
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["n_words", "n_removed", "kept"])
    return cut(text, found)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes every word that lies in a run of `window` words which also stands in a document with a smaller id.

    Returns one row for each row of `documents`: `row` (a struct of all its columns), `n_words`,
    `n_removed` and `kept` (the other words, joined by one space). Runs are judged on the given
    texts, not on what is left of them. Rows that share an id don't count against each other. A
    null id counts as larger than all others, a null text as empty."""
    if window < _ANCHOR:
        raise ValueError(f"a window has {_ANCHOR} words at least")
    ensure_checkpoint_dir(documents.sparkSession)
    limit_batches()
    others = {c: f"other{i}" for i, c in enumerate(documents.columns) if c not in ("doc_id", "text")}
    texts = documents.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text", *(F.col(f"`{c}`").alias(o) for c, o in others.items()))
    crowded = crowded_anchors(texts, window)
    anchored = texts.select("doc", "text").mapInArrow(partial(_anchored, window=window, crowded=crowded), "anchor long, passage long, doc long, known boolean")
    of_anchor = Window.partitionBy("anchor")
    shared = (anchored.withColumn("least", F.min("doc").over(of_anchor)).withColumn("most", F.max("doc").over(of_anchor))
              .where("(known or least < most) and passage != 0").select("passage", "doc").checkpoint())
    wanted = shared.groupBy("passage").agg(F.min("doc").alias("doc")).groupBy("doc").agg(F.collect_list("passage").alias("passages"))
    # Both joins read the same columns of the documents, so that Spark shuffles these once.
    passages = texts.join(wanted, "doc").mapInArrow(partial(_read_passages, window=window, crowded=crowded),
                                                    "anchor long, passage long, doc long, words string")
    owners = (passages.repartition("anchor").sortWithinPartitions("anchor", "passage")
              .mapInArrow(partial(_search, window=window), "passage long, earliest array<long>"))
    bits = F.expr("aggregate(earliest, 0, (bits, e) -> bits * 2 + if(e < doc, 1, 0))")
    found = (shared.join(owners, "passage").select("doc", F.struct("passage", bits.alias("bits")).alias("found"))
             .where("found.bits != 0").groupBy("doc").agg(F.collect_list("found").alias("found")))
    left = texts.join(found, "doc", "left").withColumn("left", _without(F.col("text"), F.col("found"), window, crowded))
    columns = {"doc_id": F.nullif("doc", F.lit(_LAST)), "text": F.col("text")} | {c: F.col(o) for c, o in others.items()}
    return left.select(F.struct(*(columns[c].alias(c) for c in documents.columns)).alias("row"), "left.*")


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the runs of 13 words that earlier documents have."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of earlier ones. Untouched texts stay as they are; a document
    of which nothing is left goes."""
    left = remove_repeats(docs)
    touched = F.col("n_removed") > 0
    columns = {"text": F.when(touched, F.col("kept")).otherwise(F.col("row.text")),
               "n_chars": F.when(touched, F.char_length("kept").cast("long")).otherwise(F.col("row.n_chars"))}
    return left.where(~touched | (F.col("kept") != "")).select(
        *(columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
