"""Documents whose sets of word shingles are alike, found by signatures that similar sets share.

The members of all sets have one order, that of their hashes. A member that only one of two sets has
breaks the runs of neighbouring members that it belongs to or comes between. If a set of s members has
a partner at the threshold t, at most r (1 - t) s of its runs of r members are broken. The first run
that both sets have is therefore among the first r (1 - t) s + 1 of each, and these are a set's
signatures. Signatures only say what to compare: every link is checked on the full sets."""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bosun.llm.components import connected_components
from bosun.llm.plans import broadcast_if_small, limit_batches, sample_by_hash
from bosun.llm.text import chunks, find_words, hash_ngrams, hash_words, mix, within_rows

PART_BYTES = 8 << 20
PART_TEXTS = 20_000
BUCKETS = 128
COMMON_SAMPLE, COMMON_TEXTS, COMMON_SHINGLES = 5_000, 3, 200_000
RUN = 2
_NONE = np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each text as sorted hashes, and where each text's begin.

    A-Z count as a-z. A text of fewer than n words has one shingle, all its words; a text
    without words has none."""
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in chunks(texts):
        words = find_words(chunk)
        hashes = hash_words(chunk, words, lower=True)
        inside = within_rows(words, n)
        grams = hash_ngrams(hashes, n)[inside]
        rows = words.rows()[:len(inside)][inside]
        count = np.diff(words.bounds)
        for row in np.flatnonzero((count > 0) & (count < n)):
            at = np.searchsorted(rows, row)
            whole = hash_ngrams(hashes[words.bounds[row]:words.bounds[row + 1]], int(count[row]))
            grams, rows = np.insert(grams, at, whole), np.insert(rows, at, row)
        bounds = np.searchsorted(rows, np.arange(len(count) + 1))
        for first, last in zip(bounds[:-1], bounds[1:]):
            grams[first:last].sort()
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
        values.append(grams[new])
        sizes.append(np.bincount(rows[new], minlength=len(count)))
    return np.concatenate(values), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def signatures(values: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray = _NONE) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets, and the set that each belongs to: the first runs of RUN members that follow each other in order.

    `common` lists members that very many sets have, in order. They come after all others, so that
    unrelated sets don't meet over a widespread line unless they consist of little else."""
    size, apart = np.diff(bounds), 100 - percent
    run = max(1, min(RUN, 99 // max(apart, 1)))
    owner = np.repeat(np.arange(len(size)), size)
    if len(common) and len(values):
        widespread = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values
        values = values[np.argsort(2 * owner + widespread, kind="stable")]
    use = np.flatnonzero(np.arange(len(values)) - bounds[owner] <= run * apart * size[owner] // 100)
    owner, found = owner[use], mix(values[use])
    for step in range(1, run):
        # The end of a set counts as a member that all sets have.
        inside = use + step < bounds[owner + 1]
        found = mix(found + np.where(inside, values[np.minimum(use + step, len(values) - 1)], np.uint64(step)))
    return found, owner


def _meeting_points(batches, n: int, percent: int, common: np.ndarray):
    """Rows (signature, text), each once for a batch, so that copies of a text shrink before the shuffle."""
    for batch in batches:
        names, first = np.unique(batch.column("text_id").to_numpy(), return_index=True)
        found, of = signatures(*shingle_sets(batch.column("text").take(pa.array(first)), n), percent, common)
        # Rows of one text side by side compress better on their way.
        order = np.argsort(of, kind="stable")
        yield pa.record_batch({"signature": found[order].view(np.int64), "text_id": names[of[order]]})


def _sketch(text: Column, n: int) -> Column:
    """The size of a text's set and how many members fall into each of BUCKETS parts of the hash domain, 255 at most."""
    @F.arrow_udf("binary")
    def count(texts: pa.Array) -> pa.Array:
        values, bounds = shingle_sets(texts, n)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        cell = owner * BUCKETS + (mix(values) % np.uint64(BUCKETS)).astype(np.int64)
        counts = np.minimum(np.bincount(cell, minlength=len(texts) * BUCKETS), 255).astype(np.uint8).reshape(-1, BUCKETS)
        sizes = np.diff(bounds).astype("<i4")
        return pa.array([size.tobytes() + row.tobytes() for size, row in zip(sizes, counts)], pa.binary())
    return count(text)


def _possible_links(batches, percent: int):
    """Links between texts that share a signature and may be similar, enough to join all such pairs.

    Sets differ at least as much as their counts by bucket do, so no similar pair is lost. Rows come
    in order of signature."""
    def alike(size, counts, other_size, other_counts):
        differ = np.abs(counts - other_counts).sum(-1, dtype=np.int64)
        return differ * (100 + percent) <= (100 - percent) * (size + other_size)

    held = None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held is not None or batch is not None else None
        if rows is None or not len(rows):
            continue
        signature, ids = rows["signature"].to_numpy(), rows["text_id"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1], [True]]))
        if batch is not None:
            held, cuts = rows.slice(cuts[-2]).combine_chunks().to_batches()[0], cuts[:-1]
        sketches = np.frombuffer(b"".join(rows["sketch"].slice(0, cuts[-1]).to_pylist()), np.uint8).reshape(-1, BUCKETS + 4)
        sizes, counts = sketches[:, :4].copy().view("<i4")[:, 0].astype(np.int64), sketches[:, 4:].astype(np.int16)
        pairs = cuts[:-1][np.diff(cuts) == 2]
        pairs = pairs[alike(sizes[pairs], counts[pairs], sizes[pairs + 1], counts[pairs + 1])]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last - first < 3:
                continue
            _, own = np.unique(ids[first:last], return_index=True)
            own += first
            root = np.arange(len(own))
            for i in range(1, len(own)):
                done, width = 0, 32
                while done < i:
                    end = min(i, done + width)
                    if (root[done:end] != root[i]).any():
                        near = own[done:end]
                        for j in np.flatnonzero(alike(sizes[own[i]], counts[own[i]], sizes[near], counts[near])) + done:
                            if root[j] != root[i]:
                                root[root == root[j]] = root[i]
                                a.append(ids[own[i:i + 1]])
                                b.append(ids[own[j:j + 1]])
                    done, width = end, width * 8
        yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})


def link_group(values: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of a group that join all sets that similarity joins, directly or by others.

    Members that no other set has count against every partner. Sets are taken in order of these,
    fewest first, so that most of a group soon hangs together, sets that can't match anyone are
    left out, and the others meet only sets that leave room for their own differences."""
    size = np.diff(bounds)
    _, feature, count = np.unique(values, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(size)), size)
    own = np.bincount(owner, count[feature] == 1, len(size))
    slack = own * (100 + percent) - size * (100 - percent)
    order = np.argsort(slack, kind="stable")
    slack, size = slack[order], size[order]
    feature = np.concatenate([feature[bounds[i]:bounds[i + 1]] for i in order]) if len(order) else feature
    first = np.concatenate([[0], np.cumsum(size)])
    root, marked, links = np.arange(len(order)), np.zeros(len(count), np.int32), []
    for i in range(1, len(order)):
        last = min(i, int(np.searchsorted(slack, -slack[i], "right")))
        if not last:
            break
        mine = feature[first[i]:first[i + 1]]
        marked[mine] = 1
        done, width = 0, 32
        while done < last:
            end = min(last, done + width)
            if (root[done:end] != root[i]).any():
                shared = np.add.reduceat(marked[feature[first[done]:first[end]]], first[done:end] - first[done])
                alike = 100 * shared >= percent * (size[done:end] + size[i] - shared)
                for j in np.flatnonzero(alike) + done:
                    if root[j] != root[i]:
                        links.append((int(order[i]), int(order[j])))
                        root[root == root[j]] = root[i]
            done, width = end, width * 8
        marked[mine] = 0
    return links


def _checked_links(batches, n: int, percent: int):
    """Links inside each group of neighbouring rows that have the same `part`."""
    def links(ids, texts):
        ids, at = np.unique(ids, return_index=True)
        found = link_group(*shingle_sets(texts.take(pa.array(at)), n), percent) if len(ids) > 1 else []
        return [(int(ids[a]), int(ids[b])) for a, b in found]

    def emit(found):
        return pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    held, part = [], None
    for batch in batches:
        parts = batch.column("part").to_pylist()
        cuts = [0, *(i for i in range(1, len(parts)) if parts[i] != parts[i - 1]), len(parts)]
        found = []
        for first, last in zip(cuts[:-1], cuts[1:]):
            if first == last:
                continue
            if parts[first] != part and held:
                rows = pa.Table.from_batches(held)
                found += links(rows["text_id"].to_numpy(), rows["text"].combine_chunks())
                held = []
            part = parts[first]
            held.append(batch.slice(first, last - first))
        yield emit(found)
    if held:
        rows = pa.Table.from_batches(held)
        yield emit(links(rows["text_id"].to_numpy(), rows["text"].combine_chunks()))


def common_shingles(texts: DataFrame, n: int) -> np.ndarray:
    """Shingles that at least COMMON_TEXTS of COMMON_SAMPLE different texts have, at most COMMON_SHINGLES, in order.

    The list makes signatures more telling; links don't depend on it."""
    def shingles(batches):
        for batch in batches:
            yield pa.record_batch({"shingle": shingle_sets(batch.column("text"), n)[0].view(np.int64)})
    counts = sample_by_hash(texts, COMMON_SAMPLE, "text").mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    found = counts.where(F.col("count") >= COMMON_TEXTS).orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def text_id(text: Column) -> Column:
    """Names a text by its hash; equal texts have one name, and null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _across_parts(crowds: DataFrame, near: DataFrame) -> DataFrame:
    """Where texts of crowded signatures meet that a comparison inside parts hasn't joined: `text_id`, `signature`.

    Most texts of a crowd hang together by then and needn't meet each other again. The others meet
    everyone: both sides are cut into parts, and every two parts that may hold something new share a name."""
    known = (crowds.join(near.withColumnRenamed("node", "text_id"), "text_id", "left")
             .select("signature", "text_id", F.coalesce("component", "text_id").alias("component")))
    most = (known.groupBy("signature", "component").agg(F.count("*").alias("rows")).groupBy("signature")
            .agg(F.max(F.struct("rows", "component")).alias("most"), F.sum("rows").alias("rows"))
            .select("signature", F.col("most.component").alias("main"), F.ceil(F.col("most.rows") / PART_TEXTS).cast("int").alias("inside"),
                    F.ceil((F.col("rows") - F.col("most.rows")) / PART_TEXTS).cast("int").alias("outside")).where("outside > 0"))
    joined, name, parts = F.col("component") == F.col("main"), F.xxhash64("text_id"), F.col("inside") + F.col("outside")
    own = F.when(joined, F.pmod(name, "inside")).otherwise(F.col("inside") + F.pmod(name, "outside")).cast("int")
    others = F.filter(F.sequence(F.when(joined, F.col("inside")).otherwise(0), parts - 1), lambda other: other != F.col("own"))
    return (known.join(most, "signature").withColumn("own", own).withColumn("other", F.explode(others))
            .select("text_id", F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")).alias("signature")))


def similar_texts(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Groups texts joined by links: `node` (a text_id) and `component`; texts without a link don't appear.

    Two texts link when 100 x shared shingles >= percent x all shingles of both. `texts` has a
    column `text`. Texts that share a signature are compared in parts of about PART_TEXTS, first
    inside each part and then across parts. Groups found that way that are too large for one task are
    cut into parts too, and every two parts are compared in a task of their own."""
    limit_batches()
    named = texts.select(text_id(F.col("text")).alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    common = common_shingles(named.select("text"), n)
    meeting = named.mapInArrow(partial(_meeting_points, n=n, percent=percent, common=common), "signature long, text_id long")
    of_signature = Window.partitionBy("signature")
    meeting = meeting.withColumn("least", F.min("text_id").over(of_signature)).withColumn("most", F.max("text_id").over(of_signature))
    meeting = meeting.withColumn("parts", F.ceil(F.count("*").over(of_signature) / PART_TEXTS))
    meeting = meeting.where("least != most").select("signature", "text_id", "parts").checkpoint()
    met = broadcast_if_small(meeting.select("text_id").distinct().checkpoint())
    sketches = named.join(met, "text_id").select("text_id", _sketch(F.col("text"), n).alias("sketch")).dropDuplicates(["text_id"])

    def possible_links(meeting):
        possible = meeting.join(sketches, "text_id").repartition("signature").sortWithinPartitions("signature")
        return possible.mapInArrow(partial(_possible_links, percent=percent), "a long, b long")

    # Each signature deals its texts out differently, so that parts soon hang together.
    part = F.xxhash64("signature", F.pmod(F.xxhash64("text_id", "signature"), "parts"))
    near = connected_components(possible_links(meeting.select("text_id", F.when(F.col("parts") > 1, part).otherwise(F.col("signature")).alias("signature"))))
    crowds = meeting.where("parts > 1")
    if not crowds.isEmpty():
        near = connected_components(near.union(possible_links(_across_parts(crowds, near))))
    near = near.withColumnRenamed("node", "text_id")
    sizes = named.groupBy("text_id").agg(F.max(F.octet_length("text")).alias("bytes"))
    parts = near.join(sizes, "text_id").groupBy("component").agg(F.ceil(F.sum("bytes") / PART_BYTES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("text_id"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") <= 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != own))
    placed = (near.join(parts, "component").withColumn("other", F.explode(others))
              .select("text_id", F.xxhash64("component", F.least(own, "other"), F.greatest(own, "other")).alias("part")))
    compared = named.join(broadcast_if_small(placed.checkpoint()), "text_id").dropDuplicates(["text_id", "part"])
    compared = compared.repartition("part").sortWithinPartitions("part", "text_id")
    return connected_components(compared.mapInArrow(partial(_checked_links, n=n, percent=percent), "a long, b long"))


def _shingle_count(text: Column, n: int) -> Column:
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(shingle_sets(texts, n)[1]), pa.int64())
    return count(text)


def similar_documents(documents: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Each document with the size of its shingle set and the smallest id that links lead to.

    Returns `doc_id`, `n_shingles` and `component_id`, one row per row of `documents`. Documents
    without words link with nothing. A null id is never the smallest, unless all of a group are null."""
    rows = documents.select("doc_id", text_id(F.col("text")).alias("node"), _shingle_count(F.col("text"), n).alias("n_shingles"))
    rows = rows.join(similar_texts(documents, n, percent), "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = rows.groupBy("group").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "group").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all documents by 4-word shingles at a similarity of 0.85."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, with all its columns: the one with the smallest id.

    A null id counts as the largest. Of rows that share id and text one stays. Documents without
    words are similar to none, so all of them stay."""
    given, last = documents.columns, F.lit(2**63 - 1)
    worded = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    rows = documents.select(F.struct("*").alias("row"), text_id(F.col("text")).alias("node"), F.coalesce("doc_id", last).alias("doc"),
                            worded.alias("worded"))
    same = rows.where("worded").groupBy("node", "doc").agg(F.count("*").alias("rows"))
    grouped = same.join(similar_texts(documents, n, percent), "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = grouped.groupBy("group").agg(F.min(F.struct("doc", "node")).alias("first"))
    # Most documents are alone: only those that go, or that stay once of several equal rows, are told apart.
    told = (grouped.join(first, "group").select("node", "doc", (F.struct("doc", "node") != F.col("first")).alias("goes"), F.col("rows").alias("copies"))
            .where("goes or copies > 1").checkpoint())
    told = rows.join(broadcast_if_small(told), ["node", "doc"], "left")
    copy = F.row_number().over(Window.partitionBy("node", "doc").orderBy("worded"))
    once = told.where("worded and not goes and copies > 1").withColumn("copy", copy).where("copy = 1")
    kept = told.where("not worded or goes is null").select("row").union(once.select("row"))
    return kept.select(*(F.col(f"row.`{c}`") for c in given))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that 5-word shingles join at a similarity of 0.8."""
    return keep_one_of_each(docs)
