"""Removal of repeated passages against a plain search."""

import random
from collections import Counter

import numpy as np
import pytest

from bosun.llm import repeats
from bosun.llm.fm_index import FmIndex


def _left(rows, window):
    split = [(float("inf") if d is None else d, (t or "").encode().split()) for d, t in rows]
    first = {}
    for d, words in split:
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            first[run] = min(d, first.get(run, d))
    out = []
    for (doc_id, _), (d, words) in zip(rows, split):
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < d:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,shard_words", [(13, 1_000_000), (13, 200), (6, 1000)])
def test_matches_plain_search(spark, monkeypatch, window, shard_words):
    monkeypatch.setattr(repeats, "SHARD_WORDS", shard_words)
    rng = random.Random(window)
    words = [f"w{i}" for i in range(60)] + ["né", "ab", "a"]
    passages = [[rng.choice(words) for _ in range(rng.randint(5, 40))] for _ in range(12)] + [["a"] * 30, ["a", "ab"] * 14]
    rows = []
    for i in range(250):
        text = []
        for _ in range(rng.randint(0, 6)):
            text += rng.choice(passages)[rng.randint(0, 4):] if rng.random() < 0.5 else rng.choices(words, k=rng.randint(1, 30))
        rows.append((i, rng.choice([" ", "\n", "  \t"]).join(text)))
    rows += [(None, rows[7][1]), (7, rows[8][1]), (7, rows[7][1]), (7, rows[7][1]), (300, None), (301, ""), (-4, rows[9][1])]
    rng.shuffle(rows)
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, kept string").repartition(4)
    got = repeats.remove_repeats(documents, window).select("row.doc_id", "n_words", "n_removed", "kept")
    assert sorted((tuple(r) for r in got.collect()), key=str) == _left(rows, window)


def test_widespread_paragraph_is_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared = some(40)
    rows = [(i, " ".join(some(20) + shared + some(20))) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    largest, search = spark.sparkContext.accumulator(0), repeats._search

    def watched(batches, window):
        def seen():
            for batch in batches:
                largest.add(sum(n - 1 for n in Counter(batch.column("anchor").to_pylist()).values()))
                yield batch
        return search(seen(), window)
    monkeypatch.setattr(repeats, "_search", watched)
    got = repeats.remove_repeats(documents).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted((tuple(r) for r in got), key=str) == _left(rows, 13)
    assert largest.value < 50


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_index_counts_occurrences():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 5, 3000), 0)
    index = FmIndex(text, 6)
    for _ in range(50):
        at = rng.integers(0, 2990)
        wanted = text[at:at + 6]
        first, last = index.starts[wanted[-1:]], index.starts[wanted[-1:] + 1]
        for symbol in wanted[-2::-1]:
            first, last = index.extend(np.array([symbol]), first, last)
        places = [i for i in range(len(text) - 5) if (text[i:i + 6] == wanted).all()]
        assert sorted(index.suffixes[first[0]:last[0]]) == places
