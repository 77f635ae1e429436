"""Likelihoods compared with context-tree weighting as it is defined: the chance of a decision is how
much more all training decisions and this one take than the training decisions alone."""

import math
import re
from collections import Counter
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from bosun.llm import likelihood

COLUMNS = "doc_id long, text string, held_out boolean, block string, key string"


def _tokens(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) + ["\n"]


def _symbols(text):
    data = "".join(t if t == "\n" else t + " " for t in _tokens(text)).encode()
    padded = b"\n" * likelihood.DEPTH + data
    return [(padded[i:i + likelihood.DEPTH], padded[i + likelihood.DEPTH]) for i in range(len(data))]


def _expected(rows):
    """By text: its scores under a model of the rows that aren't held out."""
    decisions = Counter()
    for _, text, held_out in rows:
        for context, symbol in ([] if held_out else _symbols(text)):
            for bit in range(8):
                for depth in range(likelihood.DEPTH + 1):
                    decisions[context[likelihood.DEPTH - depth:], (1 << bit) | symbol >> (8 - bit), symbol >> (7 - bit) & 1] += 1
    followed = {}
    for context, node, _ in decisions:
        if context:
            followed.setdefault((context[1:], node), set()).add(context)

    def estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(context, node, path, yes):
        """Log probability of all decisions in a context; those on `path` get one more."""
        counts = [decisions[context, node, 0], decisions[context, node, 1]]
        on_path = path is not None and path.endswith(context)
        if on_path:
            counts[yes] += 1
        elif path is not None:
            return weighted(context, node, None, yes)
        if len(context) == likelihood.DEPTH:
            return estimate(*counts)
        longer = set(followed.get((context, node), ()))
        if on_path:
            longer.add(path[likelihood.DEPTH - len(context) - 1:])
        inner = sum(weighted(c, node, path, yes) for c in longer)
        own = estimate(*counts)
        return max(own, inner) + math.log1p(math.exp(-abs(own - inner))) - math.log(2)
    weighted = lru_cache(None)(weighted)

    def log10_chance(context, symbol):
        return sum(weighted(b"", n := (1 << bit) | symbol >> (8 - bit), context, symbol >> (7 - bit) & 1) - weighted(b"", n, None, 0)
                   for bit in range(8)) / math.log(10)
    words = Counter(t for _, text, held_out in rows if not held_out for t in _tokens(text))
    total = sum(words.values())
    return {text: (len(_tokens(text)), sum(t in words for t in _tokens(text)), total,
                   sum(math.log10((words[t] + 0.1) / (total + 0.1 * (len(words) + 1))) for t in _tokens(text)),
                   sum(log10_chance(*s) for s in _symbols(text))) for _, text, _ in rows}


def test_against_the_definition(spark):
    # Made-up texts, some repeated, empty, null, in capitals or with odd white space.
    rows = [(1, "the cat sat on the mat", False), (2, "The Cat\t sat  on the hat \n", False), (3, "the cat ran", True), (3, "the cat ran", True),
            (4, None, False), (5, "", True), (6, " \x0b ", False), (7, "é the 🎉 theÉ", False), (8, "zebra é", True), (None, "on the", False)]
    rows += [(i, "a b a b", False) for i in range(10, 40)]
    documents = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS)
    got = likelihood.score_texts(documents, F.col("held_out")).collect()
    expected = _expected(rows)
    texts = {r[0]: r for r in rows}
    assert sorted((r["doc_id"] or 0, r["held_out"]) for r in got) == sorted((r[0] or 0, r[2]) for r in rows)
    for r in got:
        values = expected[texts[r["doc_id"]][1]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == values[:3]
        assert r["base_score"] == pytest.approx(values[3]) and r["score"] == pytest.approx(values[4], abs=0.01)


def test_empty_table_and_no_training_texts(spark):
    documents = spark.createDataFrame([], COLUMNS)
    assert likelihood.score_texts(documents, F.col("held_out")).collect() == []
    alone = spark.createDataFrame([(1, "some words", True, "", "")], COLUMNS)
    row = likelihood.score_texts(alone, F.col("held_out")).first()
    # Nothing is known: each of the 12 bytes takes eight even decisions.
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and row["score"] == pytest.approx(12 * 8 * math.log10(0.5))


def test_better_than_word_counts_on_held_out_texts(spark, data_dir):
    scores = likelihood.score_documents(spark, f"{data_dir}/sf0.01").where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert scores[0] < scores[1] < 0


def test_very_long_text(spark):
    rows = spark.range(2).select(F.col("id").alias("doc_id"), F.repeat(F.lit("over and "), 300_000).alias("text"))
    got = likelihood.score_texts(rows, F.col("doc_id") == 1).collect()
    assert {r["n_tokens"] for r in got} == {600_001} and got[0]["score"] == got[1]["score"]
