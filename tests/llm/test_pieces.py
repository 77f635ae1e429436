"""Sampled pieces decode to the very text and follow the lattice's probabilities."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bosun.llm import pieces

VOCABULARY = pieces.load_vocabulary()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text(alphabet=" ▁\n\tabé🎉")), max_size=6))
def test_round_trip(texts):
    encoded = pieces.encode(pa.array(texts, pa.string()), np.arange(len(texts)), VOCABULARY)
    assert pieces.decode(encoded, VOCABULARY).to_pylist() == [t or "" for t in texts]


@pytest.mark.parametrize("text", ["thes", "   a"])
def test_probabilities(text):
    content = {piece: (i, weight) for i, (piece, weight, single) in enumerate(VOCABULARY) if piece and not single}

    def ways(text):
        if not text:
            yield (), 0.0
        for n in range(1, len(text) + 1):
            if text[:n] in content:
                for rest, weight in ways(text[n:]):
                    yield (content[text[:n]][0], *rest), weight + content[text[:n]][1]

    n, expected = 20_000, {way: math.exp(w) for way, w in ways(b" " + text.encode())}
    drawn = Counter(map(tuple, pieces.encode(pa.array([text] * n), np.arange(n), VOCABULARY).to_pylist()))
    for way, weight in expected.items():
        assert abs(drawn[way] / n - weight / sum(expected.values())) < 0.015


def test_documents(spark):
    rows = [(1, "one two  three\n" * 20, 5), (1, None, 5), (None, "", 5), (2, "é" * 3000, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    got = pieces.encode_documents(documents, VOCABULARY)
    first, again = sorted(got.collect(), key=str), sorted(pieces.encode_documents(documents.repartition(3), VOCABULARY).collect(), key=str)
    assert first == again and all(r["restored"] and r["n_pieces"] == len(r["pieces"]) for r in first)
    assert {t[0] for t in got.select(pieces.decode_pieces(F.col("pieces"), VOCABULARY)).collect()} == {t or "" for _, t, _ in rows}


def test_memory_of_long_batches():
    words = np.random.default_rng(5).integers(97, 123, (120_000, 8)).astype(np.uint8)
    words[:, 0] = 32
    texts = pa.array([part.tobytes().decode() for part in np.array_split(words, 300)])
    pieces.encode(texts[:1], np.arange(1), VOCABULARY)
    tracemalloc.start()
    pieces.encode(texts, np.arange(len(texts)), VOCABULARY)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20, peak
