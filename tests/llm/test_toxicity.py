"""The clause grammar on made-up sentences, and accuracy on held-out documents."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bosun.llm import toxicity
from bosun.llm.text import chunks

_NONE = toxicity.Lexicon(np.zeros(0, np.uint64), np.zeros(0))


def _kinds(text):
    return [int(k) for c in chunks(pa.array([text])) for k in toxicity._clauses(c, _NONE)[1]]


def test_kinds_of_clause():
    # Made-up insults and threats.
    assert _kinds("What an idiot. You are a clown, nice day") == [0, 1]
    assert _kinds("he is not an idiot") == [2]
    assert _kinds("she said idiot") == [3]
    assert _kinds("I will kill you! They kill time") == [4, 4]
    assert _kinds("kill the process") == [] and _kinds("") == [] and _kinds(None) == []


def _plain_kind(words):
    """The rules of the grammar, read word by word."""
    since_negation, reported, insults, threat = 99, False, [], False
    for word in words:
        if word == "idiot":
            insults.append("negated" if since_negation < 3 else "reported" if reported else "plain")
        elif word == "kill" and not insults and since_negation >= 3 and not reported:
            threat = True
        since_negation = 0 if word == "not" else since_negation + 1
        reported = reported or word == "said"
    if insults:
        return [int("you" in words) if "plain" in insults else 2 if insults[-1] == "negated" else 3]
    return [4] if threat and "you" in words else []


def test_clauses_of_any_length():
    # Made-up insults and threats.
    rng = random.Random(3)
    assert _kinds("kill " + "then " * 100 + "you") == [4]
    assert _kinds("word " * 39 + "not an idiot") == [2]
    for _ in range(300):
        words = rng.choices(["idiot", "kill", "you", "not", "said", "word"], [rng.choice([0.02, 1]) for _ in range(5)] + [rng.choice([1, 40])],
                            k=rng.choice([1, 5, 39, 40, 41, 81, 300]))
        assert _kinds(" ".join(words)) == _plain_kind(words), words


def test_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scores = toxicity.score_toxicity(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    assert scores.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.9


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 2), (1, "", 2), (None, "You idiot " * 5000, 2)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (1, 1), (1, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    assert all(0 <= r[0] <= 1 for r in documents.select(toxicity.toxicity_score(F.col("text"), model)).collect())
