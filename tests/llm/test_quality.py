"""Quality scores on held-out documents, and the trees behind them."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bosun.llm import quality, trees


def test_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scores = quality.score_quality(spark, root)
    assert scores.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_statistics_of_odd_texts():
    texts = pa.array([None, "", "   ", "word", "a a a a a a", "é" * 100_000, "x\n" * 3000], pa.string())
    whole = quality.document_statistics(texts)
    assert np.isfinite(whole).all() and (whole[:2] == 0).all()
    assert (whole == np.concatenate([quality.document_statistics(texts.slice(i, 1)) for i in range(len(texts))])).all()


def test_trees_learn_a_rule_and_take_degenerate_input():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    y = (x[:, 1] > 0.3) ^ (x[:, 2] > 0)
    model = trees.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    assert (trees.fit(np.zeros((0, 1)), np.zeros(0)).score(x) == 0.5).all()
    assert (trees.fit(x, np.ones(3000)).score(x) > 0.9).all()


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 2), (1, "", 2), (None, "a b", 2)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (1, 1), (1, 0)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    assert documents.select("score", quality.quality_score(F.col("text"), model)).count() == 3
