"""The stages on made-up documents: what has to go goes, and clean documents stay."""

import os
import random

import corpus_pipeline
from bosun.llm import similar


def test_one_of_each_group_stays(spark):
    rng = random.Random(8)
    text = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=80)) for _ in range(6)]
    rows = [(5, text[0]), (3, text[0]), (3, text[0]), (9, text[0] + " more"), (7, text[1]), (None, text[2]), (None, text[2]), (8, None), (8, None), (1, " ")]
    docs = spark.createDataFrame([(*r, "s", "r") for r in rows], "doc_id long, text string, node string, row string")
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(3, text[0]), (7, text[1]), (None, text[2]), (8, None), (8, None), (1, " ")], key=str)


def test_all_stages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    done = corpus_pipeline.run(spark, root)
    assert 100 < done.count() == docs.count() and done.where("not restored").count() == 0
