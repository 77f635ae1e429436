"""Prepares a corpus for training a language model, from raw documents to pieces.

Each stage takes the session, the documents that the stage before it kept and the folder of the
tables. All but the last return documents again."""

from pyspark.sql import DataFrame, SparkSession

from bosun.llm import leaks, pieces, quality, repeats, similar
from bosun.session import work_dir

STAGES = [
    ("quality classifier", quality.keep_good),
    ("n-gram Jaccard join", similar.drop_similar),
    ("substring dedup", repeats.drop_repeats),
    ("benchmark decontamination", leaks.drop_leaks),
    ("SentencePiece encoding", pieces.encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents. Each result is written to the folder that the session
    has for such files, so that a later stage never repeats an earlier one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
