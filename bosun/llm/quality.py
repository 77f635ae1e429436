"""Text quality: boosted trees over statistics of the whole document."""

from __future__ import annotations

import pyarrow as pa
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm import trees
from bosun.llm.labels import collect_features, id_fold, labelled_texts
from bosun.llm.plans import limit_batches
from bosun.llm.text import chunks, find_words, hash_ngrams, hash_words, within_rows

TRAINING_ROWS = 12_000
ACCEPTED = 0.3
FOLDS, HELD_OUT = 5, 0

_SETS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".!?", "comma": b",;:",
         "bang": b"!", "bar": b"|", "sign": b"#$%&*+<=>@[\\]^_`{}~", "line": b"\n", "wide": range(128, 256)}
_CLASSES = np.stack([np.isin(np.arange(256), list(s)) for s in _SETS.values()])
_LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of figures for each text, in any language: how long it is, what its characters
    and words are like and how much it repeats itself. Null and empty texts give zeros."""
    return np.concatenate([np.zeros((0, len(_SETS) + 12)), *(_statistics(c) for c in chunks(texts))])


def _statistics(chunk) -> np.ndarray:
    n = len(chunk.offsets) - 1
    size = np.diff(chunk.offsets)
    words = find_words(chunk)
    rows, count = words.rows(), np.diff(words.bounds)
    per_text = lambda mask: np.bincount(rows[:len(mask)], mask, n)
    columns = [np.log1p(size), np.log1p(count)]
    for members in _CLASSES:
        total = np.concatenate([[0], np.cumsum(members[chunk.data])])
        columns.append((total[chunk.offsets[1:]] - total[chunk.offsets[:-1]]) / np.maximum(size, 1))
    length = words.end - words.start
    hashes = hash_words(chunk, words)
    repeats = np.zeros(len(hashes))
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    of_words = [length, length > 15, length <= 3, repeats,
                ~_LETTER[chunk.data[words.end - 1]] if len(hashes) else length,
                ~_LETTER[chunk.data[words.start]] if len(hashes) else length]
    columns += [per_text(m) / np.maximum(count, 1) for m in of_words]
    for hashed, at in ((hashes, rows), (hash_ngrams(hashes, 4)[w := within_rows(words, 4)], rows[:len(w)][w])):
        key = np.sort((at.astype(np.uint64) << np.uint64(40)) | (hashed >> np.uint64(24)))
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        of = (key[new] >> np.uint64(40)).astype(np.int64)
        most = np.zeros(n)
        np.maximum.at(most, of, np.diff(np.append(new, len(key))))
        total = np.maximum(np.bincount(at, minlength=n), 1)
        columns += [np.bincount(of, minlength=n) / total, most / total]
    return np.stack(columns, 1)


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                rows: int = TRAINING_ROWS) -> trees.Trees:
    """Trees trained on `labels.quality` of at most `rows` documents whose `doc_id` meets `usable`.
    Without labels every document scores one half."""
    texts = labelled_texts(documents, labels, "quality", F.lit(True) if usable is None else usable, rows)
    return trees.fit(*collect_features(texts, document_statistics))


def quality_score(text: Column, model: trees.Trees) -> Column:
    """The probability that a whole text is good; null scores as the empty text."""
    limit_batches()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(document_statistics(texts)))
    return score(text)


def _trained(spark: SparkSession, documents: DataFrame, sf_dir: str) -> trees.Trees:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return fit_quality(documents, labels, id_fold(F.col("doc_id"), FOLDS) != HELD_OUT)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document; a fifth of the ids is held out of training and marked as such."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = documents.select("doc_id", quality_score(F.col("text"), _trained(spark, documents, sf_dir)).alias("score"))
    return scored.select("doc_id", F.coalesce(id_fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    trained_on = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.where(quality_score(F.col("text"), _trained(spark, trained_on, sf_dir)) >= ACCEPTED)
