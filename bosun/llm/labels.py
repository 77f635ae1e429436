"""Labelled texts for training, taken from tables of any size up to a stated bound."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `folds`; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """At most `rows` documents with their label (`doc_id`, `text`, `label`), chosen by a hash of the id.

    `usable` is a condition on `doc_id`. Null ids, null labels and ids that carry both labels are
    left out."""
    known = (labels.select("doc_id", F.col(label).alias("label")).dropna().where(usable)
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .where("label = other").drop("other")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def collect_features(texts: DataFrame, features) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of bounded training texts; `features` maps an Arrow column to a matrix."""
    def run(batches):
        for batch in batches:
            x = features(batch.column("text")).astype("<f8")
            yield pa.record_batch({"x": pa.array([row.tobytes() for row in x], pa.binary()),
                                   "label": batch.column("label").cast(pa.float64()),
                                   "doc_id": batch.column("doc_id")})
    got = texts.mapInArrow(run, "x binary, label double, doc_id long").collect()
    got.sort(key=lambda r: (r["doc_id"], bytes(r["x"])))
    if not got:
        return np.zeros((0, 1)), np.zeros(0)
    return np.stack([np.frombuffer(r["x"], "<f8") for r in got]), np.array([r["label"] for r in got])
