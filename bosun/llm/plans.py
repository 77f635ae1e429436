"""Choices about memory that Spark leaves to the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = "2m"
BROADCAST_ROWS = 1_000_000


def limit_batches() -> None:
    """Hand texts to Python in batches of a few megabytes, however long they are.

    By default a batch has ten thousand rows, which long documents make too large for a task."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Marks a table of a few numbers per row for a broadcast join if it has at most BROADCAST_ROWS rows.

    The caller has it computed already, so that counting is cheap. Larger tables are joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def sample_by_hash(table: DataFrame, rows: int, *columns: str) -> DataFrame:
    """At most `rows` rows that differ in the given columns, chosen by a hash of these.

    Only hashes are sorted, so that long values stay where they are."""
    key = F.xxhash64(*columns)
    last = table.select(key.alias("key")).distinct().orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    return table.where(key <= F.lit(last).cast("long")).dropDuplicates(list(columns))
