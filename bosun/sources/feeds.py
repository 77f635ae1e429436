"""Landed feed scans.

A landed feed is a table of raw JSON records with a load envelope
(`payload`, `_vessel_id`, `_source`, `_batch_id`, `_seq`, `_landed_at`, and
`_crew_member_id` on contract look-ups). Nothing is normalised: the same
record may land many times, and a few landings are exact copies that share
their `_seq`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun import params
from bosun.session import prepare_session

ENVELOPE = ["_vessel_id", "_source", "_batch_id", "_seq", "_landed_at"]


def feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Scan one landed feed; columns are pruned later by Catalyst.

    Spark can't split a feed that was landed as one small file, and parsing
    its JSON would keep one core busy. The setting `bosun.feed.partitions`
    deals such feeds out to that many tasks first; leave it unset for feeds
    of many files.
    """
    prepare_session(spark)
    df = spark.read.parquet(feed_path(root, feed))
    partitions = spark.conf.get("bosun.feed.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def read_feeds(spark: SparkSession, root: str, feeds=params.ALL_FEEDS) -> dict[str, DataFrame]:
    return {f: read_feed(spark, root, f) for f in feeds}


def run_start(batch_id: Column | str = "_batch_id") -> Column:
    """The UTC start of a load run, read from its yyyymmddhh batch id."""
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.to_timestamp(b.cast("string"), "yyyyMMddHH")


def one_per_landing(df: DataFrame) -> DataFrame:
    """Collapse exact copies: rows sharing `_seq` are one landing."""
    return df.dropDuplicates(["_seq"])


def parse_landings(df: DataFrame) -> DataFrame:
    """Add `_kind` (JSON shape of the payload) and `_v` (the payload as VARIANT when it is an object).

    The payload must hold exactly one JSON value, white space around it allowed.
    It is parsed wrapped in brackets: text trailing the value makes the wrapper
    unreadable or gives it a second element, and empty text gives no element.
    A payload holding `]` is also read inside an object wrapper, so it cannot
    close the bracket early. The shape then follows from the first non-blank
    character.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("\n]")))
    out = df.withColumn("_w", F.try_variant_get(wrapped, "$", "array<variant>"))
    lead = F.substr(F.ltrim(F.col("payload"), F.lit(" \t\n\r")), F.lit(1), F.lit(1))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), F.col("payload"), F.lit("\n}")))
    closes_early = F.when(F.instr(F.col("payload"), "]") > 0, in_object.isNull()).otherwise(F.lit(False))
    kind = (F.when(F.col("_w").isNull() | (F.size("_w") != 1) | closes_early, F.lit("invalid"))
            .when(lead == "{", F.lit("object"))
            .when(lead == "[", F.lit("array"))
            .when(lead == '"', F.lit("string"))
            .when(lead.isin("t", "f"), F.lit("boolean"))
            .when(lead == "n", F.lit("null"))
            .otherwise(F.lit("number")))
    out = out.withColumn("_kind", kind)
    out = out.withColumn("_v", F.when(F.col("_kind") == "object", F.get("_w", F.lit(0))))
    return out.drop("_w")
