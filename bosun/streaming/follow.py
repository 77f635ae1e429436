"""Follows the landed feeds and keeps tables current as records land.

A stream hands over landings in micro-batches of any size. Each one goes into a `FleetStore`, which works
out only the buckets that it touches, so that the tables are those of a full load however the stream was
cut. What is derived from the tables (true deltas, KPI rows) is kept by bucket too and replaced with
them. A micro-batch that was interrupted is applied again after a restart and ends in the same state."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.operators import kpi as K
from bosun.operators.readings import running_hours_delta
from bosun.operators.tables import ENTITY_ORDER, FEED_OF
from bosun.plans.fleet_store import FleetStore, bucket_key
from bosun.sources.feeds import ENVELOPE, feed_path

EMITTED, DELTAS, KPI_PARTS, KPI = "emitted_violations", "reading_deltas", "kpi_parts", "kpi_current"


def feeds_for(entities: Iterable[str]) -> list[str]:
    return [FEED_OF[e] for e in entities] + (["contract_feed"] if "crew_members" in entities else [])


def _is_folder(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def landing_stream(spark: SparkSession, root: str, feeds: Iterable[str], files_at_once: int | None = None) -> DataFrame:
    """The landed feeds of a folder as one stream, with a column `feed`. Each feed is a parquet file or a
    folder to which files are added; `files_at_once` bounds what a micro-batch takes from each."""
    streams = []
    for feed in feeds:
        path = feed_path(root, feed)
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if files_at_once:
            reader = reader.option("maxFilesPerTrigger", files_at_once)
        if not _is_folder(spark, path):
            # Streams read folders; a feed that is one file is picked out by its name.
            reader, path = reader.option("pathGlobFilter", path.rsplit("/", 1)[1]), root
        rows = reader.parquet(path)
        member = F.col("_crew_member_id") if feed == "contract_feed" else F.lit(None).cast("string").alias("_crew_member_id")
        streams.append(rows.select(F.lit(feed).alias("feed"), "payload", *ENVELOPE, member))
    return reduce(DataFrame.unionByName, streams)


def follow(landings: DataFrame, store: FleetStore, progress: str, entities: Iterable[str] = ENTITY_ORDER,
           then: Callable[[dict[str, set[int]], int], None] | None = None) -> None:
    """Applies all landings that the stream has now. `progress` is the folder in which Spark records how far
    the stream was read; with the same folder, a later call goes on from there. After each micro-batch,
    `then` gets the buckets that changed, by entity, and the micro-batch's number."""
    entities = list(entities)

    def apply(batch: DataFrame, number: int) -> None:
        present = [r[0] for r in batch.select("feed").distinct().collect()]
        changed = store.ingest({feed: batch.where(F.col("feed") == feed) for feed in present}, entities)
        if then:
            then(changed, number)
    landings.writeStream.foreachBatch(apply).option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()


def emit_violations(store: FleetStore) -> Callable[[dict[str, set[int]], int], None]:
    """After each micro-batch, adds the violations stored since to the table of emitted ones, each crew member and
    day once. The rows of one micro-batch are one partition, which is written anew if the micro-batch is repeated."""
    key = ["crew_member_id", "period_date"]

    def emit(changed: dict[str, set[int]], number: int) -> None:
        if not changed.get("rest_hours"):
            return
        rows = store.read("tables/rest_hours_violations", changed["rest_hours"]).drop("_bucket")
        if store.exists(EMITTED):
            earlier = store.read(EMITTED).where(F.col("micro_batch") < number)
            rows = rows.join(earlier.select(*key), key, "left_anti")
        store.replace(EMITTED, rows.withColumn("micro_batch", F.lit(number)), "micro_batch")
    return emit


def keep_deltas(store: FleetStore) -> Callable[[dict[str, set[int]], int], None]:
    """After each micro-batch, works out the true deltas of the components in changed buckets, so that a late
    reading revises the one that follows it."""
    def update(changed: dict[str, set[int]], number: int) -> None:
        if changed.get("running_hours"):
            deltas = running_hours_delta(store.read("tables/running_hours_snapshots", changed["running_hours"]))
            store.replace(DELTAS, deltas.withColumn("_bucket", store.bucket("component_id")))
    return update


def keep_kpi(store: FleetStore, day: _dt.date) -> Callable[[dict[str, set[int]], int], None]:
    """After each micro-batch, brings the KPI rows for `day` up to date.

    Each bucket of an entity has its own sums per vessel. Those of changed buckets are replaced, which
    takes back what their rows had added before; a KPI row is the sum over all buckets."""
    def update(changed: dict[str, set[int]], number: int) -> None:
        changed = {**changed, "rest_hours": changed.get("rest_hours", set()) | changed.get("crew_members", set())}
        for entity in K.FACTS:
            needed = {"rest_hours": ["rest_hours_violations", "crew_members"], "running_hours": ["running_hours_snapshots"]}.get(entity, [entity])
            buckets = changed.get(entity)
            if not buckets or not all(store.exists(f"tables/{t}") for t in needed):
                continue
            tables = {t: store.read(f"tables/{t}", buckets).drop("_bucket") for t in needed}
            sums = K.sum_facts(K.vessel_facts(entity, tables, day, _bucket=store.bucket(bucket_key(entity))), "vessel_id", "_bucket")
            # A bucket without facts needs a row too, or its old sums would stay.
            every = store.spark.createDataFrame([(b,) for b in buckets], "_bucket int")
            store.replace(f"{KPI_PARTS}/{entity}", sums.unionByName(every, allowMissingColumns=True))
        if store.exists("tables/vessels"):
            parts = [store.read(f"{KPI_PARTS}/{e}") for e in K.FACTS if store.exists(f"{KPI_PARTS}/{e}")]
            if parts:
                facts = K.sum_facts(reduce(DataFrame.unionByName, parts).where("vessel_id is not null"), "vessel_id")
                store.replace(KPI, K.kpi_rows(facts, store.table("vessels"), day), "kpi_date")
    return update
