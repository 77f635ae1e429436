"""Stored tables that outlive a session and are kept current from landings in any order and portion.

Every landing is parsed once and kept, typed, in a bucket by its key. A stored row is a function of all
landings of its key, so new landings mean that only the buckets they fall into are worked out again and
replaced. The result therefore doesn't depend on how landings were divided into loads, and applying a
landing twice changes nothing. A landing counts as applied once its tables are written; what a stopped
load had begun is done again by the next one.

Folders under the store's root, all parquet:

- `landings/<entity>`: typed landings by bucket
- `outcomes/<entity>`: which rules each landing breaks, by bucket
- `first_runs/<entity>`: the first run that brought each parent id, by bucket
- `tables/<table>`: the stored tables by bucket
- `applied/<entity>`: run and number of every landing applied
- `kpi_vessel_daily`: the KPI snapshot, by date
"""

from __future__ import annotations

import datetime as _dt
import warnings
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bosun.operators import kpi as K
from bosun.operators import merge
from bosun.operators import normalize as N
from bosun.operators.quality import PARENT_KEY, PARENTS, accepted, check_rows, first_accepted
from bosun.operators.tables import APPENDED, ENTITY_ORDER, FEED_OF, MERGED, STORED_NAME, normalised
from bosun.session import prepare_session

CONTRACTS = "contracts"
SNAPSHOT = "kpi_vessel_daily"
AUDIT_COUNTS = ("raw_landings", "normalised_rows", "rejected_rows", "loaded_rows")


def bucket_key(entity: str) -> str:
    """The column whose hash decides a landing's bucket. Crew, contracts and rest hours share their buckets."""
    if entity == CONTRACTS:
        return "crew_member_id"
    return MERGED[entity].key[0] if entity in MERGED else APPENDED[entity][1][0]


class FleetStore:
    """`buckets` must stay the same for the life of a store; each should hold what one task can sort."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        prepare_session(spark)

    # --- folders ---------------------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        rows = self.spark.read.parquet(self._path(name))
        return rows if buckets is None else rows.where(F.col("_bucket").isin(*buckets))

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def replace(self, name: str, rows: DataFrame, by: str = "_bucket") -> None:
        """Replaces the partitions that `rows` has; all others keep their files. A large partition is written by several tasks."""
        (rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(self._path(name)))

    def table(self, name: str) -> DataFrame:
        """A stored table. Filters on its columns and unused columns are left to the parquet reader."""
        return self.read(f"tables/{name}").drop("_bucket")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STORED_NAME.values()}

    # --- landings to tables -------------------------------------------------------

    def _keep(self, entity: str, rows: DataFrame) -> set[int]:
        """Adds typed landings; returns their buckets."""
        seen = Observation()
        rows = rows.withColumn("_bucket", self.bucket(bucket_key(entity)))
        rows.observe(seen, F.collect_set("_bucket").alias("buckets")).write.mode("append").partitionBy("_bucket").parquet(self._path(f"landings/{entity}"))
        return set(seen.get["buckets"])

    def _landings(self, entity: str, buckets: Iterable[int] | None = None) -> DataFrame:
        rows = self.read(f"landings/{entity}", buckets)
        if entity == "crew_members" and self.exists(f"landings/{CONTRACTS}"):
            return N.with_contracts(rows, self.read(f"landings/{CONTRACTS}", buckets))
        return rows

    def _blocked(self, entity: str) -> set[int]:
        """Buckets with landings that wait for a parent."""
        if not self.exists(f"outcomes/{entity}"):
            return set()
        waiting = self.read(f"outcomes/{entity}").where(F.exists("_rules", lambda r: r.endswith("_fk")))
        return {r[0] for r in waiting.select("_bucket").distinct().collect()}

    def _first_runs(self, parent: str) -> DataFrame:
        if self.exists(f"first_runs/{parent}"):
            return self.read(f"first_runs/{parent}").drop("_bucket")
        return self.spark.createDataFrame([], f"_p_{PARENT_KEY[parent][0]} string, _first_batch bigint")

    def _rebuild(self, entity: str, buckets: set[int]) -> None:
        """Works out some buckets of an entity again."""
        parents = {p: self._first_runs(p) for p in PARENTS.get(entity, ("vessels",))}
        checked = check_rows(entity, self._landings(entity, buckets), parents)
        valid, key = accepted(checked).drop("_bucket"), bucket_key(entity)
        if entity == "running_hours":
            rows = merge.append_running_hours(valid)
        else:
            rows = merge.append_rest_violations(valid) if entity == "rest_hours" else merge.upsert(valid, entity)
        self.replace(f"tables/{STORED_NAME[entity]}", rows.withColumn("_bucket", self.bucket(key)))
        if entity in PARENT_KEY:
            parent = PARENT_KEY[entity][0]
            self.replace(f"first_runs/{entity}", first_accepted(checked, parent).withColumn("_bucket", self.bucket(f"_p_{parent}")))
        self.replace(f"outcomes/{entity}", checked.select("_bucket", "_batch_id", "_seq", "_rules"))

    def ingest(self, feeds: dict[str, DataFrame], entities: Iterable[str] = ENTITY_ORDER, tolerant: bool = False) -> dict[str, set[int]]:
        """Applies landings, given by feed. Returns the buckets that were worked out again, by entity.

        A feed that is absent brings nothing. The landings of an entity that fails don't count as applied.
        With `tolerant`, such a failure is reported with a warning and doesn't stop the other entities."""
        done = {}
        for entity in (e for e in ENTITY_ORDER if e in set(entities)):
            try:
                landed, buckets = [], set()
                if FEED_OF[entity] in feeds:
                    rows = feeds[FEED_OF[entity]]
                    buckets |= self._keep(entity, N.crew_records(rows) if entity == "crew_members" else normalised(entity, feeds, keep_overflow=True))
                    landed.append((entity, rows))
                if entity == "crew_members" and "contract_feed" in feeds:
                    buckets |= self._keep(CONTRACTS, N.contract_records(feeds["contract_feed"]))
                    landed.append((CONTRACTS, feeds["contract_feed"]))
                if done.keys() & set(PARENTS.get(entity, ("vessels",))):
                    buckets |= self._blocked(entity)
                if buckets and self.exists(f"landings/{entity}"):
                    self._rebuild(entity, buckets)
                    done[entity] = buckets
                for name, rows in landed:
                    rows.select("_batch_id", "_seq").write.mode("append").parquet(self._path(f"applied/{name}"))
            except Exception as problem:
                if not tolerant:
                    raise
                warnings.warn(f"{entity} was not loaded: {problem}")
        return done

    # --- runs -----------------------------------------------------------------------

    def _applied(self, name: str) -> DataFrame:
        if self.exists(f"applied/{name}"):
            return self.read(f"applied/{name}").distinct()
        return self.spark.createDataFrame([], "_batch_id bigint, _seq bigint")

    def missing_runs(self, name: str, feed: DataFrame) -> list[int]:
        """Runs of a feed of which this store lacks some landings."""
        if not self.exists(f"applied/{name}"):
            return sorted(r[0] for r in feed.select("_batch_id").distinct().collect())
        count = lambda rows, alias: rows.groupBy("_batch_id").agg(F.count_distinct("_seq").alias(alias))
        runs = count(feed, "landed").join(count(self._applied(name), "applied"), "_batch_id", "left")
        return sorted(r[0] for r in runs.where("applied is null or applied < landed").select("_batch_id").collect())

    def catch_up(self, feeds: dict[str, DataFrame], entities: Iterable[str] = ENTITY_ORDER) -> DataFrame:
        """Gives each entity the landed runs that it lacks. Returns the audit rows of these runs."""
        rows = []
        entities = [e for e in ENTITY_ORDER if e in set(entities)]
        wanted = {}
        for entity in entities:
            names = [(entity, FEED_OF[entity])] + ([(CONTRACTS, "contract_feed")] if entity == "crew_members" else [])
            for name, feed in names:
                if runs := self.missing_runs(name, feeds[feed]):
                    wanted[feed] = feeds[feed].where(F.col("_batch_id").isin(*runs))
                    rows += [(run, name) for run in runs]
        if wanted:
            self.ingest(wanted, entities, tolerant=True)
        applied = self.spark.createDataFrame(rows, "_batch_id bigint, entity string")
        return self.audit(entities).join(F.broadcast(applied), ["_batch_id", "entity"], "left_semi")

    def checked(self, entity: str) -> DataFrame:
        """All landings of an entity with the rules that each breaks."""
        parents = {p: self._first_runs(p) for p in PARENTS.get(entity, ("vessels",))}
        return check_rows(entity, self._landings(entity), parents).drop("_bucket")

    # --- reports on the loads -----------------------------------------------------------

    def _loaded(self, entities: Iterable[str]) -> list[str]:
        return [e for e in entities if self.exists(f"outcomes/{e}")]

    def quarantine(self, entities: Iterable[str] = ENTITY_ORDER) -> DataFrame:
        """One row per landing and rule that it breaks."""
        frames = [self.read(f"outcomes/{e}").select(F.lit(e).alias("entity"), "_seq", "_batch_id", F.explode("_rules").alias("rule")).distinct()
                  for e in self._loaded(entities)]
        return reduce(DataFrame.union, frames, self.spark.createDataFrame([], "entity string, _seq bigint, _batch_id bigint, rule string"))

    def audit(self, entities: Iterable[str] = ENTITY_ORDER) -> DataFrame:
        """Per run and entity: raw landings, normalised, rejected and loaded rows."""
        frames = [self.spark.createDataFrame([], "_batch_id bigint, entity string, " + ", ".join(f"{c} bigint" for c in AUDIT_COUNTS))]
        for entity in self._loaded(entities):
            raw = self._applied(entity).groupBy("_batch_id").agg(F.count("*").alias("raw_landings"))
            rows = self.read(f"outcomes/{entity}").where(~F.array_contains("_rules", "overflow")).groupBy("_batch_id").agg(
                F.count_distinct("_seq").alias("normalised_rows"), F.count_distinct(F.when(F.size("_rules") > 0, F.col("_seq"))).alias("rejected_rows"))
            counts = raw.join(rows, "_batch_id", "left").fillna(0).withColumn("loaded_rows", F.col("normalised_rows") - F.col("rejected_rows"))
            frames.append(counts.select("_batch_id", F.lit(entity).alias("entity"), *AUDIT_COUNTS))
        return reduce(DataFrame.union, frames)

    def totals(self, entities: Iterable[str] = ENTITY_ORDER) -> DataFrame:
        """Per entity: the audit summed over all runs, and the rows of its stored table; NULLs if it was never loaded."""
        entities = list(entities)
        stored = [self.table(STORED_NAME[e]).agg(F.lit(e).alias("entity"), F.count("*").alias("stored_rows")) for e in self._loaded(entities)]
        names = self.spark.createDataFrame([(e,) for e in entities], "entity string")
        sums = self.audit(entities).groupBy("entity").agg(*[F.sum(c).alias(c) for c in AUDIT_COUNTS])
        stored = reduce(DataFrame.union, stored, self.spark.createDataFrame([], "entity string, stored_rows bigint"))
        return names.join(sums, "entity", "left").join(stored, "entity", "left").select("entity", *AUDIT_COUNTS, "stored_rows")

    # --- KPI snapshot -----------------------------------------------------------------------

    def refresh_snapshot(self, day: _dt.date, tables: dict[str, DataFrame] | None = None) -> DataFrame:
        """Replaces the snapshot's rows of one date; those of other dates keep their files."""
        self.replace(SNAPSHOT, K.kpi_vessel_daily(tables or self.tables(), day), "kpi_date")
        return self.snapshot(day)

    def snapshot(self, day: _dt.date) -> DataFrame:
        return self.read(SNAPSHOT).where(F.col("kpi_date") == F.lit(day)).select(*K.KPI_COLUMNS)
