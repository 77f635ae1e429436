"""The stored tables that reports read, loaded as far as a report asks for them.

A table and its parents are brought up to date in a `FleetStore` when a report first needs them. The
setting `bosun.store.dir` names the folder for such stores; later sessions then find the tables there and
load only what has landed since. Without it, each session has a store of its own under
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun import params
from bosun.operators.quality import PARENTS
from bosun.operators.tables import ENTITY_ORDER, STORED_NAME, OnDemand
from bosun.plans.fleet_store import FleetStore
from bosun.session import work_dir
from bosun.sources.feeds import feed_path, read_feed


class LoadState:
    """`feeds` by feed, `checked` landings by entity, stored `tables` by name, the `store` and the reporting day."""

    def __init__(self, spark: SparkSession, root: str):
        folder = spark.conf.get("bosun.store.dir", None)
        name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
        self.store = FleetStore(spark, f"{folder.rstrip('/')}/{name}" if folder else work_dir(spark, "store"))
        self.feeds = OnDemand(lambda feed: read_feed(spark, root, feed))
        self.loaded = OnDemand(self._load)
        self.checked = OnDemand(lambda entity: self.store.checked(self.loaded[entity]))
        self.tables = OnDemand(lambda table: self.store.table(STORED_NAME[self.loaded[ENTITY_OF[table]]]))
        self.day = last_run_day(present_feeds(spark, root))

    def _load(self, entity: str) -> str:
        for parent in PARENTS.get(entity, ("vessels",)):
            self.loaded[parent]
        self.store.catch_up(self.feeds, [entity])
        if not self.store.exists(f"outcomes/{entity}"):
            raise ValueError(f"{entity} could not be loaded")
        return entity

    def whole_store(self) -> FleetStore:
        """The store with all tables."""
        for entity in ENTITY_ORDER:
            self.loaded[entity]
        return self.store


ENTITY_OF = {table: entity for entity, table in STORED_NAME.items()}
_STATES: dict[tuple, LoadState] = {}


def _changed(spark: SparkSession, root: str) -> dict[str, tuple]:
    """What tells whether a landed feed has changed, by feed: its time, bytes and files, subfolders included."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for feed in params.ALL_FEEDS:
        path = jvm.org.apache.hadoop.fs.Path(feed_path(root, feed))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            content = fs.getContentSummary(path)
            out[feed] = fs.getFileStatus(path).getModificationTime(), content.getLength(), content.getFileCount()
    return out


def present_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Scans of the landed feeds that exist."""
    return {feed: spark.read.parquet(feed_path(root, feed)) for feed in _changed(spark, root)}


def last_run_day(feeds: dict[str, DataFrame]) -> _dt.date:
    """The day after the latest load run found in any feed (one small job)."""
    runs = None
    for df in feeds.values():
        one = df.select("_batch_id")
        runs = one if runs is None else runs.unionByName(one)
    last = runs.agg(F.max("_batch_id")).first()[0]
    if last is None:
        raise ValueError("no landed records")
    return _dt.datetime.strptime(str(last), "%Y%m%d%H").date() + _dt.timedelta(days=1)


def load_state(spark: SparkSession, root: str) -> LoadState:
    key = (spark.sparkContext.applicationId, root.rstrip("/"), *_changed(spark, root).items())
    if key not in _STATES:
        _STATES[key] = LoadState(spark, root)
    return _STATES[key]
