"""Load jobs: stopped and restarted, in any portions, with a module that fails, and day by day."""

import datetime as dt
import glob
import os
import warnings

import pytest
from pyspark.sql import functions as F

from bosun.operators.tables import STORED_NAME, normalised
from bosun.plans import history, jobs, loads
from bosun.plans.fleet_store import FleetStore
from bosun.session import work_dir


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return jobs.feeds_of(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def whole(spark, feeds):
    store = FleetStore(spark, work_dir(spark, "test-load"), buckets=2)
    return store, loads.full_history_load(feeds, store, jobs.reporting_day(feeds)).collect()


def _same(store, other, day):
    content = lambda rows: sorted(map(str, rows.collect()))
    for table in STORED_NAME.values():
        assert content(store.table(table)) == content(other.table(table)), table
    assert content(store.quarantine()) == content(other.quarantine())
    assert content(store.audit()) == content(other.audit())
    assert content(store.snapshot(day)) == content(other.snapshot(day))


def test_full_load_equals_one_pass_over_all_landings(feeds, whole):
    from bosun.operators.quality import check_landings
    checked = check_landings(feeds)
    for table in ("running_hours_snapshots", "crew_members", "rest_hours_violations", "parts"):
        assert sorted(map(str, whole[0].table(table).collect())) == sorted(map(str, history.stored_table(table, checked).collect()))


def test_missed_runs_are_applied_once(spark, feeds, whole):
    """Some modules miss runs, a load stops half-way, and runs land in the wrong order."""
    day, store = jobs.reporting_day(feeds), FleetStore(spark, work_dir(spark, "test-catch-up"), buckets=3)
    late = {name: rows.where("_batch_id between 2026040000 and 2026050000") for name, rows in feeds.items()}
    early = {name: rows.where("_batch_id not between 2026040000 and 2026050000") for name, rows in feeds.items()}
    store.catch_up({**early, "vessel_feed": early["vessel_feed"].where("_batch_id > 2026050000")}, ["vessels", "crew_members", "rest_hours", "running_hours"])
    # What a load leaves that stopped after keeping its landings.
    store._keep("parts", normalised("parts", late, keep_overflow=True))
    applied = loads.catch_up_load(feeds, store, day)
    runs = {(r["_batch_id"], r["entity"]) for r in applied.collect()}
    assert {r for r, e in runs if e == "rest_hours"} == {r[0] for r in late["rest_feed"].select("_batch_id").distinct().collect()}
    assert {r for r, e in runs if e == "parts"} == {r[0] for r in feeds["stock_feed"].select("_batch_id").distinct().collect()}
    _same(store, whole[0], day)
    assert loads.catch_up_load(feeds, store, day).count() == 0


def test_a_failing_module_does_not_stop_the_others(spark, feeds, whole):
    broken = {**feeds, "voyage_feed": feeds["voyage_feed"].drop("payload")}
    store = FleetStore(spark, work_dir(spark, "test-broken"), buckets=2)
    with warnings.catch_warnings(record=True) as told:
        warnings.simplefilter("always")
        rows = {r["entity"]: r for r in loads.full_history_load(broken, store, jobs.reporting_day(feeds), ["vessels", "voyages", "parts"]).collect()}
    assert any("voyages" in str(w.message) for w in told)
    expected = {r["entity"]: r for r in whole[1]}
    assert rows["voyages"]["stored_rows"] is None and rows["parts"] == expected["parts"]
    again = loads.full_history_load(feeds, store, jobs.reporting_day(feeds), ["vessels", "voyages", "parts"]).collect()
    assert {r["entity"]: r for r in again}["voyages"] == expected["voyages"]


def test_only_touched_buckets_and_dates_are_replaced(spark, feeds):
    store = FleetStore(spark, work_dir(spark, "test-buckets"), buckets=16)
    last = max(r[0] for r in feeds["voyage_feed"].select("_batch_id").distinct().collect())
    store.catch_up(history.restrict(feeds, max_batch=last - 1), ["vessels", "voyages"])
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store.root}/tables/voyages/_bucket=*/*.parquet")}
    before = files()
    touched = store.ingest(history.restrict({"voyage_feed": feeds["voyage_feed"]}, only_batch=last))["voyages"]
    kept = {f for f in before if int(f.split("_bucket=")[1].split("/")[0]) not in touched}
    assert kept and {f: files().get(f) for f in kept} == {f: before[f] for f in kept}


def test_refreshing_one_date_leaves_the_others(spark, whole):
    store, first, second = whole[0], dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    old = store.refresh_snapshot(first).collect()
    empty = {name: rows.limit(0) if name != "vessels" else rows for name, rows in store.tables().items()}
    store.refresh_snapshot(second)
    assert {r["engine_hours_total"] for r in store.refresh_snapshot(second, empty).collect()} == {0.0}
    assert sorted(store.snapshot(first).collect()) == sorted(old) and len(old) == store.table("vessels").count()


def test_a_second_session_reads_the_stored_tables(spark, data_dir, tmp_path):
    from bosun.plans import state
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("bosun.store.dir", str(tmp_path))
    try:
        first = state.LoadState(spark, root)
        rows = first.tables["voyages"].collect()
        files = sorted(glob.glob(f"{tmp_path}/*/tables/**/*.parquet", recursive=True))
        later = state.LoadState(spark.newSession(), root)
        table = later.tables["voyages"]
        assert sorted(table.collect()) == sorted(rows) and sorted(glob.glob(f"{tmp_path}/*/tables/**/*.parquet", recursive=True)) == files
        plan = table.where("voyage_id = 'x'").select("vessel_id")._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(voyage_id,x)" in plan and "arrival_port" not in plan
    finally:
        spark.conf.unset("bosun.store.dir")


def test_only_the_needed_feeds_are_read(spark, data_dir, tmp_path):
    for feed in ("vessel_feed", "voyage_feed"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{feed}.parquet"), tmp_path / f"{feed}.parquet")
    assert jobs.active_voyages(spark, str(tmp_path)).first()[0] >= 0
    assert jobs.normalize_voyages(spark, str(tmp_path)).count() > 0


def test_large_bucket_is_written_by_several_tasks(spark):
    store = FleetStore(spark, work_dir(spark, "test-replace"), buckets=1)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        store.replace("rows", spark.range(0, 100_000, 1, 8).withColumn("_bucket", F.lit(0)))
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{store.root}/rows/_bucket=0/*.parquet")) > 1
    assert store.read("rows").distinct().count() == 100_000


def test_an_empty_store_lacks_all_runs_without_counting_landings(spark):
    store = FleetStore(spark, work_dir(spark, "test-first-load"))
    runs = spark.createDataFrame([(2026030203,), (2026030102,), (2026030102,)], "_batch_id bigint")
    assert store.missing_runs("parts", runs) == [2026030102, 2026030203]
