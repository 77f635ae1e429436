"""Tables that follow the feeds in micro-batches, with a restart, compared with those of one full load."""

import os

from bosun.operators.kpi import kpi_vessel_daily
from bosun.operators.readings import running_hours_delta
from bosun.operators.tables import STORED_NAME
from bosun.plans import jobs
from bosun.plans.fleet_store import FleetStore
from bosun.plans.state import load_state
from bosun.session import work_dir
from bosun.streaming import follow as S


def _content(rows, columns=None):
    return sorted(map(str, (rows.select(*columns) if columns else rows).collect()))


def test_any_portions_end_in_the_same_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    state = load_state(spark, root)
    feeds, day = jobs.feeds_of(spark, root), state.day

    def land(condition):
        for name, rows in feeds.items():
            rows.where(condition).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    # Late runs come first, some landings come twice, and parents may come after their children.
    land("_batch_id >= 2026041503 or _seq % 7 = 0")
    store, progress, calls = FleetStore(spark, work_dir(spark, "test-stream"), buckets=2), str(tmp_path / "progress"), []
    derived = [S.emit_violations(store), S.keep_deltas(store), S.keep_kpi(store, day)]

    def derive(changed, number):
        calls.append((changed, number))
        for job in derived:
            job(changed, number)
    for condition in ("_batch_id < 2026041503", None):
        S.follow(S.landing_stream(spark, str(tmp_path), feeds, files_at_once=1), store, progress, then=derive)
        if condition:
            land(condition)
    assert [number for _, number in calls] == [0, 1]
    for job in derived:
        # As if the last micro-batch had been interrupted before it was recorded.
        job(*calls[-1])
    whole = state.whole_store()
    for table in STORED_NAME.values():
        assert _content(store.table(table)) == _content(whole.table(table)), table
    assert _content(store.quarantine()) == _content(whole.quarantine()) and _content(store.totals()) == _content(whole.totals())
    readings = running_hours_delta(whole.table("running_hours_snapshots"))
    assert _content(store.read(S.DELTAS), readings.columns) == _content(readings)
    kpi = kpi_vessel_daily(whole.tables(), day)
    assert _content(store.read(S.KPI), kpi.columns) == _content(kpi)
    keys = ["crew_member_id", "period_date"]
    assert _content(store.read(S.EMITTED), keys) == _content(whole.table("rest_hours_violations"), keys)


def test_feeds_that_are_single_files(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert _content(jobs.stream_rest_violations(spark, root)) == _content(load_state(spark, root).tables["rest_hours_violations"])
