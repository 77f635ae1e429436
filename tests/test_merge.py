import datetime as dt

from pyspark.sql import functions as F

from bosun.operators import merge
from bosun.operators.normalize import normalize_maintenance_jobs, normalize_vessels
from tests.conftest import landed


def test_last_landing_wins_mutable_first_wins_frozen(spark):
    rows = [('{"jobId": "J1", "name": "first", "dueDate": "2026-06-01"}', {"batch": 2026030102, "seq": 1,
                                                                          "source": "active"}),
            ('{"jobId": "J1", "name": "renamed", "dueDate": null}', {"batch": 2026030203, "seq": 5,
                                                                    "source": "active"}),
            ('{"jobId": "J1", "name": "x", "closedDate": "2026-03-02"}', {"batch": 2026030203, "seq": 2,
                                                                         "source": "history"})]
    jobs = normalize_maintenance_jobs(landed(spark, "job_feed", rows, vessel="V1"))
    got = merge.upsert(jobs, "maintenance_jobs").collect()
    assert len(got) == 1
    r = got[0]
    # history applies after active within a run, whatever the _seq
    assert (r["job_name"], r["status"], r["due_date"]) == ("first", "done", None)
    assert r["closed_at"] == dt.datetime(2026, 3, 2)


def test_merging_twice_equals_merging_once(spark):
    rows = [('{"vesselId": "V1", "name": "A", "flag": "PA"}', {"batch": 2026030102, "seq": 1}),
            ('{"vesselId": "V1", "name": "A "}', {"batch": 2026030303, "seq": 2}),
            ('{"vesselId": "V2", "name": "B"}', {"batch": 2026030303, "seq": 3})]
    v = normalize_vessels(landed(spark, "vessel_feed", rows))
    once = merge.upsert(v, "vessels")
    twice = merge.upsert_onto(once, v.where(F.col("_batch_id") == 2026030303), "vessels")
    assert sorted(once.collect()) == sorted(twice.collect())
    by_id = {r["vessel_id"]: r for r in once.collect()}
    assert by_id["V1"]["flag"] is None and by_id["V1"]["name"] == "A "
    assert by_id["V1"]["synced_at"] == dt.datetime(2026, 3, 3, 3)
