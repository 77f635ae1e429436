"""Rejected landings, the audit of loads and the deletion of a vessel, on an invented fleet worked out by hand."""

import json

import pytest

from bosun.operators import quality
from bosun.plans import history, loads
from tests.conftest import landed

FIRST, SECOND = 2031030902, 2031031003
CHECKED = ("vessels", "components", "crew_members", "running_hours", "rest_hours")


def _feed(spark, feed, *rows):
    """Rows are (run, vessel that the record was requested for, record)."""
    return landed(spark, feed, [(json.dumps(record), {"batch": run, "vessel": vessel}) for run, vessel, record in rows])


@pytest.fixture(scope="module")
def feeds(spark):
    reading = lambda component, **more: {"componentId": component, "date": "2031-03-08T08:00:00Z", "hours": 100, **more}
    rest = lambda member, **more: {"crewMemberId": member, "date": "2031-03-08", "restHours": 8, **more}
    return {
        # Teal is known from the second run on.
        "vessel_feed": _feed(spark, "vessel_feed", (FIRST, None, {"vesselId": "heron", "name": "Heron"}), (SECOND, None, {"vesselId": "teal", "name": "Teal"})),
        "component_feed": _feed(spark, "component_feed", (FIRST, "heron", {"componentId": "engine"}), (FIRST, "teal", {"componentId": "pump"}),
                                (SECOND, "teal", {"componentId": "pump"}), (SECOND, "ghost", {"componentId": "winch"}), (SECOND, "heron", {"name": "no id"})),
        "crew_feed": _feed(spark, "crew_feed", (FIRST, None, {"id": "ana", "vesselId": "heron"}), (FIRST, None, {"id": "bo"}),
                           (SECOND, None, {"id": "cy", "vesselId": "ghost"})),
        "contract_feed": landed(spark, "contract_feed", []),
        "hours_feed": _feed(spark, "hours_feed", (FIRST, "heron", reading("engine")), (FIRST, "heron", reading("pump")), (SECOND, "teal", reading("pump")),
                            (SECOND, "heron", reading("engine", date="soon")), (SECOND, "heron", reading("engine", hours=1e12)),
                            (SECOND, "ghost", reading("winch", date=None))),
        "rest_feed": _feed(spark, "rest_feed", (FIRST, "heron", rest("ana")), (FIRST, "heron", rest("bo", date="never")), (FIRST, "heron", rest("cy")),
                           (SECOND, "heron", rest("ana", restHours=11))),
    }


def test_each_rule_rejects_what_it_should(spark, feeds):
    rejected = {(r["entity"], r["_seq"], r["rule"]) for r in quality.quarantine(quality.check_landings(feeds, entities=CHECKED)).collect()}
    assert rejected == {
        ("components", 2, "vessel_fk"), ("components", 4, "vessel_fk"), ("crew_members", 3, "vessel_fk"),
        ("running_hours", 2, "component_fk"), ("running_hours", 4, "not_null"), ("running_hours", 5, "overflow"),
        ("running_hours", 6, "not_null"), ("running_hours", 6, "vessel_fk"), ("running_hours", 6, "component_fk"),
        ("rest_hours", 2, "not_null"), ("rest_hours", 3, "crew_fk")}


def test_ids_stored_earlier_count_as_parents(spark, feeds):
    stored = {"vessels": spark.createDataFrame([("ghost",)], "vessel_id string")}
    rejected = quality.quarantine(quality.check_landings(feeds, entities=("vessels", "components"), stored=stored)).collect()
    assert [(r["entity"], r["_seq"]) for r in rejected] == [("components", 2)]


def test_audit_counts_each_landing_once(spark, feeds):
    twice = {name: rows.union(rows) for name, rows in feeds.items()}
    audit = history.load_audit(twice, quality.check_landings(twice, entities=CHECKED), CHECKED)
    counts = {(r["entity"], r["_batch_id"]): tuple(r)[2:] for r in audit.collect()}
    # Raw, normalised, rejected and loaded rows. Records that don't fit their types aren't normalised.
    assert counts == {
        ("vessels", FIRST): (1, 1, 0, 1), ("vessels", SECOND): (1, 1, 0, 1),
        ("components", FIRST): (2, 2, 1, 1), ("components", SECOND): (3, 2, 1, 1),
        ("crew_members", FIRST): (2, 2, 0, 2), ("crew_members", SECOND): (1, 1, 1, 0),
        ("running_hours", FIRST): (2, 2, 1, 1), ("running_hours", SECOND): (4, 3, 2, 1),
        ("rest_hours", FIRST): (3, 3, 2, 1), ("rest_hours", SECOND): (1, 0, 0, 0)}
    total = {r["entity"]: tuple(r)[1:] for r in history.totals(audit).collect()}
    assert total["running_hours"] == (6, 5, 3, 2)
