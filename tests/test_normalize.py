"""Typed rows from landed records of an invented harbour fleet, at and around every limit."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from bosun.operators import normalize as N
from tests.conftest import landed

NOW = dt.datetime(2031, 3, 15)


def _in(days):
    return str(NOW.date() + dt.timedelta(days=days))


def _rows(spark, normalise, feed, records, key, *columns, **options):
    """The chosen columns by key, from records given as objects or as (object, envelope)."""
    records = [(json.dumps(r[0]), r[1]) if isinstance(r, tuple) else json.dumps(r) for r in records]
    got = normalise(landed(spark, feed, records, vessel="tug"), **options).collect()
    return {r[key]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in got}


@pytest.mark.parametrize("days,status", [(-1, "expired"), (0, "critical"), (7, "critical"), (8, "expiring_soon"), (30, "expiring_soon"), (31, "valid")])
def test_certificate_limits(spark, days, status):
    got = _rows(spark, N.normalize_certificates, "cert_feed", [{"certificateId": "k", "validTo": _in(days)}], "cert_id", "status",
                "days_until_expiry", as_of=NOW)
    assert got == {"k": (status, days)}


def test_certificates_without_expiry_or_usable_id(spark):
    records = [{"Id": "open-ended", "expiryDate": None}, {"certificateId": "", "expiryDate": _in(3)}, {"certificateId": "0?", "crewMemberId": "mia"}]
    assert _rows(spark, N.normalize_certificates, "cert_feed", records, "cert_id", "status", "crew_member_id", as_of=NOW) == {
        "open-ended": ("unknown", None), "0?": ("unknown", "mia")}


def test_rest_shortfalls(spark):
    hours = {"full": 10, "more": "13.75", "bare": 9.99, "one": 9, "two": "8.0", "none": 0, "unreadable": "ten"}
    records = [{"crewMemberId": k, "period": _in(-1), "hoursRest": v} for k, v in hours.items()]
    got = _rows(spark, N.detect_rest_violations, "rest_feed", records, "crew_member_id", "deficit_hours", "severity")
    assert got == {"bare": (Decimal("0.01"), "minor"), "one": (Decimal("1.00"), "major"), "two": (Decimal("2.00"), "critical"),
                   "none": (Decimal("10.00"), "critical")}


def test_job_states(spark):
    active, history = {"source": "active"}, {"source": "history"}
    records = [({"jobId": "due today", "dueDate": _in(0), "HoursAtDue": "77.125"}, active), ({"jobId": "late", "nextDueDate": _in(-1)}, active),
               ({"jobId": "finished", "doneDate": "2031-01-02 03:04", "dueDate": _in(-9)}, active), ({"jobId": "old"}, history)]
    got = _rows(spark, N.normalize_maintenance_jobs, "job_feed", records, "job_id", "status", "hours_at_due", as_of=NOW)
    assert got == {"due today": ("open", Decimal("77.13")), "late": ("overdue", None), "finished": ("done", None), "old": ("done", None)}


def test_report_states(spark):
    records = [{"reportId": "past", "dueDate": _in(-1)}, {"reportId": "near", "dueDate": _in(30)}, {"reportId": "far", "dueDate": _in(31)},
               {"reportId": "undated"}, {"reportId": "shut", "dueDate": _in(-5), "completedAt": "2031-03-01T00:00:00Z"}]
    assert _rows(spark, N.normalize_qhse, "qhse_feed", records, "report_id", "status", as_of=NOW) == {
        "past": "overdue", "near": "due_soon", "far": "open", "undated": "open", "shut": "closed"}


def test_voyage_lengths(spark):
    records = [{"voyageId": "loop", "startDate": "2031-02-27T18:00:00Z", "endDate": "2031-03-01T06:00:00Z"}, {"id": "out", "departureDate": "2031-03-14"}]
    assert _rows(spark, N.normalize_voyages, "voyage_feed", records, "voyage_id", "duration_days", "voyage_type") == {
        "loop": (Decimal("1.5"), "sea"), "out": (None, "sea")}


def test_crew_takes_the_contract_of_its_run(spark):
    crew = landed(spark, "crew_feed", ['{"crewMemberId": "mia", "VesselId": "tug"}', '{"crewMemberId": "noa", "contractEnd": "2031-09-09"}'])
    looked_up = landed(spark, "contract_feed", [('{"StartDate": "2030-10-01", "EndDate": "2031-04-30"}', {"crew": "mia"}), ("null", {"crew": "noa", "seq": 9})])
    got = {r["crew_member_id"]: (r["vessel_id"], r["contract_start"], r["contract_end"]) for r in N.normalize_crew(crew, looked_up).collect()}
    assert got == {"mia": ("tug", dt.date(2030, 10, 1), dt.date(2031, 4, 30)), "noa": (None, None, dt.date(2031, 9, 9))}


def test_stock_flag(spark):
    records = [{"partId": "belt", "qty": 4, "minStock": 4}, {"partId": "lamp", "qty": 3, "minStock": 4, "Unit": "box"}, {"partId": "seal", "qty": 0, "minStock": 0}]
    assert _rows(spark, N.normalize_parts, "stock_feed", records, "part_id", "below_minimum", "unit") == {
        "belt": (False, "pcs"), "lamp": (True, "box"), "seal": (False, "pcs")}


def test_payloads_are_read_once_for_all_keys(spark):
    feed = landed(spark, "job_feed", ['{"JobId": "J1", "jobName": "oil change"}'], vessel="V1", source="active")
    plan = N.resolved_records(feed, "job_feed")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("variant_get(") <= 3
