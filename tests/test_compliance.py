"""Compliance over time, on made-up records with answers worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

from bosun.operators import compliance as C
from bosun.plans import jobs
from bosun.plans.state import load_state

DAY = dt.date(2026, 5, 1)


def _at(day, hour=0):
    return dt.datetime(2026, 5, day, hour)


def test_weekly_rest(spark):
    rows = [("C1", DAY + dt.timedelta(days=i), Decimal("11"), 1, i) for i in range(7)]             # exactly 77
    rows += [("C2", DAY + dt.timedelta(days=i), Decimal("10.999"), 1, 10 + i) for i in range(8)]   # 76.993 in seven days
    rows += [("C3", DAY, Decimal("0"), 1, 20), ("C3", DAY, Decimal("25"), 2, 21), (None, None, None, 1, 22)]
    rows += [("C2", DAY, Decimal("24"), 2, 40)]                                                    # a correction, which holds
    records = spark.createDataFrame(rows, "crew_member_id string, period_date date, rest_hours decimal(38,18), _batch_id bigint, _seq bigint")
    got = [tuple(r) for r in C.weekly_rest_violations(records).collect()]
    assert got == [("C2", DAY + dt.timedelta(days=7), 7, Decimal("76.99"), Decimal("0.01"))]


def test_hours_since_maintenance(spark):
    readings = spark.createDataFrame([("E", _at(1), Decimal(100)), ("E", _at(2), Decimal(124)), ("E", _at(3), Decimal(10)), ("E", _at(4), Decimal("9.5")),
                                      ("E", _at(5), Decimal(20))], "component_id string, recorded_at timestamp, hours_value decimal(10,2)")
    done = [("E", "oil", _at(1, 12)), ("E", "oil", _at(1)), ("E", None, _at(3)), ("E", "late", _at(9)), ("E", "early", dt.datetime(2026, 4, 1)),
            ("X", "oil", _at(2)), ("", "oil", _at(2)), ("E", "open", None)]
    table = spark.createDataFrame(done, "component_id string, job_name string, closed_at timestamp")
    got = {(r["component_id"], r["job_name"]): r["hours_since"] for r in C.hours_since_maintenance(table, readings).collect()}
    # Half of 24 hours, 10 after the reset, half an hour taken back, then 10.5.
    assert got == {("E", "oil"): 32.0, ("E", None): 10.0, ("E", "late"): 0.0, ("E", "early"): None, ("X", "oil"): None}


def test_lapsed_certificates(spark):
    certificates = spark.createDataFrame([
        ("V", None, " Safety", dt.date(2026, 1, 1), DAY), ("V", None, "SAFETY", dt.date(2026, 5, 4), dt.date(2026, 5, 5)),
        ("V", None, "load line", None, dt.date(2027, 1, 1)), ("V", "C1", "medical", None, DAY), ("V", None, None, None, DAY)],
        "vessel_id string, crew_member_id string, cert_name string, issued_at date, expires_at date")
    voyages = spark.createDataFrame([("A", "V", _at(1), _at(3, 6)), ("B", "V", _at(4), _at(5)), ("C", "V", _at(3), None), ("D", "V", None, _at(9)), ("E", "W", _at(1), _at(9))],
                                    "voyage_id string, vessel_id string, departure_date timestamp, arrival_date timestamp")
    got = {tuple(r) for r in C.lapsed_certificate_voyages(voyages, certificates, _at(7)).collect()}
    assert got == {("A", "safety", "V", 30.0), ("C", "safety", "V", 48.0)}


def test_service_record(spark):
    crew = [("C1", "V1", 2026050103, 1), ("C1", "V2", 2026050103, 2), ("C1", "V2", 2026050203, 3), ("C1", None, 2026050303, 4), ("C1", "V2", 2026050503, 5)]
    landings = spark.createDataFrame(crew, "crew_member_id string, vessel_id string, _batch_id bigint, _seq bigint")
    violations = spark.createDataFrame([("C1", dt.date(2026, 5, d)) for d in (1, 2, 3, 5, 6)], "crew_member_id string, period_date date")
    got = {tuple(r) for r in C.crew_service_record(landings, violations).collect()}
    assert got == {("C1", 2026050103, "V2", 2026050303, 2), ("C1", 2026050503, "V2", None, 2)}


def test_open_alerts_are_those_of_the_alert_feed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    history = jobs.alert_history(spark, root)
    key = ["alert_type", "vessel_id", "subject_id"]
    still_open = sorted(map(str, history.where("cleared_batch is null").select(*key).collect()))
    alerts = jobs.fleet_alert_feed(spark, root).where("alert_type in ('certificate', 'job', 'qhse', 'stock')")
    assert still_open == sorted(map(str, alerts.select(*key).collect())) and history.where("cleared_batch <= raised_batch or days_open < 0").count() == 0


def test_service_record_ends_with_the_stored_crew(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    serving = jobs.crew_service_record(spark, root).where("to_batch is null").select("crew_member_id", "vessel_id")
    stored = load_state(spark, root).tables["crew_members"].where("vessel_id is not null").select("crew_member_id", "vessel_id")
    assert sorted(serving.collect()) == sorted(stored.collect())
