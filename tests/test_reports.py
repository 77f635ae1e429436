"""Order, ties, missing values and limits of the reports, on an invented fleet worked out by hand."""

import datetime as dt
import json
from decimal import Decimal as N

import pytest

from bosun.operators import kpi as K
from bosun.operators import reports as R
from bosun.plans import scans
from tests.conftest import landed

TODAY = dt.date(2031, 3, 15)


def _in(days):
    return TODAY + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def vessels(spark):
    return spark.createDataFrame([("heron", "Heron"), ("teal", "Teal"), ("twin", "Teal"), ("blank", None)], "vessel_id string, name string")


@pytest.fixture(scope="module")
def certificates(spark):
    rows = [("c5", "heron", None, "unknown", None), ("c4", "teal", _in(7), "critical", 7), ("c2", "teal", _in(-1), "expired", -1),
            ("c1", "heron", _in(7), "critical", 7), ("c3", "heron", _in(31), "valid", 31), ("c6", "ghost", _in(-9), "expired", -9), ("c7", "heron", _in(30), "critical", 30)]
    return spark.createDataFrame([(c, v, None, "t", c.upper(), None, e, s, d) for c, v, e, s, d in rows],
                                 "cert_id string, vessel_id string, crew_member_id string, cert_type string, cert_name string, issued_at date, "
                                 "expires_at date, status string, days_until_expiry int")


@pytest.fixture(scope="module")
def crew(spark):
    rows = [("k1", "heron", "Ana", "Sol", 30), ("k2", None, "Bo", None, 31), ("k3", "teal", "Cy", "Ek", -1), ("k4", "teal", "Di", "Ux", None),
            ("k5", "twin", "Cy", "Ek", 61), ("k6", "heron", "Ed", "Ny", 30)]
    return spark.createDataFrame([(k, v, f, n, "mate", "NO", None, None if d is None else _in(d)) for k, v, f, n, d in rows],
                                 "crew_member_id string, vessel_id string, first_name string, last_name string, rank string, nationality string, "
                                 "contract_start date, contract_end date")


@pytest.fixture(scope="module")
def parts(spark):
    rows = [("bolt", "teal", 0, 4, True), ("bolt", "heron", 0, 2, True), ("rope", "heron", 3, 9, True), ("lamp", "heron", 50, 50, False), ("oil", "heron", None, 99, False)]
    return spark.createDataFrame([(p, v, p, None, q, m, b, "pc") for p, v, q, m, b in rows],
                                 "part_id string, vessel_id string, part_name string, part_number string, quantity int, min_quantity int, below_minimum boolean, unit string")


def _ids(rows, *columns):
    return [tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in rows.collect()]


def test_certificates_by_expiry(certificates, vessels):
    """Those of unknown vessels aren't listed; those without expiry come last."""
    assert _ids(R.report_certificates(certificates, vessels), "cert_id") == ["c2", "c1", "c4", "c7", "c3", "c5"]
    assert _ids(R.alert_certificates(certificates, vessels), "cert_id", "vessel_name") == [("c2", "Teal"), ("c1", "Heron"), ("c4", "Teal"), ("c7", "Heron")]


def test_certificates_by_status_now_and_later(certificates):
    assert {r["status"]: r["certificates"] for r in K.certificate_distribution(certificates).collect()} == {"unknown": 1, "critical": 3, "expired": 2, "valid": 1}
    live = {r["cert_id"]: (r["status"], r["live_status"], r["days_left_live"]) for r in K.certificates_live(certificates, _in(1)).collect()}
    assert live["c3"] == ("valid", "expiring_soon", 30) and live["c1"] == ("critical", "critical", 6) and live["c5"] == ("unknown", "unknown", None)


def test_vessels_share_names(certificates, vessels):
    named = R.with_vessel_name(certificates, vessels)
    assert sorted(_ids(R.vessel_filter(named, "Teal"), "cert_id")) == ["c2", "c4"]
    assert R.vessel_filter(named, "ALL").count() == R.vessel_filter(named, None).count() == 6 and R.vessel_filter(certificates, "Teal").count() == 7


def test_open_jobs_and_reports(spark, vessels):
    rows = [("a", "heron", "open", None), ("b", "heron", "open", _in(2)), ("c", "teal", "overdue", _in(-2)), ("d", "teal", "done", _in(-5)), ("e", "blank", "open", _in(2))]
    jobs = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows], "job_id string, vessel_id string, status string, due_date date, "
                                 "component_id string, job_name string, closed_at date, maintenance_type string, hours_at_due int")
    assert _ids(R.report_open_jobs(jobs, vessels), "job_id", "vessel_name") == [("c", "Teal"), ("b", "Heron"), ("e", None), ("a", "Heron")]
    qhse = jobs.withColumnsRenamed({"job_id": "report_id", "job_name": "title", "component_id": "report_type", "maintenance_type": "priority"}).replace("done", "closed")
    assert _ids(R.report_open_qhse(qhse, vessels), "report_id") == ["c", "b", "e", "a"]


def test_stock(parts, vessels):
    assert _ids(R.report_low_stock(parts, vessels), "part_id", "vessel_id") == [("bolt", "heron"), ("bolt", "teal"), ("rope", "heron")]
    assert K.stock_threshold(parts).first()[0] == 9 and K.stock_threshold(parts.where("false")).first()[0] is None
    assert _ids(K.stock_status(parts), "tier") == ["out_of_stock", "out_of_stock", "low", "ok", "ok"]


def test_contracts(crew, vessels):
    found = _ids(R.report_crew_contracts(crew, vessels, TODAY), "crew_member_id", "vessel_name", "crew_name", "days_left", "contract_band")
    assert found == [("k3", "Teal", "Cy Ek", -1, "expired"), ("k1", "Heron", "Ana Sol", 30, "ending_30d"), ("k6", "Heron", "Ed Ny", 30, "ending_30d"),
                     ("k2", None, None, 31, "ending_60d"), ("k5", "Teal", "Cy Ek", 61, "ok")]
    assert K.contracts_expiring(crew, TODAY).first()[0] == 3 and K.contracts_expiring(crew.where("false"), TODAY).first()[0] == 0


def test_voyages(spark, vessels):
    rows = [("v1", "heron", _in(-9), _in(-3)), ("v2", "teal", _in(-9), None), ("v3", "teal", None, None), ("v4", "heron", _in(-1), None), ("v5", "ghost", _in(0), None)]
    voyages = spark.createDataFrame([(*r, "A", "B", None, None) for r in rows], "voyage_id string, vessel_id string, departure_date date, arrival_date date, "
                                    "departure_port string, arrival_port string, duration_days double, voyage_type string")
    assert _ids(R.report_voyages(voyages, vessels), "voyage_id", "status") == [("v3", "active"), ("v4", "active"), ("v1", "completed"), ("v2", "active")]
    assert K.active_voyages(voyages).first()[0] == 4


def test_rest_violations_of_thirty_days(spark, crew, vessels):
    rows = [("k3", -30, "1.25"), ("k3", -31, "9.00"), ("k5", 0, "0.50"), ("k1", 0, "0.01"), ("k2", 0, "3.00"), ("k9", 0, "3.00")]
    violations = spark.createDataFrame([(k, _in(d), N("8.00"), N("10.00"), N(x), "minor") for k, d, x in rows], "crew_member_id string, period_date date, "
                                       "rest_hours_actual decimal(5,2), rest_hours_required decimal(5,2), deficit_hours decimal(5,2), severity string")
    assert _ids(R.report_rest_violations(violations, crew, vessels, TODAY), "crew_member_id", "vessel_id") == [("k1", "heron"), ("k5", "twin"), ("k3", "teal")]
    # Two people of one name, on two vessels of one name, are one row.
    assert {tuple(r) for r in K.rest_deficit_by_crew(violations, crew, vessels, TODAY).collect()} == {("Ana Sol", "Heron", 1, 0.01), ("Cy Ek", "Teal", 2, 1.75)}


def test_latest_reading_by_name(spark, vessels):
    """Each column shows its own last known value; equal times go to the larger component id."""
    at = lambda day: dt.datetime(2031, 3, day, 8)
    readings = spark.createDataFrame([("e1", at(1), "teal", N("5.00"), N("2.00")), ("e1", at(3), "teal", N("9.00"), None), ("e2", at(3), "twin", N("7.00"), None),
                                      ("e3", at(4), "heron", N("1.00"), None), ("e9", at(5), "heron", N("1.00"), None)],
                                     "component_id string, recorded_at timestamp, vessel_id string, hours_value decimal(10,2), delta_hours decimal(8,2)")
    components = spark.createDataFrame([("e1", "Engine"), ("e2", "Engine"), ("e3", None)], "component_id string, name string")
    series = R.report_hours_series(readings, vessels, components)
    assert _ids(series, "component_id", "series") == [("e3", None), ("e1", "Teal — Engine"), ("e2", "Teal — Engine"), ("e1", "Teal — Engine")]
    assert [tuple(r) for r in R.latest_reading_by_name(series).collect()] == [("Teal", "Engine", N("7.00"), N("2.00"), at(3))]


def test_scans_of_landed_records(spark):
    record = lambda vessel, run=2031031503, source=None, **fields: (json.dumps(fields), {"vessel": vessel, "batch": run, "source": source})
    feeds = {
        "vessel_feed": landed(spark, "vessel_feed", [record(None, vesselId="heron")]),
        "hours_feed": landed(spark, "hours_feed", [record("heron", date="2031-03-08T00:00:00Z"), record("heron", date="2031-03-07T23:59:59Z"),
                                                   record("HERON", date="2031-03-15T23:00:00Z"), record(None, date="2031-03-16"), record("heron", date="?")]),
        "job_feed": landed(spark, "job_feed", [record("heron", source="active", closedDate="2031-03-10"), record("heron", source="history", closedDate="2031-03-10")]),
        "rest_feed": landed(spark, "rest_feed", [record("heron", date="2031-03-01"), record("heron", run=2031030902, date="2031-01-01")]),
        "voyage_feed": landed(spark, "voyage_feed", [record("ghost", departureDate="2031-03-15")]),
    }
    feeds["hours_feed"] = feeds["hours_feed"].union(feeds["hours_feed"])
    found = lambda rows, *more: sorted(tuple(r[c] for c in ("feed", "_seq", *more)) for r in rows.collect())
    assert found(scans.incremental_window_scan(feeds, TODAY)) == [("hours_feed", 1), ("hours_feed", 3), ("job_feed", 2), ("voyage_feed", 1)]
    assert found(scans.late_arrival_report(feeds), "days_late") == [("hours_feed", 2, 8), ("rest_feed", 1, 14)]
    assert found(scans.vessel_scoped_scan(feeds)) == [("hours_feed", 1), ("hours_feed", 2), ("hours_feed", 5), ("job_feed", 1), ("job_feed", 2), ("rest_feed", 1), ("rest_feed", 2)]
    qhse = landed(spark, "qhse_feed", [record("heron", reportId=str(n), dueDate=None if d is None else str(_in(d))) for n, d in enumerate([30, 31, -1, None])])
    assert sorted(_ids(scans.due_horizon_scan(qhse, TODAY), "report_id", "status"), key=str) == [("0", "due_soon"), ("2", "overdue"), ("3", "open")]
