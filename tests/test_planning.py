"""Planning reports on small invented tables."""

import datetime as dt
import random

from bosun.operators import bundles as B
from bosun.operators import planning as G

D = dt.date


def _greedy(parts):
    """Fills shortages one after another, largest first, from the largest surplus."""
    rows = []
    for part, unit in {(p[0], p[4].strip().lower()) for p in parts}:
        own = [p for p in parts if (p[0], p[4].strip().lower()) == (part, unit) and p[2] is not None]
        surplus = sorted(([p[2] - max(p[3] or 0, 0), p[1]] for p in own if p[2] > max(p[3] or 0, 0)), key=lambda s: (-s[0], s[1]))
        for size, to, unit_to in sorted(((p[3] - p[2], p[1], p[4]) for p in own if p[3] is not None and p[3] > p[2]), key=lambda s: (-s[0], s[1])):
            while size and surplus:
                moved = min(size, surplus[0][0])
                rows.append((part, to, surplus[0][1], unit_to, moved))
                size, surplus[0][0] = size - moved, surplus[0][0] - moved
                surplus = [s for s in surplus if s[0]]
            if size:
                rows.append((part, to, None, unit_to, size))
    return sorted(rows, key=str)


def test_stock_plan_equals_filling_one_after_another(spark):
    rng = random.Random(6)
    parts = [(f"p{p}", f"v{v:02}", rng.choice([None, 0, 1, 3, 9, 20]), rng.choice([None, 0, 2, 8, 15]), rng.choice(["pcs", " PCS", "m"]))
             for p in range(12) for v in range(15)]
    table = spark.createDataFrame(parts, "part_id string, vessel_id string, quantity int, min_quantity int, unit string")
    assert sorted(map(tuple, G.stock_replenishment_plan(table).collect()), key=str) == _greedy(parts)


def test_rest_gaps(spark):
    days = spark.createDataFrame([("kim", D(2031, 1, d)) for d in (1, 2, 5, 6, 8)] + [("lou", D(2031, 1, 1))], "crew_member_id string, period_date date")
    crew = spark.createDataFrame([("kim", "tug")], "crew_member_id string, vessel_id string")
    assert sorted(map(tuple, G.rest_record_gaps(days, crew).collect())) == [
        ("kim", D(2031, 1, 3), D(2031, 1, 4), 2, "tug"), ("kim", D(2031, 1, 7), D(2031, 1, 7), 1, "tug")]


def test_moved_due_dates(spark):
    landings = [("oil", D(2031, 5, 1), 1, "active"), ("oil", None, 2, "active"), ("oil", D(2031, 5, 9), 3, "history"), ("oil", D(2031, 5, 4), 3, "active"),
                ("hull", D(2031, 5, 1), 1, "active"), ("hull", D(2031, 5, 1), 2, "active"),
                ("mast", D(2031, 5, 1), 1, "active"), ("mast", D(2031, 4, 1), 2, "active"), ("mast", D(2031, 5, 1), 3, "active")]
    rows = spark.createDataFrame([(*r, i) for i, r in enumerate(landings)], "job_id string, due_date date, _batch_id long, _source string, _seq long")
    jobs = spark.createDataFrame([(j, "tug", j, "open") for j in ("oil", "hull", "mast")], "job_id string, vessel_id string, job_name string, status string")
    got = {r["job_id"]: (r["first_due_date"], r["last_due_date"], r["postponed"], r["advanced"], r["days_moved"]) for r in G.maintenance_deferrals(rows, jobs).collect()}
    assert got == {"oil": (D(2031, 5, 1), D(2031, 5, 9), 2, 0, 8), "mast": (D(2031, 5, 1), D(2031, 5, 1), 1, 1, 0)}


def _activity(spark):
    t = lambda *a: dt.datetime(2031, *a)
    make = spark.createDataFrame
    return {
        "vessels": make([("tug",)], "vessel_id string"),
        "running_hours_snapshots": make([("e", t(1, 30), "tug", 10), ("e", t(1, 31), "tug", 15), ("e", t(2, 2), "tug", 22), ("e", t(2, 3), "tug", 1), ("e", t(2, 4), "tug", 2)],
                                        "component_id string, recorded_at timestamp, vessel_id string, hours_value int").selectExpr(
            "component_id", "recorded_at", "vessel_id", "cast(hours_value as decimal(10,2)) hours_value"),
        "voyages": make([("tug", t(1, 31, 12), t(2, 1, 6)), ("tug", t(1, 31, 18), t(2, 1, 3)), ("tug", t(2, 9), None), ("tug", None, t(2, 9)), ("tug", t(2, 2), t(2, 1))],
                        "vessel_id string, departure_date timestamp, arrival_date timestamp"),
        "maintenance_jobs": make([("tug", t(2, 5, 23), D(2031, 2, 5), "done", "j1", "e", None), ("tug", t(2, 6), D(2031, 2, 5), "done", "j2", "e", None), ("tug", None, D(2031, 2, 5), "open", "j3", "e", 12)],
                                 "vessel_id string, closed_at timestamp, due_date date, status string, job_id string, component_id string, hours_at_due int"),
        "crew_members": make([("kim", "tug")], "crew_member_id string, vessel_id string"),
        "rest_hours_violations": make([("kim", D(2031, 1, 2)), ("lou", D(2031, 1, 2))], "crew_member_id string, period_date date"),
    }


def test_monthly_activity(spark):
    got = {r["month"]: tuple(r)[2:] for r in G.monthly_activity_report(_activity(spark), dt.datetime(2031, 2, 10)).collect()}
    assert got == {D(2031, 1, 1): (5.0, 12.0, 0, 0, 1), D(2031, 2, 1): (8.0, 30.0, 2, 1, 0)}


def test_voyages_share_counter_increases_by_time(spark):
    t = lambda *a: dt.datetime(2031, 3, *a)
    readings = spark.createDataFrame([("e", t(1), "tug", 100), ("e", t(3), "tug", 148), ("e", t(4), "tug", 0), ("e", t(5), "tug", 12), ("p", t(2), "tug", 5), ("p", t(3), "tug", 5)],
                                     "component_id string, recorded_at timestamp, vessel_id string, hours_value int").selectExpr(
        "component_id", "recorded_at", "vessel_id", "cast(hours_value as decimal(10,2)) hours_value")
    voyages = [("a", "tug", t(1, 18), t(2, 6)), ("b", "tug", t(2, 12), None), ("c", "tug", None, t(3)), ("d", "tug", t(3), t(2)), ("e", "tug", t(3), t(4)), ("f", "brig", t(1), t(9))]
    table = spark.createDataFrame(voyages, "voyage_id string, vessel_id string, departure_date timestamp, arrival_date timestamp")
    got = {r["voyage_id"]: (r["engine_hours"], r["components"]) for r in G.voyage_engine_hours(table, readings).collect()}
    assert got == {"a": (12.0, 2), "b": (24.0, 2), "c": (None, 0), "d": (None, 0), "e": (0.0, 0), "f": (0.0, 0)}


def test_due_by_hours(spark):
    tables = _activity(spark)
    tables["maintenance_jobs"] = tables["maintenance_jobs"].selectExpr("*", "'oil' job_name")
    row = G.hours_due_forecast(tables, D(2031, 2, 10), days=13).collect()
    # 13 hours in the 11 days since the component's first reading, not in all 13 days.
    assert [(r["job_id"], r["hours_per_day"], r["due_by_hours"]) for r in row] == [("j3", 13 / 11, D(2031, 2, 19))]


def test_formatted_cells(spark):
    row = spark.sql("select date'2031-02-03' d, timestamp'2031-02-03 04:05:00' t, 12345 n, 1234.56 x, 9.99 rest, 'due_soon' status, 9 days_left, repeat('a', 40) long, cast(null as string) gap")
    assert list(row.select([B.formatted(row, c) for c in row.columns]).first()) == [
        "03/02/2031", "03/02/2031 04:05", "12 345", "1 234.56", "9.99", "DUE SOON", "9 d", "a" * 28, "—"]
