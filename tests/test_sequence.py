"""Ordered look-backs checked against a plain replay of load runs."""

import datetime as dt
import random
from decimal import Decimal

from bosun.operators import merge
from bosun.operators.readings import latest_reading, running_hours_delta
from bosun.operators.sequence import with_previous

T0 = dt.datetime(2026, 1, 1)


def _readings(seed, components=3, n=60, batches=8):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for c in range(components):
        # one busy component and some sparse ones
        count = n if c == 0 else n // 6
        days = 40 if seed % 2 else 5 * 365
        for i in range(count):
            seq += 1
            t = T0 + dt.timedelta(hours=rnd.randint(0, 24 * days))
            batch = rnd.randint(1, batches)
            hours = rnd.choice([0, 5000, 99999999, -99999999] if rnd.random() < 0.2 else [rnd.randint(0, 500000)])
            rows.append((f"C{c}", t, "V1", Decimal(hours) / 100, batch, seq))
    if seed % 2 == 0:
        rows.append(("C1", dt.datetime(1, 1, 2), "V1", Decimal("3.00"), 2, seq + 7))
    # repeated keys: a later landing of an existing (component, time)
    rows.append((rows[0][0], rows[0][1], "V1", Decimal("1.00"), rows[0][4] + 1, seq + 1))
    return rows


def _replay(rows):
    """Apply runs one at a time, as a store filled once per run would."""
    stored = {}
    for batch in sorted({r[4] for r in rows}):
        for comp, t, vessel, hours, b, seq in sorted((r for r in rows if r[4] == batch), key=lambda r: r[5]):
            stored.setdefault((comp, t), {"hours": hours, "delta": None})
        for (comp, t), rec in stored.items():
            if rec["delta"] is None:
                earlier = [k for k in stored if k[0] == comp and k[1] < t]
                if earlier:
                    delta = rec["hours"] - stored[max(earlier, key=lambda k: k[1])]["hours"]
                    rec["delta"] = delta if abs(delta) < 1_000_000 else None
    return {k: v["delta"] for k, v in stored.items()}


def _frame(spark, rows):
    schema = "component_id string, recorded_at timestamp, vessel_id string, hours_value decimal(10,2), " \
             "_batch_id bigint, _seq bigint"
    return spark.createDataFrame(rows, schema)


def test_fill_once_matches_replay(spark):
    for seed in (1, 2, 3, 4):
        rows = _readings(seed)
        got = {(r["component_id"], r["recorded_at"]): r["delta_hours"]
               for r in merge.append_running_hours(_frame(spark, rows)).collect()}
        assert got == _replay(rows)


def test_previous_row_over_long_histories(spark):
    rows = _readings(7)
    df = _frame(spark, rows).dropDuplicates(["component_id", "recorded_at"])
    got = with_previous(df, "component_id", "recorded_at", ["hours_value"]).collect()
    by_comp = {}
    for r in df.collect():
        by_comp.setdefault(r["component_id"], []).append(r["recorded_at"])
    for r in got:
        earlier = [t for t in by_comp[r["component_id"]] if t < r["recorded_at"]]
        expected = max(earlier) if earlier else None
        assert (r["_prev"]["recorded_at"] if r["_prev"] else None) == expected


def test_recomputed_deltas_telescope(spark):
    rows = _readings(11)
    stored = _frame(spark, rows).dropDuplicates(["component_id", "recorded_at"]).drop("_batch_id", "_seq")
    deltas = running_hours_delta(stored).collect()
    for comp in {r["component_id"] for r in deltas}:
        mine = sorted((r for r in deltas if r["component_id"] == comp), key=lambda r: r["recorded_at"])
        assert sum(r["delta"] for r in mine if r["delta"] is not None) == mine[-1]["hours_value"] - mine[0]["hours_value"]
        assert mine[0]["delta"] is None


def test_nearest_readings_settle_every_month_of_a_long_history(spark, monkeypatch):
    """Only readings whose neighbours all landed later need a search, however many months there are."""
    from bosun.operators import sequence
    searched, search = [], sequence._first_that_fits
    monkeypatch.setattr(sequence, "_first_that_fits", lambda rows, *rest: searched.append(rows.count()) or search(rows, *rest))
    rows = [("C1", T0 + dt.timedelta(days=12 * i), "V1", Decimal(i), 1 + i // 2, i) for i in range(240)]
    merge.append_running_hours(_frame(spark, rows)).collect()
    assert searched == [0]


def test_readings_settled_in_their_month_meet_no_other_month(spark):
    """Nearly all readings are such; sending them to a join would shuffle the whole table again."""
    filled = merge.append_running_hours(_frame(spark, _readings(1)))
    settled = filled._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LogicalRDD" in settled and "Join" not in settled


def test_latest_readings_are_found_without_sorting(spark):
    stored = _frame(spark, _readings(1)).drop("_batch_id", "_seq")
    assert "SortAggregate" not in latest_reading(stored)._jdf.queryExecution().executedPlan().toString()
