"""Physical plans stay in the JVM and split ordered work by time slice."""

import contextlib
import io
import os

from bosun.functions.cleaning import numeric_text_sql, timestamp_text_sql
from bosun.operators import normalize as N
from bosun.operators.readings import running_hours_delta
from bosun.plans import jobs
from bosun.sources.feeds import read_feed


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_normaliser_has_no_python_udf(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(N.normalize_running_hours(read_feed(spark, root, "hours_feed")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_reading_window_is_partitioned_by_month(spark):
    import datetime as dt
    from decimal import Decimal
    rows = [("C1", dt.datetime(2026, 1, 1, h), "V1", Decimal(h)) for h in range(10)]
    df = spark.createDataFrame(rows, "component_id string, recorded_at timestamp, vessel_id string, "
                                     "hours_value decimal(10,2)")
    plan = _plan(running_hours_delta(df))
    assert "EvalPython" not in plan
    assert "_month" in plan and "Window" in plan


def test_texts_are_matched_and_converted_once():
    for sql in (*numeric_text_sql("t"), timestamp_text_sql("t")):
        assert sql.count("RLIKE") == 1 and sql.lower().count("try_cast") == 1 and "regexp" not in sql


def test_direct_kpi_parses_readings_once(spark, data_dir):
    plan = _plan(jobs.kpi_vessel_direct(spark, os.path.join(data_dir, "sf0.001")))
    assert "hours_feed.parquet" not in plan and "vessel_feed.parquet" in plan
