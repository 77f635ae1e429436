"""Rebuilt KPI days against the snapshot of a load that ends there."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bosun.operators import kpi as K
from bosun.operators.quality import check_landings
from bosun.plans import history as H
from bosun.plans import jobs
from bosun.plans.loads import STORED_TABLES


@pytest.fixture(scope="module")
def rebuilt(spark, data_dir):
    return jobs.kpi_history_backfill(spark, os.path.join(data_dir, "sf0.001"))


def _rows(df):
    return {r["vessel_id"]: tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_last_day_is_the_daily_snapshot(spark, data_dir, rebuilt):
    today = jobs.kpi_vessel_daily(spark, os.path.join(data_dir, "sf0.001"))
    day = today.first()["kpi_date"]
    assert _rows(rebuilt.where(F.col("kpi_date") == day)) == _rows(today)


def test_an_earlier_day_is_what_a_load_up_to_then_gives(spark, data_dir, rebuilt):
    day = dt.date(2026, 4, 16)
    feeds = jobs.feeds_of(spark, os.path.join(data_dir, "sf0.001"))
    checked = check_landings(H.restrict(feeds, max_batch=int(day.strftime("%Y%m%d00"))))
    tables = {t: H.stored_table(t, checked) for t in STORED_TABLES}
    assert _rows(rebuilt.where(F.col("kpi_date") == day)) == _rows(K.kpi_vessel_daily(tables, day))
