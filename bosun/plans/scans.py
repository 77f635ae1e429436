"""Scans over landed records: vessel scoping, look-back windows, due horizons
and late arrivals."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun import params
from bosun.functions.cleaning import clean_date, clean_timestamp
from bosun.operators import normalize as N


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def vessel_scoped_scan(feeds: dict[str, DataFrame]) -> DataFrame:
    """Child landings requested for a vessel id the vessel feed knows (exact text match)."""
    known = N.normalize_vessels(feeds["vessel_feed"]).select(F.col("vessel_id").alias("_vessel_id")).distinct()
    frames = [feeds[f].select(F.lit(f).alias("feed"), "_seq", "_batch_id", "_vessel_id")
              for f in params.VESSEL_SCOPED_FEEDS if f in feeds]
    return _union(frames).join(known, "_vessel_id", "left_semi").dropDuplicates(["feed", "_seq"]).select(
        "feed", "_seq", "_batch_id", "_vessel_id")


def event_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, _seq, _batch_id, event_date) of windowed records: the UTC date of a
    reading, of a history job's closing, of a departure, or a rest record's day."""
    def dated(feed: str, expr, where=None) -> DataFrame:
        r = N.resolved_records(feeds[feed], feed)
        if where is not None:
            r = r.where(where)
        return r.select(F.lit(feed).alias("feed"), "_seq", "_batch_id", expr.alias("event_date"))
    ts = lambda f: F.to_date(clean_timestamp(N.field_col(f), N.type_col(f)))
    frames = [
        dated("hours_feed", ts("date")),
        dated("job_feed", ts("closedDate"), F.col("_source") == "history"),
        dated("rest_feed", clean_date(N.field_col("date"), N.type_col("date"))),
        dated("voyage_feed", ts("departureDate")),
    ]
    return _union(frames).where(F.col("event_date").isNotNull())


def incremental_window_scan(feeds: dict[str, DataFrame], run_date, lookback: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Windowed landings whose event date falls in [run_date - lookback, run_date]."""
    d = run_date if isinstance(run_date, _dt.date) else _dt.date.fromisoformat(str(run_date))
    lo = F.lit(d - _dt.timedelta(days=lookback))
    return (event_dates(feeds).where(F.col("event_date").between(lo, F.lit(d)))
            .dropDuplicates(["feed", "_seq"]))


def late_arrival_report(feeds: dict[str, DataFrame], lookback: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Daily-run landings whose event date is more than `lookback` days before the run date."""
    run_date = F.to_date((F.col("_batch_id") / 100).cast("bigint").cast("string"), "yyyyMMdd")
    daily = event_dates(feeds).where(F.col("_batch_id") % 100 == 3).withColumn("_run", run_date)
    late = daily.where(F.col("event_date") < F.date_sub(F.col("_run"), lookback))
    return late.select("feed", "_seq", "_batch_id", "event_date",
                       F.datediff("_run", "event_date").alias("days_late")).dropDuplicates(["feed", "_seq"])


def due_horizon_scan(qhse_feed: DataFrame, as_of, horizon: int = params.QHSE_DUE_SOON_DAYS) -> DataFrame:
    """QHSE reports overdue, undated or due within `horizon` days of as_of."""
    rows = N.normalize_qhse(qhse_feed, as_of=as_of)
    limit = F.date_add(F.to_date(F.lit(as_of)), horizon)
    return (rows.where(F.col("due_date").isNull() | (F.col("due_date") <= limit))
            .select("_seq", "report_id", "vessel_id", "due_date", "status").dropDuplicates(["_seq"]))
