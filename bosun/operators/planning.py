"""Reports that managers plan with: stock transfers, moved due dates, missing
rest records, monthly activity and when jobs fall due by running hours."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun.operators.readings import deltas_since, running_hours_delta
from bosun.operators.sequence import with_previous
from bosun.operators.tables import arrival_order

FORECAST_DAYS = 90


def stock_replenishment_plan(parts: DataFrame) -> DataFrame:
    """How each shortage of a part is covered: by other vessels' surplus, then by purchase.

    Within a part and unit, shortages and surpluses are laid end to end, largest
    first. Every stretch between two ends then has one receiver and at most one
    supplier, which one ordered pass finds; a stretch without a supplier is bought.
    """
    least = F.col("min_quantity").cast("bigint")
    have = F.col("quantity").cast("bigint")
    group = ["part_id", "_unit"]
    stock = parts.where(F.col("quantity").isNotNull()).select(
        "part_id", F.lower(F.trim(F.coalesce("unit", F.lit("")))).alias("_unit"), "vessel_id", "unit",
        F.explode(F.array(F.struct(F.lit(True).alias("short"), (least - have).alias("size")),
                          F.struct(F.lit(False).alias("short"), (have - F.greatest(least, F.lit(0))).alias("size")))).alias("_n"))
    stock = stock.select("*", "_n.*").where("size > 0")
    laid = Window.partitionBy(*group, "short").orderBy(F.desc("size"), "vessel_id")
    ends = stock.withColumn("_end", F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, 0)))
    party = F.struct("vessel_id", "unit")
    ends = ends.groupBy(*group, "_end").agg(F.max(F.when(F.col("short"), party)).alias("_to"),
                                            F.max(F.when(~F.col("short"), party)).alias("_from"))
    order = Window.partitionBy(*group).orderBy("_end")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    plan = ends.select("part_id", F.first("_to", True).over(ahead).alias("to"), F.first("_from", True).over(ahead).alias("from"),
                       (F.col("_end") - F.lag("_end", 1, 0).over(order)).alias("quantity"))
    return plan.where(F.col("to").isNotNull()).select(
        "part_id", F.col("to.vessel_id").alias("to_vessel_id"), F.col("from.vessel_id").alias("from_vessel_id"),
        F.col("to.unit").alias("unit"), "quantity")


def rest_record_gaps(recorded_days: DataFrame, crew: DataFrame) -> DataFrame:
    """Unbroken runs of days without a rest record between a crew member's first and last recorded day."""
    following = F.lead("period_date").over(Window.partitionBy("crew_member_id").orderBy("period_date"))
    gaps = recorded_days.withColumn("_next", following).where(F.datediff("_next", "period_date") > 1).select(
        "crew_member_id", F.date_add("period_date", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "period_date") - 1).alias("days_missing"))
    return gaps.join(crew.select("crew_member_id", "vessel_id"), "crew_member_id", "left")


def maintenance_deferrals(landings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs whose due date was moved: how often, in which direction and how far in all.

    `landings` are the job records that the stored table `jobs` was built from.
    A record without a due date is no move.
    """
    dated = landings.where(F.col("due_date").isNotNull()).withColumn("_order", arrival_order("maintenance_jobs"))
    before = F.lag("due_date").over(Window.partitionBy("job_id").orderBy("_order"))
    moved = dated.withColumn("_moved", F.datediff("due_date", before)).groupBy("job_id").agg(
        F.min_by("due_date", "_order").alias("first_due_date"), F.max_by("due_date", "_order").alias("last_due_date"),
        F.count_if(F.col("_moved") > 0).alias("postponed"), F.count_if(F.col("_moved") < 0).alias("advanced"))
    moved = moved.where("postponed + advanced > 0")
    return moved.join(jobs.select("job_id", "vessel_id", "job_name", "status"), "job_id").select(
        "job_id", "vessel_id", "job_name", "status", "first_due_date", "last_due_date", "postponed", "advanced",
        F.datediff("last_due_date", "first_due_date").alias("days_moved"))


def _under_way(voyages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Hours of each vessel and month that at least one voyage covers."""
    begin, end = F.col("departure_date"), F.coalesce("arrival_date", F.lit(as_of))
    trips = voyages.select("vessel_id", begin.alias("_begin"), end.alias("_end")).where("vessel_id is not null and _begin < _end")
    until = F.max("_end").over(Window.partitionBy("vessel_id").orderBy("_begin", "_end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = trips.withColumn("_begin", F.greatest("_begin", until)).where("_begin < _end")
    months = F.sequence(F.date_trunc("month", "_begin"), F.date_trunc("month", "_end"), F.expr("INTERVAL 1 MONTH"))
    parts = fresh.withColumn("_month", F.explode(months))
    covered = (F.unix_micros(F.least("_end", F.expr("_month + INTERVAL 1 MONTH"))) - F.unix_micros(F.greatest("_begin", "_month"))) / 3.6e9
    return parts.select("vessel_id", F.to_date("_month").alias("month"), covered.alias("hours_under_way"))


def monthly_activity_report(tables: dict[str, DataFrame], as_of: _dt.datetime) -> DataFrame:
    """Each vessel's month: engine hours run, hours under way, jobs closed and closed late, rest violations."""
    month = lambda c: F.to_date(F.date_trunc("month", c)).alias("month")
    measures = ("engine_hours", "hours_under_way", "jobs_closed", "jobs_closed_late", "rest_violations")
    deltas = running_hours_delta(tables["running_hours_snapshots"]).where("delta > 0")
    jobs = tables["maintenance_jobs"].where(F.col("closed_at").isNotNull())
    late = F.coalesce(F.to_date("closed_at") > F.col("due_date"), F.lit(False)).cast("bigint")
    crew = tables["crew_members"].select("crew_member_id", "vessel_id")
    facts = [
        deltas.select("vessel_id", month("recorded_at"), F.col("delta").alias("engine_hours")),
        _under_way(tables["voyages"], as_of),
        jobs.select("vessel_id", month("closed_at"), F.lit(1).alias("jobs_closed"), late.alias("jobs_closed_late")),
        tables["rest_hours_violations"].join(crew, "crew_member_id").select(
            "vessel_id", month("period_date"), F.lit(1).alias("rest_violations")),
    ]
    rows = facts[0]
    for more in facts[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    sums = rows.groupBy("vessel_id", "month").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    known = tables["vessels"].select("vessel_id")
    return sums.where(" or ".join(f"{m} != 0" for m in measures)).join(known, "vessel_id", "left_semi").select(
        "vessel_id", "month", *[F.col(m).cast("double").alias(m) for m in measures[:2]], *[F.col(m).cast("bigint").alias(m) for m in measures[2:]])


def hours_due_forecast(tables: dict[str, DataFrame], today: _dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """When the component of each open job will reach the job's hours-at-due.

    The rate is what the component ran on average in the last `days` days, or since its
    first reading if that is later, counter resets left out. `due_by_hours` is today for a
    counter that is past the mark, and NULL for a component that stands still.
    """
    readings = tables["running_hours_snapshots"]
    since = _dt.datetime.combine(today - _dt.timedelta(days=days), _dt.time())
    latest = readings.groupBy("component_id").agg(F.max_by("hours_value", "recorded_at").alias("hours_now"), F.min("recorded_at").alias("_first"))
    ran = deltas_since(readings, F.lit(since)).where("delta > 0").groupBy("component_id").agg(F.sum("delta").cast("double").alias("_ran"))
    end = F.lit(_dt.datetime.combine(today, _dt.time()))
    observed = (F.unix_micros(end) - F.unix_micros(F.greatest("_first", F.lit(since)))) / 8.64e10
    rate = latest.join(ran, "component_id").where(observed > 0).select("component_id", (F.col("_ran") / observed).alias("hours_per_day"))
    latest = latest.drop("_first")
    jobs = tables["maintenance_jobs"].where("status != 'done' and hours_at_due is not null")
    rows = jobs.join(latest, "component_id").join(rate, "component_id", "left")
    left = (F.col("hours_at_due") - F.col("hours_now")).cast("double")
    wait = F.when(left <= 0, 0).when(F.col("hours_per_day") > 0, F.ceil(F.least(left / F.col("hours_per_day"), F.lit(36500.0))))
    return rows.select("job_id", "vessel_id", "component_id", "job_name", "due_date", "hours_at_due", "hours_now", "hours_per_day",
                       F.date_add(F.lit(today), wait.cast("int")).alias("due_by_hours"))


def _by_day(rows: DataFrame, begin: Column, end: Column) -> DataFrame:
    """Each row once for every day that it touches, so that spans of time can be joined by day."""
    return rows.withColumn("_day", F.explode(F.sequence(F.to_date(begin), F.to_date(end))))


def voyage_engine_hours(voyages: DataFrame, readings: DataFrame) -> DataFrame:
    """Engine hours that each voyage cost, counter increases spread evenly over the time between two readings.

    Voyages under way count up to the vessel's last reading. A voyage without a
    departure, or that ends before it starts, has NULL hours."""
    runs = with_previous(readings.select("component_id", "recorded_at", "vessel_id", "hours_value"), "component_id", "recorded_at", ["hours_value"])
    runs = runs.withColumn("_delta", (F.col("hours_value") - F.col("_prev.hours_value")).cast("double")).where("_delta >= 0").select(
        F.col("vessel_id").alias("_vessel"), "component_id", "_delta", F.col("_prev.recorded_at").alias("_since"), F.col("recorded_at").alias("_until"))
    last = runs.groupBy(F.col("_vessel").alias("vessel_id")).agg(F.max("_until").alias("_last"))
    known = F.col("departure_date").isNotNull() & (F.col("arrival_date").isNull() | (F.col("arrival_date") > F.col("departure_date")))
    trips = voyages.where(known).join(last, "vessel_id").select(
        "voyage_id", "vessel_id", "departure_date", F.least(F.coalesce("arrival_date", "_last"), "_last").alias("_end")).where("departure_date < _end")
    met = _by_day(trips, F.col("departure_date"), F.col("_end")).join(
        _by_day(runs, F.col("_since"), F.col("_until")).withColumnRenamed("_day", "_on"), (F.col("vessel_id") == F.col("_vessel")) & (F.col("_day") == F.col("_on")))
    micros = lambda c: F.unix_micros(c)
    day = F.col("_day").cast("timestamp")
    shared = (micros(F.least("_end", "_until", day + F.expr("INTERVAL 1 DAY"))) - micros(F.greatest("departure_date", "_since", day)))
    met = met.withColumn("_shared", shared).where("_shared > 0")
    sums = met.groupBy("voyage_id").agg(
        F.sum(F.col("_delta") * F.col("_shared") / (micros(F.col("_until")) - micros(F.col("_since")))).alias("_hours"),
        F.count_distinct("component_id").alias("_components"))
    return voyages.join(sums, "voyage_id", "left").select(
        "voyage_id", "vessel_id", "departure_date", "arrival_date", F.when(known, F.coalesce("_hours", F.lit(0.0))).alias("engine_hours"),
        F.coalesce("_components", F.lit(0)).cast("bigint").alias("components"))
