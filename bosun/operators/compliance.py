"""Compliance over time: what a state at one moment doesn't show.

Weekly rest, certificates that had lapsed during a voyage, hours since maintenance, who served where,
and how long alerts stayed open."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun.functions import rules
from bosun.operators.sequence import with_previous
from bosun.operators.tables import MERGED, arrival_order
from bosun.sources.feeds import run_start

WEEKLY_REST_HOURS = 77


def weekly_rest_violations(records: DataFrame, least: int = WEEKLY_REST_HOURS) -> DataFrame:
    """Seven-day periods, each ending on a recorded day, with less than `least` hours of rest.

    `records` are all rest records (see `normalize.rest_records`); the last one of a day holds. A day
    without a record counts as 24 hours of rest, so that only certain violations are listed."""
    days = (records.where("rest_hours between 0 and 24 and period_date is not null").groupBy("crew_member_id", "period_date")
            .agg(F.max_by(F.col("rest_hours").cast("decimal(20,18)"), F.struct("_batch_id", "_seq")).alias("rest")))
    week = Window.partitionBy("crew_member_id").orderBy(F.unix_date("period_date")).rangeBetween(-6, 0)
    sums = days.withColumns({"_n": F.count("*").over(week), "_sum": F.sum("rest").over(week)})
    total = F.col("_sum") + 24 * (7 - F.col("_n"))
    return sums.where(total < least).select(
        "crew_member_id", F.col("period_date").alias("period_end"), F.col("_n").cast("int").alias("days_recorded"),
        F.round(total, 2).cast("decimal(5,2)").alias("rest_hours"), F.round(least - total, 2).cast("decimal(5,2)").alias("deficit_hours"))


def hours_since_maintenance(jobs: DataFrame, readings: DataFrame) -> DataFrame:
    """Hours that each component ran since each kind of job was last done on it.

    A counter that falls by more than an hour was reset, and its new value counts in full; a smaller fall
    is rounding. Hours between two readings are spread evenly. `hours_since` is NULL if the job was done
    before the first reading, and 0 if it was done after the last."""
    done = jobs.where("closed_at is not null and component_id != ''").groupBy("component_id", "job_name").agg(F.max("closed_at").alias("last_done_at"))
    runs = with_previous(readings.select("component_id", "recorded_at", "hours_value"), "component_id", "recorded_at", ["hours_value"])
    rise = F.col("hours_value") - F.col("_prev.hours_value")
    runs = runs.select("component_id", F.col("_prev.recorded_at").alias("_since"), F.col("recorded_at").alias("_until"),
                       F.when(rise < -1, F.col("hours_value")).otherwise(rise).alias("_ran"))
    span = runs.groupBy("component_id").agg(F.min("_until").alias("_first"), F.max("_until").alias("_last"))
    after = done.join(runs.where("_since is not null"), "component_id").where("_until > last_done_at")
    sums = after.groupBy("component_id", F.coalesce("job_name", F.lit("")).alias("_name"), F.col("job_name").isNull().alias("_unnamed")).agg(
        F.sum("_ran").cast("double").alias("_sum"), F.min_by(F.struct("_since", "_until", F.col("_ran").cast("double").alias("_ran")), "_until").alias("_around"))
    rows = done.withColumns({"_name": F.coalesce("job_name", F.lit("")), "_unnamed": F.col("job_name").isNull()})
    rows = rows.join(sums, ["component_id", "_name", "_unnamed"], "left").join(span, "component_id", "left")
    micros = lambda c: F.unix_micros(F.col(c))
    before = F.col("_around._ran") * (micros("last_done_at") - micros("_around._since")) / (micros("_around._until") - micros("_around._since"))
    hours = F.when(F.col("last_done_at") >= F.col("_last"), 0.0).when(F.col("last_done_at") >= F.col("_first"), F.col("_sum") - before)
    return rows.select("component_id", "job_name", "last_done_at", hours.alias("hours_since"))


def lapsed_certificate_voyages(voyages: DataFrame, certificates: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Voyages during which a certificate of the vessel had expired and no other of its kind was in force.

    Certificates of one vessel with the same name, whatever its case and outer spaces, are one kind. They
    hold from the start of their day of issue to the end of their last day. Voyages under way last until `as_of`."""
    kind = ["vessel_id", "cert_name"]
    end = F.date_add("expires_at", 1).cast("timestamp")
    held = certificates.where("crew_member_id is null and cert_name is not null and expires_at is not null and vessel_id is not null").select(
        "vessel_id", F.lower(F.trim("cert_name")).alias("cert_name"),
        F.least(F.coalesce(F.col("issued_at").cast("timestamp"), F.lit(_dt.datetime(1, 1, 1))), end).alias("_from"), end.alias("_to"))
    order = Window.partitionBy(*kind).orderBy("_from", "_to")
    gaps = held.select(*kind, F.max("_to").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_lapsed"), F.lead("_from").over(order).alias("_renewed"))
    gaps = gaps.where("_renewed is null or _renewed > _lapsed")
    trips = voyages.select("voyage_id", "vessel_id", "departure_date", F.coalesce("arrival_date", F.lit(as_of)).alias("_arrival")).where("_arrival > departure_date")
    begin, until = F.greatest("departure_date", "_lapsed"), F.least("_arrival", "_renewed")
    met = trips.join(gaps, "vessel_id").where(until > begin)
    hours = F.sum(F.unix_micros(until) - F.unix_micros(begin)) / 3.6e9
    return met.groupBy("voyage_id", "cert_name", "vessel_id").agg(hours.alias("hours_lapsed"))


def unbroken(states: DataFrame, key: list[str], value: str) -> DataFrame:
    """Unbroken times with the same non-null value: `key`, `value`, `from_batch` and `to_batch` (NULL if it lasts).

    `states` has one row per key and run that changed it."""
    order = Window.partitionBy(*key).orderBy("_batch_id")
    changes = states.withColumn("_before", F.lag(value).over(order)).where(~F.col(value).eqNullSafe(F.col("_before")))
    times = changes.select(*key, value, F.col("_batch_id").alias("from_batch"), F.lead("_batch_id").over(order).alias("to_batch"))
    return times.where(F.col(value).isNotNull())


def crew_service_record(landings: DataFrame, violations: DataFrame) -> DataFrame:
    """Who served on which vessel from which load run to which, with the rest violations of that time.

    `landings` are the accepted crew landings."""
    states = landings.groupBy("crew_member_id", "_batch_id").agg(F.max_by("vessel_id", "_seq").alias("vessel_id"))
    served = unbroken(states, ["crew_member_id"], "vessel_id")
    day = lambda batch: F.to_date(run_start(batch))
    in_time = (F.col("period_date") >= day("from_batch")) & (F.col("to_batch").isNull() | (F.col("period_date") < day("to_batch")))
    counts = served.join(violations.select("crew_member_id", "period_date"), "crew_member_id").where(in_time).groupBy(
        "crew_member_id", "from_batch").agg(F.count("*").alias("rest_violations"))
    return served.join(counts, ["crew_member_id", "from_batch"], "left").select(
        "crew_member_id", "from_batch", "vessel_id", "to_batch", F.coalesce("rest_violations", F.lit(0)).cast("bigint").alias("rest_violations"))


def _opened(landings: DataFrame, entity: str, kind: str, subject: str, raised: Column) -> DataFrame:
    """Unbroken times during which a stored row raised an alert."""
    e, order = MERGED[entity], arrival_order(entity)
    states = landings.groupBy(*e.key, "_batch_id").agg(
        F.max_by(F.struct(*e.mutable), order).alias("_mu"), *([F.min_by("vessel_id", order).alias("_vessel")] if "vessel_id" in e.frozen else []))
    first = F.first("_vessel").over(Window.partitionBy(*e.key).orderBy("_batch_id")) if "vessel_id" in e.frozen else F.col("vessel_id")
    states = states.select(*e.key, "_batch_id", "_mu.*", first.alias("_of"))
    key = [*e.key, "_of"]
    times = unbroken(states.withColumn("_open", F.when(raised, True)), key, "_open")
    return times.select(F.lit(kind).alias("alert_type"), F.col("_of").alias("vessel_id"), F.col(subject).alias("subject_id"),
                        F.col("from_batch").alias("raised_batch"), F.col("to_batch").alias("cleared_batch"))


def alert_history(landings: dict[str, DataFrame], today: _dt.date) -> DataFrame:
    """When each alert on a certificate, job, report or part was raised and cleared, by load run.

    `landings` has the accepted landings of these entities."""
    overdue = F.col("status") == "overdue"
    times = reduce(DataFrame.union, [
        _opened(landings["certificates"], "certificates", "certificate", "cert_id", F.col("status").isin("expired", "critical")),
        _opened(landings["maintenance_jobs"], "maintenance_jobs", "job", "job_id", overdue),
        _opened(landings["qhse_reports"], "qhse_reports", "qhse", "report_id", overdue),
        _opened(landings["parts"], "parts", "stock", "part_id", rules.below_minimum(F.col("quantity"), F.col("min_quantity")))])
    end = F.coalesce(F.to_date(run_start("cleared_batch")), F.lit(today))
    return times.withColumn("days_open", F.datediff(end, F.to_date(run_start("raised_batch"))))
