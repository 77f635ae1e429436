"""Per-vessel KPI snapshot and the figures rolled up from it.

Each fact table is reduced to one row per vessel before anything is joined,
and all measures are combined in a single grouped pass, so no join fans out.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun import params
from bosun.functions import rules
from bosun.operators.readings import deltas_since, latest_reading
from bosun.session import ensure_checkpoint_dir

COUNT_MEASURES = ("jobs_open", "jobs_overdue", "certs_valid", "certs_expiring_30d", "certs_expiring_7d",
                  "certs_expired", "rest_violations_30d", "crew_onboard", "parts_below_min", "qhse_open",
                  "qhse_overdue")
KPI_COLUMNS = ("vessel_id", "vessel_name", "kpi_date", "engine_hours_total", "engine_hours_last_7d",
               *COUNT_MEASURES)


def _day(kpi_date) -> _dt.date:
    if isinstance(kpi_date, _dt.date):
        return kpi_date
    return _dt.date.fromisoformat(str(kpi_date)[:10])


def _measures(df: DataFrame, vessel: Column, **measures: Column) -> DataFrame:
    """Rows of (vessel_id, hours_total, hours_7d, counts...) with zeros elsewhere."""
    cols = {"hours_total": F.lit(None).cast("decimal(38,2)"), "hours_7d": F.lit(None).cast("decimal(38,2)")}
    cols.update({m: F.lit(0).cast("bigint") for m in COUNT_MEASURES})
    cols.update(measures)
    return df.select(vessel.alias("vessel_id"), *[c.alias(n) for n, c in cols.items()])


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("bigint")


FACTS = ("running_hours", "maintenance_jobs", "certificates", "rest_hours", "crew_members", "parts", "qhse_reports")


def vessel_facts(entity: str, tables: dict[str, DataFrame], kpi_date, **more: Column) -> DataFrame:
    """What each stored row of an entity adds to its vessel's measures at `kpi_date`.

    `more` names further columns, made from the entity's key, that the rows carry along."""
    day, status, vessel = _day(kpi_date), F.col("status"), F.col("vessel_id")
    if entity == "running_hours":
        midnight = F.lit(_dt.datetime.combine(day, _dt.time()).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        readings = tables["running_hours_snapshots"]
        recent = deltas_since(readings, midnight - F.expr(f"INTERVAL {params.HOURS_WINDOW_DAYS} DAYS"))
        return _measures(latest_reading(readings), vessel, hours_total=F.col("hours_value").cast("decimal(38,2)"), **more).unionByName(
            _measures(recent, vessel, hours_7d=F.col("delta").cast("decimal(38,2)"), **more))
    if entity == "maintenance_jobs":
        return _measures(tables[entity], vessel, jobs_open=_flag(status == "open"), jobs_overdue=_flag(status == "overdue"), **more)
    if entity == "certificates":
        return _measures(tables[entity], vessel, certs_valid=_flag(status == "valid"), certs_expiring_30d=_flag(status == "expiring_soon"),
                         certs_expiring_7d=_flag(status == "critical"), certs_expired=_flag(status == "expired"), **more)
    if entity == "rest_hours":
        rest_from = F.lit(day - _dt.timedelta(days=params.REST_WINDOW_DAYS))
        violations = (tables["rest_hours_violations"].where(F.col("period_date") >= rest_from)
                      .join(tables["crew_members"].select("crew_member_id", "vessel_id"), "crew_member_id"))
        return _measures(violations, vessel, rest_violations_30d=F.lit(1).cast("bigint"), **more)
    if entity == "crew_members":
        return _measures(tables[entity], vessel, crew_onboard=F.lit(1).cast("bigint"), **more)
    if entity == "parts":
        return _measures(tables[entity], vessel, parts_below_min=_flag(F.col("below_minimum")), **more)
    return _measures(tables[entity], vessel, qhse_open=_flag(status.isin("open", "due_soon")), qhse_overdue=_flag(status == "overdue"), **more)


def sum_facts(facts: DataFrame, *keys: str) -> DataFrame:
    """Measures summed per key."""
    return facts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in ("hours_total", "hours_7d", *COUNT_MEASURES)])


def kpi_rows(per_vessel: DataFrame, vessels: DataFrame, kpi_date) -> DataFrame:
    """One KPI row for each stored vessel from its summed measures; zeros for vessels without facts."""
    out = vessels.select("vessel_id", F.col("name").alias("vessel_name")).join(per_vessel, "vessel_id", "left")
    return out.select(
        "vessel_id", "vessel_name", F.lit(_day(kpi_date)).alias("kpi_date"),
        F.coalesce(F.col("hours_total"), F.lit(0)).cast("double").alias("engine_hours_total"),
        F.coalesce(F.col("hours_7d"), F.lit(0)).cast("double").alias("engine_hours_last_7d"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_MEASURES])


def kpi_vessel_daily(tables: dict[str, DataFrame], kpi_date) -> DataFrame:
    """The per-vessel KPI row for `kpi_date` (as of its midnight UTC).

    `tables` holds the stored tables: vessels, running_hours_snapshots,
    maintenance_jobs, certificates, crew_members, rest_hours_violations,
    parts and qhse_reports. Vessels without facts get zeros.
    """
    facts = reduce(DataFrame.unionByName, [vessel_facts(entity, tables, kpi_date) for entity in FACTS])
    return kpi_rows(sum_facts(facts.where(F.col("vessel_id").isNotNull()), "vessel_id"), tables["vessels"], kpi_date)


def kpi_preview(kpi: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` KPI rows by vessel id (binary string order)."""
    return kpi.orderBy(F.col("vessel_id").asc()).limit(n)


def fleet_summary(kpi: DataFrame) -> DataFrame:
    """Fleet headline figures: exactly one row."""
    s = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return kpi.agg(
        F.count(F.lit(1)).alias("vessels"),
        F.coalesce(F.sum(F.col("engine_hours_total").cast("decimal(38,2)")), F.lit(0)).cast("bigint").alias("engine_hours"),
        s("jobs_overdue").alias("jobs_overdue"), s("certs_expired").alias("certs_expired"),
        (s("certs_expiring_7d") + s("certs_expired")).alias("certs_critical"),
        s("rest_violations_30d").alias("rest_violations_30d"), s("qhse_overdue").alias("qhse_overdue"),
        s("parts_below_min").alias("parts_below_min"), s("crew_onboard").alias("crew_onboard"))


def rank_engine_hours(kpi: DataFrame, vessels: DataFrame) -> DataFrame:
    """Vessels by total engine hours (descending, ties by id), with 7-day hours."""
    j = kpi.select("vessel_id", "engine_hours_total", "engine_hours_last_7d").join(
        vessels.select("vessel_id", "name"), "vessel_id")
    w = Window.orderBy(F.col("engine_hours_total").desc(), F.col("vessel_id").asc())
    return j.select("vessel_id", "name", "engine_hours_total", "engine_hours_last_7d",
                    F.row_number().over(w).cast("int").alias("position"))


def rank_vessel_risk(kpi: DataFrame) -> DataFrame:
    """Vessels by overdue jobs, then expired certificates (both descending)."""
    w = Window.orderBy(F.col("jobs_overdue").desc(), F.col("certs_expired").desc(), F.col("vessel_id").asc())
    return kpi.select("vessel_id", "vessel_name", "engine_hours_total", "jobs_open", "jobs_overdue",
                      "certs_expired", "certs_expiring_7d", "certs_expiring_30d", "rest_violations_30d",
                      "crew_onboard", "parts_below_min", "qhse_overdue",
                      F.row_number().over(w).cast("int").alias("position"))


def active_voyages(voyages: DataFrame) -> DataFrame:
    return voyages.agg(F.count_if(F.col("arrival_date").isNull()).cast("bigint").alias("active_voyages"))


def contracts_expiring(crew: DataFrame, today, horizon: int = params.CONTRACT_HORIZON_DAYS) -> DataFrame:
    limit = F.date_add(F.lit(_day(today)), horizon)
    return crew.agg(F.count_if(F.col("contract_end").isNotNull() & (F.col("contract_end") <= limit))
                    .cast("bigint").alias("contracts_expiring"))


def certificate_distribution(certs: DataFrame) -> DataFrame:
    return certs.groupBy("status").agg(F.count(F.lit(1)).alias("certificates"))


def stock_threshold(parts: DataFrame) -> DataFrame:
    return parts.agg(F.max(F.when(F.col("below_minimum"), F.col("min_quantity"))).cast("int")
                     .alias("max_min_quantity"))


def stock_status(parts: DataFrame) -> DataFrame:
    return parts.select("part_id", "vessel_id", "quantity", "min_quantity",
                        rules.below_minimum(F.col("quantity"), F.col("min_quantity")).alias("below_minimum"),
                        rules.stock_tier(F.col("quantity"), F.col("min_quantity")).alias("tier"))


def certificates_live(certs: DataFrame, live_date) -> DataFrame:
    """Stored certificates with status recomputed at `live_date` beside the frozen one."""
    today = F.lit(_day(live_date))
    return certs.withColumns({
        "days_left_live": F.datediff(F.col("expires_at"), today),
        "live_status": rules.certificate_status(F.col("expires_at"), today)})


def rest_deficit_by_crew(violations: DataFrame, crew: DataFrame, vessels: DataFrame, today,
                         days: int = params.REST_WINDOW_DAYS) -> DataFrame:
    """Violations and summed deficit over `days` per (crew name, vessel name)."""
    since = F.lit(_day(today) - _dt.timedelta(days=days))
    j = (violations.where(F.col("period_date") >= since)
         .join(crew.select("crew_member_id", "first_name", "last_name", F.col("vessel_id").alias("_v")),
               "crew_member_id")
         .join(vessels.select(F.col("vessel_id").alias("_v"), F.col("name").alias("vessel_name")), "_v"))
    return (j.groupBy(rules.full_name(F.col("first_name"), F.col("last_name")).alias("crew_name"), "vessel_name")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.sum("deficit_hours").cast("double").alias("total_deficit")))


def kpi_vessel_direct(feeds: dict[str, DataFrame], as_of) -> DataFrame:
    """The per-vessel KPI row straight from the feeds, without stored tables.

    Direct-mode definitions: each record's latest landing is its current
    state, statuses are computed at `as_of`, and no constraint check applies.
    Hours are the vessel's highest reading; 7-day hours sum recomputed deltas
    since midnight seven days back; certificates expiring within 30 days
    include the 7-day ones; crew count needs a contract end date; open QHSE
    reports exclude due-soon ones; rest violations cover the last seven days.
    """
    from bosun.operators import merge
    from bosun.operators.tables import normalised

    day = _day(as_of)
    stamp = _dt.datetime.combine(day, _dt.time())
    current = {e: merge.upsert(normalised(e, feeds, as_of=stamp), e)
               for e in ("vessels", "maintenance_jobs", "certificates", "crew_members", "parts", "qhse_reports")}
    readings = (normalised("running_hours", feeds, as_of=stamp).where(F.col("recorded_at").isNotNull())
                .groupBy("component_id", "recorded_at")
                .agg(F.min_by(F.struct("vessel_id", "hours_value"), F.struct("_batch_id", "_seq")).alias("_r"))
                .select("component_id", "recorded_at", "_r.vessel_id", "_r.hours_value"))
    # Several measures read these, and parsing is most of the work.
    ensure_checkpoint_dir(readings.sparkSession)
    readings = readings.checkpoint()
    since = F.lit(_dt.datetime.combine(day - _dt.timedelta(days=params.HOURS_WINDOW_DAYS), _dt.time()))
    recent = deltas_since(readings, since)
    violations = (normalised("rest_hours", feeds, as_of=stamp)
                  .where(F.col("period_date") >= F.lit(day - _dt.timedelta(days=params.LOOKBACK_DAYS)))
                  .groupBy("crew_member_id", "period_date").agg(F.count(F.lit(1)).alias("_n"))
                  .join(current["crew_members"].select("crew_member_id", F.col("vessel_id").alias("_cv")),
                        "crew_member_id"))
    certs = current["certificates"]
    days = F.col("days_until_expiry")
    crew = current["crew_members"]
    parts_of = [
        _measures(readings, F.col("vessel_id"), hours_total=F.col("hours_value").cast("decimal(38,2)")),
        _measures(recent, F.col("vessel_id"), hours_7d=F.col("delta").cast("decimal(38,2)")),
        _measures(current["maintenance_jobs"], F.col("vessel_id"),
                  jobs_open=_flag(F.col("status") == "open"), jobs_overdue=_flag(F.col("status") == "overdue")),
        _measures(certs, F.col("vessel_id"), certs_valid=_flag(F.col("status") == "valid"),
                  certs_expiring_30d=_flag(days.between(0, params.CERT_WARNING_DAYS)),
                  certs_expiring_7d=_flag(days.between(0, params.CERT_CRITICAL_DAYS)),
                  certs_expired=_flag(F.col("status") == "expired")),
        _measures(violations, F.col("_cv"), rest_violations_30d=F.lit(1).cast("bigint")),
        _measures(crew.where(F.col("contract_end").isNotNull()), F.col("vessel_id"),
                  crew_onboard=F.lit(1).cast("bigint")),
        _measures(current["parts"], F.col("vessel_id"), parts_below_min=_flag(F.col("below_minimum"))),
        _measures(current["qhse_reports"], F.col("vessel_id"), qhse_open=_flag(F.col("status") == "open"),
                  qhse_overdue=_flag(F.col("status") == "overdue")),
    ]
    facts = parts_of[0]
    for p in parts_of[1:]:
        facts = facts.unionByName(p)
    per_vessel = facts.where(F.col("vessel_id").isNotNull()).groupBy("vessel_id").agg(
        F.max("hours_total").alias("hours_total"), F.sum("hours_7d").alias("hours_7d"),
        *[F.sum(m).alias(m) for m in COUNT_MEASURES])
    vessels = current["vessels"].select("vessel_id", F.col("name").alias("vessel_name"))
    return vessels.join(per_vessel, "vessel_id", "left").select(
        "vessel_id", "vessel_name", F.lit(day).alias("kpi_date"),
        F.coalesce(F.col("hours_total"), F.lit(0)).cast("double").alias("engine_hours_total"),
        F.coalesce(F.col("hours_7d"), F.lit(0)).cast("double").alias("engine_hours_last_7d"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_MEASURES])
