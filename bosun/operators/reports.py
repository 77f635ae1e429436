"""Report frames served to fleet managers, built on the stored tables.

Sorts spell out their null order and end with the key, so every listing has
a total order. Vessel names are attached by joining the vessel table, which
has one row per vessel; Spark broadcasts it when its measured size allows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun import params
from bosun.functions import rules


def _day(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)[:10])


def with_vessel_name(df: DataFrame, vessels: DataFrame, how: str = "inner") -> DataFrame:
    names = vessels.select(F.col("vessel_id").alias("_vid"), F.col("name").alias("vessel_name"))
    return df.join(names, df["vessel_id"] == names["_vid"], how).drop("_vid")


def vessel_filter(df: DataFrame, vessel_name: str | None, column: str = "vessel_name") -> DataFrame:
    """Keep one vessel by display name; no-op for None / 'all' or when the column is absent."""
    if vessel_name is None or vessel_name.lower() == "all" or column not in df.columns:
        return df
    return df.where(F.col(column) == F.lit(vessel_name))


def report_fleet(kpi: DataFrame) -> DataFrame:
    cols = ["vessel_id", "vessel_name", "engine_hours_total", "engine_hours_last_7d", "jobs_open", "jobs_overdue",
            "certs_valid", "certs_expiring_7d", "certs_expired", "rest_violations_30d", "parts_below_min",
            "qhse_overdue"]
    return kpi.select(*cols).orderBy(F.col("vessel_name").asc_nulls_last(), F.col("vessel_id"))


def report_certificates(certs: DataFrame, vessels: DataFrame) -> DataFrame:
    j = with_vessel_name(certs, vessels)
    return j.select("cert_id", "vessel_id", "vessel_name", "crew_member_id", "cert_type", "cert_name", "issued_at",
                    "expires_at", "status", "days_until_expiry").orderBy(
        F.col("expires_at").asc_nulls_last(), F.col("cert_id"))


def alert_certificates(certs: DataFrame, vessels: DataFrame) -> DataFrame:
    j = with_vessel_name(certs.where(F.col("status").isin("expired", "critical")), vessels)
    return j.select("cert_id", "vessel_id", "vessel_name", "cert_name", "expires_at", "status",
                    "days_until_expiry").orderBy(F.col("days_until_expiry").asc_nulls_last(), F.col("cert_id"))


def report_open_jobs(jobs: DataFrame, vessels: DataFrame) -> DataFrame:
    j = with_vessel_name(jobs.where(F.col("status") != "done"), vessels)
    return j.select("job_id", "vessel_id", "vessel_name", "component_id", "job_name", "status", "due_date",
                    "closed_at", "maintenance_type", "hours_at_due").orderBy(
        F.col("due_date").asc_nulls_last(), F.col("job_id"))


def report_hours_series(readings: DataFrame, vessels: DataFrame, components: DataFrame) -> DataFrame:
    comps = components.select(F.col("component_id").alias("_cid"), F.col("name").alias("component_name"))
    j = with_vessel_name(readings, vessels)
    j = j.join(comps, j["component_id"] == comps["_cid"]).drop("_cid")
    series = F.concat(F.col("vessel_name"), F.lit(" — "), F.col("component_name"))
    return j.select("component_id", "recorded_at", "vessel_id", "vessel_name", "component_name", "hours_value",
                    "delta_hours", series.alias("series")).orderBy(F.col("recorded_at").desc(), F.col("component_id"))


def latest_reading_by_name(series: DataFrame) -> DataFrame:
    """Per (vessel name, component name), each column's latest non-NULL value
    (by time, ties to the larger component id), as the hours table shows it."""
    named = series.where(F.col("vessel_name").isNotNull() & F.col("component_name").isNotNull())
    order = F.struct(F.col("recorded_at"), F.col("component_id"))

    def latest(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)
    return named.groupBy("vessel_name", "component_name").agg(
        latest("hours_value"), latest("delta_hours"), latest("recorded_at"))


def _crew_names(crew: DataFrame) -> DataFrame:
    return crew.select("crew_member_id", F.col("vessel_id").alias("_cv"), "rank",
                       rules.full_name(F.col("first_name"), F.col("last_name")).alias("crew_name"))


def report_rest_violations(violations: DataFrame, crew: DataFrame, vessels: DataFrame, today,
                           days: int = params.REST_WINDOW_DAYS) -> DataFrame:
    since = F.lit(_day(today) - _dt.timedelta(days=days))
    j = violations.where(F.col("period_date") >= since).join(_crew_names(crew), "crew_member_id")
    names = vessels.select(F.col("vessel_id").alias("_cv"), F.col("name").alias("vessel_name"))
    j = j.join(names, "_cv")
    return j.select("crew_member_id", "period_date", "rest_hours_actual", "rest_hours_required", "deficit_hours",
                    "severity", "crew_name", "rank", F.col("_cv").alias("vessel_id"), "vessel_name").orderBy(
        F.col("period_date").desc(), F.col("crew_member_id"))


def report_low_stock(parts: DataFrame, vessels: DataFrame) -> DataFrame:
    j = with_vessel_name(parts.where(F.col("below_minimum")), vessels)
    return j.select("part_id", "vessel_id", "vessel_name", "part_name", "part_number", "quantity", "min_quantity",
                    "unit").orderBy(F.col("quantity").asc_nulls_last(), F.col("vessel_id"), F.col("part_id"))


def report_open_qhse(qhse: DataFrame, vessels: DataFrame) -> DataFrame:
    j = with_vessel_name(qhse.where(F.col("status") != "closed"), vessels)
    return j.select("report_id", "vessel_id", "vessel_name", "report_type", "title", "due_date", "closed_at",
                    "status", "priority").orderBy(F.col("due_date").asc_nulls_last(), F.col("report_id"))


def report_voyages(voyages: DataFrame, vessels: DataFrame) -> DataFrame:
    j = with_vessel_name(voyages, vessels)
    return j.select("voyage_id", "vessel_id", "vessel_name", "departure_port", "arrival_port", "departure_date",
                    "arrival_date", "duration_days", "voyage_type",
                    rules.voyage_status(F.col("arrival_date")).alias("status")).orderBy(
        F.col("departure_date").desc_nulls_first(), F.col("voyage_id"))


def report_crew_contracts(crew: DataFrame, vessels: DataFrame, today) -> DataFrame:
    j = with_vessel_name(crew.where(F.col("contract_end").isNotNull()), vessels, "left")
    days_left = F.datediff(F.col("contract_end"), F.lit(_day(today)))
    return j.select("crew_member_id", "vessel_id", "vessel_name", "first_name", "last_name",
                    rules.full_name(F.col("first_name"), F.col("last_name")).alias("crew_name"), "rank",
                    "nationality", "contract_start", "contract_end", days_left.alias("days_left"),
                    rules.contract_band(days_left).alias("contract_band")).orderBy(
        F.col("contract_end"), F.col("crew_member_id"))


def fleet_alert_feed(tables: dict[str, DataFrame], today, rest_days: int = params.REST_WINDOW_DAYS,
                     contract_days: int = params.CONTRACT_HORIZON_DAYS) -> DataFrame:
    """Every open compliance alert of the fleet in one list."""
    d = _day(today)
    crew = tables["crew_members"]

    def rows(df, kind, vessel, subject, date, status):
        return df.select(F.lit(kind).alias("alert_type"), vessel.alias("vessel_id"), subject.alias("subject_id"),
                         date.cast("date").alias("alert_date"), status.alias("status"))
    certs = tables["certificates"].where(F.col("status").isin("expired", "critical"))
    jobs = tables["maintenance_jobs"].where(F.col("status") == "overdue")
    qhse = tables["qhse_reports"].where(F.col("status") == "overdue")
    parts = tables["parts"].where(F.col("below_minimum"))
    rest = (tables["rest_hours_violations"].where(F.col("period_date") >= F.lit(d - _dt.timedelta(days=rest_days)))
            .join(crew.select("crew_member_id", F.col("vessel_id").alias("_cv")), "crew_member_id"))
    ending = crew.where(F.col("contract_end") <= F.lit(d + _dt.timedelta(days=contract_days)))
    parts_of = [
        rows(certs, "certificate", F.col("vessel_id"), F.col("cert_id"), F.col("expires_at"), F.col("status")),
        rows(jobs, "job", F.col("vessel_id"), F.col("job_id"), F.col("due_date"), F.col("status")),
        rows(qhse, "qhse", F.col("vessel_id"), F.col("report_id"), F.col("due_date"), F.col("status")),
        rows(parts, "stock", F.col("vessel_id"), F.col("part_id"), F.lit(None), F.lit("below_minimum")),
        rows(rest, "rest", F.col("_cv"), F.col("crew_member_id"), F.col("period_date"), F.col("severity")),
        rows(ending, "contract", F.col("vessel_id"), F.col("crew_member_id"), F.col("contract_end"),
             F.lit("ending")),
    ]
    out = parts_of[0]
    for p in parts_of[1:]:
        out = out.unionByName(p)
    return out
