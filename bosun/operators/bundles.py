"""Groups of report frames: what the dashboard reads at once, and tables formatted for export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.operators import reports as P

#: Sections of the export, and the columns that each shows.
SECTIONS = {
    "summary": ("vessel_name", "engine_hours_total", "jobs_overdue", "certs_expiring_7d", "certs_expired", "rest_violations_30d", "qhse_overdue",
                "parts_below_min"),
    "jobs": ("vessel_name", "job_name", "status", "due_date"),
    "certificates": ("vessel_name", "cert_name", "cert_type", "status", "expires_at", "days_until_expiry"),
    "rest": ("vessel_name", "crew_name", "rank", "period_date", "rest_hours_actual", "deficit_hours", "severity"),
    "qhse": ("vessel_name", "title", "report_type", "priority", "status", "due_date"),
    "stock": ("vessel_name", "part_name", "part_number", "quantity", "min_quantity", "unit"),
    "voyages": ("vessel_name", "departure_port", "arrival_port", "departure_date", "arrival_date", "duration_days", "status"),
    "contracts": ("vessel_name", "crew_name", "rank", "nationality", "contract_start", "contract_end", "days_left"),
}
WIDTH = 28


def report_frames(tables: dict[str, DataFrame], kpi: DataFrame, today, vessel_name: str | None = None) -> dict[str, DataFrame]:
    """The nine frames of the dashboard by name, for one vessel name or the fleet."""
    vessels, crew = tables["vessels"], tables["crew_members"]
    frames = {
        "summary": P.report_fleet(kpi),
        "jobs": P.report_open_jobs(tables["maintenance_jobs"], vessels),
        "certificates": P.report_certificates(tables["certificates"], vessels),
        "hours": P.report_hours_series(tables["running_hours_snapshots"], vessels, tables["components"]),
        "rest": P.report_rest_violations(tables["rest_hours_violations"], crew, vessels, today),
        "qhse": P.report_open_qhse(tables["qhse_reports"], vessels),
        "stock": P.report_low_stock(tables["parts"], vessels),
        "voyages": P.report_voyages(tables["voyages"], vessels),
        "contracts": P.report_crew_contracts(crew, vessels, today),
    }
    return {name: P.vessel_filter(frame, vessel_name) for name, frame in frames.items()}


def as_one_table(frames: dict[str, DataFrame]) -> DataFrame:
    """All rows of some frames as `frame`, `vessel_name` and `record`, the whole row as JSON."""
    rows = [df.select(F.lit(name).alias("frame"), "vessel_name", F.to_json(F.struct("*")).alias("record")) for name, df in frames.items()]
    return reduce(DataFrame.union, rows)


def formatted(df: DataFrame, column: str) -> Column:
    """A column as a reader of the export sees it: dates as dd/MM/yyyy, thousands in groups, statuses in
    capitals, days with their unit, at most 28 characters, and a dash for what is missing."""
    c, kind = F.col(column), dict(df.dtypes)[column]
    if kind == "date":
        text = F.date_format(c, "dd/MM/yyyy")
    elif kind == "timestamp":
        text = F.date_format(c, "dd/MM/yyyy HH:mm")
    elif column in ("days_until_expiry", "days_left"):
        text = F.concat(c.cast("string"), F.lit(" d"))
    elif column in ("status", "severity", "priority"):
        text = F.upper(F.translate(c, "_", " "))
    elif kind == "string":
        text = c
    else:
        # Decimals keep all their places: 9.99 hours of rest are less than 10.
        places = int(kind.rstrip(")").split(",")[1]) if kind.startswith("decimal") else 1 if kind == "double" else 0
        text = F.translate(F.format_number(c, places), ",", " ")
    return F.coalesce(F.substring(text, 1, WIDTH), F.lit("—"))


def export_sections(frames: dict[str, DataFrame], sections=tuple(SECTIONS)) -> DataFrame:
    """The chosen sections as text: `section`, `vessel_name` and `cells`, one text for each of its columns."""
    rows = [frames[s].select(F.lit(s).alias("section"), "vessel_name", F.array(*[formatted(frames[s], c) for c in SECTIONS[s]]).alias("cells"))
            for s in sections]
    return reduce(DataFrame.union, rows)
