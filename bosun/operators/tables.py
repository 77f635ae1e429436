"""The stored tables: their keys, frozen and mutable columns, and how each
entity's normalised landings are obtained from the landed feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.operators import normalize as N


class OnDemand(dict):
    """Values by name, each made when it is first asked for."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, name):
        self[name] = value = self.make(name)
        return value


@dataclass(frozen=True)
class Entity:
    name: str                 # stored table name
    feed: str                 # landed feed it comes from
    key: tuple[str, ...]
    frozen: tuple[str, ...] = ()
    mutable: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()     # stored column order
    has_vessel_fk: bool = True
    extra_feeds: tuple[str, ...] = field(default=())


MERGED = {
    "vessels": Entity("vessels", "vessel_feed", ("vessel_id",), (),
                      ("name", "imo_number", "flag", "synced_at"),
                      ("vessel_id", "name", "imo_number", "flag", "synced_at"), has_vessel_fk=False),
    "components": Entity("components", "component_feed", ("component_id",), (),
                         ("vessel_id", "name", "code", "component_type", "is_counter"),
                         ("component_id", "vessel_id", "name", "code", "component_type", "is_counter")),
    "maintenance_jobs": Entity("maintenance_jobs", "job_feed", ("job_id",),
                               ("component_id", "vessel_id", "job_name"),
                               ("status", "closed_at", "due_date", "maintenance_type", "hours_at_due"),
                               ("job_id", "component_id", "vessel_id", "job_name", "status", "due_date",
                                "closed_at", "maintenance_type", "hours_at_due")),
    "certificates": Entity("certificates", "cert_feed", ("cert_id",), ("vessel_id", "crew_member_id"),
                           ("cert_type", "cert_name", "issued_at", "expires_at", "status", "days_until_expiry"),
                           ("cert_id", "vessel_id", "crew_member_id", "cert_type", "cert_name", "issued_at",
                            "expires_at", "status", "days_until_expiry")),
    "crew_members": Entity("crew_members", "crew_feed", ("crew_member_id",), ("first_name", "last_name"),
                           ("vessel_id", "rank", "nationality", "contract_start", "contract_end"),
                           ("crew_member_id", "vessel_id", "first_name", "last_name", "rank", "nationality",
                            "contract_start", "contract_end"), extra_feeds=("contract_feed",)),
    "voyages": Entity("voyages", "voyage_feed", ("voyage_id",), ("vessel_id",),
                      ("departure_port", "arrival_port", "departure_date", "arrival_date", "duration_days",
                       "voyage_type"),
                      ("voyage_id", "vessel_id", "departure_port", "arrival_port", "departure_date",
                       "arrival_date", "duration_days", "voyage_type")),
    "parts": Entity("parts", "stock_feed", ("part_id", "vessel_id"), (),
                    ("part_name", "part_number", "quantity", "min_quantity", "unit"),
                    ("part_id", "vessel_id", "part_name", "part_number", "quantity", "min_quantity",
                     "below_minimum", "unit")),
    "qhse_reports": Entity("qhse_reports", "qhse_feed", ("report_id",), ("vessel_id", "report_type"),
                           ("status", "due_date", "closed_at", "priority", "title"),
                           ("report_id", "vessel_id", "report_type", "title", "due_date", "closed_at", "status",
                            "priority")),
}

APPENDED = {
    "running_hours": ("hours_feed", ("component_id", "recorded_at")),
    "rest_hours": ("rest_feed", ("crew_member_id", "period_date")),
}

# Entity names as used by the quarantine and the load audit, in load order.
ENTITY_ORDER = ("vessels", "components", "crew_members", "running_hours", "maintenance_jobs",
                "certificates", "rest_hours", "voyages", "parts", "qhse_reports")

STORED_NAME = {**{k: k for k in MERGED}, "running_hours": "running_hours_snapshots",
               "rest_hours": "rest_hours_violations"}

FEED_OF = {**{k: e.feed for k, e in MERGED.items()}, "running_hours": "hours_feed", "rest_hours": "rest_feed"}


def normalised(entity: str, feeds: dict[str, DataFrame], as_of=None, keep_overflow: bool = False) -> DataFrame:
    """Normalised landings of one entity (as_of None: each landing's run start)."""
    kw = dict(as_of=as_of, keep_overflow=keep_overflow)
    if entity == "vessels":
        return N.normalize_vessels(feeds["vessel_feed"], **kw)
    if entity == "components":
        return N.normalize_components(feeds["component_feed"], **kw)
    if entity == "running_hours":
        return N.normalize_running_hours(feeds["hours_feed"], **kw)
    if entity == "maintenance_jobs":
        return N.normalize_maintenance_jobs(feeds["job_feed"], **kw)
    if entity == "certificates":
        return N.normalize_certificates(feeds["cert_feed"], **kw)
    if entity == "crew_members":
        return N.normalize_crew(feeds["crew_feed"], feeds["contract_feed"], **kw)
    if entity == "rest_hours":
        return N.detect_rest_violations(feeds["rest_feed"], **kw)
    if entity == "voyages":
        return N.normalize_voyages(feeds["voyage_feed"], **kw)
    if entity == "parts":
        return N.normalize_parts(feeds["stock_feed"], **kw)
    if entity == "qhse_reports":
        return N.normalize_qhse(feeds["qhse_feed"], **kw)
    raise KeyError(entity)


def arrival_order(entity: str) -> F.Column:
    """Order in which landings apply: run, then (jobs) active before history, then _seq."""
    if entity == "maintenance_jobs":
        return F.struct(F.col("_batch_id"), F.when(F.col("_source") == "history", 1).otherwise(0).alias("_r"),
                        F.col("_seq"))
    return F.struct(F.col("_batch_id"), F.col("_seq"))
