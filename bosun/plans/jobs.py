"""Entry points: each takes (spark, feeds_root) — a folder holding the landed
feed tables as `<feed>.parquet` — and returns the report as a DataFrame.

Reports on stored tables compute those tables from the landed feeds as a
full load would, and only those that the report asks for. The reporting day defaults to the day after the last load run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun import params
from bosun.operators import bundles as B
from bosun.operators import compliance as C
from bosun.operators import kpi as K
from bosun.operators import landing as L
from bosun.operators import normalize as N
from bosun.operators import planning as G
from bosun.operators import readings as R
from bosun.operators import reports as P
from bosun.operators.quality import accepted
from bosun.operators.tables import ENTITY_ORDER
from bosun.plans import history as H
from bosun.plans.fleet_store import FleetStore
from bosun.plans.state import last_run_day, load_state, present_feeds
from bosun.plans.store import TableStore
from bosun.session import work_dir
from bosun.sources.feeds import one_per_landing, read_feeds
from bosun.streaming import follow as S


def feeds_of(spark: SparkSession, root: str, names=params.ALL_FEEDS) -> dict[str, DataFrame]:
    return read_feeds(spark, root, names)


def reporting_day(feeds: dict[str, DataFrame]) -> _dt.date:
    """The day after the last load run found in the feeds."""
    return last_run_day(feeds)


def _as_of(day: _dt.date) -> _dt.datetime:
    return _dt.datetime.combine(day, _dt.time())


# --- landing inspection -----------------------------------------------------

def parse_landed_payloads(spark, root):
    return L.parse_landed_payloads(feeds_of(spark, root))


def resolve_json_aliases(spark, root):
    return L.resolve_json_aliases(feeds_of(spark, root))


def drop_missing_key(spark, root):
    return L.drop_missing_key(feeds_of(spark, root, [f for f in params.ALL_FEEDS if f in params.ID_FIELD]))


def clean_dates(spark, root):
    return L.clean_dates(feeds_of(spark, root, list(params.DATE_FIELDS)))


def clean_timestamps(spark, root):
    return L.clean_timestamps(feeds_of(spark, root, list(params.TIMESTAMP_FIELDS)))


def clean_numbers(spark, root):
    return L.clean_numbers(feeds_of(spark, root, list(params.NUMBER_FIELDS)))


def parse_failure_report(spark, root):
    names = sorted(set(params.DATE_FIELDS) | set(params.TIMESTAMP_FIELDS) | set(params.NUMBER_FIELDS))
    return L.parse_failure_report(feeds_of(spark, root, names))


# --- normalisers ------------------------------------------------------------

def _normalized(fn, feed):
    def run(spark, root, as_of=None):
        feeds = feeds_of(spark, root, [feed])
        stamp = _as_of(as_of or reporting_day(present_feeds(spark, root)))
        return one_per_landing(fn(feeds[feed], as_of=stamp))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


normalize_vessels = _normalized(N.normalize_vessels, "vessel_feed")
normalize_components = _normalized(N.normalize_components, "component_feed")
normalize_running_hours = _normalized(N.normalize_running_hours, "hours_feed")
normalize_maintenance_jobs = _normalized(N.normalize_maintenance_jobs, "job_feed")
normalize_certificates = _normalized(N.normalize_certificates, "cert_feed")
detect_rest_violations = _normalized(N.detect_rest_violations, "rest_feed")
normalize_voyages = _normalized(N.normalize_voyages, "voyage_feed")
normalize_parts = _normalized(N.normalize_parts, "stock_feed")
normalize_qhse = _normalized(N.normalize_qhse, "qhse_feed")


def normalize_crew(spark, root, as_of=None):
    feeds = feeds_of(spark, root, ["crew_feed", "contract_feed"])
    stamp = _as_of(as_of or reporting_day(present_feeds(spark, root)))
    return one_per_landing(N.normalize_crew(feeds["crew_feed"], feeds["contract_feed"], as_of=stamp))


# --- checks and stored tables ------------------------------------------------

def constraint_check(spark, root):
    """Quarantined landings, written to a fresh quarantine table."""
    return TableStore(spark, work_dir(spark, "quarantine")).write("quarantine", load_state(spark, root).whole_store().quarantine())


def _stored(spark, root) -> dict[str, DataFrame]:
    return load_state(spark, root).tables


def _merge_job(table: str):
    def run(spark, root):
        tables = _stored(spark, root)
        return TableStore(spark, work_dir(spark, "store")).write(table, tables[table])
    run.__name__ = f"merge_{table}"
    run.__doc__ = f"The stored {table} table after a full load, written as a new table version."
    return run


merge_vessels = _merge_job("vessels")
merge_components = _merge_job("components")
merge_maintenance_jobs = _merge_job("maintenance_jobs")
merge_certificates = _merge_job("certificates")
merge_crew_members = _merge_job("crew_members")
merge_voyages = _merge_job("voyages")
merge_parts = _merge_job("parts")
merge_qhse_reports = _merge_job("qhse_reports")
append_running_hours = _merge_job("running_hours_snapshots")
append_rest_violations = _merge_job("rest_hours_violations")


def running_hours_delta(spark, root):
    return R.running_hours_delta(_stored(spark, root)["running_hours_snapshots"])


def latest_reading(spark, root):
    return R.latest_reading(_stored(spark, root)["running_hours_snapshots"])


def stale_delta_report(spark, root):
    return R.stale_delta_report(_stored(spark, root)["running_hours_snapshots"])


def daily_reporting_components_approx(spark, root):
    return R.daily_reporting_components(_stored(spark, root)["running_hours_snapshots"])


def running_rate_quantiles_approx(spark, root):
    t = _stored(spark, root)
    return R.running_rate_quantiles(t["running_hours_snapshots"], t["components"])


# --- KPI and roll-ups ---------------------------------------------------------

def kpi_vessel_daily(spark, root, kpi_date=None):
    st = load_state(spark, root)
    return K.kpi_vessel_daily(st.tables, kpi_date or st.day)


def kpi_preview(spark, root):
    return K.kpi_preview(kpi_vessel_daily(spark, root))


def fleet_summary(spark, root):
    return K.fleet_summary(kpi_vessel_daily(spark, root))


def rank_engine_hours(spark, root):
    st = load_state(spark, root)
    return K.rank_engine_hours(K.kpi_vessel_daily(st.tables, st.day), st.tables["vessels"])


def rank_vessel_risk(spark, root):
    return K.rank_vessel_risk(kpi_vessel_daily(spark, root))


def active_voyages(spark, root):
    return K.active_voyages(_stored(spark, root)["voyages"])


def contracts_expiring(spark, root, today=None):
    st = load_state(spark, root)
    return K.contracts_expiring(st.tables["crew_members"], today or st.day)


def certificate_distribution(spark, root):
    return K.certificate_distribution(_stored(spark, root)["certificates"])


def stock_threshold(spark, root):
    return K.stock_threshold(_stored(spark, root)["parts"])


def stock_status(spark, root):
    return K.stock_status(_stored(spark, root)["parts"])


def certificates_live(spark, root, live_date=None):
    st = load_state(spark, root)
    return K.certificates_live(st.tables["certificates"], live_date or st.day)


def rest_deficit_by_crew(spark, root, today=None):
    st = load_state(spark, root)
    t = st.tables
    return K.rest_deficit_by_crew(t["rest_hours_violations"], t["crew_members"], t["vessels"], today or st.day)


# --- report listings ----------------------------------------------------------

def report_fleet(spark, root):
    return P.report_fleet(kpi_vessel_daily(spark, root))


def report_certificates(spark, root):
    t = _stored(spark, root)
    return P.report_certificates(t["certificates"], t["vessels"])


def alert_certificates(spark, root):
    t = _stored(spark, root)
    return P.alert_certificates(t["certificates"], t["vessels"])


def report_open_jobs(spark, root):
    t = _stored(spark, root)
    return P.report_open_jobs(t["maintenance_jobs"], t["vessels"])


def report_hours_series(spark, root):
    t = _stored(spark, root)
    return P.report_hours_series(t["running_hours_snapshots"], t["vessels"], t["components"])


def latest_reading_by_name(spark, root):
    return P.latest_reading_by_name(report_hours_series(spark, root))


def report_rest_violations(spark, root, today=None):
    st = load_state(spark, root)
    t = st.tables
    return P.report_rest_violations(t["rest_hours_violations"], t["crew_members"], t["vessels"], today or st.day)


def report_low_stock(spark, root):
    t = _stored(spark, root)
    return P.report_low_stock(t["parts"], t["vessels"])


def report_open_qhse(spark, root):
    t = _stored(spark, root)
    return P.report_open_qhse(t["qhse_reports"], t["vessels"])


def report_voyages(spark, root):
    t = _stored(spark, root)
    return P.report_voyages(t["voyages"], t["vessels"])


def report_crew_contracts(spark, root, today=None):
    st = load_state(spark, root)
    return P.report_crew_contracts(st.tables["crew_members"], st.tables["vessels"], today or st.day)


def fleet_alert_feed(spark, root, today=None):
    st = load_state(spark, root)
    return P.fleet_alert_feed(st.tables, today or st.day)


# --- scans ---------------------------------------------------------------------

def vessel_scoped_scan(spark, root):
    from bosun.plans.scans import vessel_scoped_scan as scan
    return scan(feeds_of(spark, root))


def incremental_window_scan(spark, root, run_date=None):
    from bosun.plans.scans import incremental_window_scan as scan
    feeds = feeds_of(spark, root)
    return scan(feeds, run_date or (reporting_day(feeds) - _dt.timedelta(days=1)))


def late_arrival_report(spark, root):
    from bosun.plans.scans import late_arrival_report as scan
    return scan(feeds_of(spark, root))


def due_horizon_scan(spark, root, as_of=None):
    from bosun.plans.scans import due_horizon_scan as scan
    feeds = feeds_of(spark, root, ["qhse_feed"])
    return scan(feeds["qhse_feed"], _as_of(as_of or reporting_day(present_feeds(spark, root))))


# --- load jobs -------------------------------------------------------------------

def _store(spark, name: str) -> TableStore:
    return TableStore(spark, work_dir(spark, name))


def load_audit(spark, root):
    return _store(spark, "audit").write("load_audit", load_state(spark, root).whole_store().audit())


def full_history_load(spark, root):
    from bosun.plans.loads import full_history_load as load
    feeds = feeds_of(spark, root)
    return load(feeds, FleetStore(spark, work_dir(spark, "full-load")), reporting_day(feeds))


def resume_after_stop(spark, root, finished: int = 4):
    """A full load that a stop had cut short after some modules, run to its end."""
    from bosun.plans.loads import full_history_load as load
    feeds = feeds_of(spark, root)
    store = FleetStore(spark, work_dir(spark, "resumed-load"))
    store.catch_up(feeds, ENTITY_ORDER[:finished])
    return load(feeds, store, reporting_day(feeds))


def catch_up_load(spark, root, failed=("running_hours", "parts"), failed_after: int = 2026051003, others_until: int = 2026052003):
    """The runs that a store still lacks after some modules failed and further runs landed, applied at last.

    The store starts with all runs up to `failed_after`, and up to `others_until` for modules that didn't fail."""
    from bosun.plans.loads import catch_up_load as load
    feeds = feeds_of(spark, root)
    store = FleetStore(spark, work_dir(spark, "catch-up"))
    store.catch_up(H.restrict(feeds, max_batch=failed_after), failed)
    store.catch_up(H.restrict(feeds, max_batch=others_until), [e for e in ENTITY_ORDER if e not in failed])
    return load(feeds, store, reporting_day(feeds))


def dry_run_validation(spark, root):
    """Counts of a full load computed from the checked landings; nothing is written."""
    from bosun.plans.loads import dry_run_validation as dry
    return dry(feeds_of(spark, root))


def kpi_snapshot_refresh(spark, root, kpi_date=None):
    """The snapshot's rows of one date after they were replaced; other dates are left as they are."""
    st = load_state(spark, root)
    return st.whole_store().refresh_snapshot(kpi_date or st.day)


def _last_daily_run(feeds) -> int:
    return feeds["hours_feed"].where(F.col("_batch_id") % 100 == 3).agg(F.max("_batch_id")).first()[0]


def daily_delta_load(spark, root, batch_id: int | None = None):
    """One run applied to a store that holds all runs before it."""
    from bosun.plans.loads import daily_delta_load as load
    feeds = feeds_of(spark, root)
    batch_id = batch_id or _last_daily_run(feeds)
    store = FleetStore(spark, work_dir(spark, "daily-load"))
    store.catch_up(H.restrict(feeds, max_batch=batch_id - 1))
    return load(feeds, store, batch_id, reporting_day(feeds))


def single_module_load(spark, root, entity: str = "certificates"):
    from bosun.plans.loads import lineage, single_module_load as load
    st = load_state(spark, root)
    store = FleetStore(spark, work_dir(spark, "module-load"))
    store.catch_up(st.feeds, lineage(entity))
    return load(st.feeds, store, entity, st.day, st.tables)


def cascade_delete(spark, root, vessel_id: str = "V0000002"):
    from bosun.plans.loads import cascade_delete as delete
    return delete(load_state(spark, root).tables, _store(spark, "cascade"), vessel_id)


def batch_change_summary(spark, root):
    from bosun.plans.loads import batch_change_summary as summary
    return summary(load_state(spark, root).checked)


def table_state_as_of_batch(spark, root, table: str = "crew_members", batch_id: int = 2026041503):
    from bosun.plans.loads import table_state_as_of_batch as state
    return state(feeds_of(spark, root), table, batch_id)


def kpi_vessel_direct(spark, root, as_of=None):
    """Per-vessel KPI row straight from the feeds, under the direct-mode definitions."""
    feeds = feeds_of(spark, root)
    return K.kpi_vessel_direct(feeds, as_of or reporting_day(feeds))


# --- planning and bundles ------------------------------------------------------------

def stock_replenishment_plan(spark, root):
    return G.stock_replenishment_plan(_stored(spark, root)["parts"])


def rest_record_gaps(spark, root):
    st = load_state(spark, root)
    return G.rest_record_gaps(N.recorded_rest_days(st.feeds["rest_feed"]), st.tables["crew_members"])


def maintenance_deferrals(spark, root):
    st = load_state(spark, root)
    return G.maintenance_deferrals(accepted(st.checked["maintenance_jobs"]), st.tables["maintenance_jobs"])


def monthly_activity_report(spark, root, as_of=None):
    st = load_state(spark, root)
    return G.monthly_activity_report(st.tables, _as_of(as_of or st.day))


def voyage_engine_hours(spark, root):
    tables = _stored(spark, root)
    return G.voyage_engine_hours(tables["voyages"], tables["running_hours_snapshots"])


def hours_due_forecast(spark, root, today=None):
    st = load_state(spark, root)
    return G.hours_due_forecast(st.tables, today or st.day)


def _frames(spark, root, vessel_name):
    st = load_state(spark, root)
    return B.report_frames(st.tables, K.kpi_vessel_daily(st.tables, st.day), st.day, vessel_name)


def dashboard_store_bundle(spark, root, vessel_name: str | None = None):
    """The dashboard's nine report frames in one table, for one vessel name or the fleet."""
    return B.as_one_table(_frames(spark, root, vessel_name))


def report_export(spark, root, vessel_name: str | None = None, sections=tuple(B.SECTIONS)):
    """The chosen report sections as formatted text, for one vessel name or the fleet."""
    return B.export_sections(_frames(spark, root, vessel_name), sections)


def kpi_history_backfill(spark, root):
    """The KPI snapshot of every past day, stored with one partition for each."""
    from bosun.operators.kpi_history import kpi_history
    st = load_state(spark, root)
    stored = _store(spark, "kpi-history").write("kpi_vessel_daily", kpi_history(st.checked, st.day), ["kpi_date"])
    return stored.select(*K.KPI_COLUMNS)


# --- compliance over time -----------------------------------------------------------------

def weekly_rest_violations(spark, root):
    return C.weekly_rest_violations(N.rest_records(feeds_of(spark, root, ["rest_feed"])["rest_feed"]))


def hours_since_maintenance(spark, root):
    t = _stored(spark, root)
    return C.hours_since_maintenance(t["maintenance_jobs"], t["running_hours_snapshots"])


def lapsed_certificate_voyages(spark, root, as_of=None):
    st = load_state(spark, root)
    return C.lapsed_certificate_voyages(st.tables["voyages"], st.tables["certificates"], _as_of(as_of or st.day))


def crew_service_record(spark, root):
    st = load_state(spark, root)
    return C.crew_service_record(accepted(st.checked["crew_members"]), st.tables["rest_hours_violations"])


def alert_history(spark, root, today=None):
    st = load_state(spark, root)
    landings = {e: accepted(st.checked[e]) for e in ("certificates", "maintenance_jobs", "qhse_reports", "parts")}
    return C.alert_history(landings, today or st.day)


# --- streams ---------------------------------------------------------------------------

def _follow(spark, root, entities, derive=None) -> FleetStore:
    """A store that has followed the landed feeds of some entities up to now."""
    store = FleetStore(spark, work_dir(spark, "stream"))
    landings = S.landing_stream(spark, root, S.feeds_for(entities))
    S.follow(landings, store, work_dir(spark, "progress"), entities, derive(store) if derive else None)
    return store


def stream_feed_ingest(spark, root):
    """Counts per entity after the stored tables have followed all feeds."""
    day = reporting_day(present_feeds(spark, root))
    return _follow(spark, root, ENTITY_ORDER, lambda store: lambda changed, number: store.refresh_snapshot(day)).totals()


def stream_rest_violations(spark, root):
    """The stored violations after following the rest records; each was emitted once."""
    return _follow(spark, root, ["vessels", "crew_members", "rest_hours"], S.emit_violations).table("rest_hours_violations")


def stream_hours_deltas(spark, root):
    """Every reading's true increase, kept while following the counter readings."""
    return _follow(spark, root, ["vessels", "components", "running_hours"], S.keep_deltas).read(S.DELTAS).drop("_bucket")


def stream_kpi_vessel(spark, root):
    """The KPI row of each vessel, kept while following the feeds."""
    day = reporting_day(present_feeds(spark, root))
    entities = [e for e in ENTITY_ORDER if e != "voyages"]
    return _follow(spark, root, entities, lambda store: S.keep_kpi(store, day)).read(S.KPI).select(*K.KPI_COLUMNS)
